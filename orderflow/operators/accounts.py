"""Customers with several accounts, and masks that stand for customers in test data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.joins import left_join_dimension
from orderflow.operators.reports import duplicate_customer_accounts

# Second accounts ----------------------------------------------------------------------------


def account_merges(customers: DataFrame) -> DataFrame:
    """Second accounts, ``customer_id``, and the first one, ``keep_customer_id``, that they join.

    Accounts belong together if their emails differ only in case and surrounding white space.
    Accounts without an email belong to nobody else.
    """
    groups = duplicate_customer_accounts(customers).where(F.col("canonical_email") != "")
    return groups.where(F.col("customer_id") != F.col("keep_customer_id")).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("keep_customer_id").cast("bigint").alias("keep_customer_id"),
    )


def move_lines(
    fact: DataFrame, merges: DataFrame, customers: DataFrame, small: bool | None = None
) -> DataFrame:
    """Fact rows of merged accounts with the id, tier and country of the account that stays.

    ``small`` passes an earlier size check of ``merges``.
    """
    stays = customers.select(
        F.col("customer_id").cast("bigint").alias("keep_customer_id"),
        F.col("customer_tier").alias("_tier"),
        F.col("country").alias("_country"),
    )
    joined = left_join_dimension(fact, merges.join(stays, "keep_customer_id"), "customer_id", small=small)
    moved = F.col("keep_customer_id").isNotNull()
    new = {"customer_id": "keep_customer_id", "customer_tier": "_tier", "customer_country": "_country"}
    return joined.select(
        *[F.when(moved, F.col(new[c])).otherwise(F.col(c)).alias(c) if c in new else c for c in fact.columns]
    )


# Masks --------------------------------------------------------------------------------------

# Ids from -2^61 to 2^61 - 1 are shuffled among each other as numbers of two 31-bit halves.
_HALF_BITS = 31
_HALF = (1 << _HALF_BITS) - 1
_USUAL = 1 << 61
_TURNS = 10


def _keyed(secret: str, purpose: str) -> str:
    return hashlib.sha256(f"{purpose}:{secret}".encode()).hexdigest()


def _digest_number(key: Column, value: Column, hex_digits: int) -> Column:
    digest = F.sha2(F.concat(key, value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("bigint")


def mask_id(customer_id: Column, secret: str) -> Column:
    """A positive bigint that stands for the id; null for null.

    A Feistel network keyed by ``secret`` permutes the ids, so no two share a mask, no table of
    masks is needed, and new customers change nothing. Masks start at 2^62, beyond the ids, so
    no id is its own mask. The few ids a shop never gives out, beyond 2^61 either way, get a
    60-bit hash instead; of a million such ids, two share a mask in one of two million cases.

    The keys made from the secret are part of the query plan: keep plans and event logs of the
    masking job where the real data is.
    """
    usual_id = F.when(customer_id.between(-_USUAL, _USUAL - 1), customer_id)
    shifted = usual_id + F.lit(_USUAL)
    halves = F.struct(
        F.shiftright(shifted, _HALF_BITS).alias("left"), shifted.bitwiseAND(F.lit(_HALF)).alias("right")
    )

    def turn(state: Column, key: Column) -> Column:
        mixed = _digest_number(key, state["right"], 8).bitwiseAND(F.lit(_HALF))
        return F.struct(state["right"].alias("left"), state["left"].bitwiseXOR(mixed).alias("right"))

    keys = F.array(*[F.lit(_keyed(secret, f"turn {i}")) for i in range(_TURNS)])
    number = F.aggregate(
        keys, halves, turn, lambda end: F.shiftleft(end["left"], _HALF_BITS) + end["right"]
    )
    rare = _digest_number(F.lit(_keyed(secret, "rare id")), customer_id, 15) + 1
    return F.coalesce(number + F.lit(1 << 62), rare)


def mask_customer_table(customers: DataFrame, secret: str) -> DataFrame:
    """The customer table with masked ids, made-up names and masked emails.

    Equal emails stay equal and different ones differ; missing names and emails stay missing.
    All other columns are unchanged.
    """
    mail = F.sha2(F.concat(F.lit(_keyed(secret, "email")), "email"), 256)
    mask = mask_id(F.col("customer_id").cast("bigint"), secret)
    return customers.withColumns(
        {
            "customer_id": mask,
            "email": F.concat(F.substring(mail, 1, 32), F.lit("@masked.invalid")),
            "first_name": F.when(F.col("first_name").isNotNull(), F.lit("Customer")),
            "last_name": F.when(F.col("last_name").isNotNull(), mask.cast("string")),
        }
    )
