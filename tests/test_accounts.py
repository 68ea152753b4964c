"""Merged accounts and masked customers on rows with known answers."""

import pytest
from pyspark.sql import functions as F

from orderflow.operators.accounts import account_merges, mask_customer_table, mask_id
from orderflow.operators.fact import publish_fact
from orderflow.plans.customer_jobs import mask_customers
from orderflow.plans.inputs import order_fact
from orderflow.schemas import FACT_COLUMNS

EDGE = 1 << 61
IDS = [*range(-50, 3000), EDGE - 1, EDGE, -EDGE, -EDGE - 1, (1 << 63) - 1, -(1 << 63)]


def _masks(spark, ids, secret="made-up secret"):
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint")
    return {r.id: r.mask for r in rows.select("id", mask_id(F.col("id"), secret).alias("mask")).collect()}


def test_masks_are_positive_unique_and_never_the_id(spark):
    masks = _masks(spark, IDS)
    assert len(set(masks.values())) == len(IDS)
    assert all(mask > 0 and mask != i and mask not in masks for i, mask in masks.items())


def test_masks_depend_on_the_secret_alone(spark):
    masks = _masks(spark, IDS)
    assert _masks(spark, [7, EDGE]) == {7: masks[7], EDGE: masks[EDGE]}
    other = _masks(spark, IDS, "another made-up secret")
    assert not set(other.values()) & set(masks.values())
    assert _masks(spark, [None]) == {None: None}


def test_masked_table_keeps_no_name_or_email(spark):
    # made-up customers
    rows = [
        (1, "a@example.com", "Ann", "Lee", "US"), (2, "A@example.com", None, "Roe", None),
        (3, "a@example.com", "Bo", None, "UK"), (4, None, "Cy", "Day", "US"),
    ]
    customers = spark.createDataFrame(
        rows, "customer_id bigint, email string, first_name string, last_name string, country string"
    )
    got = {r.customer_id: r for r in mask_customer_table(customers, "s").collect()}
    one, two, three, four = (got[_masks(spark, [i], "s")[i]] for i in (1, 2, 3, 4))
    assert one.email == three.email != two.email and four.email is None
    assert two.first_name is None and three.last_name is None and one.country == "US"
    assert not {"Ann", "Lee", "Roe", "Bo", "Cy", "Day"} & {v for r in got.values() for v in r}


def test_masked_fact_keeps_everything_else(spark, small_dir):
    fact = publish_fact(order_fact(spark, small_dir))
    masked = mask_customers(spark, small_dir, "s")
    assert masked.columns == FACT_COLUMNS
    pairs = fact.select("order_item_id", F.col("customer_id").alias("id")).join(masked, "order_item_id")
    ids, masks, both = pairs.select(
        F.count_distinct("id"), F.count_distinct("customer_id"), F.count_distinct("id", "customer_id")
    ).first()
    assert ids == masks == both > 1
    rest = [c for c in FACT_COLUMNS if c != "customer_id"]
    assert fact.select(rest).exceptAll(masked.select(rest)).isEmpty() and masked.count() == fact.count()


@pytest.mark.parametrize("email", [None, "", " \t"])
def test_accounts_without_an_email_are_never_merged(spark, email):
    rows = [(5, " X@example.com"), (3, "x@EXAMPLE.com"), (9, "x@example.com "), (1, email), (2, email)]
    merges = account_merges(spark.createDataFrame(rows, "customer_id bigint, email string"))
    assert {tuple(r) for r in merges.collect()} == {(5, 3), (9, 3)}
