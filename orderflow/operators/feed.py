"""Typing of raw order-feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import parsing
from orderflow.schemas import FILE_COLUMNS, RAW_FEED_COLUMNS

TYPED_COLUMNS = RAW_FEED_COLUMNS + FILE_COLUMNS + ["path_date"]


def typed_fields(prefix: str = "") -> list:
    """The eight feed fields typed from their text (ids bigint, quantity int, exact price)."""

    def c(name: str):
        return F.col(prefix + name)

    return [
        parsing.parse_long(c("order_item_id")).alias("order_item_id"),
        parsing.parse_long(c("order_id")).alias("order_id"),
        parsing.parse_iso_date(c("order_date")).alias("order_date"),
        parsing.parse_long(c("customer_id")).alias("customer_id"),
        parsing.parse_long(c("product_id")).alias("product_id"),
        parsing.parse_int(c("quantity")).alias("quantity"),
        parsing.parse_price(c("unit_price")).alias("unit_price"),
        c("channel").alias("channel"),
    ]


def type_feed(raw: DataFrame) -> DataFrame:
    """Type every raw line and attach its file's batch date (``path_date``).

    One output row per input row, repeats kept. ``unit_price`` stays an exact decimal;
    :func:`publish_lines` turns it into a double for output.
    """
    return raw.select(
        *typed_fields(),
        F.col("source_file"),
        F.col("received_at"),
        parsing.path_date("source_file").alias("path_date"),
    )


def publish_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns``, giving unit_price its published double type."""
    return df.select(
        *[F.col(c).cast("double").alias(c) if c == "unit_price" else F.col(c) for c in columns]
    )


def file_dates(raw: DataFrame) -> DataFrame:
    """One row per distinct source file with its batch date and whether it has one."""
    files = raw.select("source_file").distinct()
    return files.select(
        "source_file",
        parsing.path_date("source_file").alias("path_date"),
    ).withColumn("valid", F.col("path_date").isNotNull())


def usual_order_dates(typed: DataFrame) -> DataFrame:
    """For each file the ``order_date`` that most of its lines carry, of equals the latest.

    Repeated and otherwise invalid lines count too. Files without any valid date are left out.
    """
    counts = typed.where(F.col("order_date").isNotNull()).groupBy("source_file", "order_date").count()
    return counts.groupBy("source_file").agg(
        F.max_by("order_date", F.struct("count", "order_date")).alias("file_date")
    )
