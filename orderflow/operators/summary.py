"""Daily sales summary per order date, product category and customer country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import mean_2dp, round2
from orderflow.schemas import SUMMARY_COLUMNS


def daily_category_sales(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (order_date, product_category, customer_country) in the fact.

    NULL keys form their own groups and text groups exactly as stored. order_count is
    the exact number of distinct orders (not additive across groups); units_sold is a
    long; revenue and margin are exact sums rounded to cents (all-NULL margins give
    NULL); avg_order_value is the mean revenue per line, rounded to cents. The output
    keeps exact decimals; :func:`publish_summary` gives the published doubles. ``by`` names
    further columns to group by, which come first.
    """
    grouped = fact.groupBy(*by, "order_date", "product_category", "customer_country").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("gross_revenue").alias("_revenue"),
        F.sum("gross_margin").alias("_margin"),
        F.count("gross_revenue").alias("_lines"),
    )
    return grouped.select(
        *by,
        F.col("order_date").alias("summary_date"),
        "product_category",
        "customer_country",
        "order_count",
        "units_sold",
        round2(F.col("_revenue")).alias("gross_revenue"),
        round2(F.col("_margin")).alias("gross_margin"),
        mean_2dp(F.col("_revenue"), F.col("_lines")).alias("avg_order_value"),
    )


def publish_summary(summary: DataFrame, extra: list[str] | None = None) -> DataFrame:
    money = {"gross_revenue", "gross_margin", "avg_order_value"}
    cols = [
        F.col(c).cast("double").alias(c) if c in money else F.col(c)
        for c in SUMMARY_COLUMNS + (extra or [])
    ]
    return summary.select(*cols)
