"""Keep one line per order item: the latest delivery.

The winner is the line with the highest order_id; ties go to the greater order_date,
customer_id, product_id, quantity, unit_price and channel, NULLs last. With every
column in the ordering the winner does not depend on input order or partitioning.

Plan: one shuffle on order_item_id; Spark turns ``row_number() = 1`` into a partial
``WindowGroupLimit`` before the shuffle and a final one after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANKING_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "channel",
]


def latest_first() -> list:
    """Sort order that puts an item's winning line first."""
    return [F.col(c).desc_nulls_last() for c in RANKING_COLUMNS]


def dedupe_latest(lines: DataFrame, key: str = "order_item_id") -> DataFrame:
    window = Window.partitionBy(key).orderBy(*latest_first())
    return (
        lines.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
