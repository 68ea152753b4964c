"""What changed in a reported month after its books closed.

Late and re-delivered lines go on changing a month's fact. Its booked rows are the fact as
built from the lines received before the close, its final rows the fact of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.money import round2
from orderflow.operators.dedupe import latest_first

#: A month closes at midnight UTC this many days after its last day ends.
CLOSING_DAYS = 1


def closing_time(month: Column) -> Column:
    """Midnight UTC on the 2nd of the month after ``month``, a first day."""
    day = F.add_months(month, 1) + F.lit(CLOSING_DAYS)
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)


def month_close_changes(lines: DataFrame) -> DataFrame:
    """Booked against final revenue, and the lines added, removed and changed, by month.

    ``lines`` are clean typed lines. An item is booked in a month if its latest delivery
    received before that month's close is dated in it. Only months that some delivery of the
    item is dated in can qualify, so each line is ranked for those, all in one shuffle.
    """
    item = Window.partitionBy("order_item_id")
    month = F.trunc("order_date", "month")
    ranked = (
        lines.withColumn("_own_month", month)
        .withColumn("_final", F.row_number().over(item.orderBy(*latest_first())) == 1)
        .withColumn("_months", F.collect_set("_own_month").over(item))
        .withColumn("month", F.explode("_months"))
        .withColumn("_in_time", F.col("received_at") < closing_time(F.col("month")))
        .withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy("order_item_id", "month", "_in_time").orderBy(*latest_first())
            ),
        )
        .where(F.col("_own_month") == F.col("month"))
    )
    revenue = round2(F.col("quantity") * F.col("unit_price"))
    booked = F.col("_in_time") & (F.col("_rank") == 1)
    items = ranked.groupBy("order_item_id", "month").agg(
        F.max(F.when(booked, revenue)).alias("_booked"),
        F.max(F.when(F.col("_final"), revenue)).alias("_last"),
    )
    was, now = F.col("_booked"), F.col("_last")
    none = F.lit(0).cast("decimal(38,2)")
    return (
        items.where(was.isNotNull() | now.isNotNull())
        .groupBy("month")
        .agg(
            F.coalesce(F.sum(was), none).cast("double").alias("booked_revenue"),
            F.coalesce(F.sum(now), none).cast("double").alias("final_revenue"),
            F.count_if(was.isNull()).alias("added_lines"),
            F.count_if(now.isNull()).alias("removed_lines"),
            F.count_if(was != now).alias("changed_lines"),
        )
    )
