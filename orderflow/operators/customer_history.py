"""Customer attributes over time, from dated snapshots of the customer table.

A snapshot lists every account of its day. The latest snapshot on or before a date therefore
says all that is known of that date: an account it lacks did not exist then, and an older or
newer snapshot never fills the gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def snapshot_dates(snapshots: DataFrame) -> list[dt.date]:
    """Dates of all snapshots, oldest first; bounded by the calendar."""
    return sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())


def one_row_each(snapshots: DataFrame) -> DataFrame:
    """One row for each customer in a snapshot.

    Of several, the one with the greater customer_tier, then the greater country, counts; a
    NULL is the smallest.
    """
    newest = F.max(F.struct("customer_tier", "country")).alias("_kept")
    return (
        snapshots.groupBy(F.col("customer_id").cast("bigint").alias("customer_id"), "snapshot_date")
        .agg(newest)
        .select("customer_id", "snapshot_date", "_kept.customer_tier", "_kept.country")
    )


def _dates_column(dates: list[dt.date]) -> Column:
    return F.array(*[F.lit(date) for date in dates]).cast("array<date>")


def snapshot_of(date: Column, dates: list[dt.date]) -> Column:
    """The latest of ``dates`` on or before ``date``, NULL if there is none."""
    return F.array_max(F.filter(_dates_column(dates), lambda snapshot: snapshot <= date))


def customer_versions(snapshots: DataFrame) -> DataFrame:
    """One row for each version of a customer, with the dates it was valid.

    A version is a longest run of consecutive snapshots that hold the customer with the same
    tier and country, compared as exact text. It ends, exclusively, at the first snapshot
    after it. A customer who is missing from a snapshot starts a new version on return.
    """
    dates = snapshot_dates(snapshots)
    number = F.array_position(_dates_column(dates), F.col("snapshot_date")).cast("int")
    by_customer = Window.partitionBy("customer_id").orderBy("_number")
    before = F.lag(F.struct("_number", "customer_tier", "country")).over(by_customer)
    continued = (
        (F.col("_before._number") == F.col("_number") - 1)
        & F.col("_before.customer_tier").eqNullSafe(F.col("customer_tier"))
        & F.col("_before.country").eqNullSafe(F.col("country"))
    )
    runs = (
        one_row_each(snapshots)
        .withColumn("_number", number)
        .withColumn("_before", before)
        .withColumn("_starts", F.when(F.coalesce(continued, F.lit(False)), 0).otherwise(1))
        .withColumn("_version", F.sum("_starts").over(by_customer))
        .groupBy("customer_id", "_version", "customer_tier", "country")
        .agg(F.min("snapshot_date").alias("valid_from"), F.max("_number").alias("_last"))
    )
    valid_to = F.get(_dates_column(dates), F.col("_last"))
    return runs.select(
        "customer_id",
        "valid_from",
        valid_to.alias("valid_to"),
        "customer_tier",
        "country",
        valid_to.isNull().alias("is_current"),
    )


def attribute_drift(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose current tier or country differs from that of any of their fact rows.

    Values are compared as exact text; NULL equals NULL.
    """
    # one row for each pair of attributes that a customer ever had in the fact
    stamped = fact.groupBy("customer_id", "customer_tier", "customer_country").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    current = customers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("customer_tier").alias("current_tier"),
        F.col("country").alias("current_country"),
    )

    def drifted(stamp: str, now: str) -> Column:
        differs = ~F.col(stamp).eqNullSafe(F.col(now))
        return F.sum(F.when(differs, F.col("_lines")).otherwise(0)).cast("bigint")

    return (
        stamped.join(current, "customer_id")
        .groupBy("customer_id", "current_tier", "current_country")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            drifted("customer_tier", "current_tier").alias("tier_drift_lines"),
            drifted("customer_country", "current_country").alias("country_drift_lines"),
        )
        .where((F.col("tier_drift_lines") > 0) | (F.col("country_drift_lines") > 0))
    )
