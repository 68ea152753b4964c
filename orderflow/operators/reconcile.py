"""Checks of the warehouse against itself: summary against fact, run log against fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.summary import daily_category_sales
from orderflow.schemas import SUMMARY_COLUMNS, SUMMARY_KEY


def summary_of_plain_loads(batch_facts: DataFrame, days: list[dt.date]) -> DataFrame:
    """The daily summary that loads leave which replace only their own day's rows.

    Each of ``days``, oldest first, deletes the rows of its own date and then adds a summary
    of its whole batch, with late lines of other dates. A row of batch D for date X therefore
    stays unless X itself is loaded after D. ``batch_facts`` carries ``path_date``.
    """
    rows = daily_category_sales(batch_facts, by=["path_date"])
    date = F.col("summary_date")
    deleted = date.isin(days) & (date > F.col("path_date"))
    return rows.where(~F.coalesce(deleted, F.lit(False))).drop("path_date")


def reconcile_summary(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Dates on which a stored summary differs from one rebuilt from the fact, and how.

    Rows are matched by category and country as exact text, where NULL equals NULL. A date is
    listed if its rows differ in any column or in number.
    """
    measures = F.struct(*[c for c in SUMMARY_COLUMNS if c not in SUMMARY_KEY])
    sides = stored.select(*SUMMARY_COLUMNS, F.lit(True).alias("_stored")).unionByName(
        rebuilt.select(*SUMMARY_COLUMNS, F.lit(False).alias("_stored"))
    )
    is_stored = F.col("_stored")
    revenue = F.coalesce("gross_revenue", F.lit(0).cast("decimal(38,2)"))
    keys = sides.groupBy(*SUMMARY_KEY).agg(
        F.count_if(is_stored).alias("_rows"),
        F.count_if(~is_stored).alias("_rebuilt"),
        F.max(F.when(is_stored, measures)).alias("_was"),
        F.max(F.when(~is_stored, measures)).alias("_is"),
        F.sum(F.when(is_stored, revenue).otherwise(-revenue)).alias("_drift"),
    )
    rows, new = F.col("_rows"), F.col("_rebuilt")
    changed = (rows == 1) & (new == 1) & ~F.col("_was").eqNullSafe(F.col("_is"))
    return (
        keys.groupBy("summary_date")
        .agg(
            F.sum("_rows").cast("bigint").alias("warehouse_rows"),
            F.sum("_rebuilt").cast("bigint").alias("rebuilt_rows"),
            F.count_if(rows > 1).alias("duplicate_keys"),
            F.count_if(rows == 0).alias("missing_keys"),
            F.count_if(new == 0).alias("extra_keys"),
            F.count_if(changed).alias("changed_keys"),
            F.round(F.sum("_drift"), 2).cast("double").alias("revenue_drift"),
        )
        .where("duplicate_keys + missing_keys + extra_keys + changed_keys > 0")
    )


def run_row_counts(run_log: DataFrame, batches: DataFrame, fact: DataFrame) -> DataFrame:
    """What became of the rows each load run logged as loaded.

    ``run_log`` has run_id, execution_date and rows_loaded, ``batches`` the items of each
    ``path_date``. An item that a later day's batch also holds was rightly replaced by that
    day's run; rows that are neither there nor replaced are missing.
    """
    last = F.max("path_date").over(Window.partitionBy("order_item_id"))
    replaced = (
        batches.select("order_item_id", "path_date")
        .withColumn("_last", last)
        .where(F.col("_last") > F.col("path_date"))
        .groupBy(F.col("path_date").alias("execution_date"))
        .agg(F.count(F.lit(1)).alias("_replaced"))
    )
    found = fact.groupBy(F.col("etl_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("_found"))
    zero = F.lit(0).cast("bigint")
    return (
        run_log.select("run_id", "execution_date", "rows_loaded")
        .join(found, "run_id", "left")
        .join(replaced, "execution_date", "left")
        .select(
            "run_id",
            "execution_date",
            "rows_loaded",
            F.coalesce("_found", zero).alias("fact_rows"),
            F.coalesce("_replaced", zero).alias("replaced_rows"),
        )
        .withColumn("missing_rows", F.expr("rows_loaded - fact_rows - replaced_rows"))
        .withColumn("complete", F.col("missing_rows") == 0)
    )
