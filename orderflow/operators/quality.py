"""Data-quality operators: rejected lines, profiles, batch validation and feed audits.

Each report is one aggregate over its input, so a check costs one scan rather than
one count per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import parsing
from orderflow.functions.money import round2
from orderflow.operators.cleaning import reject_reason
from orderflow.operators.dedupe import latest_first
from orderflow.operators.feed import typed_fields
from orderflow.schemas import FACT_COLUMNS, FILE_COLUMNS, RAW_FEED_COLUMNS

CONTENT_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "channel",
]


def raw_reject_reason() -> Column:
    """Rejection reason of a raw (text) feed line, typed on the fly."""
    return reject_reason(*typed_fields()[:7])


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines the fact build drops, text untouched, with the first rule they fail."""
    return (
        raw.select(*RAW_FEED_COLUMNS, *FILE_COLUMNS, raw_reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def write_quarantine(rejects: DataFrame, table_dir: str) -> DataFrame:
    """Append rejected lines to a quarantine Parquet table and return what was written.

    The quarantine keeps the raw text, the file and arrival time and the reason, so a
    rejected line can be corrected and delivered again.
    """
    rejects.write.mode("append").parquet(table_dir)
    return rejects.sparkSession.read.parquet(table_dir)


def fact_profile(fact: DataFrame) -> DataFrame:
    """Rows, columns, and rows without a customer tier or product category."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.lit(len(FACT_COLUMNS)).alias("total_columns"),
        F.count_if(F.col("customer_tier").isNull()).alias("missing_customer"),
        F.count_if(F.col("product_category").isNull()).alias("missing_product"),
    )


def file_profile(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct typed orders, exact repeats and rejected rows.

    Exact copies are first folded with a count (partial aggregation keeps a hot file's
    copies from reaching one task), then the file-level figures follow from the folded
    rows.
    """
    folded = raw.groupBy(*RAW_FEED_COLUMNS, *FILE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    folded = folded.select(
        "source_file",
        "_copies",
        parsing.parse_long("order_id").alias("_order_id"),
        raw_reject_reason().isNotNull().alias("_rejected"),
    )
    per_file = folded.groupBy("source_file").agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("_order_id").alias("distinct_orders"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("_rejected"), F.col("_copies")).otherwise(0)).alias("rejected_rows"),
    )
    return per_file.select(
        "source_file",
        parsing.path_date("source_file").alias("path_date"),
        F.col("rows").cast("bigint"),
        "distinct_orders",
        F.col("repeated_rows").cast("bigint"),
        F.col("rejected_rows").cast("bigint"),
    )


def _first_failure(rows: Column, negative: Column, out_of_range: Column) -> Column:
    return (
        F.when(rows == 0, F.lit("empty"))
        .when(negative > 0, F.lit("negative_revenue"))
        .when(out_of_range > 0, F.lit("margin_range"))
    )


def _check_counts(checked: DataFrame, group: list[str]) -> DataFrame:
    pct = F.col("margin_pct")
    return checked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("gross_revenue") < 0).alias("negative_revenue"),
        F.count_if(pct.isNotNull() & ((pct < -100) | (pct > 100))).alias("margin_out_of_range"),
    )


def validation_report(batch_facts: DataFrame, days: DataFrame) -> DataFrame:
    """Checks per delivered day D over D's batch-fact rows dated D.

    ``batch_facts`` carries ``path_date``; ``days`` lists every delivered day, so a day
    whose lines were all rejected still reports as 'empty'.
    """
    checked = batch_facts.where(F.col("order_date") == F.col("path_date"))
    counts = _check_counts(checked, ["path_date"])
    report = days.join(counts, "path_date", "left").select(
        "path_date",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("negative_revenue", F.lit(0)).cast("bigint").alias("negative_revenue"),
        F.coalesce("margin_out_of_range", F.lit(0)).cast("bigint").alias("margin_out_of_range"),
    )
    failure = _first_failure(
        F.col("rows"), F.col("negative_revenue"), F.col("margin_out_of_range")
    )
    return report.withColumn("first_failure", failure).withColumn(
        "passed", F.col("first_failure").isNull()
    )


def validate_day(fact: DataFrame, day: str) -> dict:
    """Check one loaded day and raise ValueError naming the first failed check.

    Rows dated ``day`` must exist, none may have negative revenue, and every non-NULL
    margin_pct must lie within [-100, 100]. Returns the counts when all checks pass.
    """
    checked = fact.where(F.col("order_date") == F.lit(day).cast("date"))
    counts = _check_counts(checked.withColumn("_all", F.lit(1)), ["_all"]).collect()
    rows, negative, out_of_range = (0, 0, 0)
    if counts:
        rows = counts[0]["rows"]
        negative = counts[0]["negative_revenue"]
        out_of_range = counts[0]["margin_out_of_range"]
    for check, failed, count in (
        ("empty", rows == 0, rows),
        ("negative_revenue", negative > 0, negative),
        ("margin_range", out_of_range > 0, out_of_range),
    ):
        if failed:
            raise ValueError(f"{day} fails the check {check}: {count} rows")
    return {"rows": rows, "negative_revenue": negative, "margin_out_of_range": out_of_range}


def orphan_keys(fact: DataFrame, customer_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Fact customer and product ids with no dimension row, with their lines and revenue.

    Lines fold to one row per id before the ids are looked up, in one pass over the fact. A
    known id with NULL attributes is not an orphan.
    """
    keys = F.array(
        F.struct(F.lit("customer").alias("key_type"), F.col("customer_id").alias("key_id")),
        F.struct(F.lit("product").alias("key_type"), F.col("product_id").alias("key_id")),
    )
    used = (
        fact.select(F.explode(keys).alias("_key"), "gross_revenue", "order_date")
        .groupBy("_key.key_type", "_key.key_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("gross_revenue").cast("double").alias("revenue"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )
    known = customer_ids.select(
        F.lit("customer").alias("key_type"), F.col("customer_id").alias("key_id")
    ).unionByName(
        product_ids.select(F.lit("product").alias("key_type"), F.col("product_id").alias("key_id"))
    )
    return used.join(known, ["key_type", "key_id"], "left_anti")


def redeliveries(clean: DataFrame) -> DataFrame:
    """Items with two or more distinct contents among clean lines, and the kept version.

    Lines fold to one row per (item, content) first; the per-item window then ranks the
    few versions of each item exactly as deduplication does.
    """
    versions = clean.groupBy("order_item_id", *CONTENT_COLUMNS).agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    item = Window.partitionBy("order_item_id")
    ranked = (
        versions.withColumn("versions", F.count(F.lit(1)).over(item))
        .withColumn("first_received", F.min("_first").over(item))
        .withColumn("last_received", F.max("_last").over(item))
        .withColumn("_dates", F.size(F.collect_set("order_date").over(item)))
        .withColumn("_rank", F.row_number().over(item.orderBy(*latest_first())))
    )
    return ranked.where((F.col("_rank") == 1) & (F.col("versions") >= 2)).select(
        "order_item_id",
        "versions",
        "first_received",
        "last_received",
        F.col("order_id").alias("kept_order_id"),
        (F.col("_last") == F.col("last_received")).alias("kept_is_latest"),
        (F.col("_dates") > 1).alias("date_moved"),
    )


def arrival_lags(clean: DataFrame) -> DataFrame:
    """Clean lines of dated files per (file day, days between order date and file day)."""
    dated = clean.where(F.col("path_date").isNotNull())
    return dated.groupBy(
        "path_date", F.datediff("path_date", "order_date").alias("lag_days")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        round2(F.sum(round2(F.col("quantity") * F.col("unit_price")))).cast("double").alias(
            "revenue"
        ),
    )


def hours_after_day_end(ts: Column, day: Column) -> Column:
    """Hours from the end of ``day`` (next midnight UTC) to ``ts``; session time zone free."""
    day_end_seconds = (F.unix_date(day) + 1).cast("bigint") * 86400
    return (F.unix_micros(ts) - day_end_seconds * 1_000_000) / F.lit(3_600_000_000.0)


def file_lateness(raw: DataFrame) -> DataFrame:
    """Per dated file: first arrival, hours after its day ended, late flag and rows."""
    files = raw.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows")
    )
    dated = files.withColumn("path_date", parsing.path_date("source_file")).where(
        F.col("path_date").isNotNull()
    )
    hours = hours_after_day_end(F.col("received_at"), F.col("path_date"))
    return dated.select(
        "source_file",
        "path_date",
        "received_at",
        hours.alias("hours_after_day_end"),
        (hours > 24).alias("late"),
        "rows",
    )
