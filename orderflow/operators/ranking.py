"""Exact global positions without a single-partition window.

``row_number()`` or ``ntile()`` over an unpartitioned window moves every row into one
task. Here the rows are range-partitioned on the sort key instead (Spark samples the
key to balance the ranges), the partitioned rows are checkpointed so every later step
sees the same ranges, each range is numbered locally, and each range's offset - the
number of rows in the ranges before it, one small row per range - is added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderflow.sources.workspace import ensure_checkpoint_dir


def global_positions(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Add a 0-based position in ``order`` (which must be a total order) to every row.

    Returns the DataFrame and the total row count.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ensure_checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = sorted(
        (row["_range"], row["count"]) for row in ranged.groupBy("_range").count().collect()
    )
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    offset_df = spark.createDataFrame(offsets, "_range int, _offset long")
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    positioned = (
        ranged.join(F.broadcast(offset_df), "_range")
        .withColumn(name, (local + F.col("_offset")).cast("bigint"))
        .drop("_range", "_offset")
    )
    return positioned, running


def bucket_starts(df: DataFrame, order: Sequence[Column], buckets: int) -> list[Row]:
    """First row of each of ``buckets`` near-equal parts of ``df``, except the first part.

    ``order`` is a total order. At most ``buckets - 1`` rows reach the driver, in order.
    """
    positioned, total = global_positions(df, order, name="_at")
    small, larger = divmod(total, buckets)
    starts = [part * small + min(part, larger) for part in range(1, buckets)]
    return positioned.where(F.col("_at").isin(starts)).orderBy("_at").drop("_at").collect()


def global_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    name: str = "running",
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add the inclusive running sum of ``weight`` in ``order`` (a total order).

    Same range-and-offset scheme as :func:`global_positions`, with per-range sums of the
    weight as offsets. Returns the DataFrame and the grand total.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ensure_checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sums = sorted(
        (row["_range"], row["_w"] or 0)
        for row in ranged.groupBy("_range").agg(F.sum(weight).alias("_w")).collect()
    )
    offsets, running = [], 0
    for part, total in sums:
        offsets.append((part, running))
        running += total
    offset_df = spark.createDataFrame(offsets, "_range int, _offset long")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = (
        ranged.join(F.broadcast(offset_df), "_range")
        .withColumn(name, (F.sum(weight).over(window) + F.col("_offset")).cast("bigint"))
        .drop("_range", "_offset")
    )
    return summed, running
