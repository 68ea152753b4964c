"""Raw order-feed CSV files: reading them as delivered and writing dated folders.

Files are read with their header and every field as text (no schema inference), so
typing stays in one place (:mod:`orderflow.operators.feed`). Each line carries the
path of its file and the file's modification time as its arrival time. Writing and
reading use RFC 4180 quoting and keep surrounding white space, so values holding
commas, quotes, line breaks or padding survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.parsing import path_date
from orderflow.schemas import RAW_FEED_COLUMNS

FEED_TEXT_SCHEMA = ", ".join(f"{c} string" for c in RAW_FEED_COLUMNS)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _blank_to_null(columns: list[str]) -> list:
    return [F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns]


def read_feed_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Feed lines of headered CSV files as text, with source_file and received_at.

    Columns are taken by their names in the header, in any order; others are ignored. Files
    read together need the same header, and one that differs stops the read. A file holding
    only a header yields no rows. Empty fields read as NULL.
    """
    raw = spark.read.options(**_CSV_OPTIONS, enforceSchema="false").csv(paths)
    missing = [c for c in RAW_FEED_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"the header of {paths} lacks {', '.join(missing)}")
    return raw.select(
        *_blank_to_null(RAW_FEED_COLUMNS),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def split_by_path_date(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed lines of files with a batch date, and the set-aside lines of files without."""
    dated = typed.where(F.col("path_date").isNotNull())
    undated = typed.where(F.col("path_date").isNull())
    return dated, undated


def set_aside_undated(lines: DataFrame, path: str) -> DataFrame:
    """Store all lines of files without a batch date, as delivered, and return them.

    The files can then be dated and delivered again; ``path`` is a folder to append to.
    """
    undated = lines.where(path_date("source_file").isNull())
    undated.write.mode("append").parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def write_feed_csv(lines: DataFrame, root: str, date_col: str = "dt") -> None:
    """Write feed lines as headered CSV under ``root/dt=YYYY-MM-DD/``, one folder per day.

    Only the days present in ``lines`` are replaced; other days' folders stay. The lines of a
    day are brought together first: each task then sorts a bounded share of them by day, and
    a day has few files.
    """
    out = lines.select(*RAW_FEED_COLUMNS, F.col(date_col).cast("date").alias("dt"))
    (
        out.hint("rebalance", "dt")
        .write.options(**_CSV_OPTIONS)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("dt")
        .csv(root)
    )


def read_dated_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read back a folder written by :func:`write_feed_csv`: text fields plus ``dt``."""
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .schema(FEED_TEXT_SCHEMA + ", dt date")
        .csv(root)
    )
    return raw.select(*_blank_to_null(RAW_FEED_COLUMNS), "dt")
