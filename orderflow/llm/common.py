"""Helpers shared by the text operators: inputs, folds, samples and stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.workspace import new_run_dir

#: A document is held out of learning when the CRC-32 of its id leaves this remainder.
FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: str | Column) -> Column:
    """True for documents that no model may learn from; false for a null id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    fold = F.crc32(column.cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def ids_and_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, a null text read as empty; other columns can't clash."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later reads get the same rows in the same files even after executors are lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Texts and labels to learn from: at most ``per_class`` documents of each class.

    Held-out documents, null labels and values other than 0 and 1 are left out. Which
    documents are taken depends on a hash of their id alone, so a repeated run learns
    the same model.
    """
    usable = labels.where(~held_out("doc_id")).select(
        F.col("doc_id"), F.col(label_col).cast("int").alias("label")
    )
    taken = None
    for value in (0, 1):
        part = (
            usable.where(F.col("label") == value)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
        )
        taken = part if taken is None else taken.unionByName(part)
    # at most 2 * per_class narrow rows, whatever the size of the tables
    return ids_and_texts(docs).join(F.broadcast(taken), "doc_id").select("doc_id", "text", "label")


def text_blocks(texts: Iterable[str], max_chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``max_chars`` characters, at least one each."""
    block: list[str] = []
    size = 0
    for text in texts:
        if block and size + len(text) > max_chars:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def bucket_bounds(df: DataFrame, column: str, buckets: int) -> list[int]:
    """Up to ``buckets - 1`` ascending cut points that split ``column`` into even ranges."""
    if buckets <= 1:
        return []
    shares = [i / buckets for i in range(1, buckets)]
    row = df.agg(
        F.percentile_approx(column, shares, F.lit(max(10_000, 20 * buckets))).alias("cuts")
    ).first()
    return sorted(set(row["cuts"] or []))


def bucket_of(column: str | Column, bounds: list[int]) -> Column:
    """Index of the range that holds the value: the number of bounds at or below it.

    The bounds are searched in two steps, about ``2 * sqrt(len(bounds))`` comparisons.
    """
    value = F.col(column) if isinstance(column, str) else column
    if not bounds:
        return F.lit(0)
    width = max(1, int(len(bounds) ** 0.5))
    rows = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    heads = F.array(*[F.lit(row[0]).cast("bigint") for row in rows])
    table = F.array(*[F.array(*[F.lit(b).cast("bigint") for b in row]) for row in rows])

    def at_or_below(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound <= value))

    row = at_or_below(heads)
    inside = F.when(row == 0, F.lit(0)).otherwise(
        (row - 1) * width + at_or_below(F.element_at(table, F.greatest(row, F.lit(1))))
    )
    return F.coalesce(inside, F.lit(0))


def text_partitions(spark: SparkSession, rows: int, rows_each: int) -> int:
    """Partitions for ``rows`` rows: the session's own number, more where they grow large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_each))
