"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``; its result is
written as Parquet and read again as the documents of the next step. All steps but the last
return the columns of their input.

Defined results: document ids are expected to be unique. Rows with a null id are never
dropped as copies, rows that repeat an id stay or go together, null texts count as empty, and
an empty table passes through all steps as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import exact_dedup, packing, quality_svm, simhash_neighbours, suffix_dedup
from orderflow.llm.common import stored

LEAST_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    score = quality_svm.quality_column(spark, quality_svm.fit_quality(docs, labels))
    return docs.where(score(F.col("text")) >= LEAST_QUALITY)


def _without(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """Documents but those with an id of which no row is kept."""
    dropped = decided.groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept"))
    return docs.join(stored(dropped.select("doc_id"), "dropped-documents"), "doc_id", "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for white space."""
    return _without(docs, exact_dedup.exact_duplicates(docs)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of each group of documents with nearly equal fingerprints."""
    groups = simhash_neighbours.near_duplicates(docs, shingle=3, reach=2)
    first = F.col("doc_id") == F.col("component_id")
    return _without(docs, groups.select("doc_id", first.alias("kept"))).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take strings of 100 bytes that occur earlier out of the texts.

    What is left of a character that a cut goes through is dropped, and ``n_chars`` follows
    the new text. A document with nothing left stays as an empty text.
    """
    found = suffix_dedup.repeated_text(docs, carry=[c for c in docs.columns if c != "text"])
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    whole = F.coalesce(text, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    new = found.select("others.*", whole.alias("_left"))
    columns = {"text": F.col("_left")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("_left").cast(docs.schema["n_chars"].dataType)
    return new.withColumns(columns).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences of several lengths."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; the result is the last one's."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
