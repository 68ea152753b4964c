"""Ready-made jobs over a folder with ``documents.parquet`` and ``labels.parquet``.

Every job takes ``(spark, data_dir)``, reads all documents and returns one row for each of
them, or for each packed piece. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    exact_dedup,
    hard_negatives,
    language_hd,
    lexical_search,
    merkle,
    minhash_groups,
    packing,
    quality_svm,
    sentencepiece_codec,
    simhash_neighbours,
    suffix_dedup,
    toxicity_cnn,
    wavelet_tokens,
)
from orderflow.llm.common import ids_and_texts
from orderflow.sources.workspace import new_run_dir

END_ID = 2


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def pack_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, as bytes with an end token, in training sequences of four lengths."""
    return packing.pack_texts(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from labelled ones."""
    docs = _documents(spark, data_dir)
    model = quality_svm.fit_quality(docs, _labels(spark, data_dir))
    return quality_svm.score_quality(docs, model)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    found = suffix_dedup.repeated_text(_documents(spark, data_dir))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of how likely each document is toxic, learned from labelled ones."""
    return toxicity_cnn.learn_and_score_toxicity(_documents(spark, data_dir), _labels(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints that differ in two bits or fewer."""
    return simhash_neighbours.near_duplicates(_documents(spark, data_dir), shingle=3, reach=2)


def shared_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and which one stays."""
    return minhash_groups.shingle_groups(_documents(spark, data_dir), shingle=5, percent=85)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    model = _tokenizer_file("piece_bpe_32k.model").read_bytes()
    coded = sentencepiece_codec.encode_documents(_documents(spark, data_dir), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def merkle_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and how alike an edited text and the next document are.

    The edited text has its last quarter replaced by the beginning of the next document.
    """
    texts = merkle.with_next_text(ids_and_texts(_documents(spark, data_dir)))
    length = F.length("text")
    moved = F.floor(length / 4).cast("int")
    edited = texts.withColumns(
        {
            "n_chars": length.cast("bigint"),
            "edited": F.concat(
                F.substring("text", F.lit(1), length - moved),
                F.substring("next_text", F.lit(1), moved),
            ),
        }
    )
    trees = merkle.with_trees(edited, tree="text", edited_tree="edited", next_tree="next_text")
    return trees.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("tree.root").alias("fingerprint"),
        F.col("edited_tree.root").alias("edited_fingerprint"),
        merkle.likeness("tree", "edited_tree").alias("near_edited"),
        merkle.likeness("tree", "next_tree").alias("near_next"),
        merkle.changed_paragraphs("tree", "edited_tree").alias("changed_paragraphs"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and read their places and checksums back."""
    path = new_run_dir(spark, "token-shards")
    tokenizer = _tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    wavelet_tokens.write_token_shards(_documents(spark, data_dir), path, tokenizer, END_ID)
    return wavelet_tokens.read_documents(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the documents that state one."""
    docs = _documents(spark, data_dir)
    return language_hd.detect_languages(docs, language_hd.learn_languages(docs))


def hard_negatives_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that look like an anchor almost as much as its positives, but have another label.

    Every 50th id is an anchor. Components are scaled to whole numbers, and rows with a missing
    or infinite component are left out. The label of every 7th id moves on by one, so that
    mislabelled neighbours are mined as well.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = rows.where(finite).select(
        "vec_id", moved.alias("label"), F.transform(value, lambda x: F.floor(256 * x)).alias("vector")
    )
    return hard_negatives.mine_hard_negatives(whole, F.col("vec_id") % 50 == 0)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most wording with each benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return lexical_search.rank_documents(_documents(spark, data_dir), items, most=50)
