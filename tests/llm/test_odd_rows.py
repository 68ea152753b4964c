"""Every operator and pipeline stage gives a defined result for odd and for empty tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm import (
    exact_dedup,
    language_hd,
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


def _model(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def _shards(docs, spark):
    path = new_run_dir(spark, "test-shards")
    tokenizer = _model("byte_bpe_50k.json").read_text(encoding="utf-8")
    wavelet_tokens.write_token_shards(docs, path, tokenizer, 2)
    return wavelet_tokens.read_documents(spark, path)


OPERATORS = {
    "quality": lambda d, n, s: quality_svm.score_quality(d, quality_svm.fit_quality(d, n)),
    "toxicity": lambda d, n, s: toxicity_cnn.score_toxicity(d, toxicity_cnn.fit_toxicity(d, n)),
    "language": lambda d, n, s: language_hd.detect_languages(d, language_hd.learn_languages(d)),
    "exact": lambda d, n, s: exact_dedup.exact_duplicates(d),
    "near": lambda d, n, s: simhash_neighbours.near_duplicates(d),
    "wording": lambda d, n, s: minhash_groups.shingle_groups(d),
    "passages": lambda d, n, s: suffix_dedup.repeated_text(d),
    "sentencepiece": lambda d, n, s: sentencepiece_codec.encode_documents(
        d, _model("piece_bpe_32k.model").read_bytes()
    ),
    "merkle": lambda d, n, s: merkle.with_trees(
        merkle.with_next_text(ids_and_texts(d)), tree="text", other="next_text"
    ),
    "shards": lambda d, n, s: _shards(d, s),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_row(spark, odd_docs, no_docs, no_labels, name):
    got = OPERATORS[name](odd_docs, no_labels, spark).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(
        str(r.doc_id) for r in odd_docs.select("doc_id").collect()
    )
    assert OPERATORS[name](no_docs, no_labels, spark).count() == 0


def test_packing_takes_every_row(odd_docs, no_docs):
    got = packing.pack_documents(odd_docs, F.octet_length("text")).toPandas()
    expected = odd_docs.select(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
    assert got.piece_tokens.sum() == expected
    assert packing.pack_documents(no_docs, F.octet_length("text")).count() == 0
    sequences = packing.pack_texts(odd_docs).toPandas()
    assert sequences.n_tokens.sum() == expected
    assert packing.pack_texts(no_docs).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_the_columns(spark, odd_docs, no_docs, scratch, name, stage):
    labels = [(i, int(i % 2), 0) for i in range(10)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet"
    )
    odd_docs.write.parquet(f"{scratch}/odd.parquet")
    stored = spark.read.parquet(f"{scratch}/odd.parquet")
    got = stage(spark, stored, scratch)
    got.collect()
    if name != "packing":
        assert got.columns == odd_docs.columns
    assert stage(spark, no_docs, scratch).count() == 0


def test_null_and_empty_results(spark, odd_docs, no_labels):
    exact = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(odd_docs).collect()}
    assert (0, 0, 4) not in exact  # of four texts without a sign, the longest stays
    assert {(0, 2, 4), (1, 2, 4), (2, 2, 4), (None, 2, 4)} <= exact
    assert {(6, 6, 2), (7, 6, 2), (5, 4, 3)} <= exact
    near = {r.doc_id: r for r in simhash_neighbours.near_duplicates(odd_docs).collect() if r.doc_id is not None}
    assert near[0].fingerprint == near[2].fingerprint == "0" * 16
    assert near[5].component_id == 4
    langs = language_hd.detect_languages(odd_docs, {})
    assert {r.lang_pred for r in langs.collect()} == {"und"}
    scores = quality_svm.score_quality(odd_docs, quality_svm.fit_quality(odd_docs, no_labels))
    assert all(abs(r.score - 0.5) < 1e-6 for r in scores.collect())
