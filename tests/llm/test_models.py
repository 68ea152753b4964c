"""Learned operators are judged on documents they have not learned from."""

import random

import numpy as np
import pytest

from orderflow.llm import language_hd, quality_svm, toxicity_cnn
from tests.llm.conftest import prose


def _labelled(spark, spoil):
    rows = [(i, spoil(prose(i)) if i % 3 == 0 else prose(i), "en", int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(r[0], 1 - r[3], r[3]) for r in rows], "doc_id bigint, quality int, toxic int")
    return docs, labels


def test_quality_on_held_out_documents(spark):
    # deliberately corrupted text, made up for the test
    docs, labels = _labelled(spark, lambda text: text.upper().replace(" ", "!! "))
    got = quality_svm.score_quality(docs, quality_svm.fit_quality(docs, labels, per_class=300))
    rows = [r for r in got.collect() if r.held_out]
    assert len(rows) > 100
    assert np.mean([r.predicted == int(r.doc_id % 3 != 0) for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_on_held_out_documents(spark):
    draw = random.Random(1)
    # invented insults stand for toxic words
    docs, labels = _labelled(
        spark, lambda text: text.replace(" the ", f" {draw.choice(['gromp', 'blarg', 'snurl'])}{draw.choice(['', 's', 'ed'])} ", 2) + " gromps"
    )
    got = toxicity_cnn.score_toxicity(docs, toxicity_cnn.fit_toxicity(docs, labels, per_class=300))
    rows = [r for r in got.collect() if r.held_out]
    assert np.mean([r.predicted == int(r.doc_id % 3 == 0) for r in rows]) > 0.97


def test_rare_languages_get_their_own_toxicity_cut(spark):
    docs, labels = _labelled(spark, lambda text: text + " gromp blarg")  # invented insults
    # 60 documents of an invented second language, too few to be in the network's sample often
    rare = [(1000 + i, " ".join(f"zu{w[::-1]}" for w in prose(i).split()) + " gromp" * (i % 2), "zz") for i in range(60)]
    docs = docs.union(spark.createDataFrame(rare, docs.schema))
    labels = labels.union(spark.createDataFrame([(r[0], 1, r[0] % 2) for r in rare], labels.schema))
    model = toxicity_cnn.fit_toxicity(docs, labels, per_class=50)
    assert set(model.cuts) == {"", "en", "zz"}


def test_odd_texts_pass_through_trained_models(spark, odd_docs):
    docs, labels = _labelled(spark, lambda text: text + " gromp blarg")  # invented insults
    both = docs.unionByName(odd_docs.select("doc_id", "text", "lang"))
    once = toxicity_cnn.learn_and_score_toxicity(both, labels, per_class=200)
    model = toxicity_cnn.fit_toxicity(both, labels, per_class=200)
    again = toxicity_cnn.score_toxicity(both, model)
    assert model.network is not None and once.count() == 900 + odd_docs.count()

    def rounded(scores):
        return sorted((str(r.doc_id), round(r.score, 9), r.predicted) for r in scores.collect())

    assert rounded(once) == rounded(again)
    found = language_hd.detect_languages(odd_docs, language_hd.learn_languages(docs)).collect()
    assert {r.lang_pred for r in found} == {"en", "und"} and len(found) == odd_docs.count()


def test_languages_on_held_out_documents(spark):
    letters = {"aa": "aeioulmnr", "bb": "bdgkptyzw", "cc": "äöüßschren"}
    rows = []
    for i in range(300):
        draw, lang = random.Random(i), sorted(letters)[i % 3]
        words = ["".join(draw.choices(letters[lang], k=draw.randrange(2, 8))) for _ in range(30)]
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame([*rows, (1000, "123 !?", "aa")], "doc_id bigint, text string, lang string")
    got = {r.doc_id: r for r in language_hd.detect_languages(docs, language_hd.learn_languages(docs)).collect()}
    held = [r for r in rows if got[r[0]].held_out]
    assert np.mean([got[i].lang_pred == lang for i, _, lang in held]) > 0.98
    assert (got[1000].lang_pred, got[1000].score) == ("und", 0)


def test_dual_coordinate_descent_separates():
    rows = [np.array([0]), np.array([1]), np.array([0, 2]), np.array([1, 2])]
    values = [np.ones(len(r)) for r in rows]
    signs = np.array([1.0, -1, 1, -1])
    weights, bias = quality_svm.dual_coordinate_descent(rows, values, signs, 10.0, 200)
    margins = [sign * (weights[r] @ v + bias) for r, v, sign in zip(rows, values, signs)]
    assert min(margins) == pytest.approx(1, abs=0.05)
