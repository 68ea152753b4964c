"""Ranked search against brute force on texts that the tests build."""

import math
import random
import re

import pytest

from orderflow.llm import lexical_search
from tests.llm.conftest import prose

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, most):
    bags = [(doc_id, _terms(text)) for doc_id, text in docs]
    documents = sum(bool(bag) for _, bag in bags)
    words = sum(len(bag) for _, bag in bags)
    expected = {}
    for item_id, text in items:
        scores = []
        weights = {}
        for term in set(_terms(text)):
            holding = sum(term in bag for _, bag in bags)
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
        for doc_id, bag in bags:
            norm = 50 + 50 * len(bag) * documents // words
            score = sum(
                weights[t] * (10**9 * bag.count(t) // (1000 * bag.count(t) + 20 * norm)) for t in weights
            )
            if score > 0:
                scores.append((-score, doc_id))
        expected[item_id] = [(doc_id, -score) for score, doc_id in sorted(scores)[:most]]
    return expected


def test_terms_keep_digits_and_signs_beyond_ascii():
    text = "Don't STOP_4 é-É ÀB x\x00y 12.5 😀"
    assert [t.decode() for t in lexical_search.split_terms(text)] == _terms(text)


@pytest.mark.parametrize("most", [5, 50])
def test_ranking_matches_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 3_000)
    draw = random.Random(5)
    texts = [prose(draw.randrange(250), draw.choice([1, 5, 40, 200])) for _ in range(300)]
    docs = list(enumerate(texts + [None, "", "--", "Ünly ünly", "the " * 500]))
    items = [(i, prose(900 + i, draw.choice([1, 3, 30]))) for i in range(25)]
    items += [(100, None), (101, "nowhere"), (102, "ünly the THE paper")]
    got = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"),
        most,
    ).collect()
    found = {item_id: [] for item_id, _ in items}
    for row in sorted(got, key=lambda r: (r.item_id, r.rank)):
        found[row.item_id].append((row.doc_id, row.score))
        assert row.rank == len(found[row.item_id])
    assert found == _ranked(docs, items, most)


def test_several_passes_give_the_same_ranking(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(60)], "doc_id bigint, text string")
    items = spark.createDataFrame([(i, prose(70 + i, 9)) for i in range(9)], "item_id bigint, text string")
    once = sorted(map(tuple, lexical_search.rank_documents(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 20)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == once


def test_odd_documents_and_items(odd_docs, no_docs):
    items = odd_docs.withColumnRenamed("doc_id", "item_id")
    got = lexical_search.rank_documents(odd_docs, items).collect()
    assert {r.item_id for r in got} == {None, 3, 4, 5, 6, 7, 8, 9}
    assert sum(r.item_id == 9 for r in got) == 1
    assert lexical_search.rank_documents(no_docs, items).count() == 0
    assert lexical_search.rank_documents(odd_docs, items.limit(0)).count() == 0
