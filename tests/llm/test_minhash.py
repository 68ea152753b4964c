"""MinHash groups against brute force on texts that the tests build."""

import random

import numpy as np
import pytest

from orderflow.llm import minhash_groups
from orderflow.llm.star_components import star_components
from tests.llm.conftest import prose


def _components(size, linked):
    labels = list(range(size))
    for a, b in linked:
        old, new = max(labels[a], labels[b]), min(labels[a], labels[b])
        labels = [new if label == old else label for label in labels]
    return labels


def _shingles(text, width=5):
    words = text.encode().lower().split()
    if not words:
        return set()
    width = min(width, len(words))
    return {b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)}


def _edited(draw, text, edits):
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return draw.choice([" ", "\n"]).join(words)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    built = [None, "", " \t", "One two", "one TWO ", "one two three", "é É é É é", "é é é é é"]
    for family in range(12):
        own = prose(500 + family, draw.choice([30, 150, 400]))
        for _ in range(draw.choice([1, 2, 15])):
            built.append(own)
            own = _edited(draw, own, draw.choice([0, 1, 2, 6]))
    draw.shuffle(built)
    return built


@pytest.mark.parametrize("block_shingles", [1_000_000, 700])
def test_groups_match_brute_force(spark, texts, block_shingles):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    sets = [_shingles(text or "") for text in texts]
    linked = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    ]
    assert len(linked) > 50
    expected = _components(len(sets), linked)
    got = minhash_groups.shingle_groups(docs, block_shingles=block_shingles).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(expected))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_share_of_equal_minima_estimates_similarity():
    family = minhash_groups.hash_family(2000)
    draw = np.random.default_rng(3)
    values = np.sort(draw.integers(0, 1 << 64, 300, dtype=np.uint64))
    equal = minhash_groups.minima(values[:250], family) == minhash_groups.minima(values[50:], family)
    assert abs(equal.mean() - 200 / 300) < 0.05


def test_stars_join_chains_loops_and_repeats(spark):
    draw = random.Random(4)
    chain = list(range(100, 160))
    draw.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(1, 2), (2, 1), (1, 2), (7, 7), (3, 1), (None, 4), (5, None)]
    got = star_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    expected = {node: 100 for node in chain} | {1: 1, 2: 1, 3: 1, 7: 7}
    assert {r.node: r.component for r in got} == expected
    assert len(got) == len(expected)
    assert star_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
