"""Duplicate finders against brute force on texts that the tests build."""

import random

import numpy as np
from pyspark.sql import functions as F

from orderflow.llm import exact_dedup, simhash_neighbours, suffix_dedup
from orderflow.llm.star_components import fold_links, star_components
from tests.llm.conftest import prose


def test_rice_codes_return_the_values():
    draw = np.random.default_rng(1)
    for count in (1, 2, 1000):
        values = np.unique(draw.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2))
        assert (exact_dedup.rice_decode(exact_dedup.rice_encode(values)) == values).all()
    edge = np.array([0, 1, 2**64 - 1], dtype=np.uint64)
    assert (exact_dedup.rice_decode(exact_dedup.rice_encode(edge)) == edge).all()


def test_exact_copies_match_a_dictionary(spark):
    draw = random.Random(2)
    texts = [prose(draw.randrange(40), 5).replace(" ", draw.choice([" ", "\n", "  "])) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(7)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault("".join(text.split()), []).append((-len(text), i))
    for row in exact_dedup.exact_duplicates(docs).collect():
        group = groups["".join(texts[row.doc_id].split())]
        assert (row.keep_id, row.group_size) == (min(group)[1], len(group))
        assert row.kept == (row.doc_id == row.keep_id)


def test_suspects_of_a_block_read_by_several_tasks(spark):
    draw = np.random.default_rng(7)
    values = draw.integers(-(1 << 63), 1 << 63, 400)
    values[300:] = values[:100]  # block 1 repeats some of block 0
    values[150:160] = values[140:150]  # and block 0 some of its own
    rows = [(i, i // 200, int(v)) for i, v in enumerate(values)]
    prints = spark.createDataFrame(rows[::2] + rows[1::2], "row bigint, block bigint, print bigint")
    _, at, counts = np.unique(values, return_inverse=True, return_counts=True)
    expected = np.flatnonzero(counts[at] > 1).tolist()
    for tasks in (1, 2, 5):
        found = exact_dedup.suspects(prints.coalesce(1).repartition(tasks), 3).collect()
        assert sorted(r.row for r in found) == expected


def test_suffix_array_is_sorted():
    draw = np.random.default_rng(3)
    for size in [*range(12), 100, 301]:
        for signs in (1, 2, 6):
            text = draw.integers(1, signs + 1, size)
            expected = sorted(range(size), key=lambda i: text[i:].tolist())
            assert suffix_dedup.suffix_array(text).tolist() == expected


def _brute_force(texts, length):
    seen, kept = set(), []
    for text in texts:
        raw = text.encode()
        covered = np.zeros(len(raw), dtype=bool)
        for at in range(len(raw) - length + 1):
            window = raw[at : at + length]
            covered[at : at + length] |= window in seen
            seen.add(window)
        kept.append(bytes(np.frombuffer(raw, dtype=np.uint8)[~covered]))
    return kept


def test_repeated_text_matches_brute_force(spark):
    draw = random.Random(4)
    passages = [prose(100 + i, 30) for i in range(6)]
    texts = []
    for i in range(80):
        parts = [prose(i, draw.randrange(1, 40)), draw.choice(passages)[draw.randrange(60) :], "ha " * draw.randrange(60), "é" * draw.randrange(70)]
        draw.shuffle(parts)
        texts.append("".join(parts[: draw.randrange(1, 5)]))
    texts += texts[:5] + ["", "y" * 99, "y" * 101, "y" * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    expected = _brute_force(texts, 100)
    for most_runs in (200_000, 3):  # with 3, common representatives are split
        got = suffix_dedup.repeated_text(docs, most_runs=most_runs).collect()
        assert {r.doc_id: bytes(r.kept) for r in got} == dict(enumerate(expected))
        for row in got:
            assert sum(s.stop - s.start for s in row.spans) == row.n_bytes - len(row.kept)


def test_pieces_of_long_texts_overlap(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_PIECE", 150)
    text = prose(5, 200)
    one = suffix_dedup.window_runs([text.encode()], 100)
    assert one[2].sum() == len(text) - 99
    docs = spark.createDataFrame([(1, text), (2, text[50:])], "doc_id bigint, text string")
    assert {r.doc_id: len(r.kept) for r in suffix_dedup.repeated_text(docs).collect()} == {1: len(text), 2: 0}


def _components(prints, reach):
    labels = np.arange(len(prints))
    for i in range(len(prints)):
        close = np.bitwise_count(prints ^ prints[i]) <= reach
        joined = np.unique(labels[close])
        labels[np.isin(labels, joined)] = joined.min()
    return labels


def test_vantage_point_links_connect_all_partners(spark, monkeypatch):
    monkeypatch.setattr(simhash_neighbours, "LEAF", 16)
    draw = np.random.default_rng(6)
    centres = draw.integers(0, 1 << 63, 200, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (200, 5), dtype=np.uint64)
    prints = np.unique(np.bitwise_xor.accumulate(np.column_stack([centres, flips]), axis=1).ravel())
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print bigint")
    found = simhash_neighbours.links(frame, "print", 2, shard_rows=100).toPandas()
    position = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    labels = np.arange(len(prints))
    for a, b in found.itertuples(index=False):
        pair = labels[[position[a], position[b]]]
        assert np.bitwise_count(prints[position[a]] ^ prints[position[b]]) <= 2
        labels[np.isin(labels, pair)] = pair.min()
    assert (labels == _components(prints, 2)).all()


def test_fingerprint_counts_every_shingle(spark):
    text = "The  cat\nsat the cat sat the CAT É"
    words = "the cat sat the cat sat the cat É".split()
    shingles = [(" ".join(words[i : i + 3]),) for i in range(len(words) - 2)]
    hashes = spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()
    expected = sum(1 << b for b in range(64) if 2 * sum(h[0] >> b & 1 for h in hashes) > len(hashes))
    assert simhash_neighbours.fingerprint(text) == expected
    assert simhash_neighbours.fingerprint(" \t") == 0


def test_near_copies_share_the_smallest_id(spark):
    draw = random.Random(12)
    texts = []
    for family in range(25):
        words = prose(700 + family, 150).split()
        for _ in range(draw.choice([1, 2, 6])):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = "changed"
    texts += [None, "", " \n", texts[0]]
    draw.shuffle(texts)
    prints = np.array([simhash_neighbours.fingerprint(t or "") for t in texts], dtype=np.uint64)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: (r.component_id, int(r.fingerprint, 16)) for r in simhash_neighbours.near_duplicates(docs).collect()}
    assert got == {i: (int(c), int(p)) for i, (c, p) in enumerate(zip(_components(prints, 2), prints))}
    assert len(set(_components(prints, 2))) < len(texts) - 10


def test_shards_split_spread_prints():
    prints = np.random.default_rng(1).integers(0, 1 << 63, 4000, dtype=np.uint64)
    tree = simhash_neighbours.build_tree(prints, 8, 2)
    parts = list(simhash_neighbours.route(tree, prints, np.ones(4000, dtype=bool), 2))
    assert len(parts) >= 4 and max(len(part) for _, part, _ in parts) < 2500
    assert sum(int(home.sum()) for _, _, home in parts) == 4000


def test_folded_links_connect_the_same_nodes(spark):
    draw = random.Random(5)
    chain = [(i + 1, i) for i in range(-40, 40)]
    loose = [(draw.randrange(100, 400), draw.randrange(100, 400)) for _ in range(150)]
    rows = chain + loose + [(7, 7), (900, 900), (3, 2)]
    draw.shuffle(rows)
    edges = spark.createDataFrame(rows, "a bigint, b bigint").repartition(4)
    linked = {n for a, b in rows if a != b for n in (a, b)}
    whole = {r.node: r.component for r in star_components(edges).collect() if r.node in linked}
    folded = {r.node: r.component for r in star_components(fold_links(edges)).collect()}
    assert folded == whole
    assert {folded[n] for n in range(-40, 41)} == {-40}
    assert fold_links(edges.where("a is null")).count() == 0
