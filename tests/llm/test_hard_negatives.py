"""Hard negatives against brute force on vectors that the tests build."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderflow.llm import hard_negatives, jobs


def _brute_force(rows, anchors):
    found = set()
    for anchor in anchors:
        own, label = rows[anchor]
        scored = sorted((-int(own @ v), i) for i, (v, _) in rows.items() if i != anchor)
        for score, positive in [s for s in scored if rows[s[1]][1] == label][:5]:
            fits = [
                s for s in scored
                if rows[s[1]][1] != label and -50 * score <= -100 * s[0] <= -95 * score
            ]
            for rank, (negative_score, negative) in enumerate(fits[:3], 1):
                found.add((anchor, positive, rank, negative, -score, -negative_score))
    return found


@pytest.mark.parametrize("scale, shard_rows", [(20, 16_384), (20, 150), (10**6, 150), (10**8, 150)])
def test_windows_match_brute_force(spark, monkeypatch, scale, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "SCORED_ROWS", 16)
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(8, 6)) * scale
    vectors = np.floor(centres[draw.integers(0, 8, 600)] + draw.normal(size=(600, 6)) * scale / 4).astype(int)
    vectors[:200] = vectors[0]  # a third of all rows are the same
    rows = {i: (v, int(label)) for i, (v, label) in enumerate(zip(vectors, draw.integers(0, 4, 600)))}
    frame = spark.createDataFrame(
        [(i, label, v.tolist()) for i, (v, label) in rows.items()],
        "vec_id bigint, label int, vector array<bigint>",
    )
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 15 == 0)
    assert set(map(tuple, got.collect())) == _brute_force(rows, range(0, 600, 15))


def test_visits_follow_descending_bounds_and_cover_all_rows():
    draw = np.random.default_rng(2)
    vectors = draw.integers(-50, 50, (300, 8))
    books = tuple(hard_negatives.learn_codebook(vectors[:, h], 5) for h in (slice(4), slice(4, 8)))
    one, far_one = books[0].nearest(vectors[:, :4])
    two, far_two = books[1].nearest(vectors[:, 4:])
    rows = pd.DataFrame(
        {"vec_id": range(300), "label": 0, "one": one, "two": two, "far_one": far_one, "far_two": far_two}
    )
    index = hard_negatives.CellIndex(rows, vectors, books)
    visits = list(index.visit(vectors[0].astype(float)))
    assert [v[0] for v in visits] == sorted((v[0] for v in visits), reverse=True)
    assert sorted(r for _, s, e in visits for r in range(s, e)) == list(range(300))
    for bound, start, end in visits:
        assert (index.vectors[start:end] @ vectors[0]).max() <= bound + 1e-6


def test_odd_vectors(spark, tmp_path):
    half = [0.5, 0.25, -0.5]
    rows = [
        (0, half, 1), (50, half, 1), (1, half, 1), (2, [0.3, 0.2, -0.3], 2), (3, None, 1), (4, half, None),
        (5, [0.5, None, 0.1], 1), (6, [float("nan"), 1.0, 1.0], 2), (8, [float("inf"), 1.0, 1.0], 2),
        (7, half, 0), (9, [0.4], 2), (10, [], 2),
    ]
    columns = "vec_id bigint, embedding array<float>, label int"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {tuple(r) for r in jobs.hard_negatives_of_embeddings(spark, str(tmp_path)).collect()}
    # row 0 is divisible by 7, so it counts as label 2, and row 7 as label 1
    scaled = {0: (128, 64, -128), 1: (128, 64, -128), 50: (128, 64, -128), 2: (76, 51, -77), 7: (128, 64, -128), 9: (102, 0, 0), 10: (0, 0, 0)}
    labels = {0: 2, 1: 1, 50: 1, 2: 2, 7: 1, 9: 2, 10: 2}
    expected = _brute_force({i: (np.array(v), labels[i]) for i, v in scaled.items()}, [0, 50])
    assert got == expected and expected
    empty = spark.createDataFrame([], "vec_id bigint, label int, vector array<bigint>")
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
