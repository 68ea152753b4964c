"""Document quality by naive Bayes support vectors.

Each text becomes a set of n-gram indicators: words, word pairs, word shapes, pairs of
shapes, and words repeated in a row, all hashed into a fixed number of columns. An indicator
is scaled by the log ratio of how often the two classes have it, and a linear hinge-loss
model is fitted to the scaled indicators by dual coordinate descent. The margin becomes a
probability through a logistic curve fitted to documents that the support vectors have not
seen.

The model is fitted once, on at most ``per_class`` labelled documents of each class, and then
scores every document where it lies, without a shuffle.

Defined results: a null text counts as empty; empty texts get the score of a text without
any indicator; repeated rows get equal scores; a null id is kept and never held out; an empty
table gives an empty result; without labels of both classes every score is the share of
class 1 among the labels (0.5 without labels). Other columns of the tables are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.common import held_out, labelled_sample, text_blocks
from orderflow.llm.word_hashes import hash_words, mixed

COLUMNS = 1 << 18


class QualityModel(NamedTuple):
    """Weight of each indicator column, and the curve from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def indicators(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct columns of each text, one after another, and where each text begins."""
    words, _, shapes, offsets = hash_words(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    pair = owner[1:] == owner[:-1]
    twice = pair & (words[1:] == words[:-1])
    thrice = np.flatnonzero(twice[1:] & twice[:-1])
    seed = np.uint64(0x2545F4914F6CDD1D)
    grams = [
        (owner, words),
        (owner[1:][pair], (words[:-1] * seed + words[1:])[pair]),
        (owner, shapes + np.uint64(1)),
        (owner[1:][pair], (shapes[:-1] * seed + shapes[1:] + np.uint64(2))[pair]),
        (owner[1:][twice], np.full(int(twice.sum()), 3, dtype=np.uint64)),
        (owner[thrice], np.full(len(thrice), 4, dtype=np.uint64)),
    ]
    owners = np.concatenate([g[0] for g in grams])
    hashes = mixed(np.concatenate([g[1] for g in grams]))
    keys = np.sort(owners * np.uint64(COLUMNS) + hashes % np.uint64(COLUMNS))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) * np.uint64(COLUMNS))
    return (keys % np.uint64(COLUMNS)).astype(np.int32), starts


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more of class 1 than of class 0 has each indicator, as a smoothed log ratio."""
    counts = []
    for value in (1, 0):
        mine = [row for row, label in zip(rows, labels) if label == value]
        held = np.bincount(np.concatenate(mine), minlength=COLUMNS) + 1.0
        counts.append(held / (len(mine) + 2.0))
    return np.log(counts[0] / counts[1])


def dual_coordinate_descent(
    rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: float, epochs: int
) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model with hinge loss, one dual variable per row."""
    weights, bias = np.zeros(COLUMNS), 0.0
    alpha = np.zeros(len(rows))
    norms = np.array([float(v @ v) + 1.0 for v in values])
    order = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1.0
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            step = (new - alpha[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-3 * cost:
            break
    return weights, bias


def logistic_curve(margins: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple:
    """Slope and offset of a logistic curve through the margins, by damped Newton steps."""
    slope, offset = 1.0, 0.0
    inputs = np.stack([margins, np.ones_like(margins)])
    # targets just inside 0 and 1 keep the slope finite when the classes don't overlap
    targets = np.where(labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        pull = inputs @ (importance * (targets - chance))
        bend = (inputs * (importance * chance * (1 - chance))) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, pull)
        step *= min(1.0, 2.0 / max(1e-9, float(np.abs(step).max())))
        slope, offset = slope + step[0], offset + step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(max(slope, 1e-3)), float(offset)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    per_class: int = 4000,
    cost: float = 1.0,
    epochs: int = 20,
) -> QualityModel:
    """Fit the model to at most ``per_class`` labelled, not held-out documents of each class."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns, starts = indicators(batch["text"].tolist())
            packed = [columns[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "label": batch["label"], "columns": packed}
            )

    sample = (
        labelled_sample(docs, labels, label_col, per_class)
        .mapInPandas(features, "doc_id bigint, label int, columns binary")
        .toPandas()
        .sort_values(["doc_id", "label"], ignore_index=True)
    )
    classes = sample["label"].to_numpy(dtype=int)
    totals = {
        row["label"]: row["count"]
        for row in labels.where(~held_out("doc_id"))
        .selectExpr(f"cast({label_col} as int) as label")
        .where("label in (0, 1)")
        .groupBy("label")
        .count()
        .collect()
    }
    if min((classes == 0).sum(), (classes == 1).sum()) < 2:
        share = (totals.get(1, 0) + 1e-9) / (sum(totals.values()) + 2e-9)
        return QualityModel(np.zeros(COLUMNS), 0.0, 0.0, float(np.log(share / (1 - share + 1e-9))))
    rows = [np.frombuffer(packed, dtype=np.int32) for packed in sample["columns"]]
    ratios = log_count_ratios(rows, classes)
    values = [ratios[row] / np.sqrt(max(1, len(row))) for row in rows]
    signs = np.where(classes == 1, 1.0, -1.0)
    # every fifth document of a class only calibrates
    place = np.zeros(len(classes), dtype=int)
    for value in (0, 1):
        place[classes == value] = np.arange((classes == value).sum())
    fitting = np.flatnonzero(place % 5 != 1)
    checking = np.flatnonzero(place % 5 == 1)
    weights, bias = dual_coordinate_descent(
        [rows[i] for i in fitting], [values[i] for i in fitting], signs[fitting], cost, epochs
    )
    margins = np.array([weights[rows[i]] @ values[i] + bias for i in checking])
    importance = np.array(
        [totals[c] / max(1, (classes == c).sum()) for c in classes[checking].tolist()]
    )
    slope, offset = logistic_curve(margins, classes[checking], importance)
    return QualityModel(weights * ratios, bias, slope, offset)


def quality_scores(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Probability of class 1 for each text."""
    margins = []
    for block in text_blocks(texts):
        columns, starts = indicators(block)
        sums = np.concatenate([[0.0], np.cumsum(model.weights[columns])])
        sizes = np.maximum(np.diff(starts), 1)
        margins.append((sums[starts[1:]] - sums[starts[:-1]]) / np.sqrt(sizes))
    margin = np.concatenate(margins) if margins else np.zeros(0)
    curve = np.clip(model.slope * (margin + model.bias) + model.offset, -30, 30)
    return 1 / (1 + np.exp(-curve))


def quality_column(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A function from a text column to its scores, for use in a filter or projection."""
    shared = spark.sparkContext.broadcast(model)  # 2 MB, fixed by COLUMNS

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(quality_scores(shared.value, texts.fillna("").tolist()))

    return score


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``, one row per input row."""
    score = quality_column(docs.sparkSession, model)
    return docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
