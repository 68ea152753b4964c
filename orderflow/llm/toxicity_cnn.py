"""Toxic documents by a small convolutional network over hashed words.

Each word is looked up by the hash of the word and by that of its first letters, so that
endings matter little; the two vectors are added. Filters over one, two and three words in
a row slide along the text, each filter keeps its largest response, and a logistic layer
reads those maxima. Everything is trained in numpy on at most ``per_class`` labelled
documents of each class.

Long clean texts have more chances for a large response, and languages differ in how their
words hash, so the threshold is calibrated by language: documents are assigned to a language
group by their commonest short words, learned from a sample of each language, and each group
gets the cut that separates its own labelled documents best. For that, all labelled documents
that are not held out are scored and counted. A group with fewer than ``LEAST`` of them in
either class gets the common cut. Scores are shifted so that this cut is always the stated
threshold.

Defined results: a null text counts as empty; a text without words gets the score of a
document in which no filter responds; repeated rows get equal scores; a null id is kept and
never held out; an empty table gives an empty result; without labels of both classes every
score is the share of class 1 among the sampled labels (0 without labels).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import held_out, labelled_sample, stored, text_blocks
from orderflow.llm.word_hashes import Words, hash_words

BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
#: Labelled documents of each class that a language group needs for a cut of its own.
LEAST = 5
#: Logits are counted in steps of this size.
STEP = 0.02


class Network(NamedTuple):
    """``embeddings``: a row for each word bucket, then one for each stem bucket."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: float


class ToxicityModel(NamedTuple):
    """The network, the words that tell the language groups apart, and each group's cut."""

    network: Network | None
    group_words: dict[str, np.ndarray]
    cuts: dict[str, float]
    share: float


def word_rows(found: Words) -> np.ndarray:
    """The two embedding rows of each word."""
    size = np.uint64(BUCKETS)
    return np.stack(
        [(found.words % size).astype(np.int32), (found.stems % size).astype(np.int32) + BUCKETS]
    )


def responses(network: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter over one text, and where it starts (-1: nowhere)."""
    vectors = network.embeddings[rows[0]] + network.embeddings[rows[1]]
    peaks, places = [], []
    for width, weights, bias in zip(WIDTHS, network.filters, network.biases):
        windows = len(vectors) - width + 1
        if windows < 1:
            peaks.append(np.zeros(len(bias), dtype=np.float32))
            places.append(np.full(len(bias), -1))
            continue
        heard = vectors[:windows] @ weights[0]
        for shift in range(1, width):
            heard += vectors[shift : shift + windows] @ weights[shift]
        at = heard.argmax(axis=0)
        top = heard[at, np.arange(len(bias))] + bias
        peaks.append(np.maximum(top, 0))
        places.append(np.where(top > 0, at, -1))
    return np.concatenate(peaks), np.concatenate(places)


def train_network(
    texts: list[np.ndarray],
    labels: np.ndarray,
    depth: int = 16,
    filters: int = 12,
    epochs: int = 6,
    rate: float = 0.02,
) -> Network:
    """Fit by stochastic gradient steps of one document each, with momentum-free AdaGrad."""
    draw = np.random.default_rng(11)
    network = Network(
        draw.normal(0, 0.1, (2 * BUCKETS, depth)).astype(np.float32),
        [draw.normal(0, 0.3, (w, depth, filters)).astype(np.float32) for w in WIDTHS],
        [np.zeros(filters, dtype=np.float32) for _ in WIDTHS],
        draw.normal(0, 0.1, filters * len(WIDTHS)).astype(np.float32),
        0.0,
    )
    seen = [np.full_like(network.embeddings, 1e-2)]
    seen += [np.full_like(f, 1e-2) for f in network.filters]
    seen_bias = [np.full_like(b, 1e-2) for b in network.biases]
    seen_out, seen_last, last = np.full_like(network.out, 1e-2), 1e-2, 0.0

    for _ in range(epochs):
        for i in draw.permutation(len(texts)):
            rows = texts[i]
            peaks, places = responses(network, rows)
            chance = 1 / (1 + np.exp(-np.clip(peaks @ network.out + last, -30, 30)))
            error = np.float32(chance - labels[i])
            if abs(error) < 1e-3:
                continue
            back = error * network.out * (places >= 0)
            step = error * peaks
            seen_out += step**2
            network.out[:] -= rate * step / np.sqrt(seen_out)
            seen_last += error**2
            last -= float(rate * error / np.sqrt(seen_last))
            for k, width in enumerate(WIDTHS):
                mine = slice(k * filters, (k + 1) * filters)
                live = np.flatnonzero(places[mine] >= 0)
                if not len(live):
                    continue
                pull, at = back[mine][live], places[mine][live]
                seen_bias[k][live] += pull**2
                network.biases[k][live] -= rate * pull / np.sqrt(seen_bias[k][live])
                for shift in range(width):
                    pair = rows[:, at + shift]
                    vectors = network.embeddings[pair[0]] + network.embeddings[pair[1]]
                    weights = network.filters[k][shift][:, live].T
                    grad_w, grad_e = pull[:, None] * vectors, pull[:, None] * weights
                    seen[k + 1][shift][:, live] += (grad_w**2).T
                    network.filters[k][shift][:, live] -= (
                        rate * grad_w.T / np.sqrt(seen[k + 1][shift][:, live])
                    )
                    for side in pair:
                        np.add.at(seen[0], side, grad_e**2)
                        np.add.at(
                            network.embeddings, side, -rate * grad_e / np.sqrt(seen[0][side])
                        )
    return network._replace(out_bias=last)


def logits(network: Network, found: Words) -> np.ndarray:
    rows = word_rows(found)
    values = []
    for begin, end in zip(found.offsets, found.offsets[1:]):
        # long texts in windows that overlap by the widest filter, so no response is missed
        peaks = np.zeros(len(network.out), dtype=np.float32)
        for start in range(begin, max(end, begin + 1), 50_000):
            part = rows[:, start : min(end, start + 50_000 + max(WIDTHS) - 1)]
            peaks = np.maximum(peaks, responses(network, part)[0])
        values.append(float(peaks @ network.out + network.out_bias))
    return np.array(values)


def language_groups(found: Words, group_words: dict[str, np.ndarray]) -> list[str]:
    """The group whose common words make up most of each text; ``""`` if none occurs."""
    names = sorted(group_words)
    if not names:
        return [""] * (len(found.offsets) - 1)
    hits = []
    for name in names:
        held = np.concatenate([[0], np.cumsum(np.isin(found.words, group_words[name]))])
        hits.append(held[found.offsets[1:]] - held[found.offsets[:-1]])
    counts = np.stack(hits)
    best = counts.argmax(axis=0)
    return [names[b] if n else "" for b, n in zip(best, counts.max(axis=0))]


def common_words(found: Words, langs: list[str | None], size: int = 40) -> dict[str, np.ndarray]:
    """The commonest words of each language that are not as common in any other."""
    shares: dict[str, dict[int, float]] = {}
    for lang in sorted({x for x in langs if x}):
        mine = [i for i, x in enumerate(langs) if x == lang]
        words = np.concatenate([found.words[found.offsets[i] : found.offsets[i + 1]] for i in mine])
        values, counts = np.unique(words, return_counts=True)
        top = np.argsort(-counts, kind="stable")[: 10 * size]
        shares[lang] = dict(zip(values[top].tolist(), (counts[top] / max(1, len(words))).tolist()))
    chosen = {}
    for lang, own in shares.items():
        distinct = [
            word
            for word, share in own.items()
            if all(share > 2 * other.get(word, 0.0) for x, other in shares.items() if x != lang)
        ]
        chosen[lang] = np.array(distinct[:size], dtype=np.uint64)
    return chosen


def judged(
    network: Network, group_words: dict[str, np.ndarray], texts: list[str]
) -> tuple[list[str], np.ndarray]:
    """Language group and logit of each text."""
    groups: list[str] = []
    values = [np.zeros(0)]
    for block in text_blocks(texts):
        found = hash_words(block)
        groups += language_groups(found, group_words)
        values.append(logits(network, found))
    return groups, np.concatenate(values)


def best_cut(values: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The logit with the fewest errors, in the middle of its gap.

    ``clean`` and ``toxic`` are the weights of both classes at each of the ascending values.
    """
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate(
        [np.cumsum(clean[::-1])[::-1], [0]]
    )
    edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    gaps = np.where(np.isclose(wrong, wrong.min()), np.diff(edges), -1)
    at = int(gaps.argmax())
    return float((edges[at] + edges[at + 1]) / 2)


def language_words(docs: DataFrame, lang_col: str, per_lang: int = 500) -> dict[str, np.ndarray]:
    """Common words of every language, from about ``per_lang`` documents of each."""
    usable = ~held_out("doc_id") & F.col("doc_id").isNotNull() & F.col(lang_col).isNotNull()
    named = docs.where(usable).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col(lang_col).alias("lang")
    )
    sizes = named.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    sample = (
        named.join(F.broadcast(sizes), "lang")
        .where(F.pmod(F.xxhash64("doc_id"), F.col("size")) < per_lang)
        .select("text", "lang")
        .toPandas()
    )
    return common_words(hash_words(sample["text"].tolist()), sample["lang"].tolist())


def judge_documents(
    docs: DataFrame, network: Network, group_words: dict[str, np.ndarray]
) -> DataFrame:
    """``doc_id, lang, logit`` for each row: the language group and the network's verdict."""
    # 4 MB, fixed by BUCKETS
    shared = docs.sparkSession.sparkContext.broadcast((network, group_words))

    @F.pandas_udf("lang string, logit double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        groups, values = judged(*shared.value, texts.fillna("").tolist())
        return pd.DataFrame({"lang": groups, "logit": values})

    return docs.select("doc_id", judge(F.col("text")).alias("_judged")).select("doc_id", "_judged.*")


def count_logits(
    verdicts: DataFrame, labels: DataFrame, label_col: str, fitted: np.ndarray
) -> pd.DataFrame:
    """``lang, step, label, seen, docs``: labelled documents that are not held out, counted.

    ``seen`` tells the ids in ``fitted``, which the network has learned from. No text is moved:
    only verdicts meet the labels.
    """
    usable = labels.where(~held_out("doc_id")).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    # bounded by the sample that the network is fitted to
    known = verdicts.sparkSession.createDataFrame([(int(i), True) for i in fitted], "doc_id bigint, seen boolean")
    return (
        verdicts.where(~held_out("doc_id"))
        .join(usable.where(F.col("label").isin(0, 1)), "doc_id")
        .join(F.broadcast(known), "doc_id", "left")
        .groupBy(
            "lang",
            F.rint(F.col("logit") / STEP).cast("bigint").alias("step"),
            "label",
            F.coalesce("seen", F.lit(False)).alias("seen"),
        )
        .agg(F.count(F.lit(1)).alias("docs"))
        .toPandas()
    )


def language_cuts(counts: pd.DataFrame, names: list[str], share: float) -> dict[str, float]:
    """The cut of each language group with enough documents, and under ``""`` the common one.

    Documents that the network has learned from count only where the others are too few.
    Classes are weighted to the ``share`` of toxic documents that the network was fitted to.
    """
    cuts: dict[str, float] = {}
    for part in (counts[~counts["seen"]], counts):
        table = part.pivot_table(
            index=["lang", "step"], columns="label", values="docs", aggfunc="sum", fill_value=0
        ).reindex(columns=[0, 1], fill_value=0)
        weights = np.array([1 - share, share]) / np.maximum(table.sum().to_numpy(), 1)
        for name in ["", *names]:
            mine = table if name == "" else table[table.index.get_level_values("lang") == name]
            if name in cuts or mine.sum().min() < (LEAST if name else 1):
                continue
            steps = mine.groupby(level="step").sum()
            clean, toxic = (steps.to_numpy() * weights).T
            cuts[name] = best_cut(steps.index.to_numpy() * STEP, clean, toxic)
    return cuts


def _fit_network(
    docs: DataFrame, labels: DataFrame, label_col: str, lang_col: str, per_class: int
) -> tuple[ToxicityModel, np.ndarray]:
    """A model that lacks only its cuts, and the ids that the network has learned from."""
    sample = (
        labelled_sample(docs, labels, label_col, per_class)
        .toPandas()
        .sort_values(["doc_id", "label"], ignore_index=True)
    )
    classes = sample["label"].to_numpy(dtype=int)
    fitting = np.arange(len(classes)) % 5 != 1
    fitted = sample["doc_id"].to_numpy()[fitting]
    if min((classes == 0).sum(), (classes == 1).sum()) < 2:
        return ToxicityModel(None, {}, {}, float(classes.mean()) if len(classes) else 0.0), fitted
    found = hash_words(sample["text"].tolist())
    rows = word_rows(found)
    texts = [rows[:, a:b] for a, b in zip(found.offsets, found.offsets[1:])]
    network = train_network(
        [t for t, f in zip(texts, fitting) if f], classes[fitting].astype(np.float32)
    )
    return ToxicityModel(network, language_words(docs, lang_col), {}, float(classes.mean())), fitted


def _with_cuts(
    model: ToxicityModel, verdicts: DataFrame, labels: DataFrame, label_col: str, fitted: np.ndarray
) -> ToxicityModel:
    counts = count_logits(verdicts, labels, label_col, fitted)
    return model._replace(cuts=language_cuts(counts, sorted(model.group_words), model.share))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    lang_col: str = "lang",
    per_class: int = 3000,
) -> ToxicityModel:
    """Fit the network to at most ``per_class`` labelled, not held-out documents of each class.

    The cuts come from all labelled documents that are not held out. The language column only
    names the groups while thresholds are calibrated; scoring reads the text alone.
    """
    model, fitted = _fit_network(docs, labels, label_col, lang_col, per_class)
    if model.network is None:
        return model
    usable = docs.where(~held_out("doc_id"))
    return _with_cuts(
        model, judge_documents(usable, model.network, model.group_words), labels, label_col, fitted
    )


def _scored(verdicts: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Probability-like scores that equal the threshold where a language group's cut lies."""
    cut = F.lit(model.cuts[""])
    for lang, own in model.cuts.items():
        cut = F.when(F.col("lang") == lang, own).otherwise(cut)
    level = F.col("logit") - cut + float(np.log(threshold / (1 - threshold)))
    level = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), level))
    return _predicted(verdicts, 1 / (1 + F.exp(-level)), threshold)


def _predicted(rows: DataFrame, score: Column, threshold: float) -> DataFrame:
    return rows.select(
        "doc_id", held_out("doc_id").alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``, one row per input row."""
    if model.network is None:
        return _predicted(docs, F.lit(model.share), threshold)
    return _scored(judge_documents(docs, model.network, model.group_words), model, threshold)


def learn_and_score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    lang_col: str = "lang",
    per_class: int = 3000,
    threshold: float = 0.3,
) -> DataFrame:
    """:func:`fit_toxicity` and :func:`score_toxicity` on the same documents.

    Each text goes through the network once: the verdicts are stored, and serve both the cuts
    and the scores.
    """
    model, fitted = _fit_network(docs, labels, label_col, lang_col, per_class)
    if model.network is None:
        return score_toxicity(docs, model, threshold)
    verdicts = stored(judge_documents(docs, model.network, model.group_words), "toxicity")
    return _scored(verdicts, _with_cuts(model, verdicts, labels, label_col, fitted), threshold)
