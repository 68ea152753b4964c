"""Language of a text by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of ``GRAM`` letters is bound into one
vector by multiplying the letter vectors, each rotated by its place in the run; a document is
the sum (bundle) of the vectors of all its runs, and a language is the sum of the unit
vectors of its training documents. A document gets the language whose centred prototype has
the largest cosine with it. Anything but a letter counts as one word break, which takes part
in the runs.

Prototypes are learned from at most ``per_language`` documents of each language; every
document is then scored where it lies, without a shuffle.

Defined results: ``und`` with score 0 when the text is null, empty or has no letter, or when
no language could be learned; equal cosines go to the alphabetically first language; repeated
rows get equal results; a null id is kept and never held out; an empty table gives an empty
result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import held_out, ids_and_texts, text_blocks

GRAM = 3
DIMENSIONS = 1024
RESULT_SCHEMA = "doc_id bigint, held_out boolean, lang_pred string, score double"
UNKNOWN = "und"


@cache
def letter_table() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    return np.array(
        [i if not 0xD800 <= i < 0xE000 and chr(i).isalpha() else 0 for i in range(0x110000)],
        dtype=np.uint32,
    )


@cache
def letter_vector(code: int) -> np.ndarray:
    draw = np.random.default_rng([code, 20])
    return draw.integers(0, 2, DIMENSIONS, dtype=np.int8) * np.int8(2) - np.int8(1)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter runs of a text, packed 21 bits a letter, and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = letter_table()[points]
    padded = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    padded = padded[np.append(True, (padded[1:] != 0) | (padded[:-1] != 0))]
    if len(padded) < GRAM:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    keys = padded[: len(padded) - GRAM + 1].copy()
    for place in range(1, GRAM):
        keys = (keys << np.uint64(21)) | padded[place : len(padded) - GRAM + 1 + place]
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.diff(np.append(first, len(keys)))


def bound_vectors(keys: np.ndarray) -> np.ndarray:
    """One row for each letter run: the product of its rotated letter vectors."""
    product = np.ones((len(keys), DIMENSIONS), dtype=np.int8)
    for place in range(GRAM):
        codes = (keys >> np.uint64(21 * (GRAM - 1 - place))) & np.uint64((1 << 21) - 1)
        letters, at = np.unique(codes, return_inverse=True)
        table = np.stack([np.roll(letter_vector(int(c)), GRAM - 1 - place) for c in letters])
        product *= table[at]
    return product


def document_vectors(texts: list[str]) -> np.ndarray:
    """Bundled vector of each text, scaled to length 1; all zeros without letters."""
    counted = [gram_counts(text) for text in texts]
    keys, at = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    sums = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    owner = np.repeat(np.arange(len(texts)), [len(k) for k, _ in counted])
    counts = np.concatenate([c for _, c in counted]).astype(np.float32)
    for start in range(0, len(keys), 4096):
        part = keys[start : start + 4096]
        inside = (at >= start) & (at < start + len(part))
        table = np.zeros((len(texts), len(part)), dtype=np.float32)
        table[owner[inside], at[inside] - start] = counts[inside]
        sums += table @ bound_vectors(part).astype(np.float32)
    lengths = np.linalg.norm(sums, axis=1, keepdims=True)
    return sums / np.where(lengths > 0, lengths, 1)


def learn_languages(
    docs: DataFrame, lang_col: str = "lang", per_language: int = 1000
) -> dict[str, np.ndarray]:
    """Prototype of each language, from documents that are not held out."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.select("doc_id", F.col(lang_col).cast("string").alias("lang"))
        .where(F.col("lang").isNotNull() & ~held_out("doc_id") & F.col("doc_id").isNotNull())
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
        .select("doc_id", "lang")
    )

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for block in text_blocks(texts):
                    added = document_vectors(block).sum(axis=0, dtype=np.float64)
                    sums[lang] = sums.get(lang, 0) + added
        if sums:
            bundles = [v.tolist() for v in sums.values()]
            yield pd.DataFrame({"lang": list(sums), "bundle": bundles})

    parts = (
        ids_and_texts(docs)
        .join(F.broadcast(chosen), "doc_id")  # at most per_language ids of each language
        .select("lang", "text")
        .mapInPandas(bundle, "lang string, bundle array<double>")
        .select("lang", F.posexplode("bundle").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .orderBy("lang", "place")
        .toPandas()
    )
    return {
        lang: rows["value"].to_numpy() / max(1e-12, float(np.linalg.norm(rows["value"])))
        for lang, rows in parts.groupby("lang")
        if np.abs(rows["value"]).max() > 0
    }


def guess_languages(
    prototypes: dict[str, np.ndarray], texts: list[str]
) -> tuple[list[str], np.ndarray]:
    """Best language and its cosine, from 0 to 1, for each text."""
    names = sorted(prototypes)
    if not names or not texts:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    table = np.stack([prototypes[name] for name in names])
    centre = table.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    table = table - centre
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)
    found: list[str] = []
    scores = []
    for block in text_blocks(texts):
        vectors = document_vectors(block)
        known = np.abs(vectors).max(axis=1) > 0
        moved = vectors - centre
        moved /= np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-12)
        cosines = moved @ table.T
        best = cosines.argmax(axis=1)
        found += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
        scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0))
    return found, np.concatenate(scores)


def detect_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, one row for each document."""
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)  # 8 KB a language

    def guess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, scores = guess_languages(shared.value, batch["text"].tolist())
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "lang_pred": found,
                    "score": scores,
                }
            )

    rows = ids_and_texts(docs)
    return rows.select("doc_id", held_out("doc_id").alias("held_out"), "text").mapInPandas(
        guess, RESULT_SCHEMA
    )
