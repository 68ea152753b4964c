"""Ranked search for words, by MaxScore with bounds for pairs of terms.

The documents are indexed in blocks. For every term a block keeps a list of its documents
with the score each gets from the term, and the highest of these scores. Before the queries
run, each block also intersects the lists of term pairs that queries often hold together, and
keeps the highest joint score of a pair.

A query goes through the terms from the highest bound down. Once the remaining terms together
can't lift a new document among the best, only documents found so far are looked up in them.
Two common terms rarely reach their highest scores in the same document, so the joint score of
a pair is a lower bound than the sum of both, and documents outside the intersection can gain
no more than one of the two. Skipping never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import ids_and_texts, stored, text_blocks

#: Characters of an index block, unless one document alone has more.
BLOCK_CHARS = 16_000_000
#: Terms of the queries that are answered in one pass over the documents.
PASS_TERMS = 1_000_000
#: Pairs of its commonest terms for which a query uses joint scores.
QUERY_PAIRS = 4
#: Stands for a null document id, which comes after all others.
NULL_ID = np.iinfo(np.int64).max

_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_terms(text: str) -> list[bytes]:
    """Runs of letters, digits and signs beyond ASCII, with ASCII letters in lower case."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


class Query(NamedTuple):
    """``groups`` holds each term once, the commonest ones in pairs."""

    item_id: int | None
    groups: list[tuple[int, ...]]


class Collection(NamedTuple):
    """What scores need to know of all documents: numbers of documents and words, term weights."""

    documents: int
    words: int
    weights: np.ndarray


class Postings(NamedTuple):
    places: np.ndarray
    scores: np.ndarray
    most: int


class Pair(NamedTuple):
    """Documents with both terms; ``joint`` is their highest score, ``apart`` that of others."""

    places: np.ndarray
    joint: int
    apart: int


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _block_row(ids: list[int | None], texts: list[str], vocabulary: dict[bytes, int]) -> dict:
    """Lengths and counts of the vocabulary's terms in some documents, by term and place."""
    lengths, found = [], []
    for place, text in enumerate(texts):
        words = split_terms(text)
        terms = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
        lengths.append(len(words))
        found.append(terms[terms >= 0] * len(texts) + place)
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    terms, holding = np.unique(keys // len(texts), return_counts=True)
    return {
        "ids": np.array([NULL_ID if i is None else i for i in ids], dtype="<i8").tobytes(),
        "lengths": np.array(lengths, dtype="<i8").tobytes(),
        "terms": terms.astype(int).tolist(),
        "holding": holding.astype(int).tolist(),
        "places": (keys % len(texts)).astype("<i4").tobytes(),
        "counts": counts.astype("<i4").tobytes(),
        "documents": sum(n > 0 for n in lengths),
        "words": sum(lengths),
    }


_BLOCK_SCHEMA = pa.schema(
    [
        ("ids", pa.binary()),
        ("lengths", pa.binary()),
        ("terms", pa.list_(pa.int32())),
        ("holding", pa.list_(pa.int32())),
        ("places", pa.binary()),
        ("counts", pa.binary()),
        ("documents", pa.int64()),
        ("words", pa.int64()),
    ]
)
_BLOCK_COLUMNS = (
    "ids binary, lengths binary, terms array<int>, holding array<int>, places binary, "
    "counts binary, documents bigint, words bigint"
)


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Index blocks of all documents for the terms of ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            start = 0
            for texts in text_blocks((t.as_py() for t in batch["text"]), BLOCK_CHARS):
                row = _block_row(ids[start : start + len(texts)], texts, known.value)
                start += len(texts)
                yield pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

    return stored(ids_and_texts(docs).mapInArrow(build, _BLOCK_COLUMNS), "search-index")


def describe_collection(blocks: DataFrame, terms: int) -> Collection:
    """Totals and term weights over all blocks."""
    total = blocks.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    documents, words = total["documents"] or 0, total["words"] or 0
    weights = np.full(terms, term_weight(documents, 0), dtype=np.int64)
    held = blocks.select(F.explode(F.arrays_zip("terms", "holding")).alias("t"))
    # one row for each term of the vocabulary at most
    for term, holding in held.groupBy("t.terms").agg(F.sum("t.holding")).collect():
        weights[term] = term_weight(documents, holding)
    return Collection(documents, words, weights)


class BlockIndex:
    """Scored lists of one block, and the intersections of the given pairs of terms."""

    def __init__(self, row: dict, collection: Collection, pairs: set[tuple[int, int]]):
        self.ids = np.frombuffer(row["ids"], dtype="<i8")
        places = np.frombuffer(row["places"], dtype="<i4")
        counts = np.frombuffer(row["counts"], dtype="<i4").astype(np.int64)
        # whole numbers of any size, as the product can exceed 64 bits
        spread = 50 * collection.documents
        norms = np.array(
            [50 + n * spread // collection.words for n in np.frombuffer(row["lengths"], "<i8").tolist()],
            dtype=np.int64,
        ) if collection.words else np.zeros(len(self.ids), dtype=np.int64)
        impacts = 1_000_000_000 * counts // (1000 * counts + 20 * norms[places])
        self.lists: dict[int, Postings] = {}
        begin = 0
        for term, holding in zip(row["terms"], row["holding"]):
            part = slice(begin, begin + holding)
            scores = impacts[part] * collection.weights[term]
            self.lists[term] = Postings(places[part], scores, int(scores.max()))
            begin += holding
        self.pairs = {pair: self._intersect(*pair) for pair in pairs if self._has(pair)}

    def _has(self, terms: tuple[int, ...]) -> bool:
        return all(term in self.lists for term in terms)

    def _intersect(self, one: int, other: int) -> Pair:
        a, b = self.lists[one], self.lists[other]
        places, at_a, at_b = np.intersect1d(a.places, b.places, assume_unique=True, return_indices=True)
        joint = int((a.scores[at_a] + b.scores[at_b]).max(initial=0))
        return Pair(places, joint, max(a.most, b.most))

    def bound(self, group: tuple[int, ...]) -> int:
        """The most that a document can score from the terms of a group."""
        pair = self.pairs.get(group)
        if pair is not None:
            return max(pair.joint, pair.apart)
        return sum(self.lists[term].most for term in group if term in self.lists)

    def best(self, query: Query, floor: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that can be among the ``most`` best, if at least
        ``floor``."""
        bounds = sorted((self.bound(group), group) for group in query.groups)
        reach = np.cumsum([bound for bound, _ in bounds])
        first = int(np.searchsorted(reach, floor)) if len(reach) else 0
        scores = np.zeros(len(self.ids), dtype=np.int64)
        for _, group in bounds[first:]:
            for term in group:
                if term in self.lists:
                    scores[self.lists[term].places] += self.lists[term].scores
        found = np.flatnonzero(scores)
        scores = scores[found]
        if len(found) > most:
            floor = max(floor, int(np.partition(scores, -most)[-most]))
        for at in range(first - 1, -1, -1):
            group = bounds[at][1]
            gain: int | np.ndarray = bounds[at][0]
            if group in self.pairs:
                pair = self.pairs[group]
                gain = np.where(_held(pair.places, found)[0], pair.joint, pair.apart)
            able = scores + gain + (reach[at - 1] if at else 0) >= floor
            found, scores = found[able], scores[able]
            for term in group:
                if term in self.lists:
                    held, place = _held(self.lists[term].places, found)
                    scores = scores + np.where(held, self.lists[term].scores[place], 0)
        able = scores >= floor
        return self.ids[found[able]], scores[able]


def _held(places: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which wanted places a list holds, and where."""
    if not len(places):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
    return places[at] == wanted, at


def _grouped(terms: list[int], weights: np.ndarray) -> list[tuple[int, ...]]:
    """The terms of a query, its commonest ones in pairs, in an order that queries share."""
    ordered = sorted(terms, key=lambda term: (weights[term], term))
    paired = min(len(ordered) // 2, QUERY_PAIRS) * 2
    pairs = [(ordered[i], ordered[i + 1]) for i in range(0, paired, 2)]
    return pairs + [(term,) for term in ordered[paired:]]


def search_blocks(blocks: DataFrame, queries: list[Query], collection: Collection, most: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents of each query among those of each task."""
    shared = blocks.sparkSession.sparkContext.broadcast((queries, collection))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, collection = shared.value
        pairs = {group for query in queries for group in query.groups if len(group) == 2}
        empty = np.zeros(0, dtype=np.int64)
        best = [(empty, empty)] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                block = BlockIndex(batch.slice(row, 1).to_pylist()[0], collection, pairs)
                for i, query in enumerate(queries):
                    ids, scores = best[i]
                    floor = int(scores[-1]) if len(scores) == most else 1
                    more_ids, more_scores = block.best(query, floor, most)
                    ids, scores = np.append(ids, more_ids), np.append(scores, more_scores)
                    order = np.lexsort((ids, -scores))[:most]
                    best[i] = ids[order], scores[order]
        for query, (ids, scores) in zip(queries, best):
            if len(ids):
                columns = [
                    pa.array([query.item_id] * len(ids), pa.int64()),
                    pa.array(ids, pa.int64(), mask=ids == NULL_ID),
                    pa.array(scores, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return blocks.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def query_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id`` and its distinct ``terms``; items that share an id are one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(split_terms(text.as_py()))) for text in batch["text"]]
            columns = [batch["doc_id"], pa.array(terms, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "terms"])

    split_items = ids_and_texts(items, id_col, text_col).mapInArrow(
        split, "item_id bigint, terms array<binary>"
    )
    return split_items.groupBy("item_id").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")
    )


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best documents for each item.

    A term scores its weight times a count that saturates and shrinks with the length of the
    document. Equal scores are ranked by ascending id; documents without any term of the item
    are not listed.

    Queries are answered for up to ``PASS_TERMS`` terms in a pass over the documents, which
    bounds what is sent to every task.

    Defined results: a null text, of a document or an item, counts as empty and matches
    nothing; rows with the same item id form one item; rows that repeat a document id are
    ranked one by one; a null document id comes last among equal scores; an empty table gives
    an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    wanted = stored(query_terms(items), "search-items")
    size = wanted.agg(F.sum(F.size("terms"))).first()[0] or 0
    passes = -(-size // PASS_TERMS) or 1
    found = None
    for part in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect()
        words = sorted({bytes(term) for row in rows for term in row["terms"]})
        vocabulary = {word: i for i, word in enumerate(words)}
        blocks = index_documents(docs, vocabulary)
        collection = describe_collection(blocks, len(words))
        queries = [
            Query(r["item_id"], _grouped([vocabulary[bytes(t)] for t in r["terms"]], collection.weights))
            for r in rows
        ]
        best = search_blocks(blocks, queries, collection, most)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")
