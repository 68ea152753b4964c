"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every document gets a 64-bit fingerprint of its word shingles, and documents whose
fingerprints differ in few bits are linked. Links are found exactly, among the distinct
fingerprints:

1. A tree of vantage points over a bounded sample cuts the space into shards. Each node
   sends fingerprints within its radius to one side and the rest to the other.
2. Every fingerprint is at home in one shard. By the triangle inequality a partner of a
   fingerprint can lie across a boundary only if the fingerprint is within the maximum
   distance of that boundary; those visit the shards beyond it too.
3. Each shard is searched in one task, by a tree of its own that prunes the same way down to
   small leaves. A shard returns only as many links as connect what belongs together, not all
   pairs, so a large group of near copies stays small.

The links are then joined into components: first those of a shard where they lie, then over
all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import ids_and_texts, stored
from orderflow.llm.star_components import fold_links, star_components

SEED = 42
LEAF = 1024


class Node(NamedTuple):
    """Fingerprints within ``radius`` bits of ``vantage`` go to ``near``; leaves are numbers."""

    vantage: np.uint64
    radius: int
    near: "Node | int"
    far: "Node | int"


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the word shingles, ASCII letters in lower case; 0 without words.

    A bit is set if more than half of the shingle hashes have it set.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    total = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, total)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, total, 255 * 256):
        bits = np.unpackbits(
            hashes[start : start + 255 * 256].view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        # sums of at most 255 bits fit in a byte
        whole = len(bits) // 255 * 255
        sums = bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8)
        counts += sums.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def _distances(prints: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ vantage).astype(np.int64)


def choose_split(prints: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """Vantage point and radius that cut off a share with few prints near the boundary.

    None if no boundary leaves both sides clearly smaller than the whole.
    """
    best = None
    for vantage in prints[:: max(1, len(prints) // 8)][:8]:
        counts = np.bincount(_distances(prints[:: max(1, len(prints) // 4096)], vantage), minlength=65)
        below = np.concatenate([np.cumsum(counts), np.full(2 * reach + 1, counts.sum())])
        for radius in range(64):
            # prints near the boundary visit the far side only
            far = below[-1] - (below[radius - reach] if radius >= reach else 0)
            inside = below[radius]
            if not 0 < inside < below[-1]:
                continue
            price = (inside**2 + far**2) / below[-1] ** 2
            if best is None or price < best[0]:
                best = (price, vantage, radius)
    return None if best is None or best[0] > 0.9 else (best[1], best[2])


def build_tree(sample: np.ndarray, shards: int, reach: int) -> Node | int:
    """Tree whose leaves are numbered from 0, each with about an equal part of the sample."""
    leaves = iter(range(1 << 30))
    smallest = max(2, len(sample) // max(1, shards))

    def grow(prints: np.ndarray) -> Node | int:
        split = choose_split(prints, reach) if len(prints) > 1.5 * smallest else None
        if split is None:
            return next(leaves)
        near = _distances(prints, split[0]) <= split[1]
        return Node(*split, grow(prints[near]), grow(prints[~near]))

    return grow(sample)


def route(
    tree: Node | int, prints: np.ndarray, home: np.ndarray, reach: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(leaf, prints, home)`` for each leaf that the prints live in or have to visit."""
    if isinstance(tree, int):
        if len(prints):
            yield tree, prints, home
        return
    distances = _distances(prints, tree.vantage)
    near = distances <= tree.radius
    # of two partners on both sides the one on the near side does the visit
    to_near = near | (~home & (distances <= tree.radius + reach))
    to_far = ~near | (distances > tree.radius - reach)
    yield from route(tree.near, prints[to_near], home[to_near] & near[to_near], reach)
    yield from route(tree.far, prints[to_far], home[to_far] & ~near[to_far], reach)


def linking_pairs(prints: np.ndarray, home: np.ndarray, reach: int) -> list[tuple[int, int]]:
    """Pairs within ``reach`` bits that connect all prints which such pairs connect.

    Only pairs with a print that is at home here count; other shards have the others.
    """
    found: list[tuple[int, int]] = []

    def compare(prints: np.ndarray, home: np.ndarray) -> None:
        own = prints[home]
        group = np.arange(len(prints))
        place = np.flatnonzero(home)
        for start in range(0, len(prints), 256):
            close = np.bitwise_count(prints[start : start + 256, None] ^ own) <= reach
            for row in np.flatnonzero(close.sum(axis=1) > home[start : start + 256]):
                at = start + int(row)
                partners = place[close[row]]
                groups, first = np.unique(group[partners], return_index=True)
                other = groups != group[at]
                if other.any():
                    found.extend((int(prints[at]), int(prints[partners[f]])) for f in first[other])
                    joined = np.append(groups, group[at])
                    group[np.isin(group, joined)] = joined.min()

    def search(prints: np.ndarray, home: np.ndarray) -> None:
        if not home.any() or len(prints) < 2:
            return
        split = choose_split(prints, reach) if len(prints) > LEAF else None
        if split is None:
            compare(prints, home)
            return
        for _, part, at_home in route(Node(*split, 0, 1), prints, home, reach):
            search(part, at_home)

    search(prints, home)
    return found


def links(prints: DataFrame, column: str, reach: int, shard_rows: int = 50_000) -> DataFrame:
    """Links ``(a, b)`` among distinct 64-bit fingerprints, enough to connect all that are
    within ``reach`` bits of each other."""
    spark = prints.sparkSession
    total = prints.count()
    # the sample decides only where shards begin and end; at most 64 prints for each of at
    # most 4,096 shards
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, min(4096, max(total // shard_rows, min(least, total // 2000))))
    sample = prints.orderBy(F.xxhash64(column), column).limit(64 * shards).toPandas()[column]
    tree = spark.sparkContext.broadcast(
        build_tree(sample.to_numpy(dtype=np.int64).view(np.uint64), shards, reach)
    )

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[column].to_numpy(dtype=np.int64).view(np.uint64)
            for shard, part, home in route(
                tree.value, values, np.ones(len(values), dtype=bool), reach
            ):
                yield pd.DataFrame({"shard": shard, "print": part.view(np.int64), "home": home})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["print"].to_numpy(dtype=np.int64).view(np.uint64)
        pairs = linking_pairs(values, rows["home"].to_numpy(dtype=bool), reach)
        table = np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": table[:, 0], "b": table[:, 1]})

    routed = prints.select(column).mapInPandas(send, "shard int, print bigint, home boolean")
    return routed.groupBy("shard").applyInPandas(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row; ids link over any chain of partners.

    Defined results: a null or empty text, or one of white space, has fingerprint zero and is
    linked like any other; a text with fewer words than a shingle is one shingle; repeated
    rows share a component; a null id never names a component unless all its ids are null; an
    empty table gives an empty result. Other columns are not read.
    """

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": values.view(np.int64)})

    printed = stored(
        ids_and_texts(docs).mapInPandas(prints, "doc_id bigint, print bigint"), "simhash"
    )
    distinct = stored(
        printed.groupBy("print").agg(F.min("doc_id").alias("lowest")), "simhash-distinct"
    )
    near = stored(fold_links(links(distinct, "print", reach)), "simhash-links")
    joined = star_components(near).withColumnRenamed("node", "print")
    named = joined.join(distinct, "print")
    lowest = named.groupBy("component").agg(F.min("lowest").alias("first"))
    members = distinct.join(
        joined.join(lowest, "component").select("print", "first"), "print", "left"
    ).select("print", F.coalesce("first", "lowest").alias("component_id"))
    return printed.join(members, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
