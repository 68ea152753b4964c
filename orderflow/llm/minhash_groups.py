"""Near copies by MinHash: documents that share most of their word shingles.

1. Every document becomes the set of its distinct word shingles, as 64-bit hashes, and the
   minima of ``BANDS * ROWS`` universal hash functions over that set. Equal sets fold into one.
2. Sets that agree on all minima of a band meet in a bucket. Each bucket ties its sets to its
   first one, and the ties join into candidate groups, so a bucket of any size yields one row
   for each member. Two sets that just reach the similarity share no bucket in about
   4 of 10 million cases.
3. Within a candidate group, pairs whose minima agree well enough are compared on their full
   sets. Pairs that are already connected need no comparison. A large group is cut into
   blocks; after a first pass inside the blocks, only sets outside the group's main part
   visit the other blocks.
4. The confirmed links join into components by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import ids_and_texts, stored
from orderflow.llm.star_components import star_components

BANDS = 25
ROWS = 5
#: Share of equal minima below which two sets are not compared. A pair at the similarity of
#: 0.85 falls below it about once in ten thousand million times.
LEAST_AGREEMENT = 0.62
#: Shingles of a block of sets compared in one task; each set adds 64 for its minima.
BLOCK_SHINGLES = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class HashFamily(NamedTuple):
    """Functions ``x -> factor * x + shift`` on 32-bit numbers."""

    factors: np.ndarray
    shifts: np.ndarray


def hash_family(size: int, seed: int = 7) -> HashFamily:
    draws = np.random.default_rng(seed).integers(0, 1 << 32, (2, size, 1), dtype=np.uint32)
    return HashFamily(draws[0] | np.uint32(1), draws[1])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str, shingle: int = 5) -> np.ndarray:
    """Ascending distinct hashes of the word shingles, ASCII letters in lower case.

    A text with fewer words than a shingle is one shingle, a text without words none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    total = len(words) - width + 1
    runs = np.zeros(total, dtype=np.uint64)
    for i in range(width):
        runs = (runs + hashes[i : i + total]) * _MIX
    return np.unique(_mixed(runs))


def minima(shingles: np.ndarray, family: HashFamily) -> np.ndarray:
    """The smallest value of each function over a set that isn't empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(family.factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(values), 4096):
        hashed = family.factors * values[start : start + 4096] + family.shifts
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for the minima of each band."""
    keys = np.zeros(len(least) // rows, dtype=np.uint64)
    for part in least.reshape(-1, rows).T:
        keys = (keys + part + np.uint64(1)) * _MIX
    return _mixed(keys)


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    small, large = sorted((one, other), key=len)
    at = np.searchsorted(large, small)
    both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * both >= percent * (len(one) + len(other) - both)


class Block(NamedTuple):
    """Sets of one candidate group, with the labels of what is known to be connected."""

    nodes: np.ndarray
    sets: list[np.ndarray]
    minima: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> "Block":
        rows = rows.drop_duplicates("node")
        sets = [np.frombuffer(s, dtype="<u8") for s in rows["shingles"]]
        order = np.argsort([len(s) for s in sets], kind="stable")
        least = np.frombuffer(b"".join(rows["minima"]), dtype="<u2").reshape(len(rows), -1)
        return cls(
            rows["node"].to_numpy()[order],
            [sets[i] for i in order],
            least[order],
            rows["label"].to_numpy()[order],
        )


def linking_pairs(visitors: Block, block: Block, percent: int) -> list[tuple[int, int]]:
    """Links between visitors and sets of the block that connect all that similar pairs connect.

    Both are in ascending order of set size, so only sizes that can reach the similarity are
    looked at.
    """
    found = []
    labels = block.labels.copy()
    joined: dict[int, int] = {}

    def root(label: int) -> int:
        while label in joined:
            label = joined[label]
        return label

    sizes = np.array([len(s) for s in block.sets])
    least = LEAST_AGREEMENT * block.minima.shape[1]
    for node, own, own_minima, label in zip(*visitors):
        begin = np.searchsorted(sizes, -(-len(own) * percent // 100))
        end = np.searchsorted(sizes, len(own) * 100 // percent, side="right")
        label = root(int(label))
        others = begin + np.flatnonzero(labels[begin:end] != label)
        agreeing = (block.minima[others] == own_minima).sum(axis=1)
        order = np.argsort(-agreeing, kind="stable")
        for at in others[order[: int((agreeing >= least).sum())]]:
            other = int(labels[at])
            if other != label and _similar(own, block.sets[at], percent):
                found.append((int(node), int(block.nodes[at])))
                labels[labels == other] = label
                joined[other] = label
    return found


def _pairs_table(pairs: list[tuple[int, int]]) -> pd.DataFrame:
    table = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": table[:, 0], "b": table[:, 1]})


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``(node, component)`` of sets that may be similar; ``sets`` has ``node`` and ``bands``."""
    banded = sets.select("node", F.posexplode("bands").alias("band", "key"))
    buckets = (
        banded.groupBy("band", "key")
        .agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > 1)
        .drop("members")
    )
    ties = banded.join(buckets, ["band", "key"]).where(F.col("node") != F.col("first"))
    return star_components(ties.select(F.col("node").alias("a"), F.col("first").alias("b")))


def similar_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets of each candidate group.

    ``members`` has ``component``, ``blocks``, ``block``, ``node``, ``shingles`` and ``minima``.
    """

    def inside(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block.of(rows.assign(label=rows["node"]))
        return _pairs_table(linking_pairs(block, block, percent))

    def across(visiting: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if visiting.empty or rows.empty:
            return _pairs_table([])
        return _pairs_table(linking_pairs(Block.of(visiting), Block.of(rows), percent))

    links = stored(
        members.groupBy("component", "block").applyInPandas(inside, "a bigint, b bigint"),
        "minhash-links",
    )
    large = members.where(F.col("blocks") > 1)
    if large.isEmpty():
        return links
    known = star_components(links).withColumnRenamed("component", "label")
    labelled = stored(
        large.join(known, "node", "left").withColumn("label", F.coalesce("label", "node")),
        "minhash-blocks",
    )
    parts = labelled.groupBy("component", "label").count()
    main = parts.groupBy("component").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    outside = stored(
        labelled.join(main, "component").where(F.col("label") != F.col("main")).drop("main"),
        "minhash-outside",
    )
    # sets outside the main part visit every block of their group, one block of them at a time
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    visits = outside.withColumn("visitors", F.col("block")).withColumn("block", every)
    senders = outside.select("component", F.col("block").alias("visitors")).distinct()
    visited = labelled.join(senders, "component")
    key = ["component", "block", "visitors"]
    more = (
        visits.groupBy(*key).cogroup(visited.groupBy(*key)).applyInPandas(across, "a bigint, b bigint")
    )
    return links.unionByName(more)


def shingle_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 85, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked if the sets of their word shingles have at least ``percent`` of their
    union in common, 85 or more, and grouped over any chain of links. The smallest id names
    the group and is the document to keep.

    Defined results: a text without words, null or empty has no shingles and is linked with
    nothing; repeated rows share a group; a null id names a group only if it holds no other
    id; an empty table gives an empty result. Other columns are not read.
    """
    family = hash_family(BANDS * ROWS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch["text"]:
                own = shingle_set(text.as_py(), shingle)
                sizes.append(len(own))
                digests.append(_digest(own))
                bands.append(band_keys(minima(own, family)).view(np.int64) if len(own) else None)
            columns = [batch["row"], batch["doc_id"], pa.array(sizes, pa.int64())]
            columns += [pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            names = ["row", "doc_id", "n_shingles", "digest", "bands"]
            yield pa.RecordBatch.from_arrays(columns, names)

    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, shingle) for text in batch["text"]]
            # an id may stand on several rows with different texts
            right = [_digest(own) == bytes(d) for own, d in zip(sets, batch["digest"])]
            right = np.array(right, dtype=bool)
            sets = [own for own, wanted in zip(sets, right) if wanted]
            yield batch.loc[right, ["component", "blocks", "block", "node"]].assign(
                shingles=[own.tobytes() for own in sets],
                minima=[minima(own, family).astype("<u2").tobytes() for own in sets],
            )

    texts = ids_and_texts(docs)
    sketches = stored(
        texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            sketch,
            "row bigint, doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>",
        ),
        "minhash",
    )
    sets = stored(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("row").alias("node"), F.min("doc_id").alias("lowest")),
        "minhash-sets",
    )
    banded = sketches.join(sets.select(F.col("node").alias("row")), "row", "left_semi")
    groups = candidate_groups(banded.select(F.col("row").alias("node"), "bands"))
    wanted = stored(groups.join(sets, "node"), "minhash-candidates")
    weights = wanted.groupBy("component").agg(
        F.ceil(F.sum(F.col("n_shingles") + 64) / block_shingles).cast("int").alias("blocks")
    )
    placed = wanted.join(weights, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    )
    # candidates grow with the collection, so they are never sent to every task
    members = stored(
        texts.hint("merge")
        .join(placed, F.col("doc_id").eqNullSafe(F.col("lowest")))
        .select("text", "digest", "component", "blocks", "block", "node")
        .mapInPandas(
            unfold,
            "component bigint, blocks int, block int, node bigint, shingles binary, minima binary",
        ),
        "minhash-members",
    )
    joined = star_components(similar_pairs(members, percent))
    named = joined.join(sets, "node").select("component", "digest", "lowest")
    lowest = named.groupBy("component").agg(F.min("lowest").alias("group_id"))
    linked = named.join(lowest, "component").select("digest", "group_id")
    final = sets.join(linked, "digest", "left").select(
        "digest", F.coalesce("group_id", "lowest").alias("group_id")
    )
    component = F.coalesce("group_id", "doc_id")
    return sketches.join(final, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )
