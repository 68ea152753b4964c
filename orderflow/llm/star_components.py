"""Connected components by alternating large-star and small-star steps.

Both steps point nodes at smaller ones without losing a connection: a large-star step links
each larger neighbour of a node to the smallest node it knows, a small-star step does so for
its smaller neighbours. When a round changes nothing, every component is a star around its
smallest node. Long chains need about as many rounds as the logarithm of their length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import stored


def stars(links: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Every member of a connected group, but the lowest, paired with the lowest."""
    above: dict[int, int] = {}

    def lowest(member: int) -> int:
        while above.setdefault(member, member) != member:
            above[member] = above[above[member]]
            member = above[member]
        return member

    for a, b in links:
        low, high = sorted((lowest(a), lowest(b)))
        above[high] = low
    return [(member, lowest(member)) for member in above if lowest(member) != member]


def fold_links(edges: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect the same nodes, with chains shortened in each batch.

    Where linked nodes mostly lie together, such as in the shard that found them, this leaves
    few steps to ``star_components``. Nodes are whole numbers and not null; a node linked only
    to itself is left out.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = zip(batch["a"].tolist(), batch["b"].tolist())
            yield pd.DataFrame(stars(pairs), columns=["a", "b"], dtype="int64")

    return edges.mapInPandas(fold, "a bigint, b bigint")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.join(least, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("least"))
    return (
        moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(least.select("a", F.col("least").alias("b")))
        .distinct()
    )


def star_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``, whole numbers.

    The component is its smallest node. Edges with a null end are ignored, loops and repeated
    edges change nothing, and no edges give an empty result.
    """
    larger = F.greatest("a", "b")
    smaller = F.least("a", "b")
    loops = edges.where(F.col("a") == F.col("b")).select("a", "b").distinct()
    stars = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(larger.alias("a"), smaller.alias("b"))
        .distinct(),
        "star-edges",
    )
    # the sum of hashes tells two sets of distinct edges apart
    state = F.struct(
        F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    ).alias("state")
    before = stars.select(state).first()["state"]
    while before[0]:
        stars = stored(_small_star(_large_star(stars)), "star-edges")
        after = stars.select(state).first()["state"]
        if after == before:
            break
        before = after
    return (
        stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")))
        .unionByName(
            loops.join(stars, loops["a"] == stars["a"], "left_anti").select(
                F.col("a").alias("node"), F.col("a").alias("component")
            )
        )
        .distinct()
    )
