"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.sources.workspace import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, component_id, component_size)`` for every node with an edge; the id is the
    smallest node.

    Each round every node joins the neighbour, or itself, that comes first in a random order
    drawn anew for the round, and the joined nodes become the nodes of a smaller graph. About
    half of the nodes of a chain go in a round, so long chains need few rounds. It ends when
    no edge is left, never after a fixed number of rounds. The joins are then followed
    backwards to the last node each one reached.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    left = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
        .checkpoint()
    )
    rounds = []
    while not left.isEmpty():
        order = F.struct(F.xxhash64(F.lit(len(rounds)), F.col("b")), F.col("b"))
        own = F.struct(F.xxhash64(F.lit(len(rounds)), F.col("a")), F.col("a").alias("b"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = (
            both.groupBy("a")
            .agg(F.min(F.least(order, own)).alias("first"))
            .select(F.col("a").alias("node"), F.col("first.b").alias("target"))
            .checkpoint()
        )
        rounds.append(joined)
        ends = joined.select(F.col("node").alias("a"), F.col("target").alias("new_a"))
        others = joined.select(F.col("node").alias("b"), F.col("target").alias("new_b"))
        left = (
            left.join(ends, "a")
            .join(others, "b")
            .where(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
            )
            .distinct()
            .checkpoint()
        )
    if not rounds:
        return left.select(
            F.col("a").alias("node"),
            F.col("b").alias("component_id"),
            F.lit(1).cast("bigint").alias("component_size"),
        )
    roots = rounds[-1].select("node", F.col("target").alias("root"))
    for joined in reversed(rounds[:-1]):
        later = roots.select(F.col("node").alias("target"), "root")
        roots = (
            joined.join(later, "target", "left")
            .select("node", F.coalesce("root", "target").alias("root"))
            .checkpoint()
        )
    sizes = roots.groupBy("root").agg(
        F.min("node").alias("component_id"), F.count(F.lit(1)).alias("component_size")
    )
    return roots.join(sizes, "root").select("node", "component_id", "component_size")
