"""Merkle trees over the sections and paragraphs of documents, in Spark SQL functions only.

A text is cut into sections at blank lines, a section into paragraphs at line ends, and a
paragraph into blocks of ``BLOCK`` characters. Blocks are hashed, and every node above is the
hash of its children. Equal roots mean equal texts; where roots differ, the branches that
only one tree has show where the texts differ, and the share of common blocks says how much.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import bucket_bounds, bucket_of

BLOCK = 16


def _node(children: Column) -> Column:
    return F.sha2(F.concat_ws(",", children), 256)


def block_hashes(text: Column) -> Column:
    """Sections of paragraphs of block hashes."""

    def blocks(paragraph: Column) -> Column:
        pieces = F.regexp_extract_all(paragraph, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        return F.transform(pieces, lambda piece: F.xxhash64(piece))

    def paragraphs(section: Column) -> Column:
        return F.transform(F.split(section, r"(?<=\n)"), blocks)

    return F.transform(F.split(text, r"(?<=\n\n)(?!\n)"), paragraphs)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def numbered(blocks: Column) -> Column:
    """Distinct values for equal blocks: the first keeps its hash, each repeat gets a new one.

    The n-th repeat of a block has the same value in every text, so that common values count
    a block as often as both texts have it.
    """

    def number(ordered: Column) -> Column:
        size = F.size(ordered)
        # where a run of equal hashes begins; there is none before the first, and get gives null
        begins = F.filter(
            F.sequence(F.lit(0), size - 1),
            lambda at: ~F.get(ordered, at).eqNullSafe(F.get(ordered, at - 1)),
        )

        def repeats(starts: Column) -> Column:
            def run(begin: Column, k: Column) -> Column:
                length = F.coalesce(F.get(starts, k + 1), size) - begin
                block = F.get(ordered, begin)
                return F.when(length == 1, F.array(block)).otherwise(
                    F.transform(
                        F.sequence(F.lit(0), length - 1),
                        lambda n: F.when(n == 0, block).otherwise(F.xxhash64(block, n)),
                    )
                )

            return F.flatten(F.transform(starts, run))

        return _with(begins, repeats)

    return F.when(F.size(blocks) < 2, blocks).otherwise(_with(F.array_sort(blocks), number))


def merkle_tree(hashes: Column) -> Column:
    """``root``, the hash of each paragraph in order, and the numbered blocks, as one struct."""
    nodes = F.transform(
        hashes,
        lambda section: F.transform(
            section, lambda paragraph: _node(paragraph.cast("array<string>"))
        ),
    )
    return F.struct(
        _node(F.transform(nodes, _node)).alias("root"),
        F.flatten(nodes).alias("paragraphs"),
        _with(F.flatten(F.flatten(hashes)), numbered).alias("blocks"),
    )


def with_trees(df: DataFrame, **texts: str) -> DataFrame:
    """Add the tree of each text column under the given name."""
    hashed = df.withColumns({f"{name}_hashes": block_hashes(F.col(t)) for name, t in texts.items()})
    return hashed.withColumns(
        {name: merkle_tree(F.col(f"{name}_hashes")) for name in texts}
    ).drop(*(f"{name}_hashes" for name in texts))


def likeness(a: str, b: str) -> Column:
    """Share of blocks that two trees have in common, from 0 to 1; 1 for equal roots.

    A block counts as often as it occurs.
    """
    larger = F.greatest(F.size(f"{a}.blocks"), F.size(f"{b}.blocks"), F.lit(1))
    common = F.size(F.array_intersect(f"{a}.blocks", f"{b}.blocks"))
    return F.when(F.col(f"{a}.root") == F.col(f"{b}.root"), F.lit(1.0)).otherwise(common / larger)


def changed_paragraphs(a: str, b: str) -> Column:
    """Positions, from 0, of the paragraphs of ``a`` that ``b`` does not have."""
    mine = F.transform(f"{a}.paragraphs", lambda node, at: F.struct(node.alias("n"), at.alias("i")))
    missing = F.filter(mine, lambda p: ~F.array_contains(F.col(f"{b}.paragraphs"), p["n"]))
    return F.transform(missing, lambda p: p["i"])


def with_next_text(docs: DataFrame, rows_each: int = 2000, most_buckets: int = 20_000) -> DataFrame:
    """``doc_id, text, next_text``: each text beside that of the next larger id.

    The row after the last is the first. Ids are cut into ranges that are sorted on their own;
    the first row of a range also stands at the end of the range before it, so no row needs
    another pass. Rows with a null id come before all others, equal ids are ordered by text.
    """
    count, first = docs.agg(F.count(F.lit(1)), F.min("doc_id")).first()
    # every bound is an id that occurs: the first one of its range
    bounds = bucket_bounds(docs, "doc_id", min(most_buckets, max(1, count // rows_each)))
    bounds = [b for b in bounds if first is not None and b > first]
    bucket = bucket_of("doc_id", bounds)
    heads = F.array_contains(F.array(*[F.lit(b).cast("bigint") for b in bounds]), F.col("doc_id"))
    places = [F.struct(bucket.alias("bucket"), F.lit(0).alias("turn"), F.lit(True).alias("own"))]
    if bounds:
        places.append(
            F.when(
                heads,
                F.struct((bucket - 1).alias("bucket"), F.lit(1).alias("turn"), F.lit(False).alias("own")),
            )
        )
    places.append(
        F.when(
            F.col("doc_id") == F.lit(first),
            F.struct(
                F.lit(len(bounds)).alias("bucket"), F.lit(2).alias("turn"), F.lit(False).alias("own")
            ),
        )
    )
    order = Window.partitionBy("bucket").orderBy("turn", "doc_id", "text")
    return (
        docs.select("doc_id", "text", F.explode(F.array_compact(F.array(*places))).alias("place"))
        .select("doc_id", "text", "place.*")
        .withColumn("next_text", F.lead("text").over(order))
        .where("own")
        .select("doc_id", "text", F.coalesce("next_text", "text").alias("next_text"))
    )
