"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

1. Every document gets a fingerprint of its normalised text. Documents form blocks.
2. Each block sends every owner of a fingerprint range its sorted distinct fingerprints as a
   Golomb-Rice code, about the logarithm of the gap between neighbours in bits. A block that
   several tasks read arrives in several codes, which the owner joins.
3. Owners answer with one bit for each fingerprint: was it sent by any other block?
4. Blocks mark their documents by those bits and by repeats within the block. Only the marked
   documents, the suspects, are shuffled with their text and grouped by the text itself, so
   a collision of fingerprints can't join different texts.

Copies fold together before they are shuffled, so a text that makes up much of the table
costs one row for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import stored, text_partitions

#: Rows of a partition that form one block, as a power of two.
BLOCK_BITS = 20


def without_white_space(text: Column) -> Column:
    """The text without any ASCII white space."""
    return F.translate(text, " \t\n\x0b\x0c\r", "")


def rice_encode(values: np.ndarray) -> bytes:
    """Ascending distinct 64-bit values: count, parameter, then unary and binary parts."""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = int(values[-1]) // len(values) if len(values) else 0
    low = max(0, min(56, mean.bit_length() - 1))
    high = (gaps >> np.uint64(low)).astype(np.int64)
    ends = np.cumsum(high + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, dtype=np.uint8)
    unary[ends] = 1
    places = np.arange(low, dtype=np.uint64)
    binary = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    head = np.array([len(values), low, len(unary)], dtype="<u4").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(binary).tobytes()


def rice_decode(code: bytes) -> np.ndarray:
    count, low, bits = (int(x) for x in np.frombuffer(code, dtype="<u4", count=3))
    raw = np.frombuffer(code, dtype=np.uint8, offset=12)
    split = (bits + 7) // 8
    ends = np.flatnonzero(np.unpackbits(raw[:split], count=bits))
    high = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    binary = np.unpackbits(raw[split:], count=count * low).reshape(count, low)
    weights = np.uint64(1) << np.arange(low, dtype=np.uint64)
    return np.cumsum((high << np.uint64(low)) + binary.astype(np.uint64) @ weights)


def _owner_of(prints: np.ndarray, owners: int) -> np.ndarray:
    """Owners hold equal ranges of the upper 32 bits."""
    return ((prints >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)


def _parcels(prints: np.ndarray, owners: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted distinct fingerprints of a block for each owner that has any."""
    owned = _owner_of(prints, owners)
    first = np.flatnonzero(np.append(True, owned[1:] != owned[:-1])) if len(prints) else []
    for begin, end in zip(first, [*first[1:], len(prints)]):
        yield int(owned[begin]), prints[begin:end]


def suspects(prints: DataFrame, owners: int) -> DataFrame:
    """Documents whose fingerprint occurs again, by an exchange of codes and bitmaps.

    ``prints`` has ``row``, ``block`` and ``print``; the result is the ``row`` of suspects.
    The rows of a block may lie in any partitions; next to each other they need fewer codes.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parcels(block: int, parts: list[np.ndarray]) -> pd.DataFrame:
            own = np.unique(np.concatenate(parts).view(np.uint64))
            sent = [(o, block, rice_encode(p)) for o, p in _parcels(own, owners)]
            return pd.DataFrame(sent, columns=["owner", "block", "code"])

        block, parts = None, []
        for batch in batches:
            for name, rows in batch.groupby("block", sort=False)["print"]:
                if name != block and parts:
                    yield parcels(block, parts)
                    parts = []
                block = name
                parts.append(rows.to_numpy())
        if parts:
            yield parcels(block, parts)

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        sent = {
            block: np.unique(np.concatenate([rice_decode(code) for code in codes]))
            for block, codes in rows.groupby("block")["code"]
        }
        values, counts = np.unique(np.concatenate(list(sent.values())), return_counts=True)
        shared = values[counts > 1]
        bitmaps = [np.packbits(np.isin(s, shared)).tobytes() for s in sent.values()]
        return pd.DataFrame({"owner": rows["owner"].iloc[0], "block": list(sent), "bitmap": bitmaps})

    def mark(rows: pd.DataFrame, bitmaps: pd.DataFrame) -> pd.DataFrame:
        values = rows["print"].to_numpy().view(np.uint64)
        own, at, counts = np.unique(values, return_inverse=True, return_counts=True)
        repeated = counts > 1
        answers = dict(zip(bitmaps["owner"], bitmaps["bitmap"]))
        begin = 0
        for owner, part in _parcels(own, owners):
            bits = np.frombuffer(answers[owner], dtype=np.uint8)
            repeated[begin : begin + len(part)] |= np.unpackbits(bits, count=len(part)).astype(bool)
            begin += len(part)
        return pd.DataFrame({"row": rows["row"][repeated[at]]})

    codes = prints.select("block", "print").mapInPandas(
        send, "owner bigint, block bigint, code binary"
    )
    bitmaps = codes.groupBy("owner").applyInPandas(
        answer, "owner bigint, block bigint, bitmap binary"
    )
    return (
        prints.groupBy("block").cogroup(bitmaps.groupBy("block")).applyInPandas(mark, "row bigint")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are identical without ASCII white space. Of equal texts the row
    with the most characters stays, then the one with the smallest id.

    Defined results: a null text counts as empty, and all empty texts are equal; rows that
    repeat an id can't be told apart by it, so they are kept or dropped together, and each
    counts in ``group_size``; a null id is larger than any other; an empty table gives an
    empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.unhex(F.sha2(without_white_space(text), 256)).alias("digest"),
    )
    # stored, so that row numbers and blocks stay the same when a task is run again
    keyed = stored(
        narrow.withColumn("row", F.monotonically_increasing_id()).withColumn(
            "print", F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("bigint")
        ),
        "exact-dedup",
    )
    rows = keyed.count()
    prints = keyed.select("row", F.shiftright("row", BLOCK_BITS).alias("block"), "print")
    marked = suspects(prints, text_partitions(spark, rows, 1_000_000))
    doubtful = stored(
        keyed.join(marked, "row", "left_semi").select(F.col("doc_id").alias("suspect")).distinct(),
        "exact-suspects",
    )
    # Spark sends the suspects to every task if their files are small, else it shuffles both
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.length(text).alias("n_chars"), text.alias("text")
    ).join(doubtful, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
    groups = (
        texts.withColumn("text", without_white_space(F.col("text")))
        .groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(
                F.struct(
                    (-F.col("n_chars")).alias("size"), F.col("doc_id").isNull(), F.col("doc_id")
                )
            ).alias("best"),
        )
        .where(F.col("copies") > 1)
        .select(
            F.unhex(F.sha2("text", 256)).alias("same"),
            "copies",
            F.col("best.doc_id").alias("best_id"),
        )
    )
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return keyed.join(groups, F.col("digest") == F.col("same"), "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
