"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are cut into pieces no longer than the longest permitted sequence. Pieces are
packed in decreasing size: each goes to the open sequence that it fills best. Where none has
room, a new one is opened at the length with the least cost for each token it can still be
filled with, judged by the sizes that remain. When all pieces are placed, every sequence is
cut down to the shortest permitted length that holds its contents.

:func:`pack_sequences` returns the sequences with their tokens, :func:`pack_documents` only the
places of the pieces, from sizes alone. Pieces are dealt to packing groups of a bounded size,
and each group is packed in one task. More groups cost at most a few partly filled sequences
each.

Defined results: a null or empty text still has its end token, so it takes one place; a null
id is packed like any other; repeated rows are packed as often as they occur; an empty table
gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (2048, 4096, 8192, 16384)
PACKED_SCHEMA = (
    "doc_id bigint, piece int, piece_start bigint, piece_tokens int, "
    "sequence_id string, sequence_length int, position int"
)


def sequence_cost(length: int, quadratic_at: int = 65536) -> float:
    """Relative cost of training on a sequence: linear work plus attention, which grows with
    the square and equals the linear part at ``quadratic_at`` tokens."""
    return length * (1 + length / quadratic_at)


def pack_sizes(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, ...]:
    """Pack sizes in the given order of rows.

    Returns the sequence of each row, its position in it, and the final length of each
    sequence.
    """
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    ascending = np.sort(sizes)
    mass = np.concatenate([[0], np.cumsum(ascending)])
    costs = [sequence_cost(length) for length in lengths]
    placed = np.zeros(len(sizes), dtype=np.int64)
    position = np.zeros(len(sizes), dtype=np.int64)
    filled: list[int] = []
    opened: list[int] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms: list[int] = []  # distinct free room of open sequences, ascending

    for done, row in enumerate(order.tolist()):
        size = int(sizes[row])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[at]
        else:
            # pieces still to come are the smallest ones; those that fit beside this piece
            # could fill the new sequence
            left = len(sizes) - done - 1
            best = None
            for length, cost in zip(lengths, costs):
                if length < size:
                    continue
                fitting = min(left, int(np.searchsorted(ascending, length - size, side="right")))
                price = cost / min(length, size + int(mass[fitting]))
                if best is None or price < best[0]:
                    best = (price, length)
            chosen, room = len(opened), best[1]
            opened.append(room)
            filled.append(0)
        placed[row], position[row] = chosen, filled[chosen]
        filled[chosen] += size
        room -= size
        if room:
            if room not in with_room:
                insort(rooms, room)
            with_room[room].append(chosen)
    final = np.array(lengths)[np.searchsorted(lengths, filled)] if filled else np.zeros(0, int)
    return placed, position, final


def pack_documents(
    docs: DataFrame,
    tokens: str | Column,
    id_col: str = "doc_id",
    lengths: Sequence[int] = LENGTHS,
    group_rows: int = 20_000,
) -> DataFrame:
    """Place every document, one row for each piece.

    ``tokens`` counts a document's tokens without the end token, which is added here.
    ``piece_start`` is the first token of the piece in its document and ``position`` its
    place in the sequence. ``group_rows`` is the usual number of documents packed together.
    """
    longest = max(lengths)
    size = tokens if isinstance(tokens, Column) else F.col(tokens)
    sizes = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        (F.coalesce(size, F.lit(0)) + 1).cast("bigint").alias("tokens"),
    )
    groups = max(1, -(-docs.count() // group_rows))
    # equal or missing ids would all fall into one group, so their sizes and places count too
    salt = F.xxhash64("doc_id", "tokens", F.when(F.col("doc_id").isNull(), F.spark_partition_id()))
    pieces = sizes.withColumn("pack_group", F.pmod(salt, F.lit(groups)).cast("int")).select(
        "pack_group",
        "doc_id",
        "tokens",
        F.explode(
            F.sequence(F.lit(0), ((F.col("tokens") - 1) / longest).cast("bigint"))
        ).alias("piece"),
    )

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "tokens"], ignore_index=True)
        start = rows["piece"].to_numpy() * longest
        held = np.minimum(rows["tokens"].to_numpy() - start, longest)
        placed, position, final = pack_sizes(held, lengths)
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "piece": rows["piece"].astype("int32"),
                "piece_start": start,
                "piece_tokens": held.astype("int32"),
                "sequence_id": [f"{key[0]}-{n}" for n in placed.tolist()],
                "sequence_length": final[placed].astype("int32"),
                "position": position.astype("int32"),
            }
        )

    return pieces.groupBy("pack_group").applyInPandas(pack, PACKED_SCHEMA)


SEQUENCE_SCHEMA = (
    "sequence_id string, sequence_length int, n_tokens int, doc_ids array<bigint>, "
    "piece_starts array<bigint>, tokens binary"
)


def pack_sequences(
    docs: DataFrame,
    tokens: Column,
    end: bytes,
    id_col: str = "doc_id",
    lengths: Sequence[int] = LENGTHS,
    group_tokens: int = 16_000_000,
) -> DataFrame:
    """The packed sequences themselves, one row each.

    ``tokens`` is a document's tokens as binary, each as wide as ``end``, the token that is
    added after every document: single bytes for byte-level models, or the little-endian ids
    of a tokenizer. ``tokens`` of the result holds the pieces in order, without padding;
    ``doc_ids`` names the document of each piece and ``piece_starts`` its first token there.
    """
    width, longest = len(end), max(lengths)
    ended = F.concat(F.coalesce(tokens, F.lit(b"")), F.lit(end))
    whole = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), ended.alias("ended"))
    size = F.octet_length("ended") / width
    total = docs.agg(F.sum(F.octet_length(tokens) / width + 1)).first()[0] or 0
    groups = max(1, int(total // group_tokens) + 1)
    numbered = whole.select(
        "doc_id", "ended", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / longest).cast("int"))).alias("piece")
    )
    # cut row by row: a function over an array would copy the whole text again for every piece
    pieces = numbered.select(
        "doc_id",
        "piece",
        F.substring("ended", F.col("piece") * longest * width + 1, F.lit(longest * width)).alias("held"),
    )
    # repeated rows go to different groups too
    salt = F.xxhash64("doc_id", "piece", F.monotonically_increasing_id())
    dealt = pieces.withColumn("pack_group", F.pmod(salt, F.lit(groups)).cast("int"))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["held"].map(len).to_numpy() // width
        placed, position, final = pack_sizes(sizes, lengths)
        order = np.lexsort((position, placed))
        cuts = np.flatnonzero(np.diff(placed[order])) + 1
        ids = [None if pd.isna(i) else int(i) for i in rows["doc_id"]]
        starts = (rows["piece"].to_numpy(dtype=np.int64) * longest).tolist()
        held = rows["held"].tolist()
        sequences = [
            (
                f"{key[0]}-{n}",
                int(final[n]),
                int(sizes[part].sum()),
                [ids[i] for i in part],
                [starts[i] for i in part],
                b"".join(held[i] for i in part),
            )
            for n, part in enumerate(np.split(order, cuts))
        ]
        names = ["sequence_id", "sequence_length", "n_tokens", "doc_ids", "piece_starts", "tokens"]
        return pd.DataFrame(sequences, columns=names)

    return dealt.groupBy("pack_group").applyInPandas(pack, SEQUENCE_SCHEMA)


#: Ends a document in sequences of bytes; UTF-8 never uses it.
END_BYTE = b"\xff"


def pack_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """:func:`pack_sequences` for byte-level models: the tokens are the text's UTF-8 bytes."""
    return pack_sequences(docs, F.col(text_col).cast("binary"), END_BYTE)
