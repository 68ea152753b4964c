"""Byte strings that occur earlier in a collection, found with suffix arrays.

Every string of ``length`` bytes that also starts earlier, in the same document or in one
with a smaller id, is a repeat; each byte that a repeat covers is removed.

1. Each window of ``length`` bytes is represented by one short string inside it, the one
   with the smallest hash. Equal windows have equal representatives, and neighbouring windows
   mostly share theirs, so a document has one run of windows for every few dozen bytes. A
   window whose representative occurs once in the collection can't be a repeat. To find those,
   each part of the documents sends its distinct hashes with their counts to the shards that
   own them, and gets one byte back for each.
2. The text under all other runs is dealt to shards by the representative, so equal windows
   meet in one shard.
3. Each shard builds the suffix array of its distinct stretches by the difference-cover
   algorithm: it sorts the triples at two of three places, names them, recurses on the names,
   and merges in the remaining suffixes. Suffixes next to each other whose first ``length``
   bytes agree are equal windows, and all but the earliest are repeats.
4. The spans of repeats go back to their documents.

A representative with more than ``most_runs`` runs, such as one in a line that is everywhere,
is split: its windows are dealt one by one, by their whole content.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.llm.common import text_partitions
from orderflow.llm.word_hashes import mixed

GRAM = 32
#: Bytes of text whose suffixes are sorted together.
PORTION = 500_000
_PIECE = 1 << 18
_PRIME = np.uint64(0x100000001B3)
RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
)


def _packed(parts: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key for each row that sorts like the columns one after another."""
    key, bits = parts[0].astype(np.uint64), int(parts[0].max(initial=0)).bit_length()
    for part in parts[1:]:
        more = int(part.max(initial=0)).bit_length()
        if bits + more > 64:
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
            bits = int(key.max(initial=0)).bit_length()
        key = (key << np.uint64(more)) | part.astype(np.uint64)
        bits += more
    return key


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order, by the difference cover {1, 2} modulo 3.

    ``text`` holds integers from 1.
    """
    size = len(text)
    if size < 3:
        return np.array(sorted(range(size), key=lambda i: text[i:].tolist()), dtype=np.int64)
    padded = np.concatenate([text, np.zeros(4, dtype=text.dtype)])
    # with one place more where the end would otherwise lack a sampled suffix
    ones = np.arange(1, size + (size % 3 == 1), 3)
    twos = np.arange(2, size, 3)
    sampled = np.concatenate([ones, twos])
    triples = _packed([padded[sampled], padded[sampled + 1], padded[sampled + 2]])
    order = np.argsort(triples)
    ordered = triples[order]
    names = np.empty(len(sampled), dtype=np.int32)
    names[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
    if names.max() < len(sampled):
        order = suffix_array(names)
    ranks = np.zeros(size + 4, dtype=np.int32)
    ranks[sampled[order]] = np.arange(1, len(sampled) + 1)

    zeros = np.arange(0, size, 3)
    zeros = zeros[np.argsort(_packed([padded[zeros], ranks[zeros + 1]]), kind="stable")]
    by_rank = sampled[order]
    by_rank = by_rank[by_rank < size]
    # a remaining suffix stands after the sampled ones that are smaller; those of either kind
    # compare with it by one or two symbols and the rank of the sampled suffix that follows
    smaller = np.zeros(len(zeros), dtype=np.int64)
    for kind in (1, 2):
        others = by_rank[by_rank % 3 == kind]
        both = np.concatenate([zeros, others])
        keys = _packed([padded[both + step] for step in range(kind)] + [ranks[both + kind]])
        smaller += np.searchsorted(keys[len(zeros) :], keys[: len(zeros)])
    merged = np.empty(size, dtype=np.int64)
    places = smaller + np.arange(len(zeros))
    taken = np.zeros(size, dtype=bool)
    taken[places] = True
    merged[places] = zeros
    merged[~taken] = by_rank
    return merged


def window_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a representative: text, start, windows and its hash."""
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    empty = np.zeros(0, dtype=np.int64)
    if len(raw) < length:
        return empty, empty, empty, empty
    powers = np.cumprod(np.full(len(raw), _PRIME))
    inverse = np.cumprod(np.full(len(raw), np.uint64(pow(int(_PRIME), -1, 1 << 64))))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * powers)])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(raw) - GRAM + 1])
    low = np.uint64((1 << 24) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    reach = length - GRAM + 1
    span = 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if reach > span:
        least = np.minimum(least[: span - reach], least[reach - span :])
    chosen = (least & low).astype(np.int64)
    starts = np.arange(len(chosen))
    owner = np.searchsorted(ends, starts, side="right")
    inside = starts + length <= ends[np.minimum(owner, len(ends) - 1)]
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])) & inside
    first = np.flatnonzero(new)
    count = np.add.reduceat(inside.astype(np.int64), first) if len(first) else empty
    begins = ends - np.array([len(t) for t in texts])
    return owner[first], first - begins[owner[first]], count, grams[chosen[first]].view(np.int64)


def text_runs(texts: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows of a part: rows of document, twin, start and windows, and their hashes."""
    tables, hashes = [np.zeros((0, 4), dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    owners: list[tuple[int, int, int]] = []
    pieces: list[bytes] = []

    def flush() -> None:
        owner, start, windows, gram = window_runs(pieces, length)
        table = np.array(owners, dtype=np.int64).reshape(-1, 3)[owner]
        tables.append(np.column_stack([table[:, :2], table[:, 2] + start, windows]))
        hashes.append(gram.view(np.uint64))
        owners.clear()
        pieces.clear()

    size = 0
    for doc, twin, text in zip(texts["doc"], texts["twin"], texts["text"]):
        raw = text.encode("utf-8", "replace")
        # windows of a long text are shared out among pieces that overlap
        for at in range(0, max(1, len(raw) - length + 1), _PIECE):
            owners.append((doc, twin, at))
            pieces.append(raw[at : at + _PIECE + length - 1])
            size += len(pieces[-1])
            if size > _PIECE:
                flush()
                size = 0
    if pieces:
        flush()
    return np.concatenate(tables), np.concatenate(hashes)


def repeated_spans(
    docs: np.ndarray, starts: np.ndarray, groups: np.ndarray, stretches: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeats among stretches of text: index of the stretch, first and end byte in it.

    ``docs`` ascend in the order of documents. Stretches with an equal window have the same
    group. Copies of a stretch are sorted once, and not at all if nothing else is in the group.
    """
    order = (docs.astype(np.int64) << 40) + starts
    known: dict[bytes, int] = {}
    same = np.array([known.setdefault(s, len(known)) for s in stretches], dtype=np.int64)
    first = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(first, same, order)

    sizes = np.array([len(s) for s in known], dtype=np.int64)
    group_of = np.empty(len(known), dtype=np.int64)
    group_of[same] = groups
    _, at, members = np.unique(group_of, return_inverse=True, return_counts=True)
    compared = members[at] > 1
    text = np.frombuffer(b"".join(s for s, c in zip(known, compared) if c), dtype=np.uint8)
    held = np.where(compared, sizes, 0)
    begins = np.cumsum(held) - held
    sorted_at = suffix_array(text.astype(np.int32) + 1)
    padded = np.concatenate([text, np.zeros(length + 8, dtype=np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    left, right = sorted_at[:-1], sorted_at[1:]
    alike = np.arange(len(left))
    for step in [*range(0, length - 8, 8), max(0, length - 8)]:
        a = np.ascontiguousarray(words[left[alike] + step]).view(np.uint64).ravel()
        b = np.ascontiguousarray(words[right[alike] + step]).view(np.uint64).ravel()
        alike = alike[a == b]
    joined = np.zeros(len(text), dtype=bool)
    joined[alike + 1] = True

    owner = np.repeat(np.arange(len(sizes)), held)
    place = np.arange(len(text)) - begins[owner]
    whole = place + length <= sizes[owner]
    when = np.where(whole, first[owner] + place, np.iinfo(np.int64).max)
    heads = np.flatnonzero(~joined)
    earliest = np.minimum.reduceat(when[sorted_at], heads) if len(heads) else when
    seen = np.empty(len(text), dtype=np.int64)
    seen[sorted_at] = np.repeat(earliest, np.diff(np.append(heads, len(text))))
    repeat = whole & (seen < when)

    edges = np.diff(np.concatenate([[0], repeat.view(np.int8), [0]]))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # spans of each distinct stretch, for its first occurrence
    span_of = owner[begin]
    later = np.flatnonzero(order > first[same])
    firsts = np.flatnonzero(order == first[same])
    at = np.searchsorted(span_of, same[firsts])
    counts = np.searchsorted(span_of, same[firsts], side="right") - at
    picked = np.repeat(at - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    own = begins[span_of[picked]]
    return (
        np.concatenate([later, np.repeat(firsts, counts)]),
        np.concatenate([np.zeros(len(later), dtype=np.int64), begin[picked] - own]),
        np.concatenate([sizes[same[later]], end[picked] - own + length - 1]),
    )


def repeated_text(
    docs: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_runs: int = 200_000,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for each row, and ``others`` with the columns to carry.

    ``spans`` are the maximal removed runs of bytes of the UTF-8 text and ``kept`` is the
    rest. ``length`` is at least 40.

    Defined results: a null text counts as empty; texts shorter than ``length`` stay whole;
    rows that repeat an id and text are one document, and each returns its result; other rows
    that repeat an id are ordered by a hash of their text; a null id comes before all others;
    an empty table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *([F.struct(*carry).alias("others")] if carry else []),
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = text_partitions(spark, total, 8_000_000)
    shards = text_partitions(spark, total, 32_000_000)
    keyed = rows.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 15)).cast("int").alias("twin"),
        "text",
        *(["others"] if carry else []),
    )
    schema = StructType.fromDDL(RESULT_SCHEMA)
    if carry:
        schema.add(keyed.schema["others"])
    part = F.pmod(F.xxhash64("doc"), F.lit(parts)).cast("int").alias("part")

    def ask(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        grams, counts = np.unique(text_runs(texts, length)[1], return_counts=True)
        owner = ((grams >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(owner)) + 1
        questions = [
            (key[0], int(to[0]), own.tobytes(), count.astype(np.int32).tobytes())
            for to, own, count in zip(*(np.split(x, cuts) for x in (owner, grams, counts)))
            if len(own)
        ]
        return pd.DataFrame(questions, columns=["part", "shard", "grams", "counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        grams = np.frombuffer(b"".join(asked["grams"]), dtype=np.uint64)
        counts = np.frombuffer(b"".join(asked["counts"]), dtype=np.int32)
        _, same = np.unique(grams, return_inverse=True)
        total = np.bincount(same, weights=counts)[same]
        kinds = (total > 1).astype(np.uint8) + (total > most_runs)
        ends = np.cumsum([len(g) // 8 for g in asked["grams"]])[:-1]
        return asked[["part", "shard"]].assign(kinds=[k.tobytes() for k in np.split(kinds, ends)])

    def cut(key: tuple, texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        raw = {
            (doc, twin): text.encode("utf-8", "replace")
            for doc, twin, text in zip(texts["doc"], texts["twin"], texts["text"])
        }
        # answers in the order of their shards are in the order of the hashes asked about
        kinds = np.frombuffer(b"".join(answers.sort_values("shard")["kinds"]), dtype=np.uint8)
        runs, grams = text_runs(texts, length)
        kind = kinds[np.unique(grams, return_inverse=True)[1]]
        doubtful = kind > 0
        columns = [*runs[doubtful].T, grams[doubtful].view(np.int64), kind[doubtful] == 2]
        sent: dict[int, list[tuple[int, int, int, int, bytes]]] = {}
        for doc, twin, start, windows, gram, common in zip(*(c.tolist() for c in columns)):
            data = raw[doc, twin]
            if common:
                for at in range(start, start + windows):
                    window = data[at : at + length]
                    shard, group = divmod(hash_of(window), 1 << 20)
                    sent.setdefault(shard % shards, []).append((doc, twin, at, group, window))
            else:
                stretch = data[start : start + windows + length - 1]
                shard, group = divmod(gram, 1 << 20)
                sent.setdefault(shard % shards, []).append((doc, twin, start, group, stretch))
        packer = zstandard.ZstdCompressor(level=1)
        return pd.DataFrame(
            [
                (
                    key[0],
                    shard,
                    np.array([x[:4] for x in group], dtype=np.int64).tobytes(),
                    np.array([len(x[4]) for x in group], dtype=np.int32).tobytes(),
                    packer.compress(b"".join(x[4] for x in group)),
                )
                for shard, group in sent.items()
            ],
            columns=["part", "shard", "places", "sizes", "bytes"],
        )

    def compare(parcels: pd.DataFrame) -> pd.DataFrame:
        tables = [np.frombuffer(p, dtype=np.int64).reshape(-1, 4) for p in parcels["places"]]
        places = np.concatenate(tables)
        sender = np.repeat(parcels["part"].to_numpy(), [len(t) for t in tables])
        stretches: list[bytes] = []
        for sizes, data in zip(parcels["sizes"], parcels["bytes"]):
            data = zstandard.decompress(data)
            ends = np.cumsum(np.frombuffer(sizes, dtype=np.int32)).tolist()
            stretches += [data[a:b] for a, b in zip([0, *ends], ends)]
        docs = _document_order(places[:, 0], places[:, 1])
        # equal windows have the same group number, so a shard is sorted in small portions
        portions = places[:, 3] % -(-sum(map(len, stretches)) // PORTION)
        order = np.argsort(portions, kind="stable")
        found = []
        for rows in np.split(order, np.flatnonzero(np.diff(portions[order])) + 1):
            at, start, stop = repeated_spans(
                docs[rows],
                places[rows, 2],
                places[rows, 3],
                [stretches[i] for i in rows.tolist()],
                length,
            )
            row = rows[at]
            spans = [sender[row], places[row, 0], places[row, 1]]
            found.append(np.column_stack([*spans, places[row, 2] + start, places[row, 2] + stop]))
        # one answer to each sender
        table = np.concatenate(found)
        table = table[np.argsort(table[:, 0], kind="stable")]
        cuts = np.flatnonzero(np.diff(table[:, 0])) + 1
        answers = [(part[0, 0], part[:, 1:].tobytes()) for part in np.split(table, cuts) if len(part)]
        return pd.DataFrame(answers, columns=["part", "spans"])

    def remove(texts: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
        table = np.frombuffer(b"".join(spans["spans"]), dtype=np.int64).reshape(-1, 4)
        table = table[np.lexsort((table[:, 2], table[:, 1], table[:, 0]))]
        cuts = np.flatnonzero(np.diff(table[:, :2], axis=0).any(axis=1)) + 1
        covered = {
            (int(own[0, 0]), int(own[0, 1])): own[:, 2:].T for own in np.split(table, cuts) if len(own)
        }
        results = []
        for doc_id, doc, twin, text in texts[["doc_id", "doc", "twin", "text"]].itertuples(False):
            raw = text.encode("utf-8", "replace")
            merged, kept, last = [], [], 0
            if (doc, twin) in covered:
                start, stop = covered[doc, twin]
                stop = np.maximum.accumulate(stop)
                fresh = np.flatnonzero(np.append(True, start[1:] > stop[:-1]))
                merged = list(
                    zip(start[fresh].tolist(), stop[np.append(fresh[1:] - 1, len(stop) - 1)].tolist())
                )
            for begin, end in merged:
                kept.append(raw[last:begin])
                last = end
            kept.append(raw[last:])
            spans_of = [{"start": a, "stop": b} for a, b in merged]
            results.append((doc_id, len(raw), spans_of, b"".join(kept)))
        result = pd.DataFrame(results, columns=["doc_id", "n_bytes", "spans", "kept"])
        if carry:
            result["others"] = texts["others"]
        return result.astype({"doc_id": "Int64"})

    texts = keyed.withColumn("part", part)
    asked = texts.groupBy("part").applyInPandas(
        ask, "part int, shard int, grams binary, counts binary"
    )
    answers = asked.groupBy("shard").applyInPandas(answer, "part int, shard int, kinds binary")
    parcels = (
        texts.groupBy("part")
        .cogroup(answers.groupBy("part"))
        .applyInPandas(cut, "part int, shard int, places binary, sizes binary, bytes binary")
    )
    spans = parcels.groupBy("shard").applyInPandas(compare, "part int, spans binary")
    return (
        texts.groupBy("part")
        .cogroup(spans.groupBy("part"))
        .applyInPandas(remove, schema)
    )


def hash_of(window: bytes) -> int:
    """A hash that is the same in every Python process."""
    return int(mixed(np.frombuffer(window[: len(window) // 8 * 8], dtype="<u8")).sum())


def _document_order(docs: np.ndarray, twins: np.ndarray) -> np.ndarray:
    """Rank of each document in ascending order of id, then of the hash of its text."""
    order = np.lexsort((twins, docs))
    new = np.append(
        False, (np.diff(docs[order]) != 0) | (np.diff(twins[order]) != 0)
    )
    ranks = np.empty(len(docs), dtype=np.int64)
    ranks[order] = np.cumsum(new[: len(docs)])
    return ranks
