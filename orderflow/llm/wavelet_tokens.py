"""Token ids of a collection in compressed shards that answer queries without unpacking.

Documents are laid end to end in ascending order of their ids and cut into shards. Each shard
is one Parquet file with one row: the ids and ends of its documents, and a wavelet matrix of
its tokens. The matrix has one bit-plane for each bit of a token id, from the highest down; on
each plane tokens stand in the order to which the planes above have sorted them, those with a
zero first. With a running count of ones every ``WORD`` bits a plane answers how many ones
lie before a place, and so the matrix reads single tokens, counts a token in any range and
finds its occurrences in time that grows with the number of planes only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.chunk_codes import ChunkCodes
from orderflow.llm.common import bucket_bounds, bucket_of, ids_and_texts, text_blocks

WORD = 512
SHARD_SCHEMA = (
    "shard int, doc_ids array<bigint>, doc_ends array<bigint>, tokens bigint, bits int, "
    "zeros array<bigint>, planes array<binary>, ones array<binary>"
)


class WaveletMatrix:
    """Bit-planes of a token sequence with rank and select."""

    def __init__(self, length: int, zeros: list[int], planes: list[bytes], ones: list[bytes]):
        self.length = length
        self.zeros = zeros
        self.planes = planes
        self.ones = ones
        self._ranks = [np.frombuffer(part, dtype="<u4") for part in ones]
        self._words = [np.frombuffer(part, dtype="<u8") for part in planes]

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        bits = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
        left = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ones = [], [], []
        for level in range(bits - 1, -1, -1):
            bit = (left >> np.asarray(level, left.dtype)) & np.asarray(1, left.dtype)
            plane = np.packbits(bit.astype(np.uint8), bitorder="little")
            plane = np.pad(plane, (0, -len(plane) % (WORD // 8)))
            counts = np.bitwise_count(plane.view("<u8")).reshape(-1, WORD // 64).sum(axis=1)
            planes.append(plane.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            high = bit.astype(bool)
            low = left[~high]
            zeros.append(len(low))
            left = np.concatenate([low, left[high]])
        return cls(len(tokens), zeros, planes, ones)

    def _ones_before(self, level: int, places: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each place."""
        counts = self._ranks[level][places // WORD].astype(np.int64)
        words = self._words[level]
        first = places // WORD * (WORD // 64)
        whole = places // 64
        for step in range(WORD // 64):
            at = first + step
            full = at < whole
            counts[full] += np.bitwise_count(words[at[full]])
        rest = places % 64
        some = rest > 0
        mask = (np.uint64(1) << rest[some].astype(np.uint64)) - np.uint64(1)
        counts[some] += np.bitwise_count(words[whole[some]] & mask)
        return counts

    def access(self, places: np.ndarray) -> np.ndarray:
        """The tokens at the given places."""
        at = np.asarray(places, dtype=np.int64)
        if len(at) and (at.min() < 0 or at.max() >= self.length):
            raise IndexError("a place lies outside the sequence")
        found = np.zeros(len(at), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            bit = (self._words[level][at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1)
            before = self._ones_before(level, at)
            at = np.where(bit == 1, zeros + before, at - before)
            found = found * 2 + bit.astype(np.int64)
        return found

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token in a range lie below the last plane."""
        if token < 0 or token >> len(self.zeros):
            return 0, 0
        ends = np.array([begin, end], dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            before = self._ones_before(level, ends)
            high = token >> (len(self.zeros) - 1 - level) & 1
            ends = zeros + before if high else ends - before
        return int(ends[0]), int(ends[1])

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """Occurrences of a token in ``begin:end``."""
        first, last = self._range(token, begin, self.length if end is None else end)
        return last - first

    def occurrences(self, token: int, begin: int = 0, end: int | None = None) -> np.ndarray:
        """Places of a token in ``begin:end``, ascending, followed upwards plane by plane."""
        first, last = self._range(token, begin, self.length if end is None else end)
        at = np.arange(first, last)
        for level in range(len(self.zeros) - 1, -1, -1):
            high = token >> (len(self.zeros) - 1 - level) & 1
            at = self._select(level, high, at - self.zeros[level] if high else at)
        return np.sort(at)

    def _select(self, level: int, high: int, nth: np.ndarray) -> np.ndarray:
        """Place of the ``nth`` set (or clear) bit of a plane, by halving the range."""
        low = np.zeros(len(nth), dtype=np.int64)
        top = np.full(len(nth), self.length, dtype=np.int64)
        while len(nth) and (low < top).any():
            middle = (low + top) // 2
            before = self._ones_before(level, middle + 1)
            enough = (before if high else middle + 1 - before) > nth
            top = np.where(enough, middle, top)
            low = np.where(enough, low, np.minimum(middle + 1, top))
        return low

    def tokens(self) -> np.ndarray:
        """The whole sequence, put back in order from the last plane to the first."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        found = np.zeros(self.length, dtype=kind)
        for level in range(len(self.zeros) - 1, -1, -1):
            bits = np.frombuffer(self.planes[level], dtype=np.uint8)
            high = np.unpackbits(bits, count=self.length, bitorder="little").astype(bool)
            back = np.empty_like(found)
            back[~high] = found[: self.zeros[level]]
            back[high] = found[self.zeros[level] :] | kind(1 << (len(self.zeros) - 1 - level))
            found = back
        return found


#: A byte-level tokenizer that splits words as this one does never joins across the start of a
#: space before a character other than white space. Here a space is followed by white space.
_WIDE_SPACE = re.compile(r" (?:\s|$)")
_WORD_START = re.compile(r" (?=\S)")
_START = "\0"
#: How a byte-level vocabulary writes the byte of a space.
_SPACE_BYTE = "\u0120"
#: Words that are encoded together.
_LINE = 1000


def byte_level_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """Encoder for a byte-level tokenizer file, without special tokens, that remembers words."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    vocabulary = tokenizer.get_vocab()
    starts_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
    starts_word[[at for token, at in vocabulary.items() if token.startswith(_SPACE_BYTE)]] = True

    def encode_lines(lines: list[str]) -> list[np.ndarray]:
        coded = tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in coded]

    def encode(chunks: list[str]) -> list[np.ndarray]:
        """Words are encoded many to a line, which is then cut where a token brings a space."""
        found: list[np.ndarray | None] = [None] * len(chunks)
        words = [at for at, c in enumerate(chunks) if " " not in c and not c.startswith(_START)]
        groups = [words[at : at + _LINE] for at in range(0, len(words), _LINE)]
        lines = ["".join([" " + chunks[at] for at in group]) for group in groups]
        for group, line, ids in zip(groups, lines, encode_lines(lines)):
            begins = np.flatnonzero(starts_word[ids])
            if len(begins) == len(group) and not any(token in line for token in special):
                ends = [*begins[1:].tolist(), len(ids)]
                for at, begin, end in zip(group, begins.tolist(), ends):
                    found[at] = ids[begin:end]
        alone = [at for at, ids in enumerate(found) if ids is None]
        texts = [c[1:] if c.startswith(_START) else " " + c for c in (chunks[at] for at in alone)]
        for at, ids in zip(alone, encode_lines(texts)):
            found[at] = ids
        return found

    def chunks(text: str) -> list[str]:
        """Words without the space before them; what begins with ``_START`` has none."""
        if _START in text or any(token in text for token in special):
            return [_START + text]
        words = _WORD_START.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        words[0] = _START + words[0]
        return words

    codes = ChunkCodes(encode)
    return lambda texts: codes.ids([chunks(text) for text in texts])


_encoders: dict[int, Callable[[list[str]], list[bytes]]] = {}


def _encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """One encoder for each tokenizer and Python process, so that known words stay known."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = byte_level_encoder(tokenizer_json)
    return _encoders[key]


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    rows_each: int = 4000,
    most_shards: int = 20_000,
) -> None:
    """Encode every document, add ``end_id`` and write the shards to a new folder.

    Shards hold ascending ranges of ``doc_id``. Defined results: a null or empty text is just
    the end token; rows that repeat an id stand next to each other; rows with a null id come
    first; an empty table writes no shard. Other columns are not read.
    """
    rows = ids_and_texts(docs)
    count = rows.count()
    bounds = bucket_bounds(rows, "doc_id", min(most_shards, max(1, -(-count // rows_each))))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"], na_position="first", ignore_index=True)
        encode = _encoder(shared.value)
        coded = [code + end for block in text_blocks(rows["text"], 4_000_000) for code in encode(block)]
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(coded), dtype="<u4"))
        ids = [None if pd.isna(i) else int(i) for i in rows["doc_id"]]
        return pd.DataFrame(
            {
                "shard": [key[0]],
                "doc_ids": [ids],
                "doc_ends": [np.cumsum([len(code) // 4 for code in coded])],
                "tokens": [matrix.length],
                "bits": [len(matrix.zeros)],
                "zeros": [matrix.zeros],
                "planes": [matrix.planes],
                "ones": [matrix.ones],
            }
        )

    shards = (
        rows.withColumn("shard", bucket_of("doc_id", bounds))
        .groupBy("shard")
        .applyInPandas(pack, SHARD_SCHEMA)
    )
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``shard_start``, the number of tokens in all shards before."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # one narrow row for each shard
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", "tokens").select(
        "shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start")
    )
    return shards.join(F.broadcast(starts), "shard")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the shards, the end token included.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                matrix = WaveletMatrix(row.tokens, list(row.zeros), list(row.planes), list(row.ones))
                ids = matrix.tokens().astype("<u4")
                ends = np.asarray(row.doc_ends, dtype=np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(ends), 1000):
                    part = slice(at, at + 1000)
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array(list(row.doc_ids[part]), dtype="Int64"),
                            "start": row.shard_start + begins[part],
                            "ids": [ids[a:b].tobytes() for a, b in zip(begins[part], ends[part])],
                        }
                    )

    return read_shards(spark, path).mapInPandas(unpack, "doc_id bigint, start bigint, ids binary")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``shard, occurrences`` of a token, counted on the bit-planes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [
                WaveletMatrix(r.tokens, list(r.zeros), list(r.planes), list(r.ones)).count(token)
                for r in batch.itertuples()
            ]
            yield pd.DataFrame({"shard": batch["shard"], "occurrences": counts})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return shards.mapInPandas(count, "shard int, occurrences bigint")
