"""Encoding and decoding with merge-type SentencePiece vocabularies.

Symbols start as single characters. An agenda holds every adjacent pair that is a piece of the
vocabulary, ordered by score and then from left to right; the best pair is joined and its new
neighbours enter the agenda, until it is empty. Characters that are no piece become the pieces
of their bytes.

In these vocabularies a space is part of the following word, so that words can be encoded one
by one. Each distinct word is encoded once in a while, and checked against the sentencepiece
library in the same Arrow batch; a difference stops the job. The library itself decodes the ids
of every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from orderflow.llm.chunk_codes import ChunkCodes
from orderflow.llm.common import ids_and_texts, text_blocks

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceCodec:
    """Encoder and decoder for the merge-type model in ``model``, a serialised model file.

    The model must add a space before the text, keep white space, use byte pieces for unknown
    characters, and have no piece with a space after another character.
    """

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        plain = [
            i
            for i in range(len(self.pieces))
            if not (
                self.library.is_byte(i)
                or self.library.is_control(i)
                or self.library.is_unknown(i)
                or self.library.is_unused(i)
            )
        ]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: -self.library.get_score(i) for i in plain}
        self.bytes = {
            int(p[3:5], 16): i for i, p in enumerate(self.pieces) if self.library.is_byte(i)
        }
        if len(self.bytes) != 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the vocabulary needs all byte pieces, and spaces only before words")
        if self.library.normalize(" a  b") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b":
            raise ValueError("the model must keep white space and add a space before the text")
        self.codes = ChunkCodes(self._checked)

    def encode_chunk(self, text: str) -> list[int]:
        """Ids of a normalised text, by joining the best adjacent pair again and again."""
        symbols = self._join_few(text) if len(text) <= 40 else self._join_many(text)
        ids: list[int] = []
        for symbol in symbols:
            known = self.ids.get(symbol)
            if known is not None:
                ids.append(known)
            else:
                ids.extend(self.bytes[b] for b in symbol.encode("utf-8"))
        return ids

    def _join_few(self, text: str) -> list[str]:
        """Pieces of a short text; the agenda is a list with the score of each pair."""
        symbols = list(text)
        score = self.scores.get
        never = float("inf")
        agenda = [score(pair, never) for pair in map(str.__add__, text, text[1:])]
        while agenda:
            best = min(agenda)
            if best == never:
                break
            at = agenda.index(best)
            del agenda[at]
            joined = symbols[at] = symbols[at] + symbols.pop(at + 1)
            if at < len(agenda):
                agenda[at] = score(joined + symbols[at + 1], never)
            if at:
                agenda[at - 1] = score(symbols[at - 1] + joined, never)
        return symbols

    def _join_many(self, text: str) -> list[str]:
        """Pieces of a long text; the agenda is a heap."""
        symbols: list[str | None] = list(text)
        scores = self.scores
        agenda = [
            (scores[pair], at, pair)
            for at, pair in enumerate(map(str.__add__, text, text[1:]))
            if pair in scores
        ]
        if agenda:
            heapify(agenda)
            size = len(symbols)
            after = list(range(1, size + 1))
            before = list(range(-1, size - 1))
            while agenda:
                _, at, pair = heappop(agenda)
                right = after[at]
                if symbols[at] is None or right >= size or symbols[at] + symbols[right] != pair:
                    continue  # one of the two has been joined to another symbol meanwhile
                symbols[at], symbols[right] = pair, None
                following = after[at] = after[right]
                if following < size:
                    before[following] = at
                    joined = pair + symbols[following]
                    if joined in scores:
                        heappush(agenda, (scores[joined], at, joined))
                left = before[at]
                if left >= 0:
                    joined = symbols[left] + pair
                    if joined in scores:
                        heappush(agenda, (scores[joined], left, joined))
        return [symbol for symbol in symbols if symbol is not None]

    def _checked(self, chunks: list[str]) -> list[list[int]]:
        found = [self.encode_chunk(SPACE + chunk) for chunk in chunks]
        # the library adds the first space itself
        expected = self.library.encode(chunks, num_threads=1)
        for chunk, own, theirs in zip(chunks, found, expected):
            if own != theirs and chunk:
                raise ValueError(f"{chunk!r} became {own}, but the library says {theirs}")
        return found

    def chunks(self, text: str) -> list[str]:
        """The words of a text, without the first of the spaces before each."""
        if not text:
            return []
        if "  " not in text and SPACE not in text and text[0] != " ":
            return text.split(" ")
        return [chunk[1:] for chunk in _CHUNK.findall(SPACE + text.replace(" ", SPACE))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        return self.codes.ids([self.chunks(text) for text in texts])

    def decode(self, codes: list[list[int]]) -> list[str]:
        """The texts that the library makes of the ids."""
        return self.library.decode(codes, num_threads=1) if codes else []


_codecs: dict[int, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """One codec for each model and Python process, so that known words stay known."""
    key = hash(model)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, decoded`` for each row: the token ids and the text they decode to.

    No begin or end ids are added. Defined results: a null or empty text has no ids and
    decodes to the empty text; repeated rows get equal results; a null id is kept; an empty
    table gives an empty result. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column("text").to_pylist()):
                coded = codec.encode(block)
                ids = np.frombuffer(b"".join(coded), dtype=np.int32)
                ends = np.cumsum([0] + [len(code) // 4 for code in coded])
                decoded = codec.decode([ids[a:b].tolist() for a, b in zip(ends, ends[1:])])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(block)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                        pa.array(decoded, pa.string()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )
                at += len(block)

    return ids_and_texts(docs).mapInArrow(encode, "doc_id bigint, ids array<int>, decoded string")
