"""Words of many texts as 64-bit hashes, computed on whole byte arrays at once.

A word is a run of bytes other than ASCII white space in the lower-cased text. Besides the
hash of the word each word has a shape: letters and digits are folded to one sign per run,
while punctuation stays, so ``THE!!`` becomes ``A!!`` and ``Was&&&`` becomes ``Aa&&&``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BLOCK = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Weights of the byte positions in a word; positions repeat after 4,096 bytes.
_POWERS = np.cumprod(np.full(4096, 0x100000001B3, dtype=np.uint64))


def _shape_classes() -> np.ndarray:
    signs = np.arange(256, dtype=np.uint8)
    signs[ord("a") : ord("z") + 1] = ord("a")
    signs[ord("A") : ord("Z") + 1] = ord("A")
    signs[ord("0") : ord("9") + 1] = ord("0")
    signs[128:] = ord("a")
    return signs


_SHAPE = _shape_classes()
_FOLDED = np.isin(np.arange(256), [ord("a"), ord("A"), ord("0")])


class Words(NamedTuple):
    """Hashes of all words; ``offsets[i]:offsets[i + 1]`` are those of text ``i``."""

    words: np.ndarray
    stems: np.ndarray
    shapes: np.ndarray
    offsets: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that low bits can serve as an index."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _pieces(raw: bytes) -> list[bytes]:
    """``raw`` cut at white space into pieces of about a block; a longer word stays whole."""
    pieces, start = [], 0
    while len(raw) - start > _BLOCK:
        cut = raw.rfind(b" ", start + 1, start + _BLOCK)
        if cut < 0:
            cut = raw.find(b" ", start + _BLOCK)
        if cut < 0:
            break
        pieces.append(raw[start:cut])
        start = cut
    pieces.append(raw[start:])
    return pieces


def _hash_block(data: np.ndarray, lowered: np.ndarray, stem: int) -> tuple[np.ndarray, ...]:
    """Word starts and hashes of one byte array that ends with white space."""
    filled = ~_SPACE[lowered]
    edges = np.flatnonzero(np.diff(filled.astype(np.int8), prepend=0))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        empty = np.zeros(0, dtype=np.uint64)
        return starts, empty, empty, empty
    at = np.flatnonzero(filled)
    lengths = ends - starts
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = (np.arange(len(at)) - np.repeat(first, lengths)) & 4095
    weighted = (lowered[at].astype(np.uint64) + np.uint64(1)) * _POWERS[place]
    words = mixed(np.add.reduceat(weighted, first))
    stems = mixed(np.add.reduceat(np.where(place < stem, weighted, np.uint64(0)), first))
    signs = _SHAPE[data[at]]
    repeated = np.zeros(len(at), dtype=bool)
    repeated[1:] = (signs[1:] == signs[:-1]) & _FOLDED[signs[1:]]
    repeated[first] = False
    kept = (~repeated).astype(np.int64)
    rank = np.cumsum(kept) - kept
    rank = (rank - np.repeat(rank[first], lengths)) & 4095
    folded = np.where(repeated, np.uint64(0), (signs + np.uint64(7)) * _POWERS[rank])
    return starts, words, stems, mixed(np.add.reduceat(folded, first))


def hash_words(texts: list[str], stem: int = 5) -> Words:
    """Words of each text in order. ``stems`` hash the first ``stem`` bytes of each word."""
    pieces: list[bytes] = []
    owners: list[int] = []
    found: list[tuple[np.ndarray, ...]] = []
    counts = np.zeros(len(texts) + 1, dtype=np.int64)

    def flush() -> None:
        raw = b" ".join(pieces) + b" "
        data = np.frombuffer(raw, dtype=np.uint8)
        upper = (data >= 65) & (data <= 90)
        # capital letters from U+00C0 to U+00DE lie 32 below their small ones in the second byte
        upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        lowered = data + (upper * np.uint8(32))
        starts, *hashes = _hash_block(data, lowered, stem)
        begins = np.cumsum([0] + [len(p) + 1 for p in pieces[:-1]])
        owner = np.asarray(owners)[np.searchsorted(begins, starts, side="right") - 1]
        counts[:] += np.bincount(owner + 1, minlength=len(counts))
        found.append(tuple(hashes))
        pieces.clear()
        owners.clear()

    size = 0
    for i, text in enumerate(texts):
        for piece in _pieces(text.encode("utf-8", "replace")):
            if pieces and size + len(piece) > _BLOCK:
                flush()
                size = 0
            pieces.append(piece)
            owners.append(i)
            size += len(piece)
    if pieces:
        flush()
    empty = np.zeros(0, dtype=np.uint64)
    words, stems, shapes = (
        np.concatenate(part) if found else empty for part in (zip(*found) if found else [()] * 3)
    )
    return Words(words, stems, shapes, np.cumsum(counts))
