"""Token ids of texts put together from the ids of their chunks.

Some tokenizers never join characters across certain places, such as a space before a word.
A text can then be cut there, each distinct chunk encoded once and remembered, and the ids of
the text are those of its chunks in a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa


class ChunkCodes:
    """Ids of chunks, as little-endian 32-bit integers, with a bounded memory.

    ``encode`` gets a list of new chunks and returns the id list of each. Once ``most``
    chunks are remembered, the frequent ones are among them, and further ones are encoded
    whenever they occur; results do not depend on it.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], most: int = 1_000_000) -> None:
        self._encode = encode
        self._most = most
        self._known: dict[str, bytes] = {}

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its chunks."""
        parts = pa.array(chain.from_iterable(texts), pa.large_string()).dictionary_encode()
        chunks = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = list(map(self._known.get, chunks))
        new = [at for at, code in enumerate(codes) if code is None]
        if new:
            for at, ids in zip(new, self._encode([chunks[at] for at in new])):
                codes[at] = np.asarray(ids, dtype="<u4").tobytes()
            if len(self._known) + len(new) <= self._most:
                self._known.update((chunks[at], codes[at]) for at in new)

        # each chunk's ids are copied to wherever it occurs
        table = np.frombuffer(b"".join(codes), dtype="<u4")
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        begins = np.cumsum(sizes) - sizes
        at = parts.indices.to_numpy()
        taken = sizes[at]
        ends = np.cumsum(taken)
        places = np.repeat(begins[at] - ends + taken, taken) + np.arange(taken.sum())
        data = table[places].tobytes()
        last = np.cumsum([0, *map(len, texts)])
        cuts = (np.concatenate([[0], ends])[last] * 4).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]
