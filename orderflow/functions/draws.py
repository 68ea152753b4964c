"""Seeded pseudo-random draws that do not depend on partitioning.

A draw is a 64-bit hash of the seed, a stable row key and a tag naming the purpose,
mapped to a uniform double in [0, 1). The same seed and rows always give the same
draws, however the data is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """Uniform [0, 1) draw from ``(seed, tag, *keys)``."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *keys)
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(1 << 53))


def uniform_int(seed: int, tag: str, low: int, high: int, *keys: Column) -> Column:
    """Uniform integer in [low, high] from ``(seed, tag, *keys)``."""
    span = high - low + 1
    return (F.floor(uniform(seed, tag, *keys) * span) + low).cast("bigint")
