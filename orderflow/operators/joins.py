"""Left joins of order lines to dimension tables.

A dimension is broadcast only after its row count has been checked against a bound,
so the broadcast stays small whatever the data volume. Beyond the bound the join is a
shuffle join; keys the caller names as hot (such as a bulk account holding a large
share of all lines) are then split off and joined to a broadcast of just their
dimension rows, so no single task receives a hot key's lines. Any remaining skew is
left to adaptive execution's skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows that may be broadcast. A dimension row here is an id and two short
# attributes, well under 100 bytes, so this keeps a broadcast below about 200 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def assert_unique_key(dim: DataFrame, key: str, name: str) -> None:
    """Raise ValueError if any value of ``key`` occurs twice in ``dim``."""
    repeated = dim.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(
            f"{name}: {key} {repeated[0][key]!r} occurs {repeated[0]['count']} times; "
            "the snapshot is rejected"
        )


def check_dimension(
    dim: DataFrame, key: str, name: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> bool:
    """Reject a dimension whose key repeats; return whether it may be broadcast.

    One aggregate gives both answers: rows, and distinct non-NULL keys plus NULL keys.
    Only when they differ is the offending key looked up.
    """
    stats = dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ).first()
    if stats["null_keys"] > 1 or stats["keys"] + min(stats["null_keys"], 1) < stats["rows"]:
        assert_unique_key(dim, key, name)
    return stats["rows"] <= max_broadcast_rows


def sampled_hot_keys(
    lines: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01, seed: int = 17
) -> list:
    """Keys holding about ``share`` or more of ``lines``, estimated from a sample.

    At most about ``1 / share`` keys can qualify, so the list (and a broadcast of their
    dimension rows) has a fixed size bound whatever the data volume.
    """
    sample = lines.select(key).where(F.col(key).isNotNull()).sample(False, fraction, seed)
    counts = sample.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    if total == 0:
        return []
    floor = max(1.0, share * total * 0.8)
    return [r[key] for r in counts.where(F.col("count") >= floor).collect()]


def fits_broadcast(dim: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``dim`` has at most ``max_broadcast_rows`` rows (one counting job)."""
    return dim.count() <= max_broadcast_rows


def broadcast_if_small(df: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has few enough rows, whatever Spark estimates."""
    return F.broadcast(df) if fits_broadcast(df, max_broadcast_rows) else df


def left_join_dimension(
    lines: DataFrame,
    dim: DataFrame,
    key: str | list[str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_keys: Sequence | None = None,
    small: bool | None = None,
) -> DataFrame:
    """``lines LEFT JOIN dim USING (key)``; unmatched lines keep NULL attributes.

    ``small`` passes an earlier size check (see :func:`fits_broadcast`); when None the
    dimension's rows are counted here. Of several key columns, ``hot_keys`` are values of
    the first.
    """
    if small is None:
        small = fits_broadcast(dim, max_broadcast_rows)
    if small:
        return lines.join(F.broadcast(dim), key, "left")
    if not hot_keys:
        return lines.join(dim, key, "left")
    first = F.col(key if isinstance(key, str) else key[0])
    hot = first.isin(list(hot_keys))
    hot_dim = dim.where(hot)
    hot_part = lines.where(hot).join(F.broadcast(hot_dim), key, "left")
    rest = lines.where(~hot | first.isNull()).join(dim.where(~hot), key, "left")
    return hot_part.unionByName(rest)
