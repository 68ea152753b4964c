"""Warehouse merge operators: upsert by key, replace summary dates, classify changes.

Plain Parquet has no MERGE or DELETE, so each operation builds the table's new content
as a DataFrame; :mod:`orderflow.plans.warehouse` writes it as a new snapshot. Keys are
unique in a batch (the fact build guarantees it), so every merge is one shuffle join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.schemas import FACT_COLUMNS


def merge_by_key(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    load_time: Column,
    stamp: str = "loaded_at",
    known: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``key``.

    New keys are inserted with ``stamp`` = ``load_time``; existing keys take every
    other column from the batch, even an older-looking one, and keep their stamp.
    Target rows absent from the batch are kept unchanged. ``known`` passes the target
    rows whose keys are in the batch, if they are few: they are broadcast, so no other rows move.
    """
    known = known if known is None else F.broadcast(known)
    kept = target.join((batch if known is None else known).select(key), key, "left_anti")
    # load_time may refer to batch columns; anything not in the target is dropped below.
    stamps = (target if known is None else known).select(key, F.col(stamp).alias("_old_stamp"))
    updated = (
        batch.join(stamps, key, "left")
        .withColumn(stamp, F.coalesce(F.col("_old_stamp"), load_time))
        .drop("_old_stamp")
    )
    return kept.unionByName(updated.select(*target.columns))


def newest_by_key(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    day: str,
    stamp: str = "loaded_at",
    known: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target``, where a row of an older ``day`` never replaces one of
    a newer day, so the order of loads does not matter.

    Of equal days the batch wins, and a target row without a day is the oldest. A key keeps the
    earlier ``stamp`` of its target row. ``known`` is as in :func:`merge_by_key`.
    """
    known = known if known is None else F.broadcast(known)
    old = (target if known is None else known).select(
        key, F.col(day).alias("_old_day"), F.col(stamp).alias("_old_stamp")
    )
    joined = batch.join(old, key, "left")
    winning = joined.where(F.col("_old_day").isNull() | (F.col("_old_day") <= F.col(day)))
    updated = winning.withColumn(stamp, F.coalesce("_old_stamp", stamp)).select(*target.columns)
    beaten = batch.select(key, F.col(day).alias("_new_day"))
    if known is not None:
        beaten = F.broadcast(beaten.join(known.select(key), key, "left_semi"))
    kept = target.join(beaten, key, "left").where(
        F.col("_new_day").isNull() | (F.col(day) > F.col("_new_day"))
    )
    return kept.select(*target.columns).unionByName(updated)


def dates_of_keys(known: DataFrame, batch: DataFrame, date_col: str) -> DataFrame:
    """Distinct dates the batch touches: its own rows' dates and the dates its keys
    held in the target before the merge (a key can change date), as in the ``known`` rows."""
    return known.select(date_col).unionByName(batch.select(date_col)).distinct()


def rows_on_dates(df: DataFrame, date_col: str, dates: Sequence[dt.date | None]) -> DataFrame:
    """Rows on the given dates, None included; prunes a table partitioned by date."""
    wanted = F.col(date_col).isin([d for d in dates if d is not None])
    return df.where(wanted | F.col(date_col).isNull() if None in dates else wanted)


def replace_dates(
    target: DataFrame, new_rows: DataFrame, dates: DataFrame, date_col: str
) -> DataFrame:
    """Drop every target row whose ``date_col`` is in ``dates``, then add ``new_rows``.

    A date listed in ``dates`` with no new rows ends empty.
    """
    kept = target.join(dates.select(date_col).distinct(), date_col, "left_anti")
    return kept.unionByName(new_rows.select(*target.columns))


def classify_changes(
    target: DataFrame,
    batch: DataFrame,
    key: str = "order_item_id",
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Label each batch key 'insert', 'update' or 'unchanged' against ``target``.

    ``changed_columns`` lists the differing columns in fact order (NULL equals NULL);
    it is empty for inserts and unchanged rows. etl_run_id is not compared.
    """
    cols = list(compare or [c for c in FACT_COLUMNS if c not in (key, "etl_run_id")])
    old = target.select(key, *[F.col(c).alias(f"_old_{c}") for c in cols]).withColumn(
        "_present", F.lit(True)
    )
    joined = batch.select(key, *cols).join(old, key, "left")
    diffs = F.filter(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c))
                for c in cols
            ]
        ),
        lambda name: name.isNotNull(),
    )
    present = F.col("_present").isNotNull()
    change = (
        F.when(~present, F.lit("insert"))
        .when(F.size(diffs) == 0, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return joined.select(
        key,
        change.alias("change"),
        F.when(present, diffs).otherwise(F.array().cast("array<string>")).alias(
            "changed_columns"
        ),
    )
