"""Loads and corrections that change few rows leave the others where they lie."""

import pytest
from orderflow.sources import snapshots
from orderflow.streaming import feed_streams
from tests import rows as R

DAYS = ["2026-06-01", "2026-06-02"]


@pytest.fixture()
def in_place(spark, monkeypatch):
    """For each write of a fact, whether it neither sorts rows for a join nor deals them by date."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    found = []
    for name in ("write_next", "write_version"):
        def seen(df, *args, original=getattr(snapshots, name), **options):
            if options.get("partition_by"):
                plan = df._jdf.queryExecution().executedPlan().toString()
                found.append(bool(options.get("grouped")) and "SortMergeJoin" not in plan)
            return original(df, *args, **options)

        monkeypatch.setattr(snapshots, name, seen)
    yield found
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_streamed_fact(spark, scratch, in_place):
    update = feed_streams.FactUpdater(R.customers(spark), R.products(spark), scratch)
    for batch, item in enumerate("12"):
        update(R.feed(spark, [R.line(item, "1"), R.line("3", item)]), batch)
    assert in_place == [True, True]
    assert snapshots.read_current(spark, scratch).count() == 3

