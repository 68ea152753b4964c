import datetime as dt
import os

from orderflow.operators.fact import build_fact
from orderflow.sources import snapshots
from orderflow.streaming import feed_streams
from tests import rows as R


def _land(spark, root, batches):
    """Write each batch of raw lines as one landing file, oldest first."""
    for i, lines in enumerate(batches):
        path = os.path.join(root, f"arrival={i:03d}")
        R.feed(spark, lines).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return os.path.join(root, "arrival=*", "*.parquet")


def _at(hour):
    return dt.datetime(2026, 6, 2, hour, 0, 0)


def test_exact_dedupe_emits_each_line_once_and_restarts_cleanly(spark, scratch):
    f1 = "landing/orders/dt=2026-06-01/a.csv"
    f2 = "landing/orders/dt=2026-06-02/b.csv"
    first = [R.line("1", "1", source=f1, received=_at(1))] * 3 + [
        R.line("2", "1", channel=None, source=f1, received=_at(1)),
        R.line("2", "1", channel=None, source=f1, received=_at(1)),
    ]
    second = [R.line("1", "1", source=f2, received=_at(5))] * 2
    glob = _land(spark, os.path.join(scratch, "landing"), [first, second])
    sink, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    feed_streams.start_exact_dedupe(feed_streams.read_feed_stream(spark, glob, 1), sink, ckpt)
    assert spark.read.parquet(sink).count() == 3
    feed_streams.start_exact_dedupe(feed_streams.read_feed_stream(spark, glob, 1), sink, ckpt)
    assert spark.read.parquet(sink).count() == 3


def test_maintained_fact_ignores_arrival_order(spark, scratch):
    f = "landing/orders/dt=2026-06-0{}/x.csv"
    early = [R.line("1", "9", qty="2", source=f.format(1), received=_at(1)),
             R.line("2", "4", source=f.format(1), received=_at(1))]
    late = [R.line("1", "3", qty="7", source=f.format(2), received=_at(9)),
            R.line("2", "5", date="2026-06-02", source=f.format(2), received=_at(9)),
            R.line("3", "1", qty="0", source=f.format(2), received=_at(9))]
    glob = _land(spark, os.path.join(scratch, "landing"), [early, late])
    fact_dir, summary_dir = os.path.join(scratch, "fact"), os.path.join(scratch, "summary")
    feed_streams.start_order_fact(
        feed_streams.read_feed_stream(spark, glob, 1), R.customers(spark), R.products(spark),
        fact_dir, os.path.join(scratch, "ckpt"), summary_dir=summary_dir,
    )
    streamed = R.by_key(snapshots.read_current(spark, fact_dir))
    batch = R.by_key(build_fact(R.typed(spark, early + late), R.customers(spark), R.products(spark)))
    assert set(streamed) == set(batch) == {1, 2}
    # The late re-delivery of item 1 has a lower order id and changes nothing.
    assert streamed[1].order_id == 9 and streamed[1].quantity == 2
    assert streamed[2].order_date == dt.date(2026, 6, 2)
    summary = snapshots.read_current(spark, summary_dir)
    assert sorted((r.summary_date, r.units_sold) for r in summary.collect()) == [
        (dt.date(2026, 6, 1), 2), (dt.date(2026, 6, 2), 1)
    ]


def test_run_status_and_intake(spark, scratch):
    f = "landing/orders/dt=2026-06-01/x.csv"
    lines = [R.line("1", "1", source=f, received=_at(1)), R.line("2", None, source=f, received=_at(1)),
             R.line("3", "1", source="g.csv", received=dt.datetime(2026, 6, 2, 1, 30))]
    glob = _land(spark, os.path.join(scratch, "landing"), [lines[:2], lines[2:]])
    table = os.path.join(scratch, "intake")
    feed_streams.start_intake_monitor(
        feed_streams.read_feed_stream(spark, glob, 1), table, os.path.join(scratch, "ckpt")
    )
    hourly = feed_streams.intake_per_hour(snapshots.read_current(spark, table)).collect()
    assert [(r.window_start, r.rows, r.files, r.rejected_rows) for r in hourly] == [(_at(1), 3, 2, 1)]


def test_restarted_fact_stream_repeats_nothing(spark, scratch):
    f = "landing/orders/dt=2026-06-01/x.csv"
    glob = _land(spark, os.path.join(scratch, "landing"),
                 [[R.line("1", "1", source=f, received=_at(1))],
                  [R.line("2", "1", source=f, received=_at(2))]])
    fact_dir, ckpt = os.path.join(scratch, "fact"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        feed_streams.start_order_fact(
            feed_streams.read_feed_stream(spark, glob, 1), R.customers(spark), R.products(spark),
            fact_dir, ckpt,
        )
    rows = snapshots.read_current(spark, fact_dir).collect()
    assert sorted(r.order_item_id for r in rows) == [1, 2]


def test_one_delivery_over_many_batches_loses_no_line(spark, scratch):
    lines = [[R.line(str(i), "1", received=_at(3))] for i in range(5)]
    glob = _land(spark, os.path.join(scratch, "landing"), [*lines, [R.line("9", "1", received=_at(1))]])
    sink = os.path.join(scratch, "out")
    feed_streams.start_exact_dedupe(
        feed_streams.read_feed_stream(spark, glob, 1), sink, os.path.join(scratch, "ckpt")
    )
    assert spark.read.parquet(sink).count() == 6


def test_late_files_count_in_the_intake(spark, scratch):
    batches = [[R.line("1", "1", received=_at(20))], [R.line("2", "1", received=_at(21))], [R.line("3", "1", received=_at(2))]]
    glob = _land(spark, os.path.join(scratch, "landing"), batches)
    table = os.path.join(scratch, "intake")
    feed_streams.start_intake_monitor(
        feed_streams.read_feed_stream(spark, glob, 1), table, os.path.join(scratch, "ckpt")
    )
    assert sum(r.rows for r in feed_streams.latest_snapshot(spark, table).collect()) == 3


def test_a_stream_that_starts_with_invalid_lines_goes_on(spark, scratch):
    glob = _land(spark, os.path.join(scratch, "landing"), [[R.line("1", "1", qty="0")], [R.line("2", "1")]])
    fact_dir = os.path.join(scratch, "fact")
    feed_streams.start_order_fact(
        feed_streams.read_feed_stream(spark, glob, 1), R.customers(spark), R.products(spark),
        fact_dir, os.path.join(scratch, "ckpt"), summary_dir=os.path.join(scratch, "summary"),
    )
    assert [r.order_item_id for r in snapshots.read_current(spark, fact_dir).collect()] == [2]


def test_rows_dropped_as_too_late_are_never_silent(spark, scratch):
    import pytest

    hours = [dt.datetime(2026, 6, day, 1) for day in (20, 21, 22, 1, 23)]
    glob = _land(spark, os.path.join(scratch, "landing"), [[R.line(str(i), "1", received=at)] for i, at in enumerate(hours)])
    # the query itself remembers only its last report
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        with pytest.raises(RuntimeError, match="1 rows came later"):
            feed_streams.start_exact_dedupe(
                feed_streams.read_feed_stream(spark, glob, 1), os.path.join(scratch, "a"), os.path.join(scratch, "b")
            )
        late = feed_streams.LateRows()
        spark.streams.addListener(late)
        query = feed_streams.start_exact_dedupe(
            feed_streams.read_feed_stream(spark, glob, 1), os.path.join(scratch, "c"),
            os.path.join(scratch, "d"), wait=False,
        )
        query.awaitTermination()
        assert late.final_count(query) == late.count(query) == 1
        spark.streams.removeListener(late)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_a_batch_types_its_lines_once(spark, scratch, monkeypatch):
    plans = []
    original = snapshots.write_version

    def seen(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original(df, *args, **options)

    monkeypatch.setattr(snapshots, "write_version", seen)
    update = feed_streams.FactUpdater(R.customers(spark), R.products(spark), scratch)
    for batch, item in enumerate("12"):
        update(R.feed(spark, [R.line(item, "1"), R.line("3", item)]), batch)
    assert sorted((r.order_item_id, r.order_id) for r in snapshots.read_current(spark, scratch).collect()) == [
        (1, 1), (2, 1), (3, 2)
    ]
    # the lines come typed from files, not from their text again
    assert len(plans) == 2 and not any("source_file" in plan or "RLIKE" in plan for plan in plans)
