import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators.audit import RUN_EVENT_SCHEMA, days_to_rerun, run_log_current
from orderflow.operators.fact import build_fact
from orderflow.operators.quality import validate_day
from orderflow.operators.warehouse import classify_changes
from tests import rows as R

T1 = dt.datetime(2026, 6, 2, 2, 0, 0)
T2 = dt.datetime(2026, 6, 3, 2, 0, 0)


def _batch(spark, lines, run_id="run-1"):
    return build_fact(R.typed(spark, lines), R.customers(spark), R.products(spark), run_id)


def _stamp(t):
    return F.lit(t).cast("timestamp")


def test_change_capture(spark):
    target = _batch(spark, [R.line("1", "9"), R.line("2", "9")])
    batch = _batch(spark, [R.line("1", "9"), R.line("2", "9", qty="4"), R.line("3", "1")], "run-b")
    got = R.by_key(classify_changes(target, batch))
    assert got[1].change == "unchanged" and got[1].changed_columns == []
    assert got[2].change == "update"
    # margin_pct stays 50 when only the quantity changes.
    assert got[2].changed_columns == ["quantity", "gross_revenue", "gross_margin"]
    assert got[3].change == "insert" and got[3].changed_columns == []


@pytest.mark.parametrize(
    "price,cost,ok",
    [("100", "50.00", True), ("100", "200.00", True), ("100", "201.00", False)],
)
def test_validation_bounds(spark, price, cost, ok):
    import decimal

    products = R.products(spark, [(10, "a", decimal.Decimal(cost))])
    fact = build_fact(R.typed(spark, [R.line("1", "1", price=price)]), R.customers(spark), products)
    if ok:
        validate_day(fact, "2026-06-01")
    else:
        with pytest.raises(ValueError, match="margin_range"):
            validate_day(fact, "2026-06-01")


def test_validation_checks_only_the_day(spark):
    fact = _batch(spark, [R.line("1", "1", date="2026-06-02")])
    with pytest.raises(ValueError, match="fails the check empty"):
        validate_day(fact, "2026-06-01")
    validate_day(fact, "2026-06-02")


def test_run_log_rules(spark):
    d = dt.date(2026, 6, 1)
    events = spark.createDataFrame(
        [
            ("a", "orders_daily", d, "start", dt.datetime(2026, 6, 2, 1), "RUNNING", None, None, None),
            ("a", "manual", d, "start", dt.datetime(2026, 6, 2, 3), "RUNNING", None, None, None),
            ("a", "orders_daily", d, "end", dt.datetime(2026, 6, 2, 4), "FAILED", 5, 1, "boom"),
            ("a", "orders_daily", d, "end", dt.datetime(2026, 6, 2, 4), "FAILED", 5, 1, "boom"),
            ("b", "orders_daily", d, "start", dt.datetime(2026, 6, 2, 5), "RUNNING", None, None, None),
            ("c", "orders_daily", d, "end", dt.datetime(2026, 6, 2, 6), "SUCCESS", 1, 1, None),
        ],
        RUN_EVENT_SCHEMA,
    )
    log = R.by_key(run_log_current(events), "run_id")
    assert set(log) == {"a", "b"}
    assert log["a"].dag_id == "orders_daily" and log["a"].started_at == dt.datetime(2026, 6, 2, 1)
    assert (log["a"].status, log["a"].rows_loaded) == ("FAILED", 1)
    assert log["b"].status == "RUNNING" and log["b"].finished_at is None
    days = spark.createDataFrame([(d,), (dt.date(2026, 6, 2),)], "execution_date date")
    rerun = {r.execution_date: (r.reason, r.last_run_id) for r in days_to_rerun(days, events).collect()}
    assert rerun == {d: ("unfinished", "b"), dt.date(2026, 6, 2): ("never_ran", None)}


def test_a_run_starts_at_its_earliest_start_on_any_date(spark):
    day, other = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
    events = [
        ("a", "m", other, "start", dt.datetime(2026, 6, 1, 1), "RUNNING", None, None, None),
        ("a", "m", day, "start", dt.datetime(2026, 6, 1, 9), "RUNNING", None, None, None),
        ("a", "m", day, "end", dt.datetime(2026, 6, 1, 10), "FAILED", None, None, None),
        ("b", "m", day, "start", dt.datetime(2026, 6, 1, 5), "RUNNING", None, None, None),
        ("b", "m", day, "end", dt.datetime(2026, 6, 1, 6), "SUCCESS", 1, 1, None),
    ]
    days = spark.createDataFrame([(day,)], "execution_date date")
    assert days_to_rerun(days, spark.createDataFrame(events, RUN_EVENT_SCHEMA)).count() == 0


def _interleaved(monkeypatch, moment, other):
    """Run ``other`` once, right before the first version is written or published."""
    from orderflow.sources import snapshots

    original = getattr(snapshots, moment)
    pending = [other]

    def patched(*args, **kwargs):
        if pending:
            pending.pop()()
        return original(*args, **kwargs)

    monkeypatch.setattr(snapshots, moment, patched)


def test_one_of_many_writers_publishes_a_path(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    from orderflow.sources.workspace import publish_text, read_text

    path = os.path.join(scratch, "one.json")
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: publish_text(spark, path, str(i)), range(24)))
    assert won.count(True) == 1 and read_text(spark, path) == str(won.index(True))
    assert os.listdir(scratch).count("one.json") == 1


def _days_feed(spark):
    def day(date, rows):
        return [R.line(*r, source=f"landing/orders/dt={date}/f.csv") for r in rows]

    return R.typed(
        spark,
        day("2026-06-01", [("1", "5"), ("2", "5")])
        + day("2026-06-02", [("1", "3", "2026-06-02"), ("3", "6", "2026-06-02"), ("4", "6")])
        + day("2026-06-03", [("3", "9", "2026-06-03"), ("2", "1", "2026-06-03")]),
    )
