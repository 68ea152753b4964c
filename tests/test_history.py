"""Customer history, month-close changes and reconciliation on rows with known answers."""

import datetime as dt
from decimal import Decimal

from orderflow.operators import customer_history
from orderflow.operators.cleaning import clean_lines
from orderflow.operators.fact import build_fact
from orderflow.operators.reports import revenue_change_bridge
from orderflow.operators.restatement import month_close_changes
from orderflow.operators.summary import daily_category_sales
from orderflow.plans import history_jobs
from tests import rows as R

SNAPSHOT = "customer_id bigint, snapshot_date date, customer_tier string, country string"
W1, W2, W4, W5 = (dt.date(2026, 6, day) for day in (1, 8, 22, 29))  # the week of the 15th is missing


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT)


def test_versions_end_when_a_customer_changes_leaves_or_returns(spark):
    rows = [
        (1, W1, "gold", "US"), (1, W2, "gold", "US"), (1, W4, "Gold", "US"), (1, W5, "gold", "US"),
        (2, W1, None, None), (2, W2, None, None), (2, W5, None, None),  # missing on the 22nd
        (3, W4, "silver", "UK"), (3, W4, None, "ZZ"), (3, W4, "silver", "DE"), (3, W4, "silver", "UK"),
    ]
    got = customer_history.customer_versions(_snapshots(spark, rows)).collect()
    assert {(r.customer_id, r.valid_from, r.valid_to, r.customer_tier, r.country) for r in got} == {
        (1, W1, W4, "gold", "US"), (1, W4, W5, "Gold", "US"), (1, W5, None, "gold", "US"),
        (2, W1, W4, None, None), (2, W5, None, None, None),
        (3, W4, W5, "silver", "UK"),
    }
    assert all(r.is_current == (r.valid_to is None) for r in got) and len(got) == 6
    assert customer_history.customer_versions(_snapshots(spark, [])).count() == 0


def test_only_the_snapshot_of_the_order_date_counts(spark, scratch):
    lines = [
        R.line("1", "1", date="2026-05-31"),  # before the first snapshot
        R.line("2", "1", date="2026-06-20"),  # in the week without a snapshot
        R.line("3", "1", date="2026-06-22"),  # the snapshot lacks customer 1
        R.line("4", "1", date="2026-07-05"),
    ]
    R.feed(spark, lines).write.parquet(f"{scratch}/order_feed.parquet")
    R.products(spark).write.parquet(f"{scratch}/shop_products.parquet")
    past = [(1, W1, "silver", "UK"), (1, W2, None, "FR"), (2, W4, "gold", "US"), (1, W5, "gold", "US")]
    _snapshots(spark, past).write.parquet(f"{scratch}/shop_customers_history.parquet")
    got = R.by_key(history_jobs.point_in_time_order_fact(spark, scratch))
    stamped = {item: (r.customer_tier, r.customer_country) for item, r in got.items()}
    assert stamped == {1: (None, None), 2: (None, "FR"), 3: (None, None), 4: ("gold", "US")}
    now = R.customers(spark, [(1, "gold", "US"), (9, "gold", "US")])
    drift = customer_history.attribute_drift(spark.createDataFrame(list(got.values())), now).collect()
    assert [tuple(r) for r in drift] == [(1, "gold", "US", 4, 3, 3)]


def test_months_move_after_their_books_closed(spark):
    closed, late = dt.datetime(2026, 7, 1, 23, 59), dt.datetime(2026, 7, 2)
    lines = [
        R.line("1", "1", date="2026-06-30", received=closed),
        R.line("2", "1", date="2026-06-30", received=late),  # added
        R.line("3", "1", date="2026-06-30", received=closed),
        R.line("3", "2", date="2026-07-01", received=late),  # moved on to July
        R.line("4", "1", date="2026-06-01", received=closed),
        R.line("4", "2", date="2026-06-02", qty="3", received=late),  # changed
        R.line("5", "9", date="2026-06-01", received=closed),
        R.line("5", "2", date="2026-06-02", qty="3", received=late),  # older order id: no change
    ]
    got = R.by_key(month_close_changes(clean_lines(R.typed(spark, lines))), "month")
    assert {m.month: tuple(r)[1:] for m, r in got.items()} == {
        6: (400.0, 600.0, 1, 1, 1),
        7: (100.0, 100.0, 0, 0, 0),
    }


def test_revenue_changes_add_up_from_their_parts(spark):
    lines = [
        R.line("1", "1", date="2026-05-10", qty="2", price="100"),  # product 10: 2 at 100
        R.line("2", "1", date="2026-06-10", qty="3", price="110"),  # then 3 at 110
        R.line("3", "1", date="2026-05-10", product="11", price="40"),  # dropped
        R.line("4", "1", date="2026-06-10", product="12", price="70"),  # new
        R.line("5", "1", date="2026-06-10", product="20", price="9"),  # no month before
        R.line("6", "1", date="2026-08-10", price="5"),  # nor here
    ]
    products = R.products(spark, [(i, "books", Decimal("5.00")) for i in (10, 11, 12)] + [(20, None, None)])
    fact = build_fact(R.typed(spark, lines), R.customers(spark), products)
    got = [tuple(r) for r in revenue_change_bridge(fact).collect()]
    assert got == [(dt.date(2026, 6, 1), "books", 160.0, 100.0, 30.0, 70.0, -40.0)]


def _days(spark):
    def day(date, rows):
        return [R.line(*row, source=f"landing/dt={date}/f.csv") for row in rows]

    return R.typed(
        spark,
        day("2026-06-01", [("1", "5"), ("2", "5", "2026-06-03")])
        + day("2026-06-02", [("3", "5", "2026-06-01"), ("4", "5", "2026-06-02")])
        + day("2026-06-03", [("4", "6", "2026-06-03")]),
    )
