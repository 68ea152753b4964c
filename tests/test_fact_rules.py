import decimal
import random

from orderflow.operators.cleaning import clean_lines
from orderflow.operators.dedupe import dedupe_latest
from orderflow.operators.fact import build_fact, publish_fact
from orderflow.operators.quality import fact_profile, rejected_lines
from orderflow.operators.summary import daily_category_sales, publish_summary
from tests import rows as R


def _fact(spark, lines, customers=None, products=None):
    return build_fact(
        R.typed(spark, lines), customers or R.customers(spark), products or R.products(spark)
    )


def test_baseline_two_lines(spark):
    fact = publish_fact(
        _fact(
            spark,
            [
                R.line("1001", "1", customer="1", product="10", qty="2", price="100", channel="web"),
                R.line("1002", "2", customer="2", product="20", qty="1", price="50", channel="app"),
            ],
        )
    )
    got = R.by_key(fact)
    assert (got[1001].gross_revenue, got[1001].gross_margin, got[1001].margin_pct) == (200, 100, 50)
    assert (got[1002].gross_revenue, got[1002].gross_margin, got[1002].margin_pct) == (50, 35, 70)
    assert got[1001].customer_tier == "gold" and got[1002].customer_country == "UK"
    assert fact.columns[:3] == ["order_item_id", "order_id", "order_date"]
    assert len(fact.columns) == 16
    summary = R.by_key(publish_summary(daily_category_sales(_fact(spark, [
        R.line("1001", "1", product="10", qty="2", price="100"),
        R.line("1002", "2", customer="2", product="20", qty="1", price="50"),
    ]))), "product_category")
    assert summary["electronics"].avg_order_value == 200
    assert summary["apparel"].order_count == 1


def test_ids_written_with_decimals_are_one_key(spark):
    fact = _fact(spark, [R.line("1001", "5"), R.line("1001.0", "5.0")])
    assert fact.count() == 1


def test_cleaning_drops_each_defect(spark):
    bad = [
        R.line(None, "1"),
        R.line("2", None),
        R.line("3", "1", date="2026-6-1"),
        R.line("4", "1", customer="n/a"),
        R.line("5", "1", product=None),
        R.line("6", "1", qty="0"),
        R.line("7", "1", qty="-1"),
        R.line("8", "1", price="0"),
        R.line("9", "1", price="-5"),
        R.line("10", "1", price="NaN"),
    ]
    good = [R.line("11", "1", channel=None)]
    typed = R.typed(spark, bad + good)
    assert [r.order_item_id for r in clean_lines(typed).collect()] == [11]
    reasons = {r.order_item_id: r.reason for r in rejected_lines(R.feed(spark, bad + good)).collect()}
    assert reasons == {
        None: "null_order_item_id",
        "2": "null_order_id",
        "3": "null_order_date",
        "4": "null_customer_id",
        "5": "null_product_id",
        "6": "bad_quantity",
        "7": "bad_quantity",
        "8": "bad_unit_price",
        "9": "bad_unit_price",
        "10": "bad_unit_price",
    }


def test_latest_order_id_wins_and_invalid_redelivery_does_not_hide_it(spark):
    lines = [R.line("1001", "5", qty="2"), R.line("1001", "9", qty="3"), R.line("1002", "4"),
             R.line("1002", "8", qty="0")]
    got = R.by_key(_fact(spark, lines))
    assert got[1001].order_id == 9 and got[1001].quantity == 3
    assert got[1002].order_id == 4


def test_ties_on_order_id_pick_the_same_winner_in_any_order(spark):
    lines = [
        R.line("7", "3", product="10", qty="1"),
        R.line("7", "3", product="20", qty="1"),
        R.line("7", "3", product="20", qty="2", channel=None),
        R.line("7", "3", product="20", qty="2", channel="web"),
    ]
    winners = set()
    for seed in range(5):
        shuffled = list(lines)
        random.Random(seed).shuffle(shuffled)
        df = R.typed(spark, shuffled).repartition(3)
        w = dedupe_latest(clean_lines(df)).first()
        winners.add((w.product_id, w.quantity, w.channel))
    assert winners == {(20, 2, "web")}


def test_unmatched_dimensions_keep_the_line(spark):
    got = R.by_key(publish_fact(_fact(spark, [R.line("1", "1", customer="999", product="999")])))
    assert got[1].customer_tier is None and got[1].product_category is None
    assert got[1].gross_margin is None and got[1].margin_pct is None
    assert got[1].gross_revenue == 100


def test_measures_and_rounding(spark):
    products = R.products(spark, [
        (10, "a", decimal.Decimal("60.00")), (11, "b", decimal.Decimal("2.00")),
        (12, "c", decimal.Decimal("3.00")), (13, "d", decimal.Decimal("1.00")),
    ])
    lines = [
        R.line("1", "1", product="10", qty="3", price="100"),
        R.line("2", "2", product="11", qty="1", price="3"),
        R.line("3", "3", product="12", qty="1", price="3"),
        R.line("4", "4", product="13", qty="1", price="0.004"),
        R.line("5", "5", product="13", qty="1", price="1.005"),
    ]
    got = R.by_key(publish_fact(_fact(spark, lines, products=products)))
    assert (got[1].gross_revenue, got[1].gross_margin, got[1].margin_pct) == (300, 120, 40)
    assert got[2].margin_pct == 33.33
    assert got[3].margin_pct == 0.0
    assert got[4].gross_revenue == 0.0 and got[4].margin_pct is None
    assert got[5].gross_revenue == 1.01


def test_average_is_per_line_and_units_stay_exact(spark):
    big = str(2_000_000_000)
    lines = [
        R.line("1", "1", qty="1", price="100"),
        R.line("2", "1", qty="1", price="50"),
        R.line("3", "2", qty=big, price="1"),
        R.line("4", "3", qty=big, price="1"),
    ]
    summary = publish_summary(daily_category_sales(_fact(spark, lines))).first()
    assert summary.order_count == 3
    assert summary.units_sold == 2 + 2 * 2_000_000_000
    fact = _fact(spark, lines[:2])
    assert publish_summary(daily_category_sales(fact)).first().avg_order_value == 75


def test_profile_counts_null_attributes_as_missing(spark):
    customers = R.customers(spark, [(1, None, "US")])
    profile = fact_profile(_fact(spark, [R.line("1", "1"), R.line("2", "2", customer="5")],
                                 customers=customers)).first()
    assert (profile.total_rows, profile.total_columns) == (2, 16)
    assert profile.missing_customer == 2 and profile.missing_product == 0


def test_fact_plan_keeps_work_in_spark(spark):
    fact = _fact(spark, [R.line("1", "1")])
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_each_item_before_and_after_the_shuffle(spark):
    plan = _plan(dedupe_latest(clean_lines(R.typed(spark, [R.line("1", "1"), R.line("1", "2")]))))
    assert plan.count("WindowGroupLimit") >= 1
    assert "Exchange hashpartitioning(order_item_id" in plan


def test_feed_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    from orderflow.plans import inputs

    fact = inputs.order_fact(spark, small_dir)
    plan = _plan(fact.select("order_item_id", "gross_revenue"))
    assert "PushedFilters: [IsNotNull(order_item_id)" in plan
    assert "source_file" not in plan.split("order_feed.parquet")[1].split("\n")[0]


def test_large_dimension_path_splits_hot_customers(spark):
    from orderflow.operators.joins import sampled_hot_keys

    # Made-up lines: customer 1 places half of them.
    lines = [R.line(str(i), str(i), customer="1" if i % 2 else str(2 + i % 3)) for i in range(400)]
    typed = R.typed(spark, lines)
    customers = R.customers(spark, [(1, "gold", "US"), (2, "silver", "UK"), (3, None, "DE")])
    # Customers 2, 3 and 4 hold about 17% each, customer 1 half.
    assert sampled_hot_keys(typed, "customer_id", share=0.3, fraction=1.0) == [1]
    small = build_fact(typed, customers, R.products(spark))
    large = build_fact(typed, customers, R.products(spark), max_broadcast_rows=0)
    assert sorted(large.collect()) == sorted(small.collect())
    plan = large._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan


def test_top_k_reports_limit_each_group_before_the_shuffle(spark):
    from orderflow.operators.reports import top_customers_per_country

    fact = _fact(spark, [R.line(str(i), str(i), customer=str(1 + i % 2)) for i in range(20)])
    plan = _plan(top_customers_per_country(fact))
    assert "WindowGroupLimit" in plan


def test_repeated_dimension_ids_reject_the_snapshot(spark):
    import pytest

    from orderflow.operators.joins import check_dimension

    customers = R.customers(spark, [(1, "gold", "US"), (1, "silver", "UK"), (2, None, None)])
    with pytest.raises(ValueError, match="customer_id 1 occurs 2 times"):
        check_dimension(customers, "customer_id", "shop_customers")
    assert check_dimension(R.customers(spark), "customer_id", "shop_customers") is True
    assert check_dimension(R.customers(spark), "customer_id", "shop_customers", 1) is False
