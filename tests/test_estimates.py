"""Approximate, sampled, generated and learned results against exact answers and bounds."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.operators import baskets, reports, sketches, synth
from orderflow.operators.components import connected_components
from orderflow.operators.ranking import bucket_starts, global_positions
from orderflow.plans import inputs, synth_jobs
from orderflow.sources.tables import read_order_feed, read_shop_customers, read_shop_products


@pytest.fixture(scope="module")
def fact(spark, mid_dir):
    return inputs.order_fact(spark, mid_dir).cache()


def _within(est, exact):
    return abs(est - exact) <= max(0.15 * exact, 2)


def test_approx_distinct_orders_within_bounds(fact):
    est = {tuple(r[:3]): r[3] for r in sketches.approx_distinct_orders(fact).collect()}
    exact = {
        tuple(r[:3]): r[3]
        for r in fact.groupBy("order_date", "product_category", "customer_country")
        .agg(F.count_distinct("order_id")).collect()
    }
    assert est.keys() == exact.keys()
    close = sum(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_approx_distinct_customers_within_bounds(fact):
    est = {tuple(r[:2]): r[2] for r in sketches.approx_distinct_customers_daily(fact).collect()}
    exact = {
        tuple(r[:2]): r[2]
        for r in fact.groupBy("order_date", "channel").agg(F.count_distinct("customer_id")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


def test_quantiles_are_values_with_ranks_near_the_target(fact):
    values = {}
    for r in fact.select("product_category", F.col("gross_revenue").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    for row in sketches.approx_revenue_quantiles(fact).collect():
        vals = sorted(values[row.product_category])
        n = len(vals)
        assert row.lines == n and row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_exact(fact):
    counts = Counter(r[0] for r in fact.select("product_id").collect())
    n = sum(counts.values())
    got = {r.product_id: r.est_lines for r in sketches.heavy_hitter_products(fact).collect()}
    assert set(got) == {p for p, c in counts.items() if c >= 0.01 * n}
    assert all(got[p] == counts[p] for p in got)


def test_stratified_sample_rates_and_repeatability(fact):
    sample = sketches.stratified_sample(fact, "order_item_id", 0.01, 42)
    again = sketches.stratified_sample(fact.repartition(7), "order_item_id", 0.01, 42)
    assert sorted(r[0] for r in sample.select("order_item_id").collect()) == sorted(
        r[0] for r in again.select("order_item_id").collect()
    )
    sizes = Counter(r[0] for r in fact.select("product_category").collect())
    picked = Counter(r[0] for r in sample.select("product_category").collect())
    for cat, n in sizes.items():
        assert abs(picked.get(cat, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def test_components_match_union_find(spark, fact):
    pairs = baskets.basket_pairs(fact, 3)
    edges = [(r.product_a, r.product_b) for r in pairs.collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {node: find(node) for node in parent}
    got = {r.node: r.component_id for r in connected_components(pairs, "product_a", "product_b").collect()}
    assert got == expected
    chain = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (10, 11)], "a long, b long")
    comp = {r.node: (r.component_id, r.component_size) for r in connected_components(chain, "a", "b").collect()}
    assert comp[5] == (1, 5) and comp[11] == (10, 2)


def test_basket_pairs_count_repeated_lines_once(spark):
    fact = spark.createDataFrame(
        [(o, p) for o in range(1, 4) for p in (1, 2, 2)] + [(9, 1)], "order_id long, product_id long"
    )
    got = baskets.basket_pairs(fact, 3).collect()
    assert [(r.product_a, r.product_b, r.orders_together) for r in got] == [(1, 2, 3)]
    assert got[0].support == pytest.approx(3 / 4)
    assert got[0].lift == pytest.approx((3 / 4) / ((4 / 4) * (3 / 4)))


def test_global_positions_match_a_sort(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    positioned, total = global_positions(df, [F.col("k").asc()], "pos", partitions=5)
    assert total == 1000
    assert sorted((r.pos, r.k) for r in positioned.collect()) == [(i, i) for i in range(1000)]


def test_rfm_buckets_like_ntile(spark, fact):
    got = {r.customer_id: (r.r, r.f, r.m) for r in reports.rfm_scores(fact).collect()}
    base = reports.customer_lifetime_value(fact).collect()
    n = len(base)
    as_of = dt.date(2026, 6, 30)

    def ntile(keys):
        order = sorted(base, key=keys)
        small, large = divmod(n, 5)
        out, i = {}, 0
        for b in range(5):
            size = small + (1 if b < large else 0)
            for row in order[i:i + size]:
                out[row.customer_id] = 5 - b
            i += size
        return out

    r = ntile(lambda x: ((as_of - x.last_order_date).days, x.customer_id))
    f = ntile(lambda x: (-x.orders, x.customer_id))
    m = ntile(lambda x: (-x.gross_revenue, x.customer_id))
    assert got == {c: (r[c], f[c], m[c]) for c in got}


def test_generated_lines_follow_the_stated_distributions(spark, mid_dir):
    customers = read_shop_customers(spark, mid_dir)
    products = read_shop_products(spark, mid_dir)
    lines = synth.generate_order_lines(spark, customers, products, n=5000, day="2026-07-01",
                                       id_offset=100, seed=3)
    rows = lines.collect()
    assert len(rows) == 5000
    assert sorted(r.order_item_id for r in rows) == list(range(101, 5101))
    assert all(101 <= r.order_id <= 100 + 5000 // 3 for r in rows)
    assert all(1 <= r.quantity <= 10 for r in rows)
    ids = {r.customer_id for r in customers.select("customer_id").collect()}
    assert all(r.customer_id in ids for r in rows)
    prices = {r.product_id: float(r.list_price) for r in products.where("list_price IS NOT NULL").collect()}
    assert all(round(prices[r.product_id] * 0.8, 2) - 0.01 <= r.unit_price
               <= round(prices[r.product_id] * 1.05, 2) + 0.01 for r in rows)
    share = Counter(r.channel for r in rows)
    bound = 3 * math.sqrt((1 / 3) * (2 / 3) / 5000) + 1 / 5000
    assert all(abs(share[c] / 5000 - 1 / 3) <= bound for c in ("web", "mobile", "store"))
    spark.conf.set("spark.default.parallelism", "3")
    again = synth.generate_order_lines(spark, customers, products.repartition(5), n=5000,
                                       day="2026-07-01", id_offset=100, seed=3)
    assert sorted(again.collect()) == sorted(rows)


def test_defect_rates(spark, mid_dir):
    out = synth_jobs.inject_defects(spark, mid_dir).collect()
    n = len(out)
    rates = {
        "neg": sum(r.quantity < 0 for r in out) / n,
        "price": sum(r.unit_price <= 0 for r in out) / n,
        "cust": sum(r.customer_id is None for r in out) / n,
        "prod": sum(r.product_id is None for r in out) / n,
    }
    for key, p in (("neg", 0.01), ("price", 0.01), ("cust", 0.005), ("prod", 0.005)):
        assert abs(rates[key] - p) <= 3 * math.sqrt(p * (1 - p) / n) + 1 / n
    assert len({r.order_item_id for r in out}) == n
    assert all(r.unit_price == 0 or -100 <= r.unit_price <= -1 for r in out if r.unit_price <= 0)


def test_duplicates_law(spark, mid_dir):
    raw = read_order_feed(spark, mid_dir).select(*synth.RAW_FEED_COLUMNS)
    before = Counter(tuple(r) for r in raw.collect())
    after = Counter(tuple(r) for r in synth.inject_duplicates(raw, 0.01, 7).collect())
    n = sum(before.values())
    added = after - before
    assert sum(added.values()) == n // 100
    assert all(after[k] >= before[k] for k in before)
    repartitioned = Counter(
        tuple(r) for r in synth.inject_duplicates(raw.repartition(5), 0.01, 7).collect()
    )
    assert repartitioned == after


def test_duplicates_with_one_line_holding_a_third_of_the_rows(spark):
    # Made-up feed lines: one line repeated 1,000 times among 2,000 distinct lines.
    hot = ("7", "7", "2026-06-01", "1", "10", "1", "9.99", None)
    rows = [hot] * 1000 + [(str(i), "1", "2026-06-01", "1", "10", "1", "1.0", "web") for i in range(2000)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in synth.RAW_FEED_COLUMNS))
    for fraction, seed in ((0.01, 7), (0.4, 3), (0.9, 1)):
        out = Counter(tuple(r) for r in synth.inject_duplicates(df, fraction, seed).collect())
        before = Counter(rows)
        added = out - before
        assert sum(added.values()) == int(fraction * len(rows))
        assert all(out[key] >= before[key] for key in before)


def test_components_follow_long_chains_and_cycles(spark):
    chain = [(i, i + 1) for i in range(1, 150)]
    ring = [(1000 + i, 1000 + (i + 1) % 30) for i in range(30)]
    edges = spark.createDataFrame([*chain, *ring, (5000, 5000), (7, None)], "a bigint, b bigint")
    got = {r.node: (r.component_id, r.component_size) for r in connected_components(edges, "a", "b").collect()}
    assert {got[i] for i in range(1, 151)} == {(1, 150)}
    assert {got[1000 + i] for i in range(30)} == {(1000, 30)}
    assert got[5000] == (5000, 1)
    assert len(got) == 181


@pytest.mark.parametrize("total,expected", [(0, []), (3, [1, 2]), (5, [1, 2, 3, 4]), (12, [3, 6, 8, 10])])
def test_bucket_starts_split_evenly(spark, total, expected):
    rows = spark.range(total).select((F.lit(total) - F.col("id")).alias("down"), "id")
    starts = bucket_starts(rows, [F.col("down").desc()], 5)
    assert [r.id for r in starts] == expected
