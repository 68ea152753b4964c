"""Delivered CSV files with unusual headers, folders and values."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderflow.functions.parsing import parse_int, parse_iso_date, parse_long, path_date
from orderflow.operators.reports import category_country_rollup, tier_revenue_share
from orderflow.sources.csv_feed import read_feed_csv, set_aside_undated, write_feed_csv
from tests import rows as R


def _file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)


def test_columns_are_taken_by_name(spark, scratch):
    _file(
        scratch, "a.csv",
        "order_id,note,order_item_id,customer_id,order_date,product_id,channel,unit_price,quantity\n"
        "7,x,1,5,2026-06-01,10,web,2.5,3\n",
    )
    row = read_feed_csv(spark, scratch).first()
    assert (row.order_item_id, row.order_id, row.quantity, row.unit_price) == ("1", "7", "3", "2.5")
    _file(os.path.join(scratch, "b"), "b.csv", "order_id,order_item_id\n1,2\n")
    with pytest.raises(ValueError, match="lacks order_date"):
        read_feed_csv(spark, os.path.join(scratch, "b"))


def test_undated_files_are_set_aside_whole(spark, scratch):
    undated = "landing/orders/manual_upload/x.csv"
    feed = R.feed(spark, [R.line("1", "1"), R.line("2", "1", source=undated), R.line("junk", None, source=undated)])
    got = set_aside_undated(feed, os.path.join(scratch, "aside"))
    assert sorted(r.order_item_id for r in got.collect()) == ["2", "junk"]


def test_numbers_truncate_and_dates_are_strict(spark):
    texts = spark.createDataFrame([("5.9999999999999999999",), ("-5.9999999999999999999",), ("2026-06-01\n",), ("2026-06-01",)], "t string")
    got = texts.select(parse_long("t"), parse_int("t"), parse_iso_date("t")).collect()
    assert [tuple(r) for r in got] == [(5, 5, None), (-5, -5, None), (None, None, None), (None, None, dt.date(2026, 6, 1))]


def test_a_day_without_revenue_has_no_shares(spark):
    fact = spark.createDataFrame([(1, "gold", 0.0)], "order_date int, customer_tier string, gross_revenue double")
    assert tier_revenue_share(fact.withColumn("gross_revenue", F.col("gross_revenue").cast("decimal(18,2)"))).first().share is None


def test_a_path_is_searched_once_for_its_date(spark):
    dated = R.feed(spark, [R.line("1", "1")]).select(path_date("source_file").alias("day"))
    assert dated.first().day == dt.date(2026, 6, 1)
    assert dated._jdf.queryExecution().analyzed().toString().count("regexp_extract") == 1


def test_rollup_counts_an_order_once_in_each_group(spark):
    fact = spark.createDataFrame(
        [(1, "books", "US"), (1, "books", "UK"), (1, "books", "US"), (1, None, "US"), (2, "books", None), (None, "books", "US")],
        "order_id int, product_category string, customer_country string",
    ).withColumns({"quantity": F.lit(1), "gross_revenue": F.lit("2.50").cast("decimal(18,2)")})
    rolled = category_country_rollup(fact)
    got = {tuple(r)[:3]: (r.units_sold, r.gross_revenue, r.orders) for r in rolled.collect()}
    assert got == {
        (2, "books", "US"): (3, 7.5, 1), (2, "books", "UK"): (1, 2.5, 1), (2, None, "US"): (1, 2.5, 1),
        (2, "books", None): (1, 2.5, 1), (1, "books", None): (5, 12.5, 2), (1, None, None): (1, 2.5, 1),
        (0, None, None): (6, 15.0, 2),
    }
    # no aggregate keeps the order ids of a group
    plan = rolled._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Aggregate" in step and "order_id" in step]


def test_an_exported_day_has_few_files(spark, scratch):
    lines = R.feed(spark, [R.line(str(i), "1") for i in range(40)]).repartition(8)
    write_feed_csv(lines.withColumn("dt", path_date("source_file")), scratch)
    files = [name for name in os.listdir(os.path.join(scratch, "dt=2026-06-01")) if name.endswith(".csv")]
    assert len(files) == 1
