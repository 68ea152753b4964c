"""Small input tables built inside the tests. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from orderflow.operators.feed import type_feed

FEED_SCHEMA = (
    "order_item_id string, order_id string, order_date string, customer_id string, "
    "product_id string, quantity string, unit_price string, channel string, "
    "source_file string, received_at timestamp"
)
CUSTOMER_SCHEMA = "customer_id bigint, customer_tier string, country string"
PRODUCT_SCHEMA = "product_id bigint, category string, unit_cost decimal(10,2)"

T0 = dt.datetime(2026, 6, 2, 1, 0, 0)
FILE = "landing/orders/dt=2026-06-01/orders_000_01.csv"


def line(item, order, date="2026-06-01", customer="1", product="10", qty="1", price="100",
         channel="web", source=FILE, received=T0):
    return (item, order, date, customer, product, qty, price, channel, source, received)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def typed(spark, rows):
    return type_feed(feed(spark, rows))


def customers(spark, rows=None):
    rows = rows if rows is not None else [(1, "gold", "US"), (2, "silver", "UK")]
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def products(spark, rows=None):
    import decimal

    rows = rows if rows is not None else [
        (10, "electronics", decimal.Decimal("50.00")),
        (20, "apparel", decimal.Decimal("15.00")),
    ]
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)


def by_key(df, key="order_item_id"):
    return {r[key]: r for r in df.collect()}


def col_values(df, name):
    return [r[name] for r in df.orderBy(F.col(name)).collect()]
