"""Reading the shop's tables from a folder of Parquet files.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Readers only name the
columns they need, so Spark prunes the scan and pushes filters down to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_FEED = "order_feed"
SHOP_CUSTOMERS = "shop_customers"
SHOP_CUSTOMERS_HISTORY = "shop_customers_history"
SHOP_PRODUCTS = "shop_products"
RUN_EVENTS = "run_events"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order lines as delivered: eight text fields plus source_file and received_at."""
    return read_table(spark, base_dir, ORDER_FEED)


def read_shop_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SHOP_CUSTOMERS)


def read_customer_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated snapshots of the customer table: customer_id, snapshot_date, tier and country."""
    return read_table(spark, base_dir, SHOP_CUSTOMERS_HISTORY)


def read_shop_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SHOP_PRODUCTS)


def read_run_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RUN_EVENTS)
