"""Inputs shared by the jobs: the typed feed, the dimensions and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.fact import build_fact, customer_attributes, product_attributes
from orderflow.operators.feed import type_feed
from orderflow.operators.joins import assert_unique_key, check_dimension
from orderflow.schemas import DEFAULT_RUN_ID, KEY_FIELDS
from orderflow.sources.tables import read_order_feed, read_shop_customers, read_shop_products


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_feed(read_order_feed(spark, data_dir))


def typed_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed without lines that lack a field every fact line has.

    Typing hides from Spark that a missing text stays missing, so the raw fields are tested,
    which lets the scan skip these lines.
    """
    raw = read_order_feed(spark, data_dir)
    for field in [*KEY_FIELDS, "quantity", "unit_price"]:
        raw = raw.where(F.col(field).isNotNull())
    return type_feed(raw)


def customer_dimension(spark: SparkSession, data_dir: str, check_unique: bool = True) -> DataFrame:
    """The customer attributes the fact uses; a snapshot with a repeated id is rejected."""
    dim = customer_attributes(read_shop_customers(spark, data_dir))
    if check_unique:
        assert_unique_key(dim, "customer_id", "shop_customers")
    return dim


def product_dimension(spark: SparkSession, data_dir: str, check_unique: bool = True) -> DataFrame:
    """The product attributes the fact uses; a snapshot with a repeated id is rejected."""
    dim = product_attributes(read_shop_products(spark, data_dir))
    if check_unique:
        assert_unique_key(dim, "product_id", "shop_products")
    return dim


def checked_dimensions(spark: SparkSession, data_dir: str) -> tuple:
    """Customer and product attributes, each checked for repeated ids and for broadcast
    size in one aggregate. Returns (customers, products, (small_customers, small_products))."""
    cust = customer_attributes(read_shop_customers(spark, data_dir))
    prod = product_attributes(read_shop_products(spark, data_dir))
    small = (
        check_dimension(cust, "customer_id", "shop_customers"),
        check_dimension(prod, "product_id", "shop_products"),
    )
    return cust, prod, small


def fact_from_lines(
    spark: SparkSession,
    data_dir: str,
    typed_lines: DataFrame,
    run_id: str = DEFAULT_RUN_ID,
    by_date: bool = False,
) -> DataFrame:
    """The exact-decimal fact over the given typed feed lines."""
    cust, prod, small = checked_dimensions(spark, data_dir)
    return build_fact(typed_lines, cust, prod, run_id, small_dimensions=small, by_date=by_date)


def order_fact(
    spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, by_date: bool = False
) -> DataFrame:
    """The exact-decimal fact over the whole order feed; with ``by_date``, ready to be written
    to a table partitioned by date."""
    return fact_from_lines(spark, data_dir, typed_fact_lines(spark, data_dir), run_id, by_date)

