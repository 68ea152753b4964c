"""The order-line fact: clean, deduplicated lines enriched with customer and product
attributes, revenue and margin.

Money stays exact: unit_price is the decimal the feed text spells, revenue and margin
are rounded to cents half away from zero, and margin_pct is the rounded margin over the
rounded revenue, times 100, rounded to 2 places with exact integer division.
:func:`publish_fact` turns the decimals into the published doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import cents_ratio_2dp, round2, to_cents
from orderflow.operators.cleaning import clean_lines
from orderflow.operators.dedupe import dedupe_latest
from orderflow.operators.joins import (
    DEFAULT_BROADCAST_ROWS,
    fits_broadcast,
    left_join_dimension,
    sampled_hot_keys,
)
from orderflow.schemas import DEFAULT_RUN_ID, FACT_COLUMNS, FACT_MONEY_COLUMNS

COST_DECIMAL = "decimal(20,6)"


def customer_attributes(customers: DataFrame) -> DataFrame:
    """customer_id, customer_tier and country exactly as stored."""
    return customers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("customer_tier"),
        F.col("country"),
    )


def product_attributes(products: DataFrame) -> DataFrame:
    """product_id, category and unit_cost exactly as stored (cost kept exact)."""
    return products.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("category"),
        F.col("unit_cost").cast(COST_DECIMAL).alias("unit_cost"),
    )


def add_measures(df: DataFrame) -> DataFrame:
    """gross_revenue, gross_margin and margin_pct from quantity, unit_price and unit_cost."""
    revenue = round2(F.col("quantity") * F.col("unit_price"))
    margin = round2(F.col("quantity") * (F.col("unit_price") - F.col("unit_cost")))
    return (
        df.withColumn("gross_revenue", revenue)
        .withColumn("gross_margin", margin)
        .withColumn(
            "margin_pct",
            cents_ratio_2dp(to_cents(F.col("gross_margin")), to_cents(F.col("gross_revenue")), 100),
        )
    )


def enrich(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    run_id: str = DEFAULT_RUN_ID,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_customers: Sequence | None = None,
    carry: Sequence[str] = (),
    small_dimensions: tuple[bool, bool] | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Left-join the dimensions to deduplicated lines and compute the measures.

    ``carry`` names extra line columns kept after the fact columns;
    ``small_dimensions`` passes earlier broadcast size checks of (customers, products).
    With ``by_date`` the rows of a date lie together, ready for a table partitioned by it.
    """
    cust = customer_attributes(customers).withColumnRenamed("country", "customer_country")
    small_cust, small_prod = small_dimensions or (None, None)
    if by_date:
        small_cust = fits_broadcast(customers, max_broadcast_rows) if small_cust is None else small_cust
        small_prod = fits_broadcast(products, max_broadcast_rows) if small_prod is None else small_prod
        if not (small_cust and small_prod):
            small = (small_cust, small_prod)
            fact = enrich(
                lines, customers, products, run_id, max_broadcast_rows, hot_customers, carry, small
            )
            return fact.hint("rebalance", "order_date")
        # lines are less than half as wide as fact rows, and broadcasts leave them where they are
        lines = lines.hint("rebalance", "order_date")
    joined = left_join_dimension(
        lines, cust, "customer_id", max_broadcast_rows, hot_keys=hot_customers, small=small_cust
    )
    return add_products(joined, products, run_id, max_broadcast_rows, carry, small_prod)


def add_products(
    lines: DataFrame,
    products: DataFrame,
    run_id: str = DEFAULT_RUN_ID,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    carry: Sequence[str] = (),
    small_products: bool | None = None,
) -> DataFrame:
    """The fact from lines that already have customer_tier and customer_country."""
    prod = product_attributes(products).withColumnRenamed("category", "product_category")
    joined = left_join_dimension(lines, prod, "product_id", max_broadcast_rows, small=small_products)
    return (
        add_measures(joined)
        .withColumn("etl_run_id", F.lit(run_id))
        .select(*FACT_COLUMNS, *carry)
    )


def build_fact(
    typed_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    run_id: str = DEFAULT_RUN_ID,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_customers: Sequence | None = None,
    small_dimensions: tuple[bool, bool] | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Typed feed lines to the fact: clean, keep the latest per item, enrich.

    Lines dated other than their file's day stay in the fact. The result keeps exact
    decimals; see :func:`publish_fact`. ``by_date`` is as in :func:`enrich`.
    """
    latest = dedupe_latest(clean_lines(typed_lines))
    small_cust = small_dimensions[0] if small_dimensions else None
    if small_cust is None:
        small_cust = fits_broadcast(customers, max_broadcast_rows)
    if not small_cust and hot_customers is None:
        # A customer table too large to broadcast: split off the heaviest buyers (such as
        # a bulk account), found from a sample of the feed before any shuffle.
        hot_customers = sampled_hot_keys(typed_lines, "customer_id")
    small_prod = small_dimensions[1] if small_dimensions else None
    small_dimensions = (small_cust, small_prod)
    return enrich(
        latest,
        customers,
        products,
        run_id,
        max_broadcast_rows,
        hot_customers,
        small_dimensions=small_dimensions,
        by_date=by_date,
    )


def publish_fact(fact: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The fact with its published types: money columns as doubles."""
    cols = []
    for name in list(FACT_COLUMNS) + list(extra):
        if name in FACT_MONEY_COLUMNS:
            cols.append(F.col(name).cast("double").alias(name))
        else:
            cols.append(F.col(name))
    return fact.select(*cols)
