"""Seeded generation of order lines and of the feed's typical defects, for testing.

Every random choice is a hash draw of (seed, row key, purpose), so the same inputs and
seed give the same rows however Spark partitions the work. Lines reference existing
customers and products through a dense index (0..n-1) built with distributed ranking,
not by collecting the dimension ids.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.draws import uniform, uniform_int
from orderflow.operators.joins import DEFAULT_BROADCAST_ROWS, left_join_dimension
from orderflow.operators.ranking import global_positions, global_running_sum
from orderflow.schemas import ORDER_LINE_COLUMNS, RAW_FEED_COLUMNS

# Sales channels of generated lines, each drawn with equal probability.
CHANNELS = ["web", "mobile", "store"]


def generate_order_lines(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    n: int = 5000,
    day: str = "2026-07-01",
    id_offset: int = 0,
    seed: int = 42,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Exactly ``n`` order lines of ``day`` with item ids ``id_offset+1 .. id_offset+n``.

    Order ids are uniform over ``id_offset+1 .. id_offset+n//3``; customers uniform over
    ``customers``; products uniform over products with a list price; quantity uniform
    1-10; unit price the list price times a uniform factor in [0.8, 1.05], to cents;
    channel uniform over web, mobile and store.
    """
    cust, n_cust = global_positions(
        customers.select("customer_id"), [F.col("customer_id").asc()], "_ci"
    )
    prod, n_prod = global_positions(
        products.where(F.col("list_price").isNotNull()).select("product_id", "list_price"),
        [F.col("product_id").asc()],
        "_pi",
    )
    if n_cust == 0 or n_prod == 0:
        raise ValueError("order lines need at least one customer and one priced product")
    rid = F.col("id")
    lines = spark.range(n).select(
        (F.lit(id_offset) + rid + 1).cast("bigint").alias("order_item_id"),
        (F.lit(id_offset) + uniform_int(seed, "order", 1, max(n // 3, 1), rid)).alias("order_id"),
        F.lit(day).cast("date").alias("order_date"),
        uniform_int(seed, "customer", 0, n_cust - 1, rid).alias("_ci"),
        uniform_int(seed, "product", 0, n_prod - 1, rid).alias("_pi"),
        uniform_int(seed, "quantity", 1, 10, rid).cast("int").alias("quantity"),
        (F.lit(0.8) + F.lit(0.25) * uniform(seed, "price", rid)).alias("_factor"),
        F.element_at(
            F.array(*[F.lit(c) for c in CHANNELS]), uniform_int(seed, "channel", 1, 3, rid).cast("int")
        ).alias("channel"),
    )
    lines = left_join_dimension(lines, cust.select("_ci", "customer_id"), "_ci", max_broadcast_rows)
    lines = left_join_dimension(
        lines, prod.select("_pi", "product_id", "list_price"), "_pi", max_broadcast_rows
    )
    price = F.round(F.col("list_price").cast("double") * F.col("_factor"), 2)
    return lines.withColumn("unit_price", price).select(*ORDER_LINE_COLUMNS)


def inject_defects(
    lines: DataFrame,
    seed: int = 7,
    negate_quantity: float = 0.01,
    bad_price: float = 0.01,
    null_customer: float = 0.005,
    null_product: float = 0.005,
    key: str = "order_item_id",
) -> DataFrame:
    """Corrupt typed lines independently at fixed rates, keyed by ``key``.

    Quantity is negated; unit price becomes 0 or a negative amount in [-100, -1] with
    two decimals; customer or product id becomes NULL. Other columns are unchanged.
    """
    k = F.col(key)
    price_draw = uniform(seed, "price_value", k)
    bad = F.when(uniform(seed, "price_zero", k) < 0.5, F.lit(0.0)).otherwise(
        -F.round(F.lit(1.0) + F.lit(99.0) * price_draw, 2)
    )
    replaced = {
        "quantity": F.when(
            uniform(seed, "negate_quantity", k) < negate_quantity, -F.col("quantity")
        ).otherwise(F.col("quantity")),
        "unit_price": F.when(uniform(seed, "bad_price", k) < bad_price, bad).otherwise(
            F.col("unit_price").cast("double")
        ),
        "customer_id": F.when(
            uniform(seed, "null_customer", k) >= null_customer, F.col("customer_id")
        ),
        "product_id": F.when(uniform(seed, "null_product", k) >= null_product, F.col("product_id")),
    }
    return lines.select(*[replaced.get(c, F.col(c)).alias(c) for c in ORDER_LINE_COLUMNS])


def inject_duplicates(
    lines: DataFrame, fraction: float = 0.01, seed: int = 7, columns: list[str] | None = None
) -> DataFrame:
    """Append exact copies of ``floor(fraction * n)`` distinct row positions.

    Identical rows are interchangeable, so rows are drawn by content: each distinct
    content gets a hash draw, contents are taken in draw order until their copies reach
    the target, and the content at the boundary contributes only the copies still
    missing. Identical rows are folded map-side first, so a content repeated a very
    large number of times is one row until its copies are taken back from the input
    with a semi-join; only contents under a draw threshold slightly above the fraction
    are ranked.
    """
    cols = columns or RAW_FEED_COLUMNS
    spark = lines.sparkSession
    base = lines.select(*cols)
    n = base.count()
    k = int(math.floor(fraction * n))
    if k == 0:
        return base
    draw = uniform(seed, "duplicate", *[F.col(c) for c in cols])
    folded = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_draw", draw)
    p = k / n
    threshold = min(1.0, p + 6 * math.sqrt(p * (1 - p) / n) + 20.0 / n)
    candidates = folded.where(F.col("_draw") < F.lit(threshold))
    if (candidates.agg(F.sum("_copies")).first()[0] or 0) < k:
        candidates = folded
    order = [F.col("_draw").asc()] + [F.col(c).asc_nulls_first() for c in cols]
    ranked, _ = global_running_sum(candidates, order, "_copies", "_upto")
    whole = ranked.where(F.col("_upto") <= k).select(*cols)
    same = [base[c].eqNullSafe(whole[c]) for c in cols]
    copies = base.join(whole, same, "left_semi")
    edge = ranked.where((F.col("_upto") > k) & (F.col("_upto") - F.col("_copies") < k)).first()
    if edge is not None:
        missing = k - (edge["_upto"] - edge["_copies"])
        extra = spark.range(missing).select(
            *[F.lit(edge[c]).cast(base.schema[c].dataType).alias(c) for c in cols]
        )
        copies = copies.unionByName(extra)
    return base.unionByName(copies)
