"""Market-basket analysis: product pairs bought together and product families.

Pairs come from the a-priori rule: a pair can only appear in ``min_orders`` baskets if
both products do, so baskets are first cut down to their frequent products and only
those pairs are formed, with a self-join on order_id. The join is keyed by order, so
adaptive execution can split an oversized basket across tasks.

Product families are the connected components of the pair graph (``components``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.joins import DEFAULT_BROADCAST_ROWS, left_join_dimension
from orderflow.sources.workspace import ensure_checkpoint_dir


def basket_pairs(fact: DataFrame, min_orders: int = 3) -> DataFrame:
    ensure_checkpoint_dir(fact.sparkSession)
    baskets = fact.select("order_id", "product_id").distinct().checkpoint()
    total = baskets.select("order_id").distinct().count()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = support.where(F.col("_orders") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    share_a = frequent.select(
        F.col("product_id").alias("product_a"), (F.col("_orders") / F.lit(total)).alias("_sa")
    )
    share_b = frequent.select(
        F.col("product_id").alias("product_b"), (F.col("_orders") / F.lit(total)).alias("_sb")
    )
    joined = left_join_dimension(pairs, share_a, "product_a", DEFAULT_BROADCAST_ROWS)
    joined = left_join_dimension(joined, share_b, "product_b", DEFAULT_BROADCAST_ROWS)
    support_col = F.col("orders_together") / F.lit(float(total))
    return joined.select(
        "product_a",
        "product_b",
        "orders_together",
        support_col.alias("support"),
        (support_col / (F.col("_sa") * F.col("_sb"))).alias("lift"),
    )
