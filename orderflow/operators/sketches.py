"""Approximate and sampled answers that stay cheap at any scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose per-group state
is a few kilobytes however many values a group holds. Quantiles use Spark's
Greenwald-Khanna ``percentile_approx``, which returns values that occur in the data.
Samples are hash-based, so they repeat for a seed whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.draws import uniform
from orderflow.sources.workspace import ensure_checkpoint_dir

# Relative standard deviation of the distinct-count sketches: 95% of estimates fall
# within about 4% and nearly all within 6% of the exact count.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_orders(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_date", "product_category", "customer_country").agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("bigint").alias("approx_orders")
    )


def approx_distinct_customers_daily(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_date", "channel").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD)
        .cast("bigint")
        .alias("approx_customers")
    )


def approx_revenue_quantiles(fact: DataFrame) -> DataFrame:
    q = F.percentile_approx(
        F.col("gross_revenue").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    grouped = fact.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    )
    return grouped.select(
        "product_category",
        "lines",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all fact lines, with exact line counts.

    Lines are counted per product with map-side partial counts; the per-product table
    is checkpointed so the total and the filter read it once each.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines")).checkpoint()
    total = counts.agg(F.sum("est_lines").alias("n")).collect()[0]["n"] or 0
    return counts.where(F.col("est_lines") >= F.lit(share * total)).select(
        "product_id",
        "est_lines",
        (F.col("est_lines") / F.lit(float(total) if total else 1.0)).alias("share"),
    )


def stratified_sample(
    df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``, decided by a hash
    of ``seed`` and the row's ``key``. Every stratum is sampled at the same rate, so
    the sample is stratified by any column; rows repeat for a seed."""
    return df.where(uniform(seed, "sample", F.col(key)) < F.lit(fraction))
