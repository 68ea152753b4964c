"""Test-data jobs: generated order lines and the feed's defects injected at known rates.

Each job takes ``(spark, data_dir)`` and reads the shop's tables, so generated lines
reference real customers and products and defects are injected into real lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import synth
from orderflow.operators.cleaning import clean_lines
from orderflow.operators.dedupe import dedupe_latest
from orderflow.operators.feed import publish_lines
from orderflow.plans import inputs
from orderflow.schemas import ORDER_LINE_COLUMNS, RAW_FEED_COLUMNS
from orderflow.sources.tables import read_order_feed, read_shop_customers, read_shop_products


def generate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """5,000 seeded order lines for 2026-07-01 over the shop's customers and products."""
    return synth.generate_order_lines(
        spark,
        read_shop_customers(spark, data_dir),
        read_shop_products(spark, data_dir),
        n=5000,
        day="2026-07-01",
        id_offset=0,
        seed=42,
    )


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated feed lines with typical defects injected (seed 7)."""
    latest = dedupe_latest(clean_lines(inputs.typed_feed(spark, data_dir)))
    return synth.inject_defects(publish_lines(latest, ORDER_LINE_COLUMNS), seed=7)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed's text lines plus exact copies of one percent of them (seed 7)."""
    raw = read_order_feed(spark, data_dir).select(*RAW_FEED_COLUMNS)
    return synth.inject_duplicates(raw, fraction=0.01, seed=7)
