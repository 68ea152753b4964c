"""Dimension reads from the shop database and table writes to a JDBC warehouse.

Reads name their columns in a sub-query so the database ships only what the fact
uses, and can be split into parallel range reads on a numeric key. Writes batch their
inserts. Credentials come from the caller's properties, never from defaults here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_columns(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    properties: dict,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``SELECT columns FROM table`` over JDBC, optionally as parallel range reads."""
    query = f"(SELECT {', '.join(columns)} FROM {table}) t"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_customers(spark: SparkSession, url: str, properties: dict, **partitioning) -> DataFrame:
    """customer_id, customer_tier and country of the shop's customers table."""
    return read_columns(
        spark, url, "customers", ["customer_id", "customer_tier", "country"], properties,
        **partitioning,
    )


def read_products(spark: SparkSession, url: str, properties: dict, **partitioning) -> DataFrame:
    """product_id, category and unit_cost of the shop's products table."""
    return read_columns(
        spark, url, "products", ["product_id", "category", "unit_cost"], properties,
        **partitioning,
    )


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict,
    mode: str = "append",
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to a JDBC table (created on first use in append mode)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.option("batchsize", str(batch_size)).mode(mode).save()
