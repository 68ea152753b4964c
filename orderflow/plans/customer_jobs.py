"""Jobs that hand customer data on to others.

Each job takes ``(spark, data_dir)`` and writes below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.accounts import mask_customer_table, mask_id
from orderflow.operators.fact import publish_fact
from orderflow.plans import inputs
from orderflow.sources.tables import SHOP_CUSTOMERS, read_shop_customers, table_path
from orderflow.sources.workspace import new_run_dir


def mask_customers(
    spark: SparkSession, data_dir: str, secret: str = "change me for real data"
) -> DataFrame:
    """A copy of the order fact and the customer table in which masks stand for customers.

    The same secret gives the same masks, so copies made at different times fit together.
    Signup dates, countries and tiers stay as they are. Returns the stored fact.
    """
    out_dir = new_run_dir(spark, "masked-copy")
    customers = mask_customer_table(read_shop_customers(spark, data_dir), secret)
    customers.write.parquet(table_path(out_dir, SHOP_CUSTOMERS))
    fact = publish_fact(inputs.order_fact(spark, data_dir))
    fact_path = table_path(out_dir, "order_fact")
    fact.withColumn("customer_id", mask_id(F.col("customer_id"), secret)).write.parquet(fact_path)
    return spark.read.parquet(fact_path)
