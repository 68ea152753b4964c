"""Jobs on how customers, prices and reported months changed over time.

Each job takes ``(spark, data_dir)``. The ``*_SQL`` constants restate results in DuckDB SQL
for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import customer_history
from orderflow.operators.cleaning import clean_lines
from orderflow.operators.dedupe import dedupe_latest
from orderflow.operators.fact import add_products, publish_fact
from orderflow.operators.joins import fits_broadcast, left_join_dimension, sampled_hot_keys
from orderflow.operators.restatement import month_close_changes
from orderflow.plans import inputs
from orderflow.plans.oracle import FACT_CTES, TYPED_FEED_CTE, clean_cte
from orderflow.sources.tables import read_customer_snapshots, read_shop_customers


def fact_with_past_customers(spark: SparkSession, data_dir: str, by_date: bool = False) -> DataFrame:
    """The exact-decimal fact with each customer's tier and country of the order date.

    With ``by_date`` the rows of a date lie together, ready for a table partitioned by it.
    """
    snapshots = read_customer_snapshots(spark, data_dir)
    dates = customer_history.snapshot_dates(snapshots)
    lines = dedupe_latest(clean_lines(inputs.typed_fact_lines(spark, data_dir)))
    dated = lines.withColumn(
        "snapshot_date", customer_history.snapshot_of(F.col("order_date"), dates)
    )
    known = customer_history.one_row_each(snapshots).withColumnRenamed("country", "customer_country")
    small = fits_broadcast(known)
    hot = None if small else sampled_hot_keys(inputs.typed_feed(spark, data_dir), "customer_id")
    products = inputs.product_dimension(spark, data_dir)
    small_products = fits_broadcast(products)
    if by_date and small and small_products:
        # the fewer columns, the cheaper; broadcasts leave the lines where they are
        dated = dated.hint("rebalance", "order_date")
    joined = left_join_dimension(
        dated, known, ["customer_id", "snapshot_date"], hot_keys=hot, small=small
    )
    if by_date and not small and small_products:
        joined = joined.hint("rebalance", "order_date")
    fact = add_products(joined, products, small_products=small_products)
    return fact.hint("rebalance", "order_date") if by_date and not small_products else fact


def point_in_time_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact with customer attributes as they stood on the order date.

    An order from before the first snapshot, or of a customer whom the snapshot of its date
    lacks, has neither tier nor country.
    """
    return publish_fact(fact_with_past_customers(spark, data_dir))


ONE_SNAPSHOT_ROW_SQL = """SELECT customer_id, snapshot_date, customer_tier, country
  FROM shop_customers_history
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date
    ORDER BY customer_tier DESC NULLS LAST, country DESC NULLS LAST) = 1"""

PAST_FACT_CTES = f"""{FACT_CTES},
snapshots AS ({ONE_SNAPSHOT_ROW_SQL}),
past_fact AS (
  SELECT f.* REPLACE (h.customer_tier AS customer_tier, h.country AS customer_country)
  FROM fact f
  ASOF LEFT JOIN (SELECT DISTINCT snapshot_date FROM snapshots) s ON f.order_date >= s.snapshot_date
  LEFT JOIN snapshots h ON h.customer_id = f.customer_id AND h.snapshot_date = s.snapshot_date
)"""

POINT_IN_TIME_ORDER_FACT_SQL = f"{PAST_FACT_CTES}\nSELECT * FROM past_fact"


def customer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's tier and country, with validity dates."""
    return customer_history.customer_versions(read_customer_snapshots(spark, data_dir))


CUSTOMER_DIMENSION_HISTORY_SQL = f"""WITH snapshots AS ({ONE_SNAPSHOT_ROW_SQL}),
dates AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number,
    lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM snapshots)
),
runs AS (
  SELECT *, number - row_number() OVER (
      PARTITION BY customer_id, customer_tier, country ORDER BY number) AS run
  FROM snapshots JOIN dates USING (snapshot_date)
)
SELECT customer_id, min(snapshot_date) AS valid_from, arg_max({{'d': next_date}}, number).d AS valid_to,
  customer_tier, country, arg_max({{'d': next_date}}, number).d IS NULL AS is_current
FROM runs GROUP BY customer_id, customer_tier, country, run"""


def customer_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose tier or country is no longer what it was on the date of an order."""
    fact = fact_with_past_customers(spark, data_dir)
    return customer_history.attribute_drift(fact, read_shop_customers(spark, data_dir))


CUSTOMER_ATTRIBUTE_DRIFT_SQL = f"""{PAST_FACT_CTES}
SELECT c.customer_id, c.customer_tier AS current_tier, c.country AS current_country,
  count(*) AS lines,
  count(*) FILTER (WHERE f.customer_tier IS DISTINCT FROM c.customer_tier) AS tier_drift_lines,
  count(*) FILTER (WHERE f.customer_country IS DISTINCT FROM c.country) AS country_drift_lines
FROM past_fact f JOIN shop_customers c USING (customer_id)
GROUP BY ALL HAVING tier_drift_lines > 0 OR country_drift_lines > 0"""


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's revenue moved after its books closed on the 2nd of the next month."""
    return month_close_changes(clean_lines(inputs.typed_fact_lines(spark, data_dir)))


_LATEST = """QUALIFY row_number() OVER (PARTITION BY {key}
    ORDER BY order_id DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST,
      product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
      channel DESC NULLS LAST) = 1"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH {TYPED_FEED_CTE}, {clean_cte()},
months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM clean),
booked_all AS (
  SELECT * FROM clean, months
  WHERE received_at < (month + INTERVAL 1 MONTH + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC'
  {_LATEST.format(key="order_item_id, month")}
),
booked AS (
  SELECT order_item_id, month, round(quantity * unit_price, 2) AS revenue
  FROM booked_all WHERE date_trunc('month', order_date)::DATE = month
),
final_rows AS (SELECT * FROM clean {_LATEST.format(key="order_item_id")}),
final AS (
  SELECT order_item_id, date_trunc('month', order_date)::DATE AS month,
    round(quantity * unit_price, 2) AS revenue FROM final_rows
)
SELECT month, CAST(coalesce(sum(b.revenue), 0) AS DOUBLE) AS booked_revenue,
  CAST(coalesce(sum(f.revenue), 0) AS DOUBLE) AS final_revenue,
  count(*) FILTER (WHERE b.order_item_id IS NULL) AS added_lines,
  count(*) FILTER (WHERE f.order_item_id IS NULL) AS removed_lines,
  count(*) FILTER (WHERE b.revenue <> f.revenue) AS changed_lines
FROM booked b FULL JOIN final f USING (order_item_id, month) GROUP BY month"""
