"""Jobs that type, clean, deduplicate and enrich the feed, and profile the result.

Each job takes ``(spark, data_dir)`` and returns a DataFrame over the whole tables.
The ``*_SQL`` constants restate each result in DuckDB SQL over the same tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import quality
from orderflow.operators.batches import batch_facts
from orderflow.operators.cleaning import clean_lines
from orderflow.operators.dedupe import dedupe_latest as latest_per_item
from orderflow.operators.fact import publish_fact
from orderflow.operators.feed import file_dates, publish_lines
from orderflow.operators.summary import daily_category_sales as summarise
from orderflow.operators.summary import publish_summary
from orderflow.plans import inputs
from orderflow.plans.oracle import (
    CHECKED_FEED_CTE,
    batch_fact_ctes,
    CLEAN_CTE,
    FACT_CTES,
    LATEST_CTE,
    TYPED_FEED_CTE,
)
from orderflow.schemas import FILE_COLUMNS, ORDER_LINE_COLUMNS
from orderflow.sources.csv_feed import set_aside_undated
from orderflow.sources.tables import read_order_feed, read_shop_customers, read_shop_products
from orderflow.sources.workspace import new_run_dir


def scan_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw feed line typed, with its file's batch date (NULL when the path has none)."""
    typed = inputs.typed_feed(spark, data_dir)
    return publish_lines(typed, ORDER_LINE_COLUMNS + FILE_COLUMNS + ["path_date"])


SCAN_ORDERS_CSV_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT order_item_id, order_id, order_date, customer_id, product_id, quantity,
       CAST(unit_price AS DOUBLE) AS unit_price, channel, source_file, received_at, path_date
FROM typed"""


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with every key and a positive quantity and price; repeats kept."""
    clean = clean_lines(inputs.typed_feed(spark, data_dir))
    return publish_lines(clean, ORDER_LINE_COLUMNS + FILE_COLUMNS)


CLEAN_ORDER_LINES_SQL = f"""WITH {TYPED_FEED_CTE}, {CLEAN_CTE}
SELECT order_item_id, order_id, order_date, customer_id, product_id, quantity,
       CAST(unit_price AS DOUBLE) AS unit_price, channel, source_file, received_at
FROM clean"""


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean line per order item: the latest delivery by order id."""
    latest = latest_per_item(clean_lines(inputs.typed_feed(spark, data_dir)))
    return publish_lines(latest, ORDER_LINE_COLUMNS)


DEDUPE_LATEST_SQL = f"""WITH {TYPED_FEED_CTE}, {CLEAN_CTE}, {LATEST_CTE}
SELECT order_item_id, order_id, order_date, customer_id, product_id, quantity,
       CAST(unit_price AS DOUBLE) AS unit_price, channel
FROM latest"""


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line the fact build drops, untouched, with the first rule it fails,
    written to a fresh quarantine table and read back from it."""
    raw = read_order_feed(spark, data_dir)
    table = f"{new_run_dir(spark, 'quarantine')}/feed_rejects"
    return quality.write_quarantine(quality.rejected_lines(raw), table)


FEED_REJECTS_SQL = f"""WITH {CHECKED_FEED_CTE}
SELECT order_item_id, order_id, order_date, customer_id, product_id, quantity, unit_price,
       channel, source_file, received_at, reason
FROM checked WHERE reason IS NOT NULL"""


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, tier and country as stored; a snapshot with a repeated id is rejected."""
    return inputs.customer_dimension(spark, data_dir)


CUSTOMER_DIMENSION_SQL = "SELECT customer_id, customer_tier, country FROM shop_customers"


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """product_id, category and unit cost as stored; a repeated id rejects the snapshot."""
    dim = inputs.product_dimension(spark, data_dir)
    return dim.withColumn("unit_cost", F.col("unit_cost").cast("double"))


PRODUCT_DIMENSION_SQL = (
    "SELECT product_id, category, CAST(unit_cost AS DOUBLE) AS unit_cost FROM shop_products"
)


def build_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed as the cleaned, deduplicated, enriched order-line fact."""
    return publish_fact(inputs.order_fact(spark, data_dir))


BUILD_ORDER_FACT_SQL = f"{FACT_CTES}\nSELECT * FROM fact"


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue, margin and mean line value per day, category and country."""
    return publish_summary(summarise(inputs.order_fact(spark, data_dir)))


SUMMARY_SELECT_SQL = """
SELECT order_date AS summary_date, product_category, customer_country,
  count(DISTINCT order_id) AS order_count,
  CAST(sum(quantity) AS BIGINT) AS units_sold,
  CAST(round(sum(gross_revenue), 2) AS DOUBLE) AS gross_revenue,
  CAST(round(sum(gross_margin), 2) AS DOUBLE) AS gross_margin,
  CAST(sign(sum(gross_revenue)) * ((2 * abs(CAST(sum(gross_revenue) * 100 AS HUGEINT))
        + count(gross_revenue)) // (2 * count(gross_revenue))) / 100.0 AS DOUBLE)
    AS avg_order_value
FROM xfact
GROUP BY ALL"""

DAILY_CATEGORY_SALES_SQL = f"{FACT_CTES}{SUMMARY_SELECT_SQL}"


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, columns and lines without a customer or product match, in one scan."""
    return quality.fact_profile(inputs.order_fact(spark, data_dir))


QUALITY_PROFILE_SQL = f"""{FACT_CTES}
SELECT count(*) AS total_rows, 16 AS total_columns,
  count(*) FILTER (WHERE customer_tier IS NULL) AS missing_customer,
  count(*) FILTER (WHERE product_category IS NULL) AS missing_product
FROM fact"""


def preview_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five fact rows with the smallest order item ids (a repeatable preview)."""
    fact = publish_fact(inputs.order_fact(spark, data_dir))
    return fact.orderBy("order_item_id").limit(5)


PREVIEW_FACT_SQL = f"{FACT_CTES}\nSELECT * FROM fact ORDER BY order_item_id LIMIT 5"


def partition_date_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed file's batch date from its folder path, and whether it has a valid one."""
    return file_dates(read_order_feed(spark, data_dir).select("source_file"))


PARTITION_DATE_FROM_PATH_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT DISTINCT source_file, path_date, path_date IS NOT NULL AS valid FROM typed"""


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: lines, distinct orders, exact repeats and lines that would be rejected."""
    return quality.file_profile(read_order_feed(spark, data_dir))


FEED_PROFILE_SQL = f"""WITH {CHECKED_FEED_CTE},
distinct_rows AS (
  SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM order_feed) GROUP BY 1
)
SELECT c.source_file, any_value(c.t_path_date) AS path_date, count(*) AS rows,
  count(DISTINCT c.t_order_id) AS distinct_orders,
  count(*) - any_value(d.n) AS repeated_rows,
  count(*) FILTER (WHERE c.reason IS NOT NULL) AS rejected_rows
FROM checked c JOIN distinct_rows d USING (source_file)
GROUP BY c.source_file"""


def validate_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch checks for every delivered day: rows, negative revenue, margin range."""
    typed = inputs.typed_feed(spark, data_dir)
    customers, products, small = inputs.checked_dimensions(spark, data_dir)
    facts = batch_facts(typed, customers, products, small_dimensions=small)
    days = typed.where(F.col("path_date").isNotNull()).select("path_date").distinct()
    return quality.validation_report(facts, days)


VALIDATE_PARTITION_SQL = f"""{batch_fact_ctes()},
days AS (SELECT DISTINCT path_date FROM typed WHERE path_date IS NOT NULL),
counts AS (
  SELECT path_date, count(*) AS n,
    count(*) FILTER (WHERE gross_revenue < 0) AS neg,
    count(*) FILTER (WHERE margin_pct < -100 OR margin_pct > 100) AS oor
  FROM xfact WHERE order_date = path_date GROUP BY 1
),
report AS (
  SELECT d.path_date, coalesce(c.n, 0) AS rows, coalesce(c.neg, 0) AS negative_revenue,
    coalesce(c.oor, 0) AS margin_out_of_range
  FROM days d LEFT JOIN counts c USING (path_date)
)
SELECT *, CASE WHEN rows = 0 THEN 'empty' WHEN negative_revenue > 0 THEN 'negative_revenue'
               WHEN margin_out_of_range > 0 THEN 'margin_range' END AS first_failure,
  rows > 0 AND negative_revenue = 0 AND margin_out_of_range = 0 AS passed
FROM report"""


def orphan_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product ids used by fact lines but missing from the dimension tables."""
    fact = inputs.order_fact(spark, data_dir)
    return quality.orphan_keys(
        fact,
        read_shop_customers(spark, data_dir).select("customer_id"),
        read_shop_products(spark, data_dir).select("product_id"),
    )


ORPHAN_KEYS_REPORT_SQL = f"""{FACT_CTES}
SELECT 'customer' AS key_type, customer_id AS key_id, count(*) AS lines,
  CAST(sum(gross_revenue) AS DOUBLE) AS revenue, min(order_date) AS first_date,
  max(order_date) AS last_date
FROM xfact WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers) GROUP BY 2
UNION ALL
SELECT 'product', product_id, count(*), CAST(sum(gross_revenue) AS DOUBLE), min(order_date),
  max(order_date)
FROM xfact WHERE product_id NOT IN (SELECT product_id FROM shop_products) GROUP BY 2"""


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items delivered more than once with different content, and which one the fact kept."""
    return quality.redeliveries(clean_lines(inputs.typed_feed(spark, data_dir)))


REDELIVERY_AUDIT_SQL = f"""WITH {TYPED_FEED_CTE}, {CLEAN_CTE}, {LATEST_CTE},
versions AS (
  SELECT order_item_id, order_id, order_date, customer_id, product_id, quantity, unit_price,
         channel, max(received_at) AS max_recv
  FROM clean GROUP BY ALL
),
items AS (
  SELECT order_item_id, count(*) AS versions, count(DISTINCT order_date) AS dates
  FROM versions GROUP BY 1 HAVING count(*) >= 2
),
recv AS (
  SELECT order_item_id, min(received_at) AS first_received, max(received_at) AS last_received
  FROM clean GROUP BY 1
)
SELECT i.order_item_id, i.versions, r.first_received, r.last_received,
  l.order_id AS kept_order_id,
  v.max_recv = r.last_received AS kept_is_latest,
  i.dates > 1 AS date_moved
FROM items i JOIN recv r USING (order_item_id) JOIN latest l USING (order_item_id)
JOIN versions v ON v.order_item_id = l.order_item_id AND v.order_id = l.order_id
  AND v.order_date = l.order_date AND v.customer_id = l.customer_id
  AND v.product_id = l.product_id AND v.quantity = l.quantity
  AND v.unit_price = l.unit_price AND v.channel IS NOT DISTINCT FROM l.channel"""


def late_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines per file day and lag (file day minus order date), with their revenue."""
    return quality.arrival_lags(clean_lines(inputs.typed_feed(spark, data_dir)))


LATE_ARRIVING_LINES_SQL = f"""WITH {TYPED_FEED_CTE}, {CLEAN_CTE}
SELECT path_date, CAST(path_date - order_date AS INTEGER) AS lag_days, count(*) AS lines,
  CAST(sum(round(quantity * unit_price, 2)) AS DOUBLE) AS revenue
FROM clean WHERE path_date IS NOT NULL GROUP BY 1, 2"""


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its day each dated file landed; files over a day late are flagged."""
    return quality.file_lateness(read_order_feed(spark, data_dir))


LATE_FILE_REPORT_SQL = f"""WITH {TYPED_FEED_CTE}
SELECT source_file, any_value(path_date) AS path_date, min(received_at) AS received_at,
  (epoch(min(received_at)) - epoch(CAST(any_value(path_date) + 1 AS TIMESTAMP))) / 3600.0
    AS hours_after_day_end,
  (epoch(min(received_at)) - epoch(CAST(any_value(path_date) + 1 AS TIMESTAMP))) / 3600.0 > 24
    AS late,
  count(*) AS rows
FROM typed WHERE path_date IS NOT NULL GROUP BY source_file"""


def set_aside_undated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of delivered files whose path has no valid date, stored to be dated and delivered
    again; all other files load as usual."""
    return set_aside_undated(read_order_feed(spark, data_dir), new_run_dir(spark, "undated-files"))


SET_ASIDE_UNDATED_FILES_SQL = r"""SELECT * FROM order_feed
WHERE try_cast(nullif(regexp_extract(source_file, '(^|/)dt=(\d{4}-\d{2}-\d{2})/', 2), '') AS DATE) IS NULL"""
