"""Reporting jobs over the order fact and the shop's dimension tables.

Each job takes ``(spark, data_dir)``, builds the fact from the whole feed and returns a
report. The ``*_SQL`` constants restate each report in DuckDB SQL; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import reports
from orderflow.operators.fact import publish_fact
from orderflow.plans import inputs
from orderflow.plans.oracle import FACT_CTES, round_ratio_sql
from orderflow.sources.tables import read_shop_customers, read_shop_products


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.order_fact(spark, data_dir)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, lines, revenue, margin, first and last order, active days."""
    return reports.customer_lifetime_value(_fact(spark, data_dir))


CUSTOMER_LIFETIME_VALUE_SQL = f"""{FACT_CTES}
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
  CAST(round(sum(gross_revenue), 2) AS DOUBLE) AS gross_revenue,
  CAST(round(sum(gross_margin), 2) AS DOUBLE) AS gross_margin,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT order_date) AS active_days
FROM xfact GROUP BY customer_id"""


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-revenue customers of each customer country."""
    return reports.top_customers_per_country(_fact(spark, data_dir))


TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""{FACT_CTES},
per_customer AS (
  SELECT customer_country, customer_id, sum(gross_revenue) AS rev,
    count(DISTINCT order_id) AS orders
  FROM xfact GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_country
                               ORDER BY rev DESC, customer_id) AS rnk
  FROM per_customer
)
SELECT customer_country, CAST(rnk AS INTEGER) AS rank, customer_id,
  CAST(round(rev, 2) AS DOUBLE) AS gross_revenue, orders
FROM ranked WHERE rnk <= 5"""


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: ordering customers, first-time buyers, returning buyers, new revenue."""
    return reports.new_vs_returning_customers(_fact(spark, data_dir))


NEW_VS_RETURNING_CUSTOMERS_SQL = f"""{FACT_CTES},
cd AS (SELECT customer_id, order_date, sum(gross_revenue) AS rev FROM xfact GROUP BY 1, 2),
firsts AS (SELECT customer_id, min(order_date) AS first_date FROM xfact GROUP BY 1)
SELECT order_date, count(*) AS customers,
  count(*) FILTER (WHERE order_date = first_date) AS new_customers,
  count(*) FILTER (WHERE order_date <> first_date) AS returning_customers,
  CAST(round(coalesce(sum(rev) FILTER (WHERE order_date = first_date), 0), 2) AS DOUBLE)
    AS new_revenue
FROM cd JOIN firsts USING (customer_id) GROUP BY order_date"""


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with two or more ordering days: gaps between consecutive days."""
    return reports.repeat_purchase_intervals(_fact(spark, data_dir))


REPEAT_PURCHASE_INTERVALS_SQL = f"""{FACT_CTES},
days AS (SELECT DISTINCT customer_id, order_date FROM xfact),
gaps AS (
  SELECT customer_id, order_date,
    order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
  FROM days
)
SELECT customer_id, count(*) AS gaps, CAST(avg(gap) AS DOUBLE) AS mean_gap_days,
  CAST(max(gap) AS INTEGER) AS max_gap_days, CAST(arg_max(gap, order_date) AS INTEGER)
    AS last_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY customer_id"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every ordering customer."""
    return reports.rfm_scores(_fact(spark, data_dir))


RFM_SCORES_SQL = f"""{FACT_CTES},
base AS (
  SELECT customer_id, CAST(DATE '2026-06-30' - max(order_date) AS INTEGER) AS recency_days,
    count(DISTINCT order_id) AS frequency, round(sum(gross_revenue), 2) AS monetary
  FROM xfact GROUP BY 1
),
scored AS (
  SELECT *,
    CAST(6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS INTEGER) AS r,
    CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS f,
    CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS m
  FROM base
)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary, r, f, m,
  r * 100 + f * 10 + m AS rfm
FROM scored"""


def inactive_customers_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers the shop flags inactive who still have orders, with latest activity."""
    return reports.inactive_customers_ordering(
        _fact(spark, data_dir), read_shop_customers(spark, data_dir)
    )


INACTIVE_CUSTOMERS_ORDERING_SQL = f"""{FACT_CTES}
SELECT customer_id, count(DISTINCT order_id) AS orders, max(order_date) AS last_order_date,
  CAST(round(sum(gross_revenue), 2) AS DOUBLE) AS gross_revenue
FROM xfact
WHERE customer_id IN (SELECT customer_id FROM shop_customers WHERE is_active = false)
GROUP BY customer_id"""


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup month and order month: active customers, cohort size and rate."""
    return reports.signup_cohort_retention(
        _fact(spark, data_dir), read_shop_customers(spark, data_dir)
    )


SIGNUP_COHORT_RETENTION_SQL = f"""{FACT_CTES},
signups AS (
  SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
  FROM shop_customers WHERE signup_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM signups GROUP BY 1),
active AS (
  SELECT s.cohort_month, CAST(date_trunc('month', x.order_date) AS DATE) AS order_month,
    count(DISTINCT x.customer_id) AS active_customers
  FROM xfact x JOIN signups s USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, order_month, active_customers, cohort_size,
  active_customers / CAST(cohort_size AS DOUBLE) AS rate
FROM active JOIN sizes USING (cohort_month)"""


def tier_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer tier's share of each day's revenue."""
    return reports.tier_revenue_share(_fact(spark, data_dir))


TIER_REVENUE_SHARE_SQL = f"""{FACT_CTES},
tiers AS (SELECT order_date, customer_tier, sum(gross_revenue) AS rev FROM xfact GROUP BY 1, 2)
SELECT order_date, customer_tier, CAST(round(rev, 2) AS DOUBLE) AS gross_revenue,
  CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY order_date) AS DOUBLE) AS share
FROM tiers"""


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products by revenue within each category."""
    return reports.top_products_by_revenue(_fact(spark, data_dir))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""{FACT_CTES},
per_product AS (
  SELECT product_category, product_id, sum(gross_revenue) AS rev, sum(quantity) AS units
  FROM xfact GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_category
                               ORDER BY rev DESC, product_id) AS rnk
  FROM per_product
)
SELECT product_category, CAST(rnk AS INTEGER) AS rank, product_id,
  CAST(round(rev, 2) AS DOUBLE) AS gross_revenue, CAST(units AS BIGINT) AS units
FROM ranked WHERE rnk <= 10"""


def product_margin_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked within their category by margin percentage over all sales."""
    return reports.product_margin_rank(_fact(spark, data_dir))


PRODUCT_MARGIN_RANK_SQL = f"""{FACT_CTES},
per_product AS (
  SELECT product_category, product_id, sum(gross_revenue) AS rev, sum(gross_margin) AS mar
  FROM xfact WHERE gross_margin IS NOT NULL GROUP BY 1, 2
),
pct AS (
  SELECT *, {round_ratio_sql("mar * 1000000", "rev * 100")} AS margin_pct FROM per_product
)
SELECT product_category, product_id, CAST(round(rev, 2) AS DOUBLE) AS revenue,
  CAST(round(mar, 2) AS DOUBLE) AS margin, CAST(margin_pct AS DOUBLE) AS margin_pct,
  CAST(dense_rank() OVER (PARTITION BY product_category ORDER BY margin_pct DESC NULLS LAST)
       AS INTEGER) AS rank
FROM pct"""


def negative_margin_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines sold below cost (margin under zero; unknown cost is not listed)."""
    return publish_fact(reports.negative_margin_lines(_fact(spark, data_dir)))


NEGATIVE_MARGIN_LINES_SQL = f"{FACT_CTES}\nSELECT * FROM fact WHERE gross_margin < 0"


def price_deviation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines priced outside 80%-105% of the product's list price."""
    return reports.price_deviation_lines(
        _fact(spark, data_dir), read_shop_products(spark, data_dir)
    )


PRICE_DEVIATION_LINES_SQL = f"""{FACT_CTES}
SELECT x.order_item_id, x.product_id, x.order_date, CAST(x.unit_price AS DOUBLE) AS unit_price,
  CAST(p.list_price AS DOUBLE) AS list_price,
  CAST(x.unit_price AS DOUBLE) / CAST(p.list_price AS DOUBLE) AS price_ratio
FROM xfact x JOIN shop_products p ON p.product_id = x.product_id
WHERE p.list_price > 0
  AND (x.unit_price < p.list_price * 0.80 OR x.unit_price > p.list_price * 1.05)"""


def discontinued_products_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of products the catalogue flags as discontinued."""
    return reports.discontinued_products_sold(
        _fact(spark, data_dir), read_shop_products(spark, data_dir)
    )


DISCONTINUED_PRODUCTS_SOLD_SQL = f"""{FACT_CTES}
SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(round(sum(gross_revenue), 2) AS DOUBLE) AS gross_revenue,
  max(order_date) AS last_order_date
FROM xfact
WHERE product_id IN (SELECT product_id FROM shop_products WHERE is_discontinued = true)
GROUP BY product_id"""


def product_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's realised price per day against its list price."""
    return reports.product_daily_price(
        _fact(spark, data_dir), read_shop_products(spark, data_dir)
    )


PRODUCT_DAILY_PRICE_SQL = f"""{FACT_CTES},
per_day AS (
  SELECT product_id, order_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
    sum(gross_revenue) AS rev, CAST(min(unit_price) AS DOUBLE) AS min_unit_price,
    CAST(max(unit_price) AS DOUBLE) AS max_unit_price
  FROM xfact GROUP BY 1, 2
)
SELECT d.product_id, d.order_date, d.lines, d.units,
  CAST(d.rev AS DOUBLE) / CAST(d.units AS DOUBLE) AS avg_unit_price,
  d.min_unit_price, d.max_unit_price, CAST(p.list_price AS DOUBLE) AS list_price,
  CASE WHEN p.list_price <> 0
       THEN 1 - (CAST(d.rev AS DOUBLE) / CAST(d.units AS DOUBLE)) / CAST(p.list_price AS DOUBLE)
  END AS discount
FROM per_day d LEFT JOIN shop_products p ON p.product_id = d.product_id"""


def revenue_by_channel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines, orders, revenue and margin per sales channel as stored."""
    return reports.revenue_by_channel_day(_fact(spark, data_dir))


REVENUE_BY_CHANNEL_DAY_SQL = f"""{FACT_CTES}
SELECT order_date, channel, count(*) AS lines, count(DISTINCT order_id) AS orders,
  CAST(round(sum(gross_revenue), 2) AS DOUBLE) AS gross_revenue,
  CAST(round(sum(gross_margin), 2) AS DOUBLE) AS gross_margin
FROM xfact GROUP BY 1, 2"""


def category_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and orders by category and country, category subtotals and total."""
    return reports.category_country_rollup(_fact(spark, data_dir))


CATEGORY_COUNTRY_ROLLUP_SQL = f"""{FACT_CTES}
SELECT CAST(CASE grouping(product_category, customer_country) WHEN 0 THEN 2 WHEN 1 THEN 1
            ELSE 0 END AS INTEGER) AS level,
  product_category, customer_country, CAST(sum(quantity) AS BIGINT) AS units_sold,
  CAST(round(sum(gross_revenue), 2) AS DOUBLE) AS gross_revenue,
  count(DISTINCT order_id) AS orders
FROM xfact GROUP BY ROLLUP (product_category, customer_country)"""


def channel_mix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category with web, mobile, store and other channels as columns."""
    return reports.channel_mix_pivot(_fact(spark, data_dir))


CHANNEL_MIX_PIVOT_SQL = f"""{FACT_CTES}
SELECT product_category,
  CAST(round(coalesce(sum(gross_revenue) FILTER (WHERE channel = 'web'), 0), 2) AS DOUBLE) AS web,
  CAST(round(coalesce(sum(gross_revenue) FILTER (WHERE channel = 'mobile'), 0), 2) AS DOUBLE)
    AS mobile,
  CAST(round(coalesce(sum(gross_revenue) FILTER (WHERE channel = 'store'), 0), 2) AS DOUBLE)
    AS store,
  CAST(round(coalesce(sum(gross_revenue) FILTER (
    WHERE channel IS NULL OR channel NOT IN ('web', 'mobile', 'store')), 0), 2) AS DOUBLE) AS other,
  CAST(round(sum(gross_revenue), 2) AS DOUBLE) AS total
FROM xfact GROUP BY product_category"""


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily revenue and units per weekday (1 = Monday) and category."""
    return reports.weekday_sales_profile(_fact(spark, data_dir))


WEEKDAY_SALES_PROFILE_SQL = f"""{FACT_CTES}
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, product_category,
  count(DISTINCT order_date) AS days,
  CAST(round(sum(gross_revenue), 2) AS DOUBLE) AS gross_revenue,
  CAST({round_ratio_sql("sum(gross_revenue) * 100", "count(DISTINCT order_date)")} AS DOUBLE)
    AS avg_daily_revenue,
  CAST(sum(quantity) AS DOUBLE) / count(DISTINCT order_date) AS avg_daily_units
FROM xfact GROUP BY 1, 2"""


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per category and its change against the previous month."""
    return reports.monthly_category_growth(_fact(spark, data_dir))


MONTHLY_CATEGORY_GROWTH_SQL = f"""{FACT_CTES},
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_category,
    round(sum(gross_revenue), 2) AS rev
  FROM xfact GROUP BY 1, 2
)
SELECT a.month, a.product_category, CAST(a.rev AS DOUBLE) AS gross_revenue,
  CAST(b.rev AS DOUBLE) AS prev_revenue,
  CASE WHEN b.rev <> 0 THEN CAST(a.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) - 1 END AS growth
FROM monthly a LEFT JOIN monthly b
  ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
 AND b.product_category IS NOT DISTINCT FROM a.product_category"""


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's monthly revenue change by volume, price, new and dropped products."""
    return reports.revenue_change_bridge(_fact(spark, data_dir))


REVENUE_CHANGE_BRIDGE_SQL = f"""{FACT_CTES},
sold AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_category, product_id,
    sum(quantity) AS q, CAST(sum(gross_revenue) AS DOUBLE) AS r
  FROM xfact GROUP BY 1, 2, 3
),
months AS (SELECT DISTINCT month, product_category FROM sold),
compared AS (
  SELECT m.month, m.product_category, a.q, a.r, b.q AS q0, b.r AS r0
  FROM months m JOIN months p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
    AND p.product_category IS NOT DISTINCT FROM m.product_category
  JOIN (SELECT DISTINCT product_id, product_category FROM sold) i
    ON i.product_category IS NOT DISTINCT FROM m.product_category
  LEFT JOIN sold a ON a.month = m.month AND a.product_id = i.product_id
  LEFT JOIN sold b ON b.month = p.month AND b.product_id = i.product_id
)
SELECT month, product_category,
  round(sum(coalesce(r, 0) - coalesce(r0, 0)), 2) AS revenue_change,
  round(coalesce(sum(r0 * q / q0 - r0), 0), 2) AS volume_effect,
  round(coalesce(sum(r - r0 * q / q0), 0), 2) AS price_effect,
  round(coalesce(sum(r) FILTER (WHERE q0 IS NULL), 0), 2) AS new_products,
  round(coalesce(-sum(r0) FILTER (WHERE q IS NULL), 0), 2) AS dropped_products
FROM compared GROUP BY month, product_category"""


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a running total and a trailing seven-day mean."""
    return reports.daily_revenue_running_total(_fact(spark, data_dir))


DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""{FACT_CTES},
daily AS (SELECT order_date, round(sum(gross_revenue), 2) AS rev FROM xfact GROUP BY 1)
SELECT order_date, CAST(rev AS DOUBLE) AS gross_revenue,
  CAST(sum(rev) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DOUBLE) AS running_revenue,
  avg(CAST(rev AS DOUBLE)) OVER (ORDER BY order_date
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_7d
FROM daily"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines rolled up to whole orders."""
    return reports.order_totals(_fact(spark, data_dir))


ORDER_TOTALS_SQL = f"""{FACT_CTES}
SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(round(sum(gross_revenue), 2) AS DOUBLE) AS gross_revenue,
  CAST(round(sum(gross_margin), 2) AS DOUBLE) AS gross_margin,
  count(DISTINCT customer_id) AS customers, min(order_date) AS first_date,
  max(order_date) AS last_date
FROM xfact GROUP BY order_id"""


def revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per whole order next to the per-line mean."""
    return reports.revenue_per_order(_fact(spark, data_dir))


REVENUE_PER_ORDER_SQL = f"""{FACT_CTES}
SELECT order_date, count(DISTINCT order_id) AS orders,
  CAST(round(sum(gross_revenue), 2) AS DOUBLE) AS gross_revenue,
  CAST({round_ratio_sql("sum(gross_revenue) * 100", "count(DISTINCT order_id)")} AS DOUBLE)
    AS avg_per_order,
  CAST({round_ratio_sql("sum(gross_revenue) * 100", "count(gross_revenue)")} AS DOUBLE)
    AS avg_per_line
FROM xfact GROUP BY order_date"""


def duplicate_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding several accounts whose emails differ only in case or padding."""
    return reports.duplicate_customer_accounts(read_shop_customers(spark, data_dir))


DUPLICATE_CUSTOMER_ACCOUNTS_SQL = r"""WITH keyed AS (
  SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS canonical_email
  FROM shop_customers WHERE email IS NOT NULL
),
groups AS (
  SELECT canonical_email, count(*) AS group_size, min(customer_id) AS keep_customer_id
  FROM keyed GROUP BY 1 HAVING count(*) > 1
)
SELECT customer_id, canonical_email, group_size, keep_customer_id
FROM keyed JOIN groups USING (canonical_email)"""


def dimension_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and oddly written attributes of the customer and product tables."""
    return reports.dimension_quality(
        read_shop_customers(spark, data_dir), read_shop_products(spark, data_dir)
    )


def _text_profile_sql(table: str, column: str, fold: str) -> str:
    return rf"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {column} IS NULL) AS nulls,
  count(*) FILTER (WHERE regexp_matches({column}, '^\s|\s$')) AS padded,
  count(*) FILTER (WHERE {column} <> {fold}({column})) AS off_case,
  count(DISTINCT {column}) AS distinct_values
FROM {table}"""


def _number_profile_sql(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {column} IS NULL) AS nulls, 0 AS padded, 0 AS off_case,
  count(DISTINCT {column}) AS distinct_values
FROM {table}"""


DIMENSION_QUALITY_SQL = "\nUNION ALL\n".join(
    [
        _text_profile_sql("shop_customers", "customer_tier", "lower"),
        _text_profile_sql("shop_customers", "country", "upper"),
        _text_profile_sql("shop_customers", "email", "lower"),
        _text_profile_sql("shop_products", "category", "lower"),
        _number_profile_sql("shop_products", "unit_cost"),
        _number_profile_sql("shop_products", "list_price"),
    ]
)
