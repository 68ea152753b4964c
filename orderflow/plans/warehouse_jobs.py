"""Jobs that load the warehouse, replay its history and read its audit trail.

Each job takes ``(spark, data_dir)``. Jobs that write keep every file under a fresh
folder below the cluster's shared ``spark.checkpoint.dir``. The ``*_SQL`` constants
restate results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.parsing import path_date
from orderflow.operators.audit import days_to_rerun
from orderflow.operators.audit import daily_run_sla as sla_report
from orderflow.operators.audit import run_log_current as fold_run_events
from orderflow.operators.batches import batch_facts, batch_latest
from orderflow.operators.fact import publish_fact
from orderflow.operators.reconcile import reconcile_summary, summary_of_plain_loads
from orderflow.operators.summary import daily_category_sales
from orderflow.plans import daily, inputs
from orderflow.plans.oracle import TYPED_FEED_CTE, batch_fact_ctes, fact_ctes
from orderflow.plans.warehouse import ParquetWarehouse
from orderflow.schemas import WAREHOUSE_FACT_COLUMNS
from orderflow.sources import csv_feed
from orderflow.sources.tables import read_order_feed, read_run_events
from orderflow.sources.workspace import ensure_checkpoint_dir, new_run_dir

DEFAULT_DAY = "2026-06-15"
DEFAULT_RUN = "run-0001"
# Clock of the single-day example runs, so their load stamps repeat run after run.
EXAMPLE_LOAD_TIME = dt.datetime(2026, 6, 16, 2, tzinfo=dt.timezone.utc)
CONCURRENT_LOAD_TIME = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)


def run_log_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per load run, folded from the run audit events."""
    return fold_run_events(read_run_events(spark, data_dir))


RUN_LOG_CURRENT_SQL = """WITH starts AS (
  SELECT run_id, arg_min(dag_id, (event_at, dag_id)) AS dag_id,
    arg_min(execution_date, (event_at, dag_id)) AS execution_date, min(event_at) AS started_at
  FROM run_events WHERE event = 'start' GROUP BY run_id
),
ends AS (
  SELECT run_id, max(event_at) AS finished_at,
    arg_max(status, (event_at, status)) AS status,
    arg_max(rows_extracted, (event_at, status)) AS rows_extracted,
    arg_max(rows_loaded, (event_at, status)) AS rows_loaded,
    arg_max(error_message, (event_at, status)) AS error_message
  FROM run_events WHERE event = 'end' GROUP BY run_id
)
SELECT s.run_id, s.dag_id, s.execution_date, s.started_at, coalesce(e.status, 'RUNNING') AS status,
  e.finished_at, e.rows_extracted, e.rows_loaded, e.error_message
FROM starts s LEFT JOIN ends e USING (run_id)"""


def daily_run_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per execution date: attempts, failures, open runs, final status, hours late."""
    return sla_report(fold_run_events(read_run_events(spark, data_dir)))


DAILY_RUN_SLA_SQL = f"""WITH log AS ({RUN_LOG_CURRENT_SQL})
SELECT execution_date, count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failed,
  count(*) FILTER (WHERE status = 'RUNNING') AS unfinished,
  arg_max(status, (started_at, run_id)) AS final_status,
  min(finished_at) FILTER (WHERE status = 'SUCCESS') AS first_success_at,
  (epoch(min(finished_at) FILTER (WHERE status = 'SUCCESS'))
   - epoch(CAST(execution_date + 1 AS TIMESTAMP))) / 3600.0 AS hours_late
FROM log GROUP BY execution_date"""


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered days whose last load did not succeed, with why, so they can be rerun."""
    typed = inputs.typed_feed(spark, data_dir)
    delivered = (
        typed.where(F.col("path_date").isNotNull())
        .select(F.col("path_date").alias("execution_date"))
        .distinct()
    )
    return days_to_rerun(delivered, read_run_events(spark, data_dir))


RESTART_AFTER_STOP_SQL = f"""WITH {TYPED_FEED_CTE},
days AS (SELECT DISTINCT path_date AS execution_date FROM typed WHERE path_date IS NOT NULL),
starts AS (
  SELECT DISTINCT execution_date, run_id, min(event_at) OVER (PARTITION BY run_id) AS started
  FROM run_events WHERE event = 'start'
),
ends AS (
  SELECT run_id, arg_max(status, (event_at, status)) AS status
  FROM run_events WHERE event = 'end' GROUP BY 1
),
runs AS (
  SELECT s.execution_date, s.run_id, s.started, coalesce(e.status, 'RUNNING') AS status
  FROM starts s LEFT JOIN ends e USING (run_id)
),
last AS (
  SELECT execution_date, arg_max(run_id, (started, run_id)) AS run_id,
    arg_max(status, (started, run_id)) AS status
  FROM runs GROUP BY 1
)
SELECT d.execution_date,
  CASE WHEN l.run_id IS NULL THEN 'never_ran' WHEN l.status = 'FAILED' THEN 'failed'
       WHEN l.status = 'RUNNING' THEN 'unfinished' END AS reason,
  l.run_id AS last_run_id
FROM days d LEFT JOIN last l USING (execution_date)
WHERE l.run_id IS NULL OR l.status <> 'SUCCESS'"""


def fact_as_of_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as it stood on 2026-05-15 00:00 UTC, from the lines received by then."""
    cutoff = F.lit(dt.datetime(2026, 5, 15, tzinfo=dt.timezone.utc)).cast("timestamp")
    typed = inputs.typed_feed(spark, data_dir).where(F.col("received_at") < cutoff)
    return publish_fact(inputs.fact_from_lines(spark, data_dir, typed))


FACT_AS_OF_RECEIPT_SQL = (
    fact_ctes("received_at < TIMESTAMPTZ '2026-05-15 00:00:00+00'") + "\nSELECT * FROM fact"
)


def fact_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order item across the daily loads, with validity dates."""
    return daily.item_history(batch_latest(inputs.typed_feed(spark, data_dir)))


FACT_ITEM_HISTORY_SQL = f"""{batch_fact_ctes()}
SELECT order_item_id, path_date AS valid_from,
  lead(path_date) OVER (PARTITION BY order_item_id ORDER BY path_date) AS valid_to,
  order_id, order_date, customer_id, product_id, quantity,
  CAST(unit_price AS DOUBLE) AS unit_price, channel,
  lead(path_date) OVER (PARTITION BY order_item_id ORDER BY path_date) IS NULL AS is_current
FROM latest"""


def dates_touched_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivered day's load, the summary dates it changes."""
    return daily.touched_dates(batch_latest(inputs.typed_feed(spark, data_dir)))


DATES_TOUCHED_BY_BATCH_SQL = f"""{batch_fact_ctes()},
versions AS (
  SELECT order_item_id, path_date, order_date,
    lag(order_date) OVER (PARTITION BY order_item_id ORDER BY path_date) AS prev_date
  FROM latest
),
batch_rows AS (
  SELECT path_date, order_date AS summary_date, count(*) AS batch_rows FROM versions GROUP BY 1, 2
),
moved AS (
  SELECT path_date, prev_date AS summary_date, count(*) AS moved_out FROM versions
  WHERE prev_date IS NOT NULL AND prev_date <> order_date GROUP BY 1, 2
)
SELECT path_date, summary_date, coalesce(batch_rows, 0) AS batch_rows,
  coalesce(moved_out, 0) AS moved_out
FROM batch_rows FULL OUTER JOIN moved USING (path_date, summary_date)"""


def daily_order_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day's whole batch (2026-06-15, run 'run-0001') into a fresh warehouse.

    Returns the day's staged fact. A day that fails its checks is still loaded and its
    run recorded FAILED; the staged fact is returned either way.
    """
    root = new_run_dir(spark, "daily-order-etl")
    warehouse = ParquetWarehouse(spark, f"{root}/warehouse")
    customers, products, small = inputs.checked_dimensions(spark, data_dir)
    try:
        fact = daily.run_daily_batch(
            inputs.typed_feed(spark, data_dir),
            customers,
            products,
            DEFAULT_DAY,
            DEFAULT_RUN,
            warehouse,
            f"{root}/staging",
            load_time=EXAMPLE_LOAD_TIME,
            small_dimensions=small,
        )
    except daily.BatchValidationError:
        fact = spark.read.parquet(daily.staged_paths(f"{root}/staging", DEFAULT_DAY)["fact_path"])
    return publish_fact(fact)


DAILY_ORDER_ETL_SQL = (
    fact_ctes(f"path_date = DATE '{DEFAULT_DAY}'", f"'{DEFAULT_RUN}'") + "\nSELECT * FROM fact"
)


def load_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2026-06-15, load it into an empty warehouse and return its audit record."""
    root = new_run_dir(spark, "load-staged-batch")
    warehouse = ParquetWarehouse(spark, f"{root}/warehouse")
    typed = inputs.typed_feed(spark, data_dir).where(
        F.col("path_date") == F.lit(DEFAULT_DAY).cast("date")
    )
    fact = inputs.fact_from_lines(spark, data_dir, typed, DEFAULT_RUN)
    paths = daily.stage_batch(fact, f"{root}/staging", DEFAULT_DAY)
    try:
        daily.load_staged_batch(
            spark, warehouse, paths, DEFAULT_DAY, DEFAULT_RUN, load_time=EXAMPLE_LOAD_TIME
        )
    except daily.BatchValidationError:
        pass
    return warehouse.run_log().where(F.col("run_id") == DEFAULT_RUN).select(
        "run_id", "status", "rows_extracted", "rows_loaded", "error_message"
    )


def backfill_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered day loaded in date order into an empty warehouse; the final fact.

    Runs are named ``backfill-YYYYMMDD`` and stamped with a daily schedule clock (the
    run for a day starts at the next midnight UTC).
    """
    root = new_run_dir(spark, "backfill")
    warehouse = ParquetWarehouse(spark, f"{root}/warehouse")
    customers, products, small = inputs.checked_dimensions(spark, data_dir)
    final = daily.load_history(
        warehouse,
        inputs.typed_feed(spark, data_dir),
        customers,
        products,
        small_dimensions=small,
    )
    return publish_fact(final, extra=["loaded_at"]).select(*WAREHOUSE_FACT_COLUMNS)


BACKFILL_ORDER_HISTORY_SQL = f"""{batch_fact_ctes("'backfill-' || strftime(path_date, '%Y%m%d')")},
firsts AS (SELECT order_item_id, min(path_date) AS first_day FROM fact GROUP BY 1)
SELECT f.order_item_id, f.order_id, f.order_date, f.customer_id, f.customer_tier,
  f.customer_country, f.product_id, f.product_category, f.quantity, f.unit_price, f.unit_cost,
  f.gross_revenue, f.gross_margin, f.margin_pct, f.channel, f.etl_run_id,
  CAST(x.first_day + 1 AS TIMESTAMP) AS loaded_at
FROM fact f JOIN firsts x USING (order_item_id)
QUALIFY row_number() OVER (PARTITION BY f.order_item_id ORDER BY f.path_date DESC) = 1"""


def concurrent_day_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered day loaded into an empty warehouse by loads that run at the same time.

    Each day has its own run, ``run-YYYY-MM-DD``. All items carry the same load time, because
    the order in which overlapping loads finish is left to chance.
    """
    warehouse = ParquetWarehouse(spark, f"{new_run_dir(spark, 'concurrent-loads')}/warehouse")
    customers, products, small = inputs.checked_dimensions(spark, data_dir)
    feed = inputs.typed_feed(spark, data_dir)
    fact = daily.load_days_side_by_side(
        warehouse, feed, customers, products, daily.delivered_days(feed), "run",
        load_time=CONCURRENT_LOAD_TIME, small_dimensions=small, day_format="yyyy-MM-dd",
    )
    return publish_fact(fact, extra=["loaded_at"]).select(*WAREHOUSE_FACT_COLUMNS)


CONCURRENT_DAY_LOADS_SQL = f"""{batch_fact_ctes("'run-' || path_date")}
SELECT * EXCLUDE (path_date), TIMESTAMP '{CONCURRENT_LOAD_TIME:%Y-%m-%d}' AS loaded_at FROM fact
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY path_date DESC) = 1"""


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a summary kept by plain day loads differs from one built from the fact.

    Plain loads replace only their own day's rows, so late lines of other dates pile up as
    rows of their own, or vanish with the next load of that date.
    """
    customers, products, small = inputs.checked_dimensions(spark, data_dir)
    feed = inputs.typed_feed(spark, data_dir)
    ensure_checkpoint_dir(spark)
    facts = batch_facts(feed, customers, products, small_dimensions=small).checkpoint()
    return reconcile_summary(
        summary_of_plain_loads(facts, daily.delivered_days(feed)),
        daily_category_sales(daily.newest_rows(facts)),
    )


_SUMMARY_BY = """order_date AS summary_date, product_category, customer_country,
  count(DISTINCT order_id) AS order_count, sum(quantity) AS units_sold,
  sum(gross_revenue) AS gross_revenue, sum(gross_margin) AS gross_margin,
  count(*) AS lines"""

# The average follows from revenue and lines, so lines stand for it here.
SUMMARY_RECONCILIATION_SQL = f"""{batch_fact_ctes()},
days AS (SELECT DISTINCT path_date FROM typed WHERE path_date IS NOT NULL),
by_batch AS (SELECT path_date, {_SUMMARY_BY} FROM xfact GROUP BY ALL),
kept AS (
  SELECT * EXCLUDE (path_date) FROM by_batch b
  WHERE NOT EXISTS (FROM days d WHERE d.path_date = b.summary_date AND d.path_date > b.path_date)
),
newest AS (
  SELECT * FROM xfact
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY path_date DESC) = 1
),
rebuilt AS (SELECT {_SUMMARY_BY} FROM newest GROUP BY ALL),
sides AS (
  SELECT *, 1 AS s, 0 AS b FROM kept UNION ALL SELECT *, 0 AS s, 1 AS b FROM rebuilt
),
keys AS (
  SELECT summary_date, sum(s) AS s, sum(b) AS b,
    count(DISTINCT (order_count, units_sold, gross_revenue, coalesce(gross_margin, -1e9),
      round(gross_revenue / lines, 2))) AS variants,
    sum(CASE WHEN s = 1 THEN gross_revenue ELSE -gross_revenue END) AS drift
  FROM sides GROUP BY summary_date, product_category, customer_country
)
SELECT summary_date, CAST(sum(s) AS BIGINT) AS warehouse_rows, CAST(sum(b) AS BIGINT) AS rebuilt_rows,
  count(*) FILTER (WHERE s > 1) AS duplicate_keys, count(*) FILTER (WHERE s = 0) AS missing_keys,
  count(*) FILTER (WHERE b = 0) AS extra_keys,
  count(*) FILTER (WHERE s = 1 AND b = 1 AND variants > 1) AS changed_keys,
  CAST(sum(drift) AS DOUBLE) AS revenue_drift
FROM keys GROUP BY summary_date
HAVING duplicate_keys + missing_keys + extra_keys + changed_keys > 0"""


def export_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines of dated files written as CSV, one dt=YYYY-MM-DD folder per day, read back."""
    typed_dates = read_order_feed(spark, data_dir).withColumn(
        "dt", path_date("source_file")
    ).where(F.col("dt").isNotNull())
    root = f"{new_run_dir(spark, 'feed-export')}/orders"
    csv_feed.write_feed_csv(typed_dates, root)
    return csv_feed.read_dated_csv(spark, root)


_DT_SQL = (
    "TRY_CAST(NULLIF(regexp_extract(source_file, "
    "'(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), '') AS DATE)"
)

EXPORT_FEED_CSV_SQL = f"""SELECT nullif(order_item_id, '') AS order_item_id,
  nullif(order_id, '') AS order_id, nullif(order_date, '') AS order_date,
  nullif(customer_id, '') AS customer_id, nullif(product_id, '') AS product_id,
  nullif(quantity, '') AS quantity, nullif(unit_price, '') AS unit_price,
  nullif(channel, '') AS channel, {_DT_SQL} AS dt
FROM order_feed WHERE {_DT_SQL} IS NOT NULL"""
