"""Column lists of the order data model, in their published order."""

from __future__ import annotations

# The eight text fields of a raw order-feed line, as in the CSV header.
RAW_FEED_COLUMNS = [
    "order_item_id",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "channel",
]
FILE_COLUMNS = ["source_file", "received_at"]

# Fields a line must have to enter the fact.
KEY_FIELDS = ["order_item_id", "order_id", "order_date", "customer_id", "product_id"]

ORDER_LINE_COLUMNS = list(RAW_FEED_COLUMNS)

FACT_COLUMNS = [
    "order_item_id",
    "order_id",
    "order_date",
    "customer_id",
    "customer_tier",
    "customer_country",
    "product_id",
    "product_category",
    "quantity",
    "unit_price",
    "unit_cost",
    "gross_revenue",
    "gross_margin",
    "margin_pct",
    "channel",
    "etl_run_id",
]
# Fact columns held as exact decimals inside the library and published as doubles.
FACT_MONEY_COLUMNS = ["unit_price", "unit_cost", "gross_revenue", "gross_margin", "margin_pct"]

WAREHOUSE_FACT_COLUMNS = FACT_COLUMNS + ["loaded_at"]

SUMMARY_COLUMNS = [
    "summary_date",
    "product_category",
    "customer_country",
    "order_count",
    "units_sold",
    "gross_revenue",
    "gross_margin",
    "avg_order_value",
]
SUMMARY_KEY = ["summary_date", "product_category", "customer_country"]
WAREHOUSE_SUMMARY_COLUMNS = SUMMARY_COLUMNS + ["etl_run_id"]

RUN_LOG_COLUMNS = [
    "run_id",
    "dag_id",
    "execution_date",
    "started_at",
    "status",
    "finished_at",
    "rows_extracted",
    "rows_loaded",
    "error_message",
]

DEFAULT_RUN_ID = "run-0001"
