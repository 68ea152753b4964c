"""Reference SQL building blocks, written for DuckDB over the shop's tables.

They restate what the jobs compute in plain SQL so tests can compare the two. Money is
handled as exact decimals and ratios are rounded with integer arithmetic, the same
rules the Spark jobs follow.
"""


def typed_select_list(prefix: str = "") -> str:
    """Typed feed fields; ``prefix`` is put before each output name."""
    p = prefix
    return f"""
    TRY_CAST(trunc(TRY_CAST(order_item_id AS DECIMAL(38,18))) AS BIGINT) AS {p}order_item_id,
    TRY_CAST(trunc(TRY_CAST(order_id AS DECIMAL(38,18))) AS BIGINT) AS {p}order_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(order_date AS DATE) END AS {p}order_date,
    TRY_CAST(trunc(TRY_CAST(customer_id AS DECIMAL(38,18))) AS BIGINT) AS {p}customer_id,
    TRY_CAST(trunc(TRY_CAST(product_id AS DECIMAL(38,18))) AS BIGINT) AS {p}product_id,
    TRY_CAST(trunc(TRY_CAST(quantity AS DECIMAL(38,18))) AS INTEGER) AS {p}quantity,
    TRY_CAST(unit_price AS DECIMAL(24,12)) AS {p}unit_price,
    channel AS {p}channel,
    source_file AS {p}source_file,
    received_at AS {p}received_at,
    TRY_CAST(NULLIF(regexp_extract(source_file, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2),
             '') AS DATE) AS {p}path_date"""


# Typed feed lines: ids and quantity are the integer part of the decimal the text
# spells, prices exact decimals, dates strict yyyy-MM-dd, and the file's batch date.
TYPED_FEED_CTE = f"""
typed AS (
  SELECT {typed_select_list()}
  FROM order_feed
)"""

# First failed cleaning rule of a typed line (columns prefixed t_), NULL when valid.
REJECT_REASON_SQL = """CASE
    WHEN t_order_item_id IS NULL THEN 'null_order_item_id'
    WHEN t_order_id IS NULL THEN 'null_order_id'
    WHEN t_order_date IS NULL THEN 'null_order_date'
    WHEN t_customer_id IS NULL THEN 'null_customer_id'
    WHEN t_product_id IS NULL THEN 'null_product_id'
    WHEN t_quantity IS NULL OR t_quantity <= 0 THEN 'bad_quantity'
    WHEN t_unit_price IS NULL OR t_unit_price <= 0 THEN 'bad_unit_price'
  END"""

# Raw feed lines with their typed twins (t_ columns) and rejection reason.
CHECKED_FEED_CTE = f"""
checked_typed AS (
  SELECT *, {typed_select_list("t_")}
  FROM order_feed
),
checked AS (
  SELECT *, {REJECT_REASON_SQL} AS reason FROM checked_typed
)"""

def clean_cte(where: str = "TRUE") -> str:
    """Typed lines fit for the fact; ``where`` narrows the feed first."""
    return f"""
clean AS (
  SELECT * FROM typed
  WHERE ({where}) AND order_item_id IS NOT NULL AND order_id IS NOT NULL
    AND order_date IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity > 0 AND unit_price > 0
)"""


def latest_cte(partition: str = "order_item_id") -> str:
    """One clean line per ``partition`` key: highest order_id, then the other columns."""
    return f"""
latest AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (
    PARTITION BY {partition}
    ORDER BY order_id DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST,
             product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
             channel DESC NULLS LAST) = 1
)"""


def exact_fact_cte(run_id_sql: str = "'run-0001'", carry: str = "") -> str:
    """Enriched lines with exact money (xfact) and their published doubles (fact)."""
    extra = f", {carry}" if carry else ""
    return f"""
joined AS (
  SELECT l.*, c.customer_tier, c.country AS customer_country,
         p.category AS product_category, CAST(p.unit_cost AS DECIMAL(20,6)) AS unit_cost
  FROM latest l
  LEFT JOIN shop_customers c ON c.customer_id = l.customer_id
  LEFT JOIN shop_products p ON p.product_id = l.product_id
),
measured AS (
  SELECT *,
    round(quantity * unit_price, 2) AS gross_revenue,
    round(quantity * (unit_price - unit_cost), 2) AS gross_margin
  FROM joined
),
xfact AS (
  SELECT order_item_id, order_id, order_date, customer_id, customer_tier, customer_country,
    product_id, product_category, quantity, unit_price, unit_cost, gross_revenue, gross_margin,
    CASE WHEN CAST(gross_revenue * 100 AS HUGEINT) <> 0 THEN
      sign(CAST(gross_margin * 100 AS HUGEINT)) *
      ((2 * abs(CAST(gross_margin * 100 AS HUGEINT)) * 10000 + CAST(gross_revenue * 100 AS HUGEINT))
        // (2 * CAST(gross_revenue * 100 AS HUGEINT))) / 100.0
    END AS margin_pct,
    channel, {run_id_sql} AS etl_run_id{extra}
  FROM measured
),
fact AS (
  SELECT order_item_id, order_id, order_date, customer_id, customer_tier, customer_country,
    product_id, product_category, quantity, CAST(unit_price AS DOUBLE) AS unit_price,
    CAST(unit_cost AS DOUBLE) AS unit_cost, CAST(gross_revenue AS DOUBLE) AS gross_revenue,
    CAST(gross_margin AS DOUBLE) AS gross_margin, CAST(margin_pct AS DOUBLE) AS margin_pct,
    channel, etl_run_id{extra}
  FROM xfact
)"""


def fact_ctes(where: str = "TRUE", run_id_sql: str = "'run-0001'") -> str:
    """WITH clause defining the fact over the feed lines matching ``where``."""
    return "WITH " + ",".join(
        [TYPED_FEED_CTE, clean_cte(where), latest_cte(), exact_fact_cte(run_id_sql)]
    )


def batch_fact_ctes(run_id_sql: str = "'run-0001'") -> str:
    """WITH clause defining every delivered day's batch fact, keyed by path_date."""
    return "WITH " + ",".join(
        [
            TYPED_FEED_CTE,
            clean_cte("path_date IS NOT NULL"),
            latest_cte("path_date, order_item_id"),
            exact_fact_cte(run_id_sql, carry="path_date"),
        ]
    )


CLEAN_CTE = clean_cte()
LATEST_CTE = latest_cte()
FACT_CTES = fact_ctes()


def round_ratio_sql(numerator_cents: str, denominator: str) -> str:
    """SQL for round(numerator_cents / denominator) / 100, halves away from zero."""
    n = f"CAST({numerator_cents} AS HUGEINT)"
    d = f"CAST({denominator} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / 100.0 END)"
    )
