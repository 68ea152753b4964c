"""Reporting operators over the exact-decimal order fact.

Each takes the fact (and where needed a dimension) and returns a small report.
Aggregations fold lines per key before any window runs, so a customer or product that
holds a large share of all lines is reduced map-side instead of landing in one task.
Amounts are exact decimal sums rounded to cents half away from zero and published as
doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.money import cents_ratio_2dp, mean_2dp, round2, to_cents
from orderflow.operators.joins import DEFAULT_BROADCAST_ROWS, left_join_dimension
from orderflow.operators.ranking import bucket_starts
from orderflow.sources.workspace import ensure_checkpoint_dir


def money(c: Column, name: str) -> Column:
    """Exact sum or amount rounded to cents, published as a double."""
    return round2(c).cast("double").alias(name)


# Customers ------------------------------------------------------------------------


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        money(F.sum("gross_revenue"), "gross_revenue"),
        money(F.sum("gross_margin"), "gross_margin"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_date").alias("active_days"),
    )


def top_customers_per_country(fact: DataFrame, top: int = 5) -> DataFrame:
    per_customer = fact.groupBy("customer_country", "customer_id").agg(
        F.sum("gross_revenue").alias("_revenue"), F.count_distinct("order_id").alias("orders")
    )
    order = Window.partitionBy("customer_country").orderBy(
        F.col("_revenue").desc(), F.col("customer_id").asc()
    )
    return (
        per_customer.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(
            "customer_country",
            F.col("rank").cast("int"),
            "customer_id",
            money(F.col("_revenue"), "gross_revenue"),
            "orders",
        )
    )


def _customer_days(fact: DataFrame) -> DataFrame:
    """One row per (customer, order date) with the day's revenue; bounded per customer."""
    return fact.groupBy("customer_id", "order_date").agg(F.sum("gross_revenue").alias("_revenue"))


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    days = _customer_days(fact).withColumn(
        "_first", F.min("order_date").over(Window.partitionBy("customer_id"))
    )
    is_new = F.col("order_date") == F.col("_first")
    return days.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        money(F.coalesce(F.sum(F.when(is_new, F.col("_revenue"))), F.lit(0)), "new_revenue"),
    )


def repeat_purchase_intervals(fact: DataFrame) -> DataFrame:
    days = fact.select("customer_id", "order_date").distinct()
    by_customer = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn(
        "_gap", F.datediff("order_date", F.lag("order_date").over(by_customer))
    ).where(F.col("_gap").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("_gap").cast("double").alias("mean_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"),
        F.max_by("_gap", "order_date").cast("int").alias("last_gap_days"),
    )


def rfm_scores(fact: DataFrame, as_of: str = "2026-06-30") -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 best) per customer.

    Each score orders all customers and cuts the list into five near-equal buckets. Only the
    first customer of each bucket is looked up in an order over all tasks; one pass then
    compares every customer with those.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    base = (
        fact.groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).cast("int").alias(
                "recency_days"
            ),
            F.count_distinct("order_id").alias("frequency"),
            round2(F.sum("gross_revenue")).alias("_monetary"),
        )
        .checkpoint()
    )

    def score(value: Column) -> Column:
        keyed = base.select(value.alias("value"), "customer_id")
        kinds = [field.dataType for field in keyed.schema]
        passed = F.lit(0)
        for start in bucket_starts(keyed, [F.col("value"), F.col("customer_id")], 5):
            first, customer = (F.lit(v).cast(kind) for v, kind in zip(start, kinds))
            later = (value > first) | ((value == first) & (F.col("customer_id") >= customer))
            passed = passed + later.cast("int")
        return (F.lit(5) - passed).cast("int")

    return base.select(
        "customer_id",
        "recency_days",
        "frequency",
        F.col("_monetary").cast("double").alias("monetary"),
        score(F.col("recency_days")).alias("r"),
        score(-F.col("frequency")).alias("f"),
        score(-F.col("_monetary")).alias("m"),
    ).withColumn("rfm", (F.col("r") * 100 + F.col("f") * 10 + F.col("m")).cast("int"))


def inactive_customers_ordering(fact: DataFrame, customers: DataFrame) -> DataFrame:
    inactive = customers.where(F.col("is_active") == F.lit(False)).select("customer_id")
    per_customer = fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.max("order_date").alias("last_order_date"),
        money(F.sum("gross_revenue"), "gross_revenue"),
    )
    return per_customer.join(inactive, "customer_id", "left_semi")


def signup_cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    signups = customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_size = signups.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    monthly = fact.select(
        "customer_id", F.trunc("order_date", "month").alias("order_month")
    ).distinct()
    active = (
        monthly.join(signups, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(cohort_size, "cohort_month").select(
        "cohort_month",
        "order_month",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("rate"),
    )


def tier_revenue_share(fact: DataFrame) -> DataFrame:
    per_tier = fact.groupBy("order_date", "customer_tier").agg(
        F.sum("gross_revenue").alias("_revenue")
    )
    day_total = F.sum("_revenue").over(Window.partitionBy("order_date"))
    return per_tier.select(
        "order_date",
        "customer_tier",
        money(F.col("_revenue"), "gross_revenue"),
        F.try_divide(F.col("_revenue").cast("double"), day_total.cast("double")).alias("share"),
    )


# Products -------------------------------------------------------------------------


def top_products_by_revenue(fact: DataFrame, top: int = 10) -> DataFrame:
    per_product = fact.groupBy("product_category", "product_id").agg(
        F.sum("gross_revenue").alias("_revenue"), F.sum("quantity").alias("units")
    )
    order = Window.partitionBy("product_category").orderBy(
        F.col("_revenue").desc(), F.col("product_id").asc()
    )
    return (
        per_product.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(
            "product_category",
            F.col("rank").cast("int"),
            "product_id",
            money(F.col("_revenue"), "gross_revenue"),
            F.col("units").cast("bigint"),
        )
    )


def product_margin_rank(fact: DataFrame) -> DataFrame:
    """Products ranked by margin % within their category (dense rank, highest first).

    A dense rank only depends on the distinct margin values above a product, so the
    window runs over each category's distinct margin percentages (bounded by the
    2-decimal value range), not over every product of the category; the ranks are then
    joined back to the products.
    """
    with_margin = fact.where(F.col("gross_margin").isNotNull())
    per_product = with_margin.groupBy("product_category", "product_id").agg(
        F.sum("gross_revenue").alias("_revenue"), F.sum("gross_margin").alias("_margin")
    )
    pct = cents_ratio_2dp(to_cents(F.col("_margin")), to_cents(F.col("_revenue")), 100)
    scored = per_product.withColumn("margin_pct", pct)
    levels = scored.select("product_category", "margin_pct").distinct()
    levels = levels.withColumn(
        "rank",
        F.dense_rank().over(
            Window.partitionBy("product_category").orderBy(F.col("margin_pct").desc_nulls_last())
        ),
    ).select(F.col("product_category").alias("_cat"), F.col("margin_pct").alias("_pct"), "rank")
    ranked = scored.join(
        levels,
        scored["product_category"].eqNullSafe(levels["_cat"])
        & scored["margin_pct"].eqNullSafe(levels["_pct"]),
    )
    return ranked.select(
        "product_category",
        "product_id",
        money(F.col("_revenue"), "revenue"),
        money(F.col("_margin"), "margin"),
        F.col("margin_pct").cast("double"),
        F.col("rank").cast("int"),
    )


def negative_margin_lines(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("gross_margin") < 0)


def _list_prices(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").cast("bigint"), F.col("list_price").cast("decimal(20,6)")
    )


def price_deviation_lines(
    fact: DataFrame, products: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Lines priced below 80% or above 105% of list price (exact comparison)."""
    priced = left_join_dimension(
        fact.select("order_item_id", "product_id", "order_date", "unit_price"),
        _list_prices(products),
        "product_id",
        max_broadcast_rows,
    )
    lp = F.col("list_price")
    outside = (F.col("unit_price") < lp * F.lit(0.8).cast("decimal(3,2)")) | (
        F.col("unit_price") > lp * F.lit(1.05).cast("decimal(3,2)")
    )
    return priced.where(lp.isNotNull() & (lp > 0) & outside).select(
        "order_item_id",
        "product_id",
        "order_date",
        F.col("unit_price").cast("double"),
        lp.cast("double").alias("list_price"),
        (F.col("unit_price").cast("double") / lp.cast("double")).alias("price_ratio"),
    )


def discontinued_products_sold(fact: DataFrame, products: DataFrame) -> DataFrame:
    discontinued = products.where(F.col("is_discontinued") == F.lit(True)).select(
        F.col("product_id").cast("bigint")
    )
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money(F.sum("gross_revenue"), "gross_revenue"),
        F.max("order_date").alias("last_order_date"),
    )
    return per_product.join(discontinued, "product_id", "left_semi")


def product_daily_price(
    fact: DataFrame, products: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    per_day = fact.groupBy("product_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross_revenue").alias("_revenue"),
        F.min("unit_price").cast("double").alias("min_unit_price"),
        F.max("unit_price").cast("double").alias("max_unit_price"),
    )
    priced = left_join_dimension(per_day, _list_prices(products), "product_id", max_broadcast_rows)
    avg_price = F.col("_revenue").cast("double") / F.col("units").cast("double")
    lp = F.col("list_price").cast("double")
    return priced.select(
        "product_id",
        "order_date",
        "lines",
        "units",
        avg_price.alias("avg_unit_price"),
        "min_unit_price",
        "max_unit_price",
        lp.alias("list_price"),
        F.when(lp != 0, F.lit(1.0) - avg_price / lp).alias("discount"),
    )


# Time and channel -----------------------------------------------------------------


def revenue_by_channel_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_date", "channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        money(F.sum("gross_revenue"), "gross_revenue"),
        money(F.sum("gross_margin"), "gross_margin"),
    )


def category_country_rollup(fact: DataFrame) -> DataFrame:
    """Rollup: (category, country), (category) and () with a level column 2, 1, 0.

    An order counts on its first line in each group. Its lines are sorted next to each other to
    mark these, so no task holds the distinct orders of a group.
    """
    category, country = F.col("product_category"), F.col("customer_country")
    in_order = Window.partitionBy("order_id").orderBy(category, country)
    first = F.row_number().over(in_order) == 1
    new_category = first | ~category.eqNullSafe(F.lag(category).over(in_order))
    new_country = new_category | ~country.eqNullSafe(F.lag(country).over(in_order))
    marks = {"_in_all": first, "_in_category": new_category, "_in_country": new_country}
    is_order = F.col("order_id").isNotNull()
    lines = fact.select("order_id", category, country, "quantity", "gross_revenue").withColumns(
        {name: (is_order & mark).cast("int") for name, mark in marks.items()}
    )
    rolled = lines.rollup("product_category", "customer_country").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        money(F.sum("gross_revenue"), "gross_revenue"),
        *[F.sum(name).alias(name) for name in marks],
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"),
        "product_category",
        "customer_country",
        "units_sold",
        "gross_revenue",
        F.when(level == 2, F.col("_in_country"))
        .when(level == 1, F.col("_in_category"))
        .otherwise(F.col("_in_all"))
        .alias("orders"),
    )


# Channels given their own column; anything else (case or spacing variants, NULL,
# unknown words) is summed under 'other'.
PIVOT_CHANNELS = ["web", "mobile", "store"]


def channel_mix_pivot(fact: DataFrame) -> DataFrame:
    """Revenue per category with one column per known channel, in one pass."""
    named = F.col("channel").isin(PIVOT_CHANNELS)
    aggs = [
        F.sum(F.when(F.col("channel") == ch, F.col("gross_revenue"))).alias(ch)
        for ch in PIVOT_CHANNELS
    ]
    aggs.append(
        F.sum(F.when(F.col("channel").isNull() | ~named, F.col("gross_revenue"))).alias("other")
    )
    aggs.append(F.sum("gross_revenue").alias("total"))
    pivot = fact.groupBy("product_category").agg(*aggs)
    return pivot.select(
        "product_category",
        *[money(F.coalesce(F.col(c), F.lit(0)), c) for c in PIVOT_CHANNELS + ["other", "total"]],
    )


def weekday_sales_profile(fact: DataFrame) -> DataFrame:
    grouped = fact.groupBy(
        (F.weekday("order_date") + 1).cast("int").alias("weekday"), "product_category"
    ).agg(
        F.count_distinct("order_date").alias("days"),
        F.sum("gross_revenue").alias("_revenue"),
        F.sum("quantity").alias("_units"),
    )
    return grouped.select(
        "weekday",
        "product_category",
        "days",
        money(F.col("_revenue"), "gross_revenue"),
        mean_2dp(F.col("_revenue"), F.col("days")).cast("double").alias("avg_daily_revenue"),
        (F.col("_units") / F.col("days")).cast("double").alias("avg_daily_units"),
    )


def revenue_change_bridge(fact: DataFrame) -> DataFrame:
    """Why each category's revenue changed from one month to the next.

    For products sold in both months, the volume effect is the change at the old average price
    and the price effect the rest; products sold in one of the months only are new or dropped.
    Months without sales of the category in the month before are left out.
    """
    sold = fact.groupBy(F.trunc("order_date", "month").alias("month"), "product_category", "product_id").agg(
        F.sum("quantity").alias("_q"), F.sum("gross_revenue").alias("_r")
    )
    # each month's sales count once as its own and once as those before the next month
    sides = F.explode(
        F.array(
            F.struct(F.col("month").alias("month"), F.lit(True).alias("own")),
            F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("own")),
        )
    )
    own = F.col("_side.own")
    products = (
        sold.select(sides.alias("_side"), "product_category", "product_id", "_q", "_r")
        .groupBy("_side.month", "product_category", "product_id")
        .agg(
            F.sum(F.when(own, F.col("_q"))).cast("double").alias("q"),
            F.sum(F.when(own, F.col("_r"))).cast("double").alias("r"),
            F.sum(F.when(~own, F.col("_q"))).cast("double").alias("q0"),
            F.sum(F.when(~own, F.col("_r"))).cast("double").alias("r0"),
        )
    )
    r, r0 = F.coalesce("r", F.lit(0.0)), F.coalesce("r0", F.lit(0.0))
    at_old_price = F.col("r0") * F.col("q") / F.col("q0")

    def total(part: Column, name: str) -> Column:
        return F.round(F.coalesce(F.sum(part), F.lit(0.0)), 2).alias(name)

    return (
        products.groupBy("month", "product_category")
        .agg(
            F.count("q").alias("_now"),
            F.count("q0").alias("_before"),
            total(r - r0, "revenue_change"),
            total(at_old_price - F.col("r0"), "volume_effect"),
            total(F.col("r") - at_old_price, "price_effect"),
            total(F.when(F.col("q0").isNull(), r), "new_products"),
            total(F.when(F.col("q").isNull(), -r0), "dropped_products"),
        )
        .where((F.col("_now") > 0) & (F.col("_before") > 0))
        .drop("_now", "_before")
    )


def monthly_category_growth(fact: DataFrame) -> DataFrame:
    monthly = fact.groupBy(
        F.trunc("order_date", "month").alias("month"), "product_category"
    ).agg(round2(F.sum("gross_revenue")).alias("_revenue"))
    prev = monthly.select(
        F.add_months("month", 1).alias("_next"),
        F.col("product_category").alias("_cat"),
        F.col("_revenue").alias("_prev"),
    )
    joined = monthly.join(
        prev,
        (monthly["month"] == prev["_next"])
        & monthly["product_category"].eqNullSafe(prev["_cat"]),
        "left",
    )
    rev = F.col("_revenue").cast("double")
    prev_rev = F.col("_prev").cast("double")
    return joined.select(
        "month",
        "product_category",
        rev.alias("gross_revenue"),
        prev_rev.alias("prev_revenue"),
        F.when(prev_rev != 0, rev / prev_rev - 1).alias("growth"),
    )


def daily_revenue_running_total(fact: DataFrame) -> DataFrame:
    """Daily revenue, running total and trailing 7-calendar-day mean.

    The windows run over one row per calendar day, a table bounded by the calendar.
    """
    daily = fact.groupBy("order_date").agg(round2(F.sum("gross_revenue")).alias("_revenue"))
    by_day = Window.orderBy(F.unix_date("order_date"))
    running = F.sum("_revenue").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    trailing = F.avg(F.col("_revenue").cast("double")).over(by_day.rangeBetween(-6, 0))
    return daily.select(
        "order_date",
        F.col("_revenue").cast("double").alias("gross_revenue"),
        running.cast("double").alias("running_revenue"),
        trailing.alias("avg_7d"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money(F.sum("gross_revenue"), "gross_revenue"),
        money(F.sum("gross_margin"), "gross_margin"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def revenue_per_order(fact: DataFrame) -> DataFrame:
    grouped = fact.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("gross_revenue").alias("_revenue"),
        F.count("gross_revenue").alias("_lines"),
    )
    return grouped.select(
        "order_date",
        "orders",
        money(F.col("_revenue"), "gross_revenue"),
        mean_2dp(F.col("_revenue"), F.col("orders")).cast("double").alias("avg_per_order"),
        mean_2dp(F.col("_revenue"), F.col("_lines")).cast("double").alias("avg_per_line"),
    )


# Dimensions -----------------------------------------------------------------------


def canonical_email(c: Column) -> Column:
    """Email with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def duplicate_customer_accounts(customers: DataFrame) -> DataFrame:
    keyed = customers.select(
        "customer_id", canonical_email(F.col("email")).alias("canonical_email")
    ).where(F.col("canonical_email").isNotNull())
    groups = keyed.groupBy("canonical_email").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("customer_id").alias("keep_customer_id")
    ).where(F.col("group_size") > 1)
    return keyed.join(groups, "canonical_email").select(
        "customer_id", "canonical_email", "group_size", "keep_customer_id"
    )


def _column_profile(
    df: DataFrame, table: str, text_cols: dict[str, str], number_cols: list[str]
) -> DataFrame:
    """One aggregate over ``df`` unpivoted to one row per profiled column.

    ``text_cols`` maps a text column to the case it should be written in ('lower' or
    'upper').
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, case in text_cols.items():
        c = F.col(name)
        fold = F.lower(c) if case == "lower" else F.upper(c)
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__nulls"),
            F.count_if(c.rlike(r"^\s|\s$")).alias(f"{name}__padded"),
            F.count_if(c != fold).alias(f"{name}__off_case"),
            F.count_distinct(c).alias(f"{name}__distinct"),
        ]
    for name in number_cols:
        c = F.col(name)
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}__nulls"),
            F.lit(0).cast("bigint").alias(f"{name}__padded"),
            F.lit(0).cast("bigint").alias(f"{name}__off_case"),
            F.count_distinct(c).alias(f"{name}__distinct"),
        ]
    wide = df.agg(*aggs)
    names = list(text_cols) + list(number_cols)
    stack = ", ".join(
        f"'{n}', `{n}__nulls`, `{n}__padded`, `{n}__off_case`, `{n}__distinct`" for n in names
    )
    return wide.selectExpr(
        f"'{table}' AS table_name",
        "rows",
        f"stack({len(names)}, {stack}) AS (column_name, nulls, padded, off_case, distinct_values)",
    ).select(
        "table_name",
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("padded").cast("bigint"),
        F.col("off_case").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
    )


def dimension_quality(customers: DataFrame, products: DataFrame) -> DataFrame:
    cust = _column_profile(
        customers,
        "shop_customers",
        {"customer_tier": "lower", "country": "upper", "email": "lower"},
        [],
    )
    prod = _column_profile(
        products, "shop_products", {"category": "lower"}, ["unit_cost", "list_price"]
    )
    return cust.unionByName(prod)
