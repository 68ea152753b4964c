"""Cleaning rules: which typed lines may enter the fact, and why the others are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.schemas import KEY_FIELDS

# Rejection reasons, in the order they are tested: the first that applies is reported.
REJECT_REASONS = [
    "null_order_item_id",
    "null_order_id",
    "null_order_date",
    "null_customer_id",
    "null_product_id",
    "bad_quantity",
    "bad_unit_price",
]


def reject_reason(
    order_item_id: Column,
    order_id: Column,
    order_date: Column,
    customer_id: Column,
    product_id: Column,
    quantity: Column,
    unit_price: Column,
) -> Column:
    """First failed rule of a typed line, or NULL when the line is valid."""
    checks = [
        order_item_id.isNull(),
        order_id.isNull(),
        order_date.isNull(),
        customer_id.isNull(),
        product_id.isNull(),
        F.coalesce(quantity <= 0, F.lit(True)),
        F.coalesce(unit_price <= 0, F.lit(True)),
    ]
    expr = None
    for check, reason in zip(checks, REJECT_REASONS):
        expr = F.when(check, F.lit(reason)) if expr is None else expr.when(check, F.lit(reason))
    return expr


def is_valid_line() -> Column:
    """Every key present, quantity and unit price positive (NULL fails)."""
    cond = F.lit(True)
    for field in KEY_FIELDS:
        cond = cond & F.col(field).isNotNull()
    return cond & (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def clean_lines(typed: DataFrame) -> DataFrame:
    """Keep typed lines fit for the fact. Repeats stay; a NULL channel is allowed.

    Runs before deduplication, so an invalid re-delivery never hides a valid earlier line.
    """
    return typed.where(is_valid_line())
