"""Exact money arithmetic.

Amounts stay decimals until they leave the library; rounding is half away from zero.
Ratios are rounded with Spark's exact integral division (``div``), so a quotient is
never rounded twice on its way to two decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_DECIMAL = "decimal(38,0)"
AMOUNT_DECIMAL = "decimal(38,2)"


def round2(c: Column) -> Column:
    """Round a decimal to 2 places, halves away from zero."""
    return F.round(c, 2)


def to_cents(amount: Column) -> Column:
    """A decimal amount with at most 2 places as a whole number of cents."""
    return (amount * F.lit(100)).cast(WHOLE_DECIMAL)


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """``round(numerator / denominator)`` to a whole number, halves away from zero.

    Both arguments are whole numbers (longs or scale-0 decimals). The result is a long,
    exact for any operand size that fits decimal(38,0); NULL when the denominator is 0
    or either side is NULL.
    """
    n = numerator.cast(WHOLE_DECIMAL)
    d = denominator.cast(WHOLE_DECIMAL)
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -magnitude).otherwise(magnitude))


def cents_ratio_2dp(numerator_cents: Column, denominator_cents: Column, scale: int = 1) -> Column:
    """``round(scale * numerator / denominator, 2)`` as decimal(38,2), exact."""
    hundredths = rounded_quotient(numerator_cents * F.lit(scale * 100), denominator_cents)
    return (hundredths.cast(WHOLE_DECIMAL) / F.lit(100)).cast(AMOUNT_DECIMAL)


def mean_2dp(total: Column, count: Column) -> Column:
    """``round(total / count, 2)`` for a 2-place decimal total, exact."""
    return (rounded_quotient(to_cents(total), count).cast(WHOLE_DECIMAL) / F.lit(100)).cast(
        AMOUNT_DECIMAL
    )


def as_double(c: Column) -> Column:
    return c.cast("double")
