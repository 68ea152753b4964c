"""Typing of raw feed text.

Every parser is a built-in Spark expression built on ``try_cast`` so
that junk text becomes NULL whatever the session's ANSI setting, and so the whole
typing step stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for every long id (19 digits) plus a fractional part; text such as
# '1001.0' is read as a decimal first and then truncated, so ids above 2^53 stay exact.
ID_DECIMAL = "decimal(38,18)"
# Unit prices: at most 12 integer digits (anything larger reads as NULL), 12 fractional.
PRICE_DECIMAL = "decimal(24,12)"
PRICE_TYPE = PRICE_DECIMAL

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# First directory component of the exact form dt=YYYY-MM-DD.
_PATH_DATE = r"(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_decimal(c: str | Column, decimal_type: str) -> Column:
    # try_cast trims surrounding white space and returns NULL for NaN, infinity,
    # thousands separators, currency signs and values out of range.
    return _col(c).try_cast(decimal_type)


def _as_truncated(c: str | Column) -> Column:
    """The number without decimals past the 18th, which the cast would round."""
    c = _col(c)
    cut = F.regexp_replace(c, r"(\.[0-9]{18})[0-9]+", "$1")
    return _as_decimal(F.when(F.length(c) > 19, cut).otherwise(c), ID_DECIMAL)


def parse_long(c: str | Column) -> Column:
    """Integer part (toward zero) of the decimal number the text spells, as bigint."""
    return _as_truncated(c).try_cast("bigint")


def parse_int(c: str | Column) -> Column:
    """Integer part (toward zero) of the decimal number the text spells, as int."""
    # by way of bigint: the direct cast goes through a double and rounds 5.99...9 up
    return parse_long(c).try_cast("int")


def parse_price(c: str | Column) -> Column:
    """Exact decimal value of a price; NULL beyond 12 integer digits or for junk."""
    return _as_decimal(c, PRICE_DECIMAL)


def parse_iso_date(c: str | Column) -> Column:
    """Strict yyyy-MM-dd calendar date; anything else (2026-6-1, 2026-02-30) is NULL."""
    c = _col(c)
    # The shape check makes the cast strict; the cast rejects impossible days.
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def path_date(c: str | Column) -> Column:
    """Batch date of a file from the first ``dt=YYYY-MM-DD`` folder of its path.

    The first folder of that shape decides: if it is not a real calendar date the file
    has no batch date, even when a later folder would parse.
    """
    # no such folder gives an empty text, which casts to NULL; the path is searched only once
    return F.regexp_extract(_col(c), _PATH_DATE, 2).try_cast("date")
