import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from orderflow.functions import parsing


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.unset("spark.sql.ansi.enabled")


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1001", 1001),
        ("1001.0", 1001),
        (" 4 ", 4),
        ("-7.9", -7),
        ("9007199254740993", 9007199254740993),
        ("#REF!", None),
        ("n/a", None),
        ("NaN", None),
        ("1e30", None),
        ("", None),
        (None, None),
    ],
)
def test_ids_are_the_integer_part_of_the_decimal(spark, ansi, text, expected):
    assert _one(spark, parsing.parse_long, text) == expected


@pytest.mark.parametrize(
    "text,expected", [("3.0", 3), (" 4 ", 4), ("N/A", None), ("1,5", None), ("two", None)]
)
def test_quantity(spark, ansi, text, expected):
    assert _one(spark, parsing.parse_int, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12.5", "12.5"),
        (" 12.5", "12.5"),
        ("12.0", "12"),
        ("$12.5", None),
        ("free", None),
        ("NaN", None),
        ("1e30", None),
        ("123456789012.5", "123456789012.5"),
        ("1234567890123", None),
    ],
)
def test_prices_are_exact_decimals(spark, ansi, text, expected):
    value = _one(spark, parsing.parse_price, text)
    if expected is None:
        assert value is None
    else:
        assert value.normalize() == decimal.Decimal(expected).normalize()


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-06-01", dt.date(2026, 6, 1)),
        ("2026-6-1", None),
        ("06/01/2026", None),
        ("2026-02-30", None),
        ("2026-04-31", None),
        ("2026-13-01", None),
        (" 2026-06-01", None),
    ],
)
def test_order_date_is_strict(spark, ansi, text, expected):
    assert _one(spark, parsing.parse_iso_date, text) == expected


@pytest.mark.parametrize(
    "path,expected",
    [
        ("landing/orders/dt=2026-06-15/orders_000_01.csv", dt.date(2026, 6, 15)),
        ("landing/orders/data=2026-05-03/orders_000_01.csv", None),
        ("landing/orders/dt=03-05-2026/orders_000_01.csv", None),
        ("landing/orders/dt=2026-05-34/orders_000_01.csv", None),
        ("landing/orders/dt=2026-04-31/dt=2026-05-01/x.csv", None),
        ("landing/orders/DT=2026-06-15/x.csv", None),
        ("landing/orders/manual_upload/orders_000_01.csv", None),
        ("dt=2026-06-01/orders.csv", dt.date(2026, 6, 1)),
        ("landing/orders/xdt=2026-06-01/orders.csv", None),
    ],
)
def test_path_date_takes_the_first_dt_folder(spark, path, expected):
    assert _one(spark, parsing.path_date, path) == expected
