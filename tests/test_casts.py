"""Lenient conversions of hand-typed export text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from petledger.functions.casts import is_blank, lenient_bigint, lenient_date, lenient_decimal, lenient_int


def convert(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_integers(spark):
    # Made-up cells in the shapes hand-edited export files contain.
    values = ["42", " 4", "+7", "-3", "3.7", "5.", ".5", "n/a", "1,234", "", None, "１２", "99999999999", "7\n"]
    assert convert(spark, values, lenient_int) == [42, 4, 7, -3, 3, 5, None, None, None, None, None, None, None, 7]
    assert convert(spark, ["99999999999", "9223372036854775808"], lenient_bigint) == [99999999999, None]


def test_decimals(spark):
    values = ["9.99", "$9.99", "1,234.50", "1e3", "NaN", " 2.5 ", ".5", "99999999999999", "4.255"]
    got = convert(spark, values, lambda c: lenient_decimal(c, 12, 2))
    assert got == [Decimal("9.99"), None, None, Decimal("1000.00"), None, Decimal("2.50"), Decimal("0.50"), None, Decimal("4.26")]
    assert convert(spark, ["4.25", "-4.25", "123.0"], lambda c: lenient_decimal(c, 3, 1)) == [
        Decimal("4.3"), Decimal("-4.3"), None,
    ]


def test_dates(spark):
    values = ["3/7/2021", "03/07/2021", "13/45/2021", "2/30/2021", "3/7/21", "2021-03-07", "", None]
    assert convert(spark, values, lenient_date) == [dt.date(2021, 3, 7), dt.date(2021, 3, 7)] + [None] * 6


def test_blank(spark):
    assert convert(spark, ["", "  ", "\t\n", "a", " a ", None], is_blank) == [True, True, True, False, False, None]
