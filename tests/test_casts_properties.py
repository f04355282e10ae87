"""Lenient conversions against a plain-Python statement of the same rules, over generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petledger.functions.casts import lenient_date, lenient_decimal, lenient_int

WS = " \t\n\x0b\f\r"
INT_RE = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0b\f\r]*")
DEC_RE = re.compile(r"[ \t\n\x0b\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*")
DATE_RE = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")


def expected_int(s):
    m = INT_RE.fullmatch(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def expected_decimal(s, precision, scale):
    m = DEC_RE.fullmatch(s)
    if not m:
        return None
    try:
        v = Decimal(m.group(1)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** (precision - scale) else None


def expected_date(s):
    if not DATE_RE.fullmatch(s):
        return None
    m, d, y = (int(x) for x in s.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


# Made-up cell text: digits, signs, points, exponents, commas, currency and white space.
cells = st.text(alphabet="0123456789+-.eE ,$\t", max_size=12)
dates = st.builds(
    lambda m, d, y: f"{m}/{d}/{y}",
    st.integers(0, 14).map(str) | st.sampled_from(["01", "09", "1a"]),
    st.integers(0, 32).map(str) | st.sampled_from(["07", "31"]),
    st.integers(0, 2100).map(str) | st.sampled_from(["21", "02024"]),
)


def convert(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[1] for r in df.select("i", fn(F.col("s"))).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(cells, min_size=50, max_size=50))
def test_integers_match_rule(spark, values):
    assert convert(spark, values, lenient_int) == [expected_int(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(cells, min_size=50, max_size=50))
@example(values=["0E38", "0.0E40", "-0E99", "1E38", "9999999999.995", "-1.005"] + [""] * 44)
def test_decimals_match_rule(spark, values):
    got = convert(spark, values, lambda c: lenient_decimal(c, 12, 2))
    assert got == [expected_decimal(v, 12, 2) for v in values]
    got = convert(spark, values, lambda c: lenient_decimal(c, 3, 1))
    assert got == [expected_decimal(v, 3, 1) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(dates, min_size=50, max_size=50))
def test_dates_match_rule(spark, values):
    assert convert(spark, values, lenient_date) == [expected_date(v) for v in values]
