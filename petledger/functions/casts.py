"""Lenient text-to-type conversions as JVM-side column expressions.

Export files are hand-edited, so a bad cell must become null rather than fail
the load. Every rule is a regular expression check followed by ``try_cast`` or
``try_to_date``; all of it stays inside whole-stage code generation and behaves
the same whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petledger import schema

# Integer text: optional sign, ASCII digits, optional fraction that is dropped.
_INTEGER = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$"
# Decimal text: optional sign, digits with an optional point, optional exponent.
_DECIMAL = r"^[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$"
# Dates are month/day/four-digit year, one or two digits for month and day.
_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


_BLANK = r"^[ \t\n\x0B\f\r]*$"


def is_blank(c: Column) -> Column:
    """True for text that is empty after trimming white space (null stays null)."""
    return c.rlike(_BLANK)


def _integer_text(c: Column) -> Column:
    return F.when(c.rlike(_INTEGER), F.regexp_extract(c, _INTEGER, 1))


def lenient_bigint(c: Column) -> Column:
    """Text to bigint; fraction dropped, bad text or overflow gives null."""
    return _integer_text(c).try_cast(T.LongType())


def lenient_int(c: Column) -> Column:
    """Text to int; fraction dropped, bad text or overflow gives null."""
    return _integer_text(c).try_cast(T.IntegerType())


def lenient_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text to decimal(precision, scale), rounded half up; bad text or overflow gives null."""
    dtype = T.DecimalType(precision, scale)
    valid = c.rlike(_DECIMAL)
    text = F.when(valid, F.regexp_extract(c, _DECIMAL, 1))
    # Spark's parser rejects a zero with a large exponent such as 0E38, which is
    # still zero; a mantissa of only zeros is zero whatever the exponent.
    zero = valid & F.regexp_extract(c, _DECIMAL, 2).rlike(r"^[0.]+$")
    return F.when(zero, F.lit(0).cast(dtype)).otherwise(text.try_cast(dtype))


def lenient_date(c: Column) -> Column:
    """``M/d/yyyy`` text to date; any other shape or an impossible date gives null."""
    return F.when(c.rlike(_DATE), F.try_to_date(c, "M/d/yyyy"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def typed_column(name: str, c: Column | None = None) -> Column:
    """Typed value of export column ``name`` (text columns pass unchanged)."""
    c = F.col(name) if c is None else c
    if name in schema.BIGINT_COLUMNS:
        return lenient_bigint(c)
    if name in schema.INT_COLUMNS:
        return lenient_int(c)
    if name in schema.MONEY_COLUMNS:
        return lenient_decimal(c, 12, 2)
    if name in schema.RATING_COLUMNS:
        return lenient_decimal(c, 3, 1)
    if name in schema.DATE_COLUMNS:
        return lenient_date(c)
    return c


def is_converted_column(name: str) -> bool:
    """True for export columns that are converted from text."""
    return schema.export_type(name) != T.StringType()
