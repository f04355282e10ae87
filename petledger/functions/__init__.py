"""Column expressions: lenient conversions and text normal forms."""

from petledger.functions.casts import (
    lenient_bigint,
    lenient_date,
    lenient_decimal,
    lenient_int,
    typed_column,
)

__all__ = [
    "lenient_bigint",
    "lenient_date",
    "lenient_decimal",
    "lenient_int",
    "typed_column",
]
