"""Typing and numbering of raw export lines, and the quarantine of cells that fail to convert."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petledger import schema
from petledger.functions.casts import is_blank, is_converted_column, lenient_bigint, typed_column
from petledger.operators.numbering import number_rows
from petledger.session import Scratch

#: Columns of the line order that ranges are cut by as they are: file, id, id text.
RANGE_COLUMNS = 3
#: The columns after them, all short, which cut a long run of lines without ids; of the last only the begin.
RANGE_BEGINS = ("customer_first_name", "customer_last_name", "customer_age", "customer_email")
BEGIN_LENGTH = 12
CONVERTED_COLUMNS = [c for c in schema.EXPORT_COLUMNS if is_converted_column(c)]


def line_order() -> list[Column]:
    """Total order of raw lines: file, id as integer (nulls first), id text, then every column."""
    others = [c for c in schema.EXPORT_COLUMNS if c != "id"]
    return [
        F.col(schema.SOURCE_FILE).asc_nulls_first(),
        lenient_bigint(F.col("id")).asc_nulls_first(),
        F.col("id").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in others],
    ]


def line_ranges() -> list[Column]:
    """A short column list that sorts lines as :func:`line_order` does, as far as it goes.

    Only the last column may be cut short: lines that agree in a begin must
    agree in the whole value before a further column can order them.
    """
    whole = [F.col(c).asc_nulls_first() for c in RANGE_BEGINS[:-1]]
    return [*line_order()[:RANGE_COLUMNS], *whole, F.substring(RANGE_BEGINS[-1], 1, BEGIN_LENGTH).asc_nulls_first()]


def number_lines(
    raw: DataFrame, num_partitions: int | None = None, keep: list[Column] | None = None, scratch: Scratch | None = None
) -> DataFrame:
    """Raw lines with ``source_row_number`` 1..N in :func:`line_order`.

    ``num_partitions`` sets how many ranges the lines are split into; pass
    the input's split count (:func:`petledger.sources.raw.scan_width`) so
    ranges grow with the feed. ``keep`` are the columns of the result, by default all.
    """
    return number_rows(raw, line_order(), schema.ROW_NUMBER, num_partitions, range_by=line_ranges(), keep=keep, scratch=scratch)


def number_typed_lines(
    raw: DataFrame, num_partitions: int | None = None, columns: Iterable[str] = schema.EXPORT_COLUMNS,
    lineage: tuple[str, ...] = (schema.SOURCE_FILE,), scratch: Scratch | None = None,
) -> DataFrame:
    """Typed ``columns`` and ``lineage`` of every line with its number; nothing else is written on the way."""
    keep = [*[typed_column(c).alias(c) for c in columns], *[F.col(c) for c in lineage]]
    return number_rows(raw, line_order(), schema.ROW_NUMBER, num_partitions, range_by=line_ranges(), keep=keep, scratch=scratch)


def typed_columns() -> list[Column]:
    """The 50 export columns converted to their types, in header order."""
    return [typed_column(c).alias(c) for c in schema.EXPORT_COLUMNS]


def type_lines(raw: DataFrame, keep: tuple[str, ...] = (schema.SOURCE_FILE,)) -> DataFrame:
    """Typed export columns plus the lineage columns named in ``keep``."""
    return raw.select(*typed_columns(), *[F.col(c) for c in keep])


def typed_sales(raw: DataFrame, num_partitions: int | None = None, scratch: Scratch | None = None) -> DataFrame:
    """Every raw line typed and numbered; no line dropped, repeated lines kept."""
    return number_typed_lines(raw, num_partitions, scratch=scratch)


def is_rejected(name: str) -> Column:
    """True when the raw cell of ``name`` is non-blank text that its conversion turns to null."""
    raw = F.col(name)
    return raw.isNotNull() & ~is_blank(raw) & typed_column(name).isNull()


def rejected_cells(numbered: DataFrame) -> DataFrame:
    """One row per (line, converted column) whose non-blank text fails to convert.

    The converted columns of each line are unpivoted into cells with
    ``inline`` and filtered to the rejects, so no wide intermediate is kept.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                is_rejected(c).alias("rejected"),
            )
            for c in CONVERTED_COLUMNS
        ]
    )
    keep = [F.col(schema.SOURCE_FILE)]
    if schema.ROW_NUMBER in numbered.columns:
        keep.append(F.col(schema.ROW_NUMBER))
    return (
        numbered.select(*keep, F.inline(cells))
        .filter(F.col("rejected"))
        .select(*keep, "column_name", "raw_value")
    )
