"""Places of regular-expression matches in many texts, by DataFrame expressions alone.

Spark has no function for match offsets, so a text is also split at the matches:
the lengths of pieces and matches before it add up to a match's place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petledger.session import Scratch

CONTEXT = 24


class Pattern(NamedTuple):
    """A named regular expression."""

    name: str
    pattern: str


def matches_in(text: Column, pattern: str, number: int) -> Column:
    """Array of (kind, place in the list, characters since the last match, those right before, match) for one pattern."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    each = F.transform(
        F.arrays_zip(found.alias("match"), F.slice(pieces, 1, F.size(found)).alias("piece")),
        lambda x, i: F.struct(
            F.lit(number).alias("kind"), i.alias("nth"), F.length(x["piece"]).alias("gap"), F.right(x["piece"], F.lit(CONTEXT)).alias("before"), x["match"].alias("match")
        ),
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), each)


def pattern_spans(docs: DataFrame, patterns: tuple[Pattern, ...], doc_id: str, text: str, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(row, doc_id) for every row of ``docs``; and all matches (row, kind, start, end, match, before), ``kind`` numbering the patterns.

    Offsets count characters from 0, end exclusive. ``before`` is the text right
    before a match, back to the previous one at most. Null texts count as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    nothing = F.array().cast("array<struct<kind: int, nth: int, gap: int, before: string, match: string>>")
    found = F.concat(*[F.coalesce(matches_in(body, p.pattern, i), nothing) for i, p in enumerate(patterns)])
    rows = scratch.write(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), found.alias("found")), "pattern-matches")
    length = F.length("match")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row", "kind").orderBy("nth"))
    spans = rows.select("row", F.inline("found")).select("row", "kind", (end - length).alias("start"), end.alias("end"), "match", "before")
    return rows.select("row", "doc_id"), spans


def blank_spans(docs: DataFrame, found: DataFrame, placeholder: str, text: str = "text") -> DataFrame:
    """``docs`` with ``placeholder`` in place of the ``spans`` (start, end) that ``found`` lists by doc_id.

    Overlapping spans get one placeholder. ``n_chars``, if there, follows the new text.
    """
    ordered = F.array_sort(F.transform("spans", lambda x: F.struct(x["start"].cast("long").alias("start"), x["end"].cast("long").alias("end"))))
    last = lambda done: F.element_at(done, -1)
    joined_span = lambda done, x: F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], x["end"]).alias("end"))
    merge = lambda done, x: F.when(
        (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] > x["start"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined_span(done, x)))
    ).otherwise(F.concat(done, F.array(x)))
    merged = F.aggregate(ordered, F.array().cast("array<struct<start: bigint, end: bigint>>"), merge)
    marked = found.filter("size(spans) > 0 and doc_id is not null").select(F.col("doc_id").alias("__id"), merged.alias("__spans"))
    one = marked.groupBy("__id").agg(F.min("__spans").alias("__spans"))
    joined = docs.join(Scratch(docs.sparkSession).write(one, "blanked-spans"), F.col("doc_id") == F.col("__id"), "left")
    cut = lambda done, x: F.overlay(done, F.lit(placeholder), (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int"))
    clean = F.when(F.col("__spans").isNull(), F.col(text)).otherwise(F.aggregate(F.reverse("__spans"), F.col(text), cut))
    changed = joined.withColumn(text, clean)
    if "n_chars" in docs.columns:
        count = F.length(text).cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(count))
    return changed.select(docs.columns)
