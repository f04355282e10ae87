"""Passages that repeat across documents, found by hashing their lines and the clauses in them.

A text is cut into units: lines, and in them clauses. Long clauses are cut further
before words that the text itself picks, the smallest hashes among their
neighbours, so that a passage is cut alike wherever it stands, even in the middle
of a line or in a script without spaces. Small letters and single spaces make
units equal that only differ in form.

A single unit says little: short phrases recur in any language, and many of them
may stand together by chance. So each unit is hashed with its neighbours, as many
as a passage needs at least, and these digests are grouped over the whole corpus. The earliest occurrence by document id and place stays. Later ones are
repeats, and overlapping repeats are joined to spans: every word of a span
belongs to a passage that stands as a whole at an earlier place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger.llm.bit_table import is_marked, mark_keys
from petledger.llm.text_arrays import NOT_SPACE, as_bytes, run_keys, text_slices, words_of
from petledger.session import Scratch

LEAST_WORDS = 20
#: Clauses of more words are cut, at least once in so many words.
LONG_CLAUSE = 16

_ENDS_UNIT = np.zeros(256, dtype=bool)
_ENDS_UNIT[[ord(c) for c in ".!?,;:"]] = True


def _script_edges(data: np.ndarray) -> np.ndarray:
    """Begin and end of every character of scripts that are written without spaces; each counts as a word."""
    lead = np.flatnonzero(((data >= 0xE3) & (data <= 0xE9)) | (data == 0xEF))
    return np.concatenate([lead, lead + 3])


def picked_words(key: np.ndarray, width: int) -> np.ndarray:
    """Which words have the smallest key of some ``width`` neighbours, a power of two: one in any ``width`` at least."""
    most = np.full(width - 1, np.iinfo(np.uint64).max)
    least, step = np.concatenate([most, key, most]), 1
    while step < width:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    high, step = least, 1
    while step < width:
        high, step = np.maximum(high[:-step], high[step:]), 2 * step
    return high == key


def passages_of(data: np.ndarray, begins: np.ndarray, least_words: int) -> dict[str, np.ndarray]:
    """Text number, first word, words, span in characters and digest of the texts' passages.

    From each unit one passage reaches on, and to each unit one reaches back, as
    many whole units as it takes to have ``least_words``.
    """
    edges = np.unique(np.concatenate([begins, _script_edges(data)]))
    words = words_of(data, edges[edges < len(data)], NOT_SPACE)
    if not len(words.key):
        return {name: np.zeros(0, np.int64) for name in ("text", "word", "n_words", "begin", "end", "digest")}
    text = np.searchsorted(begins, words.begin, "right") - 1
    lines = np.cumsum(data == 10, dtype=np.int32)
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | _ENDS_UNIT[data[words.end[:-1] - 1]] | (lines[words.begin[1:]] != lines[words.end[:-1] - 1])
    clause = np.flatnonzero(new)
    size = np.diff(np.append(clause, len(text)))
    new |= picked_words(words.key, LONG_CLAUSE) & np.repeat(size > LONG_CLAUSE, size)
    edge = np.append(np.flatnonzero(new), len(text))
    on = np.searchsorted(edge, np.minimum(edge[:-1] + least_words, len(text)))
    back = np.searchsorted(edge, np.maximum(edge[1:] - least_words, 0), "right") - 1
    begin, end = np.append(edge[:-1], edge[back]), np.append(edge[on], edge[1:])
    fits = (end - begin >= least_words) & (text[begin] == text[end - 1])
    begin, end = np.divmod(np.unique(begin[fits] * (len(text) + 1) + end[fits]), len(text) + 1)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    of = text[begin]
    return {
        "text": of,
        "word": begin - np.searchsorted(text, of),
        "n_words": end - begin,
        "begin": chars[words.begin[begin]] - chars[begins[of]],
        "end": chars[words.end[end - 1]] - chars[begins[of]],
        "digest": run_keys(words.key, begin, end).view(np.int64),
    }


#: Two numbers below 2**31 share one column: fewer columns are shuffled and written.
PAIR = 1 << 31


def hashed_passages(docs: DataFrame, least_words: int, doc_id: str, text: str) -> DataFrame:
    """(row, doc_id, words, chars, digest) of all passages; ``row`` tells apart rows that repeat an id.

    ``words`` packs the first word and their number, ``chars`` the begin and the length.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, begins in text_slices(batch.column(2)):
                found = passages_of(data, begins, least_words)
                rows = pa.array(found["text"] + low)
                words, chars = found["word"] * PAIR + found["n_words"], found["begin"] * PAIR + found["end"] - found["begin"]
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(words), pa.array(chars), pa.array(found["digest"])]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "words", "chars", "digest"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), as_bytes(text))
    return rows.mapInArrow(run, f"row long, doc_id {kind}, words long, chars long, digest long")


def possible_repeats(passages: DataFrame, bits: int) -> DataFrame:
    """``passages`` without most of those whose digest occurs once: only digests are shuffled to find them."""
    repeated = passages.groupBy("digest").count().filter("count > 1")
    table = passages.sparkSession.sparkContext.broadcast(mark_keys(repeated, "digest", bits))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(table.value, batch.column("digest").to_numpy().view(np.uint64), bits)))

    return passages.mapInArrow(run, passages.schema)


def repeated_spans(docs: DataFrame, least_words: int = LEAST_WORDS, doc_id: str = "doc_id", text: str = "text", bits: int = 27) -> DataFrame:
    """(doc_id, begin, end, n_words, first_doc_id): every span of passages that stand at an earlier place too.

    A passage has ``least_words`` or more. Of a repeated one, up to
    :data:`LONG_CLAUSE` words at either end may be left out, if it begins or ends
    within a clause. Offsets count characters of the original text from 0, end
    exclusive. ``first_doc_id`` holds the earliest occurrence of the span's
    first passage, which may be the same document. A table of 2**``bits`` bits in
    every task keeps passages that occur once from being shuffled. Documents rank by id, those
    without one last; rows that repeat an id are separate documents. Null and
    empty texts have no passages. Columns other than id and text are not read.
    """
    scratch = Scratch(docs.sparkSession)
    every = scratch.write(hashed_passages(docs, least_words, doc_id, text), "text-passages")
    passages = scratch.write(possible_repeats(every, bits), "possible-repeats")
    scratch.drop(every)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "words")
    firsts = scratch.write(
        passages.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(rank).alias("first")).filter("n > 1").select("digest", "first.doc_id", "first.row", "first.words"),
        "first-passages",
    ).withColumnsRenamed({"doc_id": "first_doc_id", "row": "first_row", "words": "first_words"})
    word, count = F.floor(F.col("words") / PAIR), F.col("words") % PAIR
    # A passage that overlaps its own first occurrence, as in a run of one word, isn't another one.
    later = (F.col("row") != F.col("first_row")) | (word >= F.floor(F.col("first_words") / PAIR) + count)
    begin = F.floor(F.col("chars") / PAIR)
    repeats = scratch.write(
        passages.join(firsts, "digest").filter(later).select(
            "row", "doc_id", word.alias("word"), (word + count).alias("until"), begin.alias("begin"), (begin + F.col("chars") % PAIR).alias("end"), "first_doc_id"
        ),
        "repeated-passages",
    )
    scratch.drop(passages)
    before = Window.partitionBy("row").orderBy("word", "until")
    reached = F.max("until").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = repeats.withColumn("new", (F.coalesce(reached, F.lit(0)) <= F.col("word")).cast("int"))
    return (
        begins.withColumn("span", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("row", "span")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.min("begin").alias("begin"),
            F.max("end").alias("end"),
            (F.max("until") - F.min("word")).alias("n_words"),
            F.min_by("first_doc_id", "word").alias("first_doc_id"),
        )
        .drop("row", "span")
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of all documents that repeat an earlier document or an earlier part of the same one."""
    return repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated spans cut out of ``text``; ``removed`` keeps their original offsets (begin, end).

    Rows without an id stay as they are. Of rows that repeat an id all are cut
    alike only if their texts agree, so remove such repeats first.
    """
    spans = repeated_spans(docs.select("doc_id", "text"), least_words).filter("doc_id is not null")
    listed = spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("removed"))
    joined = docs.drop("removed").join(Scratch(docs.sparkSession).write(listed, "removed-spans"), "doc_id", "left")
    cut = lambda done, x: F.overlay(done, F.lit(""), (x["begin"] + 1).cast("int"), (x["end"] - x["begin"]).cast("int"))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.aggregate(F.reverse("removed"), F.col("text"), cut))
    return joined.select(*[text.alias(c) if c == "text" else c for c in docs.columns if c != "removed"], "removed")
