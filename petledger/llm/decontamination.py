"""Benchmark passages inside training documents, found through a stored positional index.

The index holds, for every run of documents, each term's postings: the
positions at which it stands, in order. It is written once and cut by
document, so any number of test sets can be searched without moving postings.

A test text is searched as windows of consecutive words. Within a run of
documents a window starts from the postings of its rarest term; those
positions, moved by each further term's offset, are intersected with that
term's postings, next rarest first. What is left are exact phrase matches.
Candidates that hold all terms close together, but not as the same phrase, are
proximity matches. The test set goes to the index in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.text_arrays import ALPHANUMERIC, as_bytes, text_slices, words_of
from petledger.session import Scratch, text_batches

WINDOW = 10
SLACK = 5
BLOCK_CHARS = 8_000_000
CANDIDATES = 1 << 20

#: A row of the index has megabytes. By default a page of a Parquet file ends after 100 rows at the
#: earliest, and each page is packed and unpacked whole, outside the executor's heap.
ROW_PAGES = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}


def positional_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per run of documents: their ids and word counts, and the postings of every term.

    ``terms`` are sorted 64-bit word keys, ``lists`` where each one's postings
    begin, ``positions`` the postings of all terms in a row.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    shape = f"run long, doc_id array<{kind}>, n_words array<long>, terms binary, lists binary, positions binary"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high, data, begins in text_slices(batch.column(1)):
                words = words_of(data, begins, ALPHANUMERIC)
                counts = np.diff(np.searchsorted(words.begin, begins))
                order = np.argsort(words.key, kind="stable")
                terms, lists = np.unique(words.key[order], return_index=True)
                columns = [
                    pa.array([number]),
                    pa.ListArray.from_arrays(pa.array([0, high - low], pa.int32()), batch.column(0).slice(low, high - low)),
                    pa.array([counts], pa.list_(pa.int64())),
                    *(pa.array([x.tobytes()]) for x in (terms, lists.astype(np.int32), order.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in shape.split(", ")])
                number += 1

    return docs.select(F.col(doc_id).alias("doc_id"), as_bytes(text)).mapInArrow(run, shape)


class Windows(NamedTuple):
    """The windows of a block of test items; ``terms`` has -1 behind the last word of a short item."""

    vocabulary: np.ndarray
    terms: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str | None]


def windows_of(rows: list[tuple[str | None, bytes]], window: int) -> Windows:
    """All windows of ``window`` words of each item; an item of fewer words, but not none, is one window."""
    names = [name for name, _ in rows]
    begins = np.cumsum([0, *(len(text) for _, text in rows)])
    words = words_of(np.frombuffer(b"".join(text for _, text in rows), dtype=np.uint8), begins, ALPHANUMERIC)
    vocabulary, term = np.unique(words.key, return_inverse=True)
    first = np.searchsorted(words.begin, begins)
    count = np.diff(first)
    windows = np.where(count > 0, np.maximum(1, count - window + 1), 0)
    item = np.repeat(np.arange(len(rows)), windows)
    at = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    length = np.minimum(count[item], window)
    places = at[:, None] + np.arange(window)
    inside = np.arange(window) < length[:, None]
    terms = np.where(inside, term[np.minimum(places, max(0, len(term) - 1))] if len(term) else -1, -1)
    return Windows(vocabulary, terms, length, item, names)


class Matches(NamedTuple):
    """Window and first position of exact matches; window and rarest term's position of proximity matches."""

    exact: tuple[np.ndarray, np.ndarray]
    near: tuple[np.ndarray, np.ndarray]


def match_windows(wanted: Windows, terms: np.ndarray, lists: np.ndarray, positions: np.ndarray, doc_begin: np.ndarray, slack: int) -> Matches:
    """Intersect the postings of one run of documents for every window, rarest term first."""
    total, nothing = len(positions), (np.zeros(0, np.int64), np.zeros(0, np.int64))
    if not total or not len(wanted.terms):
        return Matches(nothing, nothing)
    place = np.minimum(np.searchsorted(terms, wanted.vocabulary), len(terms) - 1)
    sizes = np.diff(np.append(lists, total))
    size = np.where(terms[place] == wanted.vocabulary, sizes[place], 0)
    counts = np.where(wanted.terms >= 0, size[wanted.terms], total + 1)
    alive = np.flatnonzero(counts.min(axis=1) > 0)
    if not len(alive):
        return Matches(nothing, nothing)
    postings = np.repeat(np.arange(len(terms)), sizes) * total + positions  # ordered by term, then position
    order = np.argsort(counts[alive], axis=1, kind="stable")
    rarest = counts[alive, order[:, 0]]
    exact, near = [], []
    for part in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(np.cumsum(rarest) // CANDIDATES)) + 1):
        who = np.repeat(part, rarest[part])
        term = place[wanted.terms[alive[who], order[who, 0]]]
        at = positions[lists[term] + np.arange(len(who)) - np.repeat(np.cumsum(rarest[part]) - rarest[part], rarest[part])].astype(np.int64)
        doc = np.searchsorted(doc_begin, at, "right") - 1
        begin, end = doc_begin[doc], doc_begin[doc + 1]
        length = wanted.length[alive[who]]
        low, high = np.maximum(begin, at - length - slack), np.minimum(end, at + length + slack)
        start = at - order[who, 0]
        fits = (start >= begin) & (start + length <= end)
        for step in range(1, wanted.terms.shape[1]):
            offset = order[who, step]
            further = wanted.terms[alive[who], offset]
            base = place[further] * total
            found = postings[np.minimum(np.searchsorted(postings, base + low), total - 1)]
            close = (further < 0) | (found >= base + low) & (found < base + high)
            who, at, low, high, start, fits = (x[close] for x in (who, at, low, high, start, fits))
            base, offset, further = base[close], offset[close], further[close]
            target = base + start + offset
            same = postings[np.minimum(np.searchsorted(postings, target), total - 1)] == target
            fits &= (further < 0) | same
        exact.append((alive[who[fits]], start[fits]))
        near.append((alive[who[~fits]], at[~fits]))
    return Matches(*(tuple(np.concatenate(x) for x in zip(*found)) for found in (exact, near)))


def _search(tests: list[tuple[str | None, bytes]], window_words: int, slack: int):
    """Rows for the documents with matches: run, place in it, items, items only nearby, and hit word spans.

    Tasks are sent the texts of ``tests`` and cut the windows themselves, which take many times the room.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = windows_of(tests, window_words)
        for batch in batches:
            for number, n_words, *parts in zip(*(c for c in batch.columns)):
                terms, lists, positions = (np.frombuffer(p.as_py(), t) for p, t in zip(parts, (np.uint64, np.int32, np.int32)))
                begins = np.concatenate([[0], np.cumsum(n_words.values.to_numpy())]).astype(np.int64)
                found = match_windows(wanted, terms, lists, positions, begins, slack)
                rows: dict[int, tuple[set, set, list]] = {}
                for kind, (window, at) in enumerate(found):
                    docs = np.searchsorted(begins, at, "right") - 1
                    for doc, item in np.unique(np.column_stack([docs, wanted.item[window]]), axis=0).tolist():
                        rows.setdefault(doc, (set(), set(), []))[kind].add(item)
                window, at = found.exact
                cover = np.zeros(len(positions) + 1, dtype=np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + wanted.length[window], -1)
                hit = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
                edges = np.flatnonzero(hit[1:] != hit[:-1])
                edges = np.unique(np.concatenate([edges, begins[1:-1][hit[begins[1:-1]] & hit[begins[1:-1] + 1]]]))
                for low, high in zip(edges[:-1], edges[1:]):
                    if hit[low + 1]:
                        doc = int(np.searchsorted(begins, low, "right")) - 1
                        rows[doc][2].append({"low": int(low - begins[doc]), "high": int(high - begins[doc])})
                out = [
                    (number.as_py(), doc, [wanted.names[i] for i in items], [wanted.names[i] for i in close - items], spans)
                    for doc, (items, close, spans) in rows.items()
                ]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _FOUND.types)], schema=_FOUND)

    return run


_FOUND = pa.schema([
    ("run", pa.int64()), ("place", pa.int64()), ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))),
])


def search_index(index: DataFrame, tests: DataFrame, window: int = WINDOW, slack: int = SLACK, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, items, near_items, spans) for every indexed document.

    ``items`` are the ids, as sorted strings, of the test items of which a
    window occurs; ``near_items`` those of which only all words of a window
    occur close together; ``spans`` the document's hit words, by word number,
    end exclusive. All are empty for a document without matches. Null and empty
    texts have no words and match nothing; a test item without an id marks
    words and counts, but has no name to list.

    The matches of a block of test items are written before the next block is
    read, so that only one block at a time is held by the driver and by tasks.
    """
    scratch = Scratch(index.sparkSession)
    numbered = tests.select(F.col(item_id).cast("string").alias("item_id"), as_bytes(text).alias("text"))
    different = scratch.write(numbered.distinct(), "test-items")
    size = different.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    parts = []
    for block in range(blocks):
        rows = different.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = index.select("run", "n_words", "terms", "lists", "positions").mapInArrow(
            _search([(r["item_id"], bytes(r["text"])) for r in rows], window, slack),
            "run long, place long, items array<string>, near array<string>, spans array<struct<low: long, high: long>>",
        )
        with text_batches(index.sparkSession):
            parts.append(scratch.write(part, "block-matches"))
    scratch.drop(different)
    found = reduce(DataFrame.unionByName, parts)
    gathered = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
    merged = found.groupBy("run", "place").agg(gathered("items").alias("items"), gathered("near").alias("near"), gathered("spans").alias("spans"))
    docs = index.select("run", F.posexplode(F.arrays_zip("doc_id", "n_words")).alias("place", "doc")).select(
        "run", F.col("place").cast("long").alias("place"), "doc.doc_id", "doc.n_words"
    )
    names = F.array().cast("array<string>")
    return docs.join(merged, ["run", "place"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("items", names).alias("items"),
        F.array_except(F.coalesce("near", names), F.coalesce("items", names)).alias("near_items"),
        F.coalesce("spans", F.array().cast("array<struct<low: long, high: long>>")).alias("spans"),
    )


def words_covered(spans: str) -> Column:
    """Words in the union of the sorted word spans in column ``spans``."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    step = lambda done, x: F.struct(
        F.greatest(done["end"], x["high"]).alias("end"),
        (done["words"] + F.greatest(F.lit(0), x["high"] - F.greatest(done["end"], x["low"]))).alias("words"),
    )
    return F.aggregate(spans, start, step, lambda done: done["words"])


def contaminated_documents(docs: DataFrame, tests: DataFrame, scratch: Scratch) -> DataFrame:
    """Per document of ``docs`` its words, hit words, matching items and whether any word is hit."""
    with text_batches(docs.sparkSession):
        index = scratch.write(positional_index(docs), "positional-index", ROW_PAGES)
    return search_index(index, tests).select(
        "doc_id",
        "n_words",
        words_covered("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark, by windows of 10 words."""
    docs, tests = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated_documents(docs, tests, Scratch(spark))


def without_contaminated(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``docs`` without those that hold a window of a test item. Rows without an id stay."""
    scratch = Scratch(docs.sparkSession)
    found = contaminated_documents(docs, tests, scratch).filter("contaminated").select("doc_id").distinct()
    hit = scratch.write(found, "contaminated")
    scratch.drop_all(keep=(hit,))
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)
