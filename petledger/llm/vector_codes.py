"""Vectors compressed to one byte for each part, by codebooks learned from all of them.

Components become integers and vectors are cut into equal parts. Each part
position has a codebook, which rounds of k-means refine: every part is assigned
to its nearest entry, and every entry moves to the mean of its parts.

The nearest entry is found by pivots. A part's distances to a few fixed pivots
are computed once and stored beside it. In each round, the distances of the
codebook's entries to the same pivots bound every part-entry distance from
below: by the triangle inequality it is at least the difference of the two
distances to a pivot. Entries are tried in the order of these bounds, in exact
integers, until the bounds rule out all others.

Only codebooks and their sums pass through the driver; their size is fixed by
the parameters. All vectors stay in Spark, in a table written once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.vector_arrays import finite_rows, packed, unpacked, usual_length
from petledger.session import Scratch

#: Larger integers could overflow 64-bit squared distances.
LARGEST = 1 << 26
BLOCK_ROWS = 4096


def integers(values: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows fit :data:`LARGEST`, and ``floor(scale * x)`` of their components."""
    scaled = np.floor(values * scale)
    fits = (np.abs(scaled) <= LARGEST).all(axis=1)
    return fits, scaled[fits].astype(np.int32)


def part_edges(length: int, parts: int) -> list[tuple[int, int]]:
    """Begin and end of each part; where ``length`` isn't divisible, parts differ by one component."""
    return [(length * i // parts, length * (i + 1) // parts) for i in range(parts)]


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` entries far from each other: each has the largest summed distance to those before it."""
    chosen, total = [0], np.zeros(len(entries))
    for _ in range(min(count, len(entries))):
        total += pivot_distances(entries, entries[chosen[-1:]])[:, 0]
        total[chosen[-1]] = -np.inf
        chosen.append(int(np.argmax(total)))
    return entries[chosen[1:]] if len(entries) > 1 else entries


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each point to each pivot, in single precision."""
    out = np.empty((len(points), len(pivots)), dtype=np.float32)
    for i, pivot in enumerate(pivots):
        apart = points.astype(np.float64) - pivot
        out[:, i] = np.sqrt((apart * apart).sum(axis=1))
    return out


def nearest_entries(points: np.ndarray, distances: np.ndarray, entries: np.ndarray, entry_distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the lower of equally near ones, and the squared distance.

    ``distances`` and ``entry_distances`` are those of points and entries to the same pivots.
    """
    reach = int(np.abs(points).max(initial=0)) + int(np.abs(entries).max(initial=0))
    exact = np.int32 if reach * reach * points.shape[1] < 1 << 31 else np.int64
    points, entries = points.astype(exact), entries.astype(exact)
    index, error = np.zeros(len(points), dtype=np.uint8), np.zeros(len(points), dtype=exact)
    for low in range(0, len(points), BLOCK_ROWS):
        rows = slice(low, low + BLOCK_ROWS)
        index[rows], error[rows] = _search(points[rows], distances[rows], entries, entry_distances)
    return index, error


def _search(points: np.ndarray, distances: np.ndarray, entries: np.ndarray, entry_distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lower = np.zeros((len(points), len(entries)), dtype=np.float32)
    for i in range(distances.shape[1]):
        np.maximum(lower, np.abs(distances[:, i, None] - entry_distances[None, :, i]), out=lower)
    # Rounding to single precision may lift a bound by this much.
    slack = 4e-7 * float(distances.max(initial=0) + entry_distances.max(initial=0))
    order = np.ascontiguousarray(np.argsort(lower, axis=1).astype(np.uint8).T)
    bounds = np.ascontiguousarray(np.sort(lower, axis=1).T)
    least, nearest = np.full(len(points), np.iinfo(points.dtype).max), np.zeros(len(points), dtype=np.uint8)
    # Points still searched, with the best distance and entry found for each.
    left, best, index = np.arange(len(points)), least.copy(), nearest.copy()
    for bound, tried in zip(bounds, order):
        still = bound[left] <= np.sqrt(best) + slack
        if np.count_nonzero(still) < 0.9 * len(left):
            least[left], nearest[left] = best, index
            left, points, best, index = left[still], points[still], best[still], index[still]
            if not len(left):
                break
        entry = tried[left]
        apart = points - entries.take(entry, axis=0)
        found = np.einsum("ij,ij->i", apart, apart)
        better = (found < best) | ((found == best) & (entry < index))
        np.copyto(best, found, where=better)
        np.copyto(index, entry, where=better)
    least[left], nearest[left] = best, index
    return nearest, least


class _Model:
    """Codebooks and pivots of all parts: what tasks need to assign vectors."""

    def __init__(self, codebooks: list[np.ndarray], pivots: list[np.ndarray], edges: list[tuple[int, int]]):
        self.codebooks, self.pivots, self.edges = codebooks, pivots, edges
        self.entry_distances = [pivot_distances(book, p) for book, p in zip(codebooks, pivots)]
        self.length, self.pivot_count = edges[-1][1], len(pivots[0])

    def distances(self, values: np.ndarray) -> np.ndarray:
        return np.hstack([pivot_distances(values[:, a:b], p) for (a, b), p in zip(self.edges, self.pivots)])

    def assign(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Part number, the batch's integer parts, the nearest entry of each, and the squared distance."""
        values = unpacked(batch.column("integers"), "<i4", self.length)
        apart = unpacked(batch.column("distances"), "<f4", self.pivot_count * len(self.edges))
        for i, (a, b) in enumerate(self.edges):
            known = apart[:, i * self.pivot_count : (i + 1) * self.pivot_count]
            yield i, values[:, a:b], *nearest_entries(values[:, a:b], known, self.codebooks[i], self.entry_distances[i])


def _kept(vectors: DataFrame, vector: str, others: list[str], length: int, scale: int, model: _Model | None) -> DataFrame:
    """``others`` and integers of each usable row of ``vectors``; with a model, its distances to the pivots too."""
    kinds = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others]
    columns = [*others, "integers", *(["distances"] if model else [])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = finite_rows(batch.column(len(others)), length)
            fits, whole = integers(values, scale)
            rest = [batch.column(i).take(pa.array(at[fits])) for i in range(len(others))]
            found = [packed(whole), *([packed(model.distances(whole))] if model else [])]
            yield pa.RecordBatch.from_arrays([*rest, *found], names=columns)

    schema = ", ".join([*kinds, *[f"{c} binary" for c in columns[len(others) :]]])
    return vectors.select(*others, F.col(vector).alias("__vector")).mapInArrow(run, schema)


def _refine(table: DataFrame, model: _Model) -> list[np.ndarray]:
    """Codebooks whose entries are the floored means of the parts assigned to them; unused entries stay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), dtype=np.int64) for book in model.codebooks]
        sums = [np.zeros(book.shape, dtype=np.int64) for book in model.codebooks]
        for batch in batches:
            for i, parts, index, _ in model.assign(batch):
                counts[i] += np.bincount(index, minlength=len(counts[i]))
                order = np.argsort(index, kind="stable")
                used, starts = np.unique(index[order], return_index=True)
                if len(used):
                    sums[i][used] += np.add.reduceat(parts[order].astype(np.int64), starts, axis=0)
        for i, (count, total) in enumerate(zip(counts, sums)):
            entry, place = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
            columns = [np.full(len(entry), i), entry, place, count[entry], total[entry, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["part", "entry", "place", "rows", "total"])

    found = table.select("integers", "distances").mapInArrow(run, "part long, entry long, place long, rows long, total long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("rows", "total")]
    books = [book.copy() for book in model.codebooks]
    for r in found.groupBy("part", "entry", "place").agg(*exact).collect():
        books[r["part"]][r["entry"], r["place"]] = int(r["total"]) // int(r["rows"])
    return books


def compressed_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    pivots: int = 8,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every usable row of ``vectors``.

    ``code`` has two hex digits for each part; ``error`` is the squared distance
    between the vector and its code's entries, ``label_error`` its sum over the
    rows with the same label, null being one. ``codebooks_sha256`` digests all
    codebooks. A codebook starts as the parts of the vectors with the smallest
    ids; null ids come last, equal ids in the order of their vectors.

    Rows whose vector is null, has another length than most, or holds a null, an
    infinity or NaN are left out; so are vectors with a component beyond 65536
    in size at the usual scale, whose squared distances don't fit 64 bits.
    Repeated rows count and are returned each time. Other columns aren't read.
    An empty table gives an empty result.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits for each part: at most 256 entries")
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    length = usual_length(rows, "vector")
    start = _kept(rows, "vector", ["vec_id"], length, scale, None).orderBy(F.asc_nulls_last("vec_id"), "integers").limit(entries).collect() if length else []
    if not start:
        kind = rows.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {kind}, code string, error long, label_error long, codebooks_sha256 string")
    first = np.array([np.frombuffer(r["integers"], dtype="<i4") for r in start], dtype=np.int64)
    edges = part_edges(length, parts)
    books = [first[:, a:b] for a, b in edges]
    fixed = [choose_pivots(book, pivots) for book in books]
    scratch = Scratch(spark)
    table = scratch.write(_kept(rows, "vector", ["vec_id", "label"], length, scale, _Model(books, fixed, edges)), "vector-parts")
    for _ in range(rounds):
        books = _refine(table, _Model(books, fixed, edges))
    model = _Model(books, fixed, edges)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.zeros((batch.num_rows, len(edges)), dtype=np.uint8), np.zeros(batch.num_rows, dtype=np.int64)
            for i, _, index, apart in model.assign(batch):
                codes[:, i] = index
                error += apart
            text = pa.array([c.tobytes().hex() for c in codes], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), text, pa.array(error)], names=["vec_id", "label", "code", "error"])

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label")]
    coded = scratch.write(table.mapInArrow(run, ", ".join([*kinds, "code string", "error long"])), "vector-codes")
    scratch.drop(table)
    totals = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings: 4 parts, 256 entries each, 4 rounds."""
    return compressed_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
