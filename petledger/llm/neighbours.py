"""Nearest neighbours of many vectors, found near them on shifted space-filling curves.

Vectors are projected on a few random directions and ordered along a Hilbert
curve through these; several curves, each with directions and a shifted grid of
its own, bring different neighbours together. Each curve is cut into blocks of
about equally many vectors. A query meets the vectors of its own and the nearby
blocks of each curve; the best of all curves are merged and ranked by their inner
product.

How far a query looks along the curves is measured, not guessed: for a bounded
sample of queries the true neighbours are found among all vectors, and the
cheapest number of curves and blocks that reaches the wanted recall is taken.
Vectors without structure need wide windows, others narrow ones.

The largest inner product isn't the smallest distance unless all vectors are
equally long. So one dimension is added that makes up for the length of
each vector and is zero for queries, which makes both orders agree.

Of more equal vectors than a query can return, only those with the smallest ids
are candidates, and equal queries are searched once, so a crowd of copies
costs little.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger.llm.vector_arrays import finite_rows, packed, unpacked, usual_length
from petledger.session import Scratch

SEED = 20240611
DIMENSIONS = 8
KEY_BITS = 40
#: Vectors that directions are scaled by, queries that recall is measured on.
SAMPLE_VECTORS, SAMPLE_QUERIES = 4096, 256
#: Keys read for each border between blocks, and most blocks on a curve.
KEYS_PER_BLOCK, MOST_BLOCKS = 32, 16384
#: Most vectors that are compared at once.
BLOCK_SCORES = 1 << 21


class Curve(NamedTuple):
    """Directions, and the borders between grid cells along each."""

    directions: np.ndarray
    borders: np.ndarray


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose coordinates have ``bits`` bits (Skilling, 2004)."""
    axes = [c.copy() for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            high = (axis >> bit) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(high, low, swap)
            if axis is not axes[0]:
                axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flips) >> bit) & 1)
    return key


def fit_curves(sample: np.ndarray, count: int) -> list[Curve]:
    """``count`` curves with random directions, whose grids hold equal shares of ``sample`` but for a random shift."""
    random = np.random.default_rng(SEED)
    width = sample.shape[1]
    dimensions = min(DIMENSIONS, width)
    cells = 1 << (KEY_BITS // dimensions if dimensions > 2 else 12)
    out = []
    for _ in range(count):
        directions = np.linalg.qr(random.normal(size=(width, width)))[0][:, :dimensions]
        shares = (np.arange(1, cells) - random.random((dimensions, 1))) / (cells - 1)
        along = np.sort(sample @ directions, axis=0)
        out.append(Curve(directions, np.array([a[(s * len(a)).astype(int)] for a, s in zip(along.T, shares)])))
    return out


def curve_keys(values: np.ndarray, ties: np.ndarray, curve: Curve) -> np.ndarray:
    """Sort keys of ``values`` along ``curve``; 16 bits of ``ties`` spread vectors at the same place."""
    along = values @ curve.directions
    cells = np.column_stack([np.searchsorted(b, a) for a, b in zip(along.T, curve.borders)]).astype(np.int64)
    bits = (curve.borders.shape[1]).bit_length()
    return (hilbert_keys(cells, bits) << 16) | (ties & 0xFFFF)


def best_pairs(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query number, vector number and inner product of each query's ``k`` best, ties to smaller ids.

    Products are summed again in one fixed order, so equal vectors score equally.
    """
    step = max(1, BLOCK_SCORES // max(1, len(vectors)))
    for low in range(0, len(queries) if len(vectors) else 0, step):
        scores = queries[low : low + step] @ vectors.T
        if k < len(vectors):
            least = np.partition(scores, len(vectors) - k, axis=1)[:, len(vectors) - k]
            query, vector = np.nonzero(scores >= (least - 1e-9 * np.abs(least) - 1e-300)[:, None])
        else:
            query, vector = np.divmod(np.arange(scores.size), len(vectors))
        exact = np.concatenate(
            [(queries[low + query[a : a + BLOCK_SCORES // 16]] * vectors[vector[a : a + BLOCK_SCORES // 16]]).sum(axis=1) for a in range(0, len(query), BLOCK_SCORES // 16)]
        )
        order = np.lexsort((ids[vector], -exact, query))
        query, vector, exact = query[order], vector[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        yield low + query[place < k], vector[place < k], exact[place < k]


class _Index:
    """Curves, block borders and number formats: what tasks need to place vectors."""

    def __init__(self, dtype: str, length: int, longest: float):
        self.dtype, self.length, self.longest = dtype, length, longest
        self.curves: list[Curve] = []
        self.borders: list[np.ndarray] = []

    def values(self, column: pa.Array) -> np.ndarray:
        return unpacked(column, self.dtype, self.length).astype(np.float64)

    def lifted(self, values: np.ndarray, query: bool) -> np.ndarray:
        """Vectors of length 1 whose distances order like inner products."""
        lengths = np.sqrt((values * values).sum(axis=1))
        if query:
            return np.column_stack([values / lengths[:, None], np.zeros(len(values))])
        scaled = values / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))])

    def keys(self, batch: pa.RecordBatch, query: bool) -> np.ndarray:
        """One row of keys for each vector of the batch, a column for each curve."""
        lifted, ties = self.lifted(self.values(batch.column("vector")), query), batch.column("digest").to_numpy()
        return np.column_stack([curve_keys(lifted, ties, c) for c in self.curves])

    def blocks(self, batch: pa.RecordBatch, query: bool) -> np.ndarray:
        keys = self.keys(batch, query)
        return np.column_stack([np.searchsorted(b, k, "right") for b, k in zip(self.borders, keys.T)])


def _usable(vectors: DataFrame, vec_id: str, vector: str, dtype: str, length: int) -> DataFrame:
    """(vec_id, vector as bytes, size, digest, second_digest) of rows with an id and a finite vector other than zero."""
    kind = vectors.schema[vec_id].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = finite_rows(batch.column(1), length)
            lengths = np.sqrt((values * values).sum(axis=1))
            at, values, lengths = at[lengths > 0], values[lengths > 0], lengths[lengths > 0]
            # Adding zero turns negative zeros into positive ones, so that equal vectors have equal bytes.
            columns = [batch.column(0).take(pa.array(at)), packed((values + 0.0).astype(dtype)), pa.array(lengths)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "size"])

    rows = vectors.filter(F.col(vec_id).isNotNull()).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    found = rows.mapInArrow(run, f"vec_id {kind}, vector binary, size double")
    return found.select("*", F.xxhash64("vector").alias("digest"), F.xxhash64(F.lit(1), "vector").alias("second_digest"))


SAME = ["digest", "second_digest"]


def _without_crowds(table: DataFrame, most: int, scratch: Scratch) -> DataFrame:
    """``table`` with only the ``most`` smallest ids of each group of equal vectors."""
    order = Window.partitionBy(*SAME).orderBy("vec_id")
    last = table.select(*SAME, "vec_id").withColumn("__row", F.row_number().over(order)).filter(F.col("__row") <= most)
    last = scratch.write(last.filter(F.col("__row") == most).select(*SAME, F.col("vec_id").alias("__last")), "vector-crowds")
    if last.isEmpty():
        return table
    return scratch.write(table.join(last, SAME, "left").filter("__last is null or vec_id <= __last").drop("__last"), "vector-candidates")


def _fit(candidates: DataFrame, index: _Index, rows: int, curves: int, block_rows: int) -> int:
    """Give ``index`` its curves and block borders, from vectors chosen by hash; returns the number of blocks."""
    sample = candidates.orderBy("digest", "vec_id").limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"].combine_chunks()
    index.curves = fit_curves(index.lifted(index.values(sample), False), curves)
    blocks = int(np.clip(rows // block_rows, 1, MOST_BLOCKS))
    every = max(1, rows // (blocks * KEYS_PER_BLOCK))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(k) for k in index.keys(batch, False).T], names=names)

    names = [f"key_{i}" for i in range(curves)]
    chosen = candidates.filter(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("vector", "digest")
    keys = chosen.mapInArrow(run, ", ".join(f"{n} long" for n in names)).toArrow()
    for name in names:
        along = np.sort(keys[name].to_numpy())
        cuts = np.arange(1, blocks) * len(along) // blocks
        index.borders.append(along[cuts] if len(along) else np.zeros(0, np.int64))
    return blocks


def _window(candidates: DataFrame, queries: DataFrame, index: _Index, blocks: int, k: int, recall: float) -> tuple[int, int]:
    """Fewest curves times blocks to each side that find ``recall`` of a query sample's true neighbours."""
    sample = queries.orderBy(F.xxhash64("digest"), "digest").limit(SAMPLE_QUERIES).select("vector", "digest").toArrow().combine_chunks()
    batch = sample.to_batches()[0]
    vectors, own = index.values(batch.column("vector")), index.blocks(batch, True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            values, ids = index.values(found.column("vector")), np.arange(found.num_rows)
            places = index.blocks(found, False)
            for query, vector, score in best_pairs(vectors, values, ids, k):
                apart = np.abs(places[vector] - own[query])
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), pa.array(apart.tolist(), pa.list_(pa.int64()))], names=["query", "score", "apart"])

    near = candidates.select("vector", "digest").mapInArrow(run, "query long, score double, apart array<long>")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "apart")
    best = near.withColumn("__row", F.row_number().over(order)).filter(F.col("__row") <= k).select("apart").toArrow()["apart"]
    apart = np.minimum.accumulate(np.array(best.to_pylist(), dtype=np.int64), axis=1)
    reach = [int(np.sort(a)[int(np.ceil(recall * len(a))) - 1]) for a in apart.T]
    cost = [(i + 1) * min(2 * r + 1, blocks) for i, r in enumerate(reach)]
    curves = int(np.argmin(cost)) + 1
    return curves, reach[curves - 1]


def _placed(table: DataFrame, index: _Index, curves: int, query: bool, low: int, high: int, merged: int) -> DataFrame:
    """``table`` once for each block that a row belongs to, or as a query looks into, on each curve."""
    kind = table.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = index.blocks(batch, query)[:, :curves]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks.tolist(), pa.list_(pa.int64()))], names=[*batch.schema.names, "blocks"])

    columns = ["vec_id", "vector", *SAME]
    placed = table.select(*columns).mapInArrow(run, f"vec_id {kind}, vector binary, digest long, second_digest long, blocks array<long>")
    placed = placed.select(*columns, F.posexplode("blocks").alias("curve", "at"))
    begin, end = [F.floor((F.col("at") + side) / merged) for side in (low, high)]
    return placed.select(*columns, "curve", F.explode(F.sequence(begin, end)).alias("block"))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.95,
    curves: int = 4,
    block_rows: int = 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, its ``k`` nearest other rows.

    Nearest means the largest inner product, ``score``, in double precision;
    equal scores are ranked by the smaller id. ``is_query`` is a condition on
    column ``vec_id``. About ``recall`` of the true neighbours are found.

    Rows take no part when their id or vector is null, or the vector is zero, has
    another length than most or holds a null, an infinity or NaN. Rows that
    repeat an id are candidates and queries of their own, but no query finds its
    own id. A query without other rows has no result; other columns aren't read.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession)
    kind = vectors.schema[vec_id].dataType.simpleString()
    dtype = "<f4" if vectors.schema[vector].dataType.simpleString() == "array<float>" else "<f8"
    doubles = vectors.withColumn(vector, F.col(vector).cast("array<double>"))
    length = usual_length(vectors, vector)
    table = scratch.write(_usable(doubles, vec_id, vector, dtype, length), "vectors")
    # One more than asked for: a query may be its own nearest row.
    wanted = k + 1
    candidates = _without_crowds(table, wanted, scratch)
    asked = table.filter(is_query)
    distinct = asked.groupBy(*SAME).agg(F.min("vec_id").alias("vec_id"), F.min("vector").alias("vector"))
    facts = candidates.agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("longest")).first()
    if not facts["rows"] or asked.isEmpty():
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    index = _Index(dtype, length, facts["longest"])
    blocks = _fit(candidates, index, facts["rows"], curves, block_rows)
    used, reach = _window(candidates, distinct, index, blocks, wanted, recall)
    # Wide windows take several blocks at once, so that a query is copied to a few groups only.
    merged = int(np.clip(reach // 2, 1, 64))

    def compare(found: pa.Table, near: pa.Table) -> pa.Table:
        ids = near["vec_id"].combine_chunks()
        ranks = np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        values = [index.values(t["vector"].combine_chunks()) if t.num_rows else np.zeros((0, length)) for t in (found, near)]
        parts = []
        for query, at, score in best_pairs(*values, ranks, wanted):
            rows = found.select(SAME).take(pa.array(query))
            parts.append(rows.append_column("vec_id", ids.take(pa.array(at))).append_column("score", pa.array(score)))
        return pa.concat_tables(parts) if parts else empty

    fields = [("digest", pa.int64()), ("second_digest", pa.int64()), ("vec_id", candidates.limit(0).toArrow()["vec_id"].type), ("score", pa.float64())]
    empty = pa.schema(fields).empty_table()
    left = _placed(distinct, index, used, True, -reach, reach, merged).groupBy("curve", "block")
    right = _placed(candidates, index, used, False, 0, 0, merged).groupBy("curve", "block")
    pairs = left.cogroup(right).applyInArrow(compare, f"digest long, second_digest long, vec_id {kind}, score double")
    merged_pairs = pairs.groupBy(*SAME, "vec_id").agg(F.max("score").alias("score"), F.lit(1).alias("__one"))
    order = Window.partitionBy(*SAME).orderBy(F.desc("score"), "vec_id")
    first = merged_pairs.withColumn("__row", F.row_number().over(order)).filter(F.col("__row") <= wanted)
    found = first.groupBy(*SAME).agg(F.array_sort(F.collect_list(F.struct("__row", F.col("vec_id").alias("id"), "score"))).alias("near"))
    others = asked.select(F.col("vec_id").alias("query_id"), *SAME).join(found, SAME)
    others = others.select("query_id", F.expr(f"posexplode(slice(filter(near, x -> x.id <> query_id), 1, {k}))").alias("place", "one"))
    return others.select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias("vec_id"), "one.score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
