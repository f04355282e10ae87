"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Each text's word shingles vote on 64 fingerprint bits. To find fingerprints at
most ``distance`` bits apart, the 64 bits are cut into ``blocks`` blocks:
changes in ``distance`` bits leave at least ``blocks - distance`` blocks as they
were, so close fingerprints agree in one such choice of blocks. Fingerprints
are joined on each choice and their distance is then verified.

Equal fingerprints count once from the start, so copies cost nothing further.
A crowd of different fingerprints that agree in one choice of blocks isn't
compared pair by pair: members up to ``crowd`` are searched for a spanning
forest within a task, and larger crowds are linked through midpoints instead.
Two fingerprints are within 4 bits exactly if some bit pattern is within 2 bits
of both, so each member names all patterns near it, and members that name the
same one are linked. That takes a fixed number of rows for each member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger.llm.text_arrays import BLOCK_BYTES, NOT_SPACE, as_bytes
from petledger.operators.components import connected_components
from petledger.session import Scratch, text_batches

SEED = 42
FEW = 32


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased words of ``text``, about a megabyte of text at a time."""
    low = 0
    while low < len(text):
        high = low + BLOCK_BYTES
        while high < len(text) and NOT_SPACE[text[high]]:
            high += 1
        yield text[low:high].lower().split()
        low = high


def fingerprint_bytes(text: bytes, shingle: int) -> bytes:
    """The 8-byte fingerprint: a bit is 1 if it is set in over half of the shingles' hashes.

    Repeated shingles count each time. A text of fewer words is one shingle; a text without words gives zero.
    """
    ones, total, rest = np.zeros(64, dtype=np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for words in _word_blocks(text):
        words = rest + words
        count = len(words) - shingle + 1
        if count < 1:
            rest = words
            continue
        joined = b" ".join(words)
        begins = np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=begins[1:])
        spans = zip(begins[:count].tolist(), (begins[shingle:] - 1).tolist())
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
        bits = np.unpackbits(hashes.byteswap().view(np.uint8).reshape(count, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total, rest = total + count, words[count:]
    if not total:
        return digest(b" ".join(rest), SEED).to_bytes(8) if rest else bytes(8)
    return np.packbits(ones * 2 > total).tobytes()


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every row; a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint_bytes(x.as_py(), shingle) for x in batch.column(1))
            values = np.frombuffer(found, dtype=">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["doc_id", "bits"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), as_bytes(text)).mapInArrow(run, f"doc_id {kind}, bits long")


def _block_masks(blocks: int, shared: int) -> list[int]:
    """Bit masks of every choice of ``shared`` among ``blocks`` nearly equal blocks, as signed numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    whole = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [_signed(sum(choice)) for choice in combinations(whole, shared)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _differing(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Differing bits of signed numbers; numpy would count those of a negative number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among ``values``: one fewer than each component has members."""
    links, left = [], values
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = _differing(left, at) <= distance
            links += [(int(at), int(x)) for x in left[near]]
            front += list(left[near])
            left = left[~near]
    return links


def _link_runs(distance: int, crowd: int):
    """Links within each run of rows with the same blocks; members of a run over ``crowd`` come back without one."""

    def links(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(rows)))
        values = rows[:, 2]
        for k in np.flatnonzero(sizes > FEW):
            if found := _forest(values[starts[k] : starts[k] + sizes[k]], distance):
                yield tuple(np.array(found, dtype=np.int64).T)
        after = np.repeat(np.where(sizes > FEW, 0, starts + sizes), sizes) - np.arange(len(rows))
        for step in range(1, FEW):
            at = np.flatnonzero(after > step)
            if not len(at):
                break
            at = at[_differing(values[at], values[at + step]) <= distance]
            yield values[at], values[at + step]

    def out(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
        return pa.RecordBatch.from_arrays([pa.array(a), other], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = np.zeros((0, 3), dtype=np.int64), None
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if crowded is not None:
                same = (rows[:, :2] == crowded).all(axis=1)
                yield out(rows[same, 2], None)
                rows = rows[~same]
                if not len(rows):
                    continue
                crowded = None
            rows = np.concatenate([held, rows])
            if not len(rows):
                continue
            last = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))
            held = rows[last:]
            yield from _bounded(rows[:last])
            if len(held) > crowd:
                yield out(held[:, 2], None)
                held, crowded = held[:0], rows[-1, :2]
        yield from _bounded(held)

    def _bounded(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows):
            sizes = np.unique(rows[:, :2], axis=0, return_inverse=True, return_counts=True)
            large = sizes[2][sizes[1].ravel()] > crowd
            if large.any():
                yield out(rows[large, 2], None)
                rows = rows[~large]
            yield from (out(a, b) for a, b in links(rows) if len(a))

    return run


def _link_midpoints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by midpoint: each member is linked to the first one that names the same midpoint."""
    middle, first = None, None
    for batch in batches:
        middles, members = (c.to_numpy() for c in batch.columns)
        if not len(middles):
            continue
        new = np.ones(len(middles), dtype=bool)
        new[1:] = middles[1:] != middles[:-1]
        new[0] = middle is None or middles[0] != middle
        at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        heads = np.where(at < 0, first if first is not None else 0, members[at])
        middle, first = middles[-1], heads[-1]
        yield pa.RecordBatch.from_arrays([pa.array(heads[~new]), pa.array(members[~new])], names=["a", "b"])


def close_fingerprints(distinct: DataFrame, distance: int, blocks: int, crowd: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all of the different values in ``bits`` that are within ``distance`` bits."""
    masks = _block_masks(blocks, blocks - distance)
    keyed = distinct.select("bits", F.posexplode(F.lit(masks)).alias("choice", "mask")).select(
        F.col("choice").cast("long").alias("choice"), F.col("bits").bitwiseAND(F.col("mask")).alias("part"), "bits"
    )
    joined = keyed.repartition("choice", "part").sortWithinPartitions("choice", "part")
    found = scratch.write(joined.mapInArrow(_link_runs(distance, crowd), "a long, b long"), "fingerprint-links")
    near = [_signed(sum(1 << i for i in bits)) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    middles = (
        found.filter("b is null")
        .select("a")
        .distinct()
        .select(F.explode(F.lit(near)).alias("change"), "a")
        .select(F.col("change").bitwiseXOR(F.col("a")).alias("middle"), "a")
        .repartition("middle")
        .sortWithinPartitions("middle")
        .mapInArrow(_link_midpoints, "a long, b long")
    )
    return found.filter("b is not null").unionByName(middles)


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 4,
    distance: int = 4,
    blocks: int = 7,
    crowd: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id, n_copies) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``distance`` bits apart; ``n_copies`` counts the rows with the same
    fingerprint. ``distance`` must be even. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows are each
    returned. Rows with a null id belong to their group without naming it; a
    group of only such rows has a null component. Other columns are not read.
    """
    if distance % 2 or blocks <= distance:
        raise ValueError("distance must be even and smaller than blocks")
    scratch = Scratch(docs.sparkSession)
    with text_batches(docs.sparkSession):
        prints = scratch.write(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = scratch.write(
        prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_copies")), "distinct-fingerprints"
    )
    links = close_fingerprints(distinct, distance, blocks, crowd, scratch)
    linked = scratch.write(connected_components(links, "a", "b"), "fingerprint-components")
    rooted = distinct.join(linked, distinct["bits"] == linked["node"], "left").select(
        "bits", "first_id", "n_copies", F.coalesce("component", "bits").alias("root")
    )
    firsts = scratch.write(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    named = scratch.write(rooted.join(firsts, "root").select("bits", "component_id", "n_copies"), "fingerprint-groups")
    scratch.drop_all(keep=(prints, named))
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", "n_copies"
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with only the document of smallest id from each near-duplicate group.

    Of rows that repeat an id one stays. Rows without an id can't be told apart and all stay.
    """
    scratch = Scratch(docs.sparkSession)
    groups = scratch.write(near_duplicate_groups(docs, **options).select("doc_id", "component_id").filter("doc_id is not null"), "document-groups")
    # Both lists are written, so that Spark knows their size: where they are small, texts aren't shuffled.
    dropped = scratch.write(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = scratch.write(groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    one = Window.partitionBy("doc_id").orderBy("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").withColumn("__row", F.row_number().over(one)).filter("__row = 1")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4, distance=4)
