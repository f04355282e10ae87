"""MinHash fingerprints of documents, and how they change when half of a text is replaced.

A text's word shingles are put through many hash permutations at once; the
smallest value of each makes up the signature, and two texts share about as many
values as their shingle sets have in common (Jaccard). A fingerprint keeps one
byte of each value.

To edit texts, each document must meet the one after it. Texts are range-sorted
by id once, packed for the way, and read in order; only the last text of each
range has its neighbour elsewhere, and those few are joined afterwards.

Classes of similar texts come from bands: short pieces of the fingerprint, of
which similar texts share several. Rows are range-sorted by band, so that texts
with the same piece, and among them those that agree furthest, are neighbours.
Each neighbour pair is a candidate, whose Jaccard similarity is then computed
from the whole shingle sets. Bands sort equal texts differently, so that members
of a group meet several others, and most groups are whole after this.

What neighbours leave apart is compared in full: all texts that share a piece but
not yet a class, in blocks of bounded size that tasks take pair by pair. Sketches
of the shingle sets rule out nearly all dissimilar pairs there and never a similar
one, so that a large group of texts just below the limit makes few candidates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger.llm.text_arrays import ALPHANUMERIC, as_bytes, shingle_keys, text_slices, words_of
from petledger.operators.components import connected_components
from petledger.session import Scratch, shuffle_partitions

SHINGLE = 5
SIZE = 128
PAIR_BYTES = 4 << 20
PACK_LEVEL = 6
SPLITS_IN_RANGE = 8
BANDS = 25
BAND_BYTES = 5
ORDER_BYTES = 2
LEAST_SIMILARITY = 0.8
BLOCK_NODES = 1024
COMPARED_ROWS = 256
SKETCH_BITS = 512
#: Odd factors: each sorts the same 64-bit numbers in another order, and its inverse leads back.
ORDERS = tuple(0x9E3779B97F4A7C15 * k & 0xFFFFFFFFFFFFFFFF for k in (1, 3, 5, 7, 9))

_RANDOM = np.random.default_rng(1997)
_FACTORS = _RANDOM.integers(0, 1 << 31, SIZE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, SIZE, dtype=np.uint32)


def text_shingles(data: np.ndarray, begins: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text number and key of every word shingle, in order. A text of fewer words, but not none, is one shingle."""
    words = words_of(data, begins, ALPHANUMERIC)
    text = np.searchsorted(begins, words.begin, "right") - 1
    keys = shingle_keys(words.key, size)
    whole = np.flatnonzero(text[: len(keys)] == text[size - 1 :]) if len(keys) else np.zeros(0, np.int64)
    bounds = np.searchsorted(words.begin, begins)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size))
    few = [shingle_keys(words.key[bounds[i] : bounds[i + 1]], int(bounds[i + 1] - bounds[i]))[0] for i in short]
    texts, keys = np.concatenate([text[whole], short]), np.concatenate([keys[whole], np.array(few, dtype=np.uint64)])
    order = np.argsort(texts, kind="stable")
    return texts[order], keys[order]


def signatures(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of ``SIZE`` smallest hash values for each text; the largest value everywhere for a text without words."""
    texts, keys = text_shingles(data, begins)
    found = np.full((len(begins) - 1, SIZE), 0xFFFFFFFF, dtype=np.uint32)
    if len(texts):
        first = np.flatnonzero(np.diff(texts, prepend=-1))
        keys = (keys >> np.uint64(32)).astype(np.uint32)
        for i in range(SIZE):
            found[texts[first], i] = np.minimum.reduceat(keys * _FACTORS[i] + _SHIFTS[i], first)
    return found


def shorten(signature: np.ndarray) -> np.ndarray:
    """One byte of every value, mixed from all of its bits."""
    return ((signature * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from fingerprint bytes: the share that agree, less what agrees by chance."""
    return np.clip(((a == b).mean(axis=-1) - 1 / 256) / (255 / 256), 0, 1)


class Pair(NamedTuple):
    """A document and the text of the one that follows."""

    doc_id: object
    text: str
    following: str


_SHAPE = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def describe(pairs: list[Pair]) -> list[pa.Array]:
    """The columns of ``_SHAPE`` for a block of documents."""
    edited = [p.text[: len(p.text) - len(p.text) // 2] + p.following[: len(p.text) // 2] for p in pairs]
    blocks = []
    for texts in ([p.text for p in pairs], edited, [p.following for p in pairs]):
        coded = [t.encode() for t in texts]
        begins = np.cumsum([0, *map(len, coded)])
        blocks.append((coded, shorten(signatures(np.frombuffer(b"".join(coded), np.uint8), begins))))
    (_, own), (coded, changed), (_, following) = blocks
    return [
        pa.array([len(p.text) for p in pairs], pa.int64()),
        pa.array([hashlib.sha256(t).hexdigest() for t in coded], pa.string()),
        pa.array([x.tobytes().hex() for x in own], pa.string()),
        pa.array([x.tobytes().hex() for x in changed], pa.string()),
        pa.array(likeness(own, changed), pa.float64()),
        pa.array(likeness(own, following), pa.float64()),
    ]


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=PACK_LEVEL).compress
    for batch in batches:
        packed = pa.array([pack(x.as_py()) for x in batch.column(2)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], names=["doc_id", "tie", "packed"])


def packed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, tie, packed): each text compressed for a shuffle, and its hash to order rows that repeat an id."""
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("tie"), as_bytes(text))
    return rows.mapInArrow(_pack, f"doc_id {kind}, tie long, packed binary")


def _unpack(packed: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(packed).decode()


_NAMES = ["doc_id", *(c.split()[0] for c in _SHAPE.split(", "))]


def _walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read a sorted range. Its first and last text are also returned packed, with the range's number."""
    number, names = TaskContext.get().partitionId(), [*_NAMES, "range", "head", "tail"]
    kind, head, last, pairs, size = None, None, None, [], 0

    def rows(ids: list, columns: list[pa.Array], head: bytes | None = None, tail: bytes | None = None) -> pa.RecordBatch:
        ends = [pa.array([x] * len(ids), t) for x, t in ((number, pa.int64()), (head, pa.binary()), (tail, pa.binary()))]
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *columns, *ends], names=names)

    for batch in batches:
        kind = batch.column(0).type
        for doc_id, packed in zip(batch.column(0), batch.column(2)):
            packed = packed.as_py()
            text = _unpack(packed)
            if last is None:
                head = packed
            else:
                pairs.append(Pair(last[0], last[1], text))
                size += len(last[1])
                if size > PAIR_BYTES:
                    yield rows([p.doc_id for p in pairs], describe(pairs))
                    pairs, size = [], 0
            last = (doc_id.as_py(), text, packed)
    if pairs:
        yield rows([p.doc_id for p in pairs], describe(pairs))
    if last:
        yield rows([last[0]], [pa.nulls(1, c.type) for c in describe([])], head, last[2])


def _join_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, packed text, packed following text)."""
    for batch in batches:
        for i in range(len(batch)):
            pair = Pair(None, _unpack(batch.column(1)[i].as_py()), _unpack(batch.column(2)[i].as_py()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), *describe([pair])], names=_NAMES)


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs`` its fingerprint, and that of its text with the later half replaced.

    The replacement comes from the beginning of the next document by descending
    id; the first follows the last. Rows without an id come last, rows that
    repeat one in order of their texts' hashes. Null texts count as empty. Two
    texts without words have likeness 1. A single document follows itself. Other
    columns are not read.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    scratch = Scratch(spark)
    packed = packed_texts(docs, doc_id, text)
    order = [F.col("doc_id").desc_nulls_last(), F.col("tie")]
    ranges = max(shuffle_partitions(spark), docs.rdd.getNumPartitions() // SPLITS_IN_RANGE)
    walked = scratch.write(
        packed.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(
            _walk, f"doc_id {kind}, {_SHAPE}, range long, head binary, tail binary"
        ),
        "walked-ranges",
    )
    ends = walked.filter("tail is not null")
    every = Window.orderBy("range")  # one small row for each range
    onward = ends.select("range").select("range", F.coalesce(F.lead("range").over(every), F.min("range").over(every)).alias("next_range"))
    heads = ends.select(F.col("range").alias("next_range"), F.col("head").alias("following"))
    joined = ends.select("doc_id", "tail", "range").join(onward, "range").join(heads, "next_range").select("doc_id", "tail", "following")
    return walked.filter("tail is null").select(_NAMES).unionByName(joined.mapInArrow(_join_ranges, f"doc_id {kind}, {_SHAPE}"))


def _prints(column: pa.Array) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(column.to_pylist())), np.uint8).reshape(-1, SIZE).astype(np.int64)


def _band_keys(prints: np.ndarray, band: int, size: int) -> np.ndarray:
    """The band's number and the ``size`` bytes from where it begins."""
    key = np.full(len(prints), band, dtype=np.int64)
    for at in range(size):
        key = key << 8 | prints[:, (band * BAND_BYTES + at) % SIZE]
    return key


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each (node, fingerprint) one row a band: its number, its bytes and those after them; and the node's place in the band's order."""
    for batch in batches:
        prints = _prints(batch.column(1))
        node = batch.column(0).to_numpy().view(np.uint64)
        for band in range(BANDS):
            key = _band_keys(prints, band, BAND_BYTES + ORDER_BYTES)
            place = (node * np.uint64(ORDERS[band % len(ORDERS)])).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(place)], names=["band", "place"])


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that follow each other and share their band."""
    last, back = np.zeros((2, 0), dtype=np.int64), np.array([pow(x, -1, 1 << 64) for x in ORDERS], dtype=np.uint64)
    for batch in batches:
        band, place = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        node = (place.view(np.uint64) * back[(band >> 8 * (BAND_BYTES + ORDER_BYTES)) % len(ORDERS)]).view(np.int64)
        same = np.flatnonzero(band[1:] >> 8 * ORDER_BYTES == band[:-1] >> 8 * ORDER_BYTES)
        last = np.stack([band[-1:], place[-1:]])
        ends = np.minimum(node[same], node[same + 1]), np.maximum(node[same], node[same + 1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different shingles of each packed text as sorted 32-bit keys."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        sets = []
        for packed in batch.column(1):
            data = np.frombuffer(unpack(packed.as_py()), np.uint8)
            keys = text_shingles(data, np.array([0, len(data)]))[1]
            sets.append(np.unique((keys >> np.uint64(32)).astype(np.uint32)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _similar(least: float):
    """Those pairs (a, b) whose shingle sets have a Jaccard similarity of ``least`` or more."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_buffer(), np.uint32) for x in (one, other))
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(common >= least * max(1, len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each (node, fingerprint, root) one row a band."""
    for batch in batches:
        prints = _prints(batch.column(1))
        for band in range(BANDS):
            yield pa.RecordBatch.from_arrays([pa.array(_band_keys(prints, band, BAND_BYTES)), batch.column(2), batch.column(0)], names=["band", "root", "node"])


_BLOCK = "band long, block long, low long, high long, members array<struct<root: long, node: long>>"


def _blocks(most: int):
    """Cut sorted rows (band, root, node) into blocks of up to ``most`` that share their band.

    A band with a single root has nothing to compare and is left out, unless it may go on in another range.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, edge = TaskContext.get().partitionId() << 32, np.zeros((3, 0), dtype=np.int64), True

        def cut(rows: np.ndarray, whole: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, edge
            first = np.flatnonzero(np.diff(rows[0], prepend=rows[0, 0] - 1))
            last = np.append(first[1:], rows.shape[1]) - 1
            wanted = rows[1, first] != rows[1, last]
            wanted[0] |= edge
            wanted[-1] |= not whole
            edge = False
            starts = [at for a, b in zip(first[wanted], last[wanted]) for at in range(a, b + 1, most)]
            ends = [min(at + most, b + 1) for a, b in zip(first[wanted], last[wanted]) for at in range(a, b + 1, most)]
            if starts:
                taken = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
                pairs = pa.StructArray.from_arrays([pa.array(rows[1, taken]), pa.array(rows[2, taken])], names=["root", "node"])
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *np.subtract(ends, starts)]), pa.int32()), pairs)
                columns = [rows[0, starts], number + np.arange(len(starts)), rows[1, starts], rows[1, np.array(ends) - 1]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], names=["band", "block", "low", "high", "members"])
                number += len(starts)

        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if held.shape[1] and (end := int(np.searchsorted(held[0], held[0, -1]))):
                yield from cut(held[:, :end], True)
                held = held[:, end:]
        if held.shape[1]:
            yield from cut(held, False)

    return run


def odd_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each remainder of the keys: whether an odd number of them have it.

    Two sketches differ in at most as many bits as the sets differ in members.
    Their size is a power of two and grows with the set; halves laid over each
    other (exclusive or) give the sketch of half the size.
    """
    bits = max(SKETCH_BITS, 1 << (4 * len(shingles)).bit_length())
    odd = np.bincount(shingles & np.uint32(bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(1)]
        columns = [pa.array([len(x) for x in sets], pa.int64()), pa.array([odd_sketch(x) for x in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["node", "size", "sketch"])


class Side(NamedTuple):
    """Texts of one block whose sketches have the same size."""

    root: np.ndarray
    node: np.ndarray
    size: np.ndarray
    sketch: np.ndarray


def _sides(rows: list[tuple[int, int, int, bytes]]) -> dict[int, Side]:
    """(root, node, size, sketch) by the sketch's size in words of 64 bits."""
    by_width: dict[int, list] = {}
    for row in rows:
        by_width.setdefault(len(row[3]) // 8, []).append(row)
    return {
        width: Side(*(np.array(c, dtype=np.int64) for c in list(zip(*some))[:3]), np.frombuffer(b"".join(r[3] for r in some), np.uint64).reshape(-1, width))
        for width, some in by_width.items()
    }


def maybe_similar(one: Side, other: Side, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Nodes of all pairs with different roots that their sizes and sketches allow a Jaccard similarity of ``least``."""
    a, b = one.sketch, other.sketch
    while a.shape[1] != b.shape[1]:
        if a.shape[1] > b.shape[1]:
            a = a[:, : a.shape[1] // 2] ^ a[:, a.shape[1] // 2 :]
        else:
            b = b[:, : b.shape[1] // 2] ^ b[:, b.shape[1] // 2 :]
    b = np.ascontiguousarray(b.T)
    for low in range(0, len(a), COMPARED_ROWS):
        part = slice(low, low + COMPARED_ROWS)
        differ = np.zeros((len(a[part]), b.shape[1]), dtype=np.int32)
        for word in range(len(b)):
            differ += np.bitwise_count(a[part, word, None] ^ b[word])
        sizes = one.size[part, None] + other.size
        apart = np.maximum(differ, np.abs(one.size[part, None] - other.size))
        x, y = np.nonzero((apart * (1 + least) <= (1 - least) * sizes + 1e-6) & (one.root[part, None] != other.root))
        yield one.node[part][x], other.node[y]


def _compare(least: float):
    """Candidates within and between blocks, from rows (band, one, other, second, root, node, size, sketch) sorted by the first three."""

    def pairs(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        first, second = (_sides([r[1:] for r in rows if r[0] == side]) for side in (False, True))
        for one in first.values():
            for other in (second or first).values():
                for a, b in maybe_similar(one, other, least):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:3] != key:
                    yield from pairs(rows)
                    key, rows = row[:3], []
                rows.append(row[3:])
        yield from pairs(rows)

    return run


def _apart_in_band(members: DataFrame, sets: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """Candidates (a, b) among all ``members`` (node, fingerprint, root) that share a band but not their root."""
    rows = members.mapInArrow(_members, "band long, root long, node long")
    order = ["band", "root", "node"]
    blocks = scratch.write(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks(BLOCK_NODES), _BLOCK), "band-blocks")
    side = lambda name: blocks.select("band", *[F.col(c).alias(f"{name}_{c}") for c in ("block", "low", "high", "members")])
    several = F.least("one_low", "other_low") != F.greatest("one_high", "other_high")
    met = side("one").join(side("other"), "band").filter((F.col("one_block") <= F.col("other_block")) & several)
    both = F.array(F.struct(F.lit(False).alias("second"), F.col("one_members").alias("members")), F.struct(F.lit(True).alias("second"), F.col("other_members").alias("members")))
    cell = ["band", "one_block", "other_block"]
    listed = (
        met.select(*cell, F.inline(both))
        .filter("not second or one_block <> other_block")
        .select(*cell, "second", F.inline("members"))
    )
    sketched = listed.join(sets.mapInArrow(_sketches, "node long, size long, sketch binary"), "node")
    dealt = sketched.select(*cell, "second", "root", "node", "size", "sketch").repartition(*cell).sortWithinPartitions(*cell)
    return dealt.mapInArrow(_compare(least), "a long, b long").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those ``pairs`` (a, b) that are similar by their whole ``sets`` (node, shingles)."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    return both.select("a", "b", "of_a", "of_b").mapInArrow(_similar(least), "a long, b long")


def similar_classes(docs: DataFrame, prints: DataFrame, least: float = LEAST_SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(node, class_id) for each fingerprint in ``prints`` (doc_id, fingerprint) that stands for more than one document.

    ``node`` is the fingerprint's xxhash64, ``class_id`` the smallest id
    reachable over similar texts. Texts with the same fingerprint are alike in
    nearly all shingles and count as similar; all other links are verified.
    Texts without words are one class. Fingerprints that only rows without an id
    have are left out. Of rows that repeat an id, one text is compared.
    """
    scratch = Scratch(docs.sparkSession)
    distinct = scratch.write(
        prints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .filter("first_id is not null")
        .select(F.xxhash64("fingerprint").alias("node"), "fingerprint", "first_id", "n"),
        "distinct-fingerprints",
    )
    bands = distinct.select("node", "fingerprint").mapInArrow(_bands, "band long, place long")
    sorted_bands = bands.repartitionByRange("band", "place").sortWithinPartitions("band", "place")
    pairs = scratch.write(sorted_bands.mapInArrow(_neighbours, "a long, b long").distinct(), "similar-candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(distinct.select("node", "first_id"), "node")
    texts = packed_texts(docs, doc_id, text).join(wanted, F.col("doc_id") == F.col("first_id")).select("node", "packed")
    sets = scratch.write(texts.mapInArrow(_shingle_sets, "node long, shingles binary").dropDuplicates(["node"]), "shingle-sets")
    near = scratch.write(connected_components(_verified(pairs, sets, least), "a", "b"), "neighbour-components")
    members = sets.select("node").join(distinct.select("node", "fingerprint"), "node").join(near, "node", "left")
    apart = _apart_in_band(members.select("node", "fingerprint", F.coalesce("component", "node").alias("root")), sets, least, scratch)
    links = near.toDF("a", "b").unionByName(_verified(apart, sets, least))
    linked = scratch.write(connected_components(links, "a", "b"), "similar-components")
    rooted = distinct.join(linked, "node", "left").select("node", "first_id", "n", F.coalesce("component", "node").alias("root"))
    classes = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"), F.sum("n").alias("size")).filter("size > 1")
    named = scratch.write(rooted.join(classes, "root").select("node", "class_id"), "similar-classes")
    scratch.drop_all(keep=(named,))
    return named


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, how alike they are, and each document's class of similar ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    prints = edited_fingerprints(docs)
    classes = similar_classes(docs, prints.select("doc_id", "fingerprint"))
    named = prints.join(classes, F.xxhash64("fingerprint") == F.col("node"), "left")
    return named.select(*prints.columns, F.coalesce("class_id", "doc_id").alias("class_id"))
