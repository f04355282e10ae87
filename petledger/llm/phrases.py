"""Collocations: phrases whose words occur together far more often than apart.

Texts are parsed prefix-free. A run of words whose hash falls into a fixed class
is a trigger; each text is cut at its triggers, and a chunk reaches over the
whole trigger that ends it. Repeated passages meet the same triggers, so they
are cut into the same chunks wherever they stand. Equal chunks are stored once,
with their number: the dictionary and the frequencies of the parse.

Phrases are counted inside different chunks, times that number. The overlap of
two chunks is as long as the longest phrase but one word, and a phrase belongs
to the chunk in which it begins outside the overlap, so each occurrence counts
once.

Only frequent phrases matter, and every part of a frequent phrase is frequent.
A first pass counts hashed word pairs and marks the frequent ones in a bit table
of fixed size. The second pass counts phrases by their text, exactly, and skips
those that hold an unmarked pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger.llm.bit_table import is_marked, mark_keys
from petledger.llm.text_arrays import LOWER, Words, as_bytes, shingle_keys, text_slices, words_of
from petledger.session import Scratch, shuffle_partitions

LONGEST = 4
OVERLAP = LONGEST - 1
#: One in so many word runs is a trigger.
TRIGGER_EVERY = 48
#: Keys, bytes or phrases gathered in a task before they are passed on.
HELD = 1 << 22

BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", *range(10, 14)]] = True
IN_WORD = ~BREAK
IN_WORD[[9, 32]] = False


def _first_words(words: Words, begins: np.ndarray) -> np.ndarray:
    """For each text, the number of its first word; one more entry than texts."""
    return np.searchsorted(words.begin, begins)


def _new_piece(data: np.ndarray, words: Words, first: np.ndarray) -> np.ndarray:
    """Which words begin a piece: the first of a text, and those after a break."""
    breaks = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(BREAK[data], out=breaks[1:])
    new = np.ones(len(words.key), dtype=bool)
    new[1:] = breaks[words.begin[1:]] > breaks[words.end[:-1]]
    new[first[:-1][first[:-1] < len(new)]] = True
    return new


def _plain(data: np.ndarray, words: Words, new: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Lower-cased words with one byte after each, a line end before a new piece, else a space; and where each begins."""
    size = words.end - words.begin + 1
    begin = np.zeros(len(size) + 1, dtype=np.int64)
    np.cumsum(size, out=begin[1:])
    source = np.arange(begin[-1]) + np.repeat(words.begin - begin[:-1], size)
    text = LOWER[data[np.minimum(source, len(data) - 1)]]
    text[begin[1:] - 1] = np.where(np.append(new[1:], False), 10, 32)
    return text.tobytes(), begin


def chunks_of(data: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Text number, how many words begin outside the overlap, and the words, for each chunk of the texts in ``data``."""
    words = words_of(data, begins[:-1], IN_WORD)
    if not len(words.key):
        return
    first = _first_words(words, begins)
    text, begin = _plain(data, words, _new_piece(data, words, first))
    runs = shingle_keys(words.key, OVERLAP)
    triggers = np.flatnonzero(runs % np.uint64(TRIGGER_EVERY) == 0)
    starts = np.unique(np.concatenate([triggers, first[:-1][np.diff(first) > 0]]))
    of = np.searchsorted(first, starts, "right") - 1
    whole = starts + OVERLAP <= first[of + 1]
    whole |= np.isin(starts, first)
    starts, of = starts[whole], of[whole]
    ends = np.append(starts[1:], first[-1])
    reach = np.minimum(ends + OVERLAP, first[of + 1])
    for number, own, low, high in zip(of.tolist(), (ends - starts).tolist(), begin[starts].tolist(), (begin[reach] - 1).tolist()):
        yield number, own, text[low:high]


def parse(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, own, chunk, times): each different chunk of each language, and how often it occurs."""

    def out(found: Counter) -> pa.RecordBatch:
        langs, own, chunks = zip(*found) if found else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(own, pa.int64()), pa.array(chunks, pa.binary()), pa.array(found.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "own", "chunk", "times"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = Counter(), 0
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for row, _, data, begins in text_slices(batch.column(1)):
                found.update((langs[row + number], own, chunk) for number, own, chunk in chunks_of(data, begins))
                held += len(data)
                if held > 4 * HELD:
                    yield out(found)
                    found, held = Counter(), 0
        yield out(found)

    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), as_bytes(text))
    found = texts.mapInArrow(run, "lang string, own long, chunk binary, times long")
    return found.groupBy("lang", "own", "chunk").agg(F.sum("times").alias("times"))


def _chunk_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """For runs of chunks: rows of the words, bytes, words, piece numbers, and which words begin outside the overlap."""
    own = batch.column("own").to_numpy()
    for low, high, data, begins in text_slices(batch.column("chunk")):
        words = words_of(data, begins[:-1], IN_WORD)
        first = _first_words(words, begins)
        row = np.repeat(np.arange(low, high), np.diff(first))
        place = np.arange(len(row)) - first[row - low]
        yield row, data, words, np.cumsum(_new_piece(data, words, first)), place < own[row]


def _language_keys(column: pa.Array) -> np.ndarray:
    """A number for each row's language, so that equal phrases of two languages differ."""
    known = column.dictionary_encode()
    salts = [int.from_bytes(name.encode()[:7], "little") * 2 + 1 for name in known.dictionary.to_pylist()]
    return np.array(salts, dtype=np.uint64)[known.indices.to_numpy()]


def _pair_keys(words: Words, salt: np.ndarray) -> np.ndarray:
    """A 64-bit key for each word and the next one."""
    return shingle_keys(words.key, 2) * (salt[:-1] if len(salt) else salt)


def frequent_pairs(chunks: DataFrame, least: int, bits: int) -> np.ndarray:
    """Bit table that marks the key of every word pair occurring ``least`` times.

    Other keys may share a mark, which costs a later pass some rows but no
    result. The table has 2**``bits`` bits, whatever the number of pairs.
    """

    def out(keys: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
        every, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)
        sums = np.bincount(at, np.concatenate([np.zeros(0), *times]), len(every)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(every.view(np.int64)), pa.array(sums)], names=["pair", "times"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, held = [], [], 0
        for batch in batches:
            salt, often = _language_keys(batch.column("lang")), batch.column("times").to_numpy()
            for row, _, words, piece, own in _chunk_words(batch):
                here = own[:-1] & (piece[1:] == piece[:-1])
                keys.append(_pair_keys(words, salt[row])[here])
                times.append(often[row[:-1]][here].astype(float))
                held += len(keys[-1])
                if held > HELD:
                    yield out(keys, times)
                    keys, times, held = [], [], 0
        yield out(keys, times)

    counted = chunks.mapInArrow(run, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    return mark_keys(counted.filter(F.col("times") >= least), "pair", bits)


def phrase_counts(chunks: DataFrame, least: int, bits: int) -> DataFrame:
    """(lang, size, phrase, times): words and phrases that occur ``least`` times, and under size 0 each language's number of words."""
    spark = chunks.sparkSession
    table = spark.sparkContext.broadcast(frequent_pairs(chunks, least, bits))

    def grouped(keys: np.ndarray, length: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One position for each different phrase, and its summed times."""
        order = np.argsort(keys, kind="stable")
        keys, length = keys[order], length[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (length[1:] != length[:-1])
        starts = np.flatnonzero(new)
        return order[starts], np.add.reduceat(times[order], starts) if len(starts) else times[:0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, salt, often = batch.column("lang"), _language_keys(batch.column("lang")), batch.column("times").to_numpy()
            for row, data, words, piece, own in _chunk_words(batch):
                if not len(row):
                    continue
                pairs = np.append(is_marked(table.value, _pair_keys(words, salt[row]), bits), False)
                text, fits = data.tobytes(), own.copy()
                for size in range(1, LONGEST + 1):
                    last = np.arange(len(row)) + size - 1
                    if size > 1:
                        fits &= last < len(row)
                        last = np.minimum(last, len(row) - 1)
                        fits &= (piece[last] == piece) & pairs[last - 1]
                    at = np.flatnonzero(fits)
                    keys = shingle_keys(words.key, size)[at] * salt[row[at]]
                    begin, end = words.begin[at], words.end[last[at]]
                    one, times = grouped(keys, end - begin, often[row[at]])
                    phrases = [text[a:b] for a, b in zip(begin[one].tolist(), end[one].tolist())]
                    columns = [langs.take(pa.array(row[at[one]])), pa.array(np.full(len(one), size, np.int32)), pa.array(phrases, pa.binary()), pa.array(times)]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "times"])

    found = chunks.mapInArrow(run, "lang string, size int, phrase binary, times long")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("times"))
    counted = found.groupBy("lang", "size", "phrase").agg(F.sum("times").alias("times")).filter(F.col("times") >= least)
    return counted.select("lang", "size", F.col("phrase").cast("string").alias("phrase"), "times").unionByName(
        totals.select("lang", F.lit(0).alias("size"), F.lit("").alias("phrase"), "times")
    )


def _run_of(words: str, begin: str, size: str) -> str:
    return f"array_join(slice({words}, {begin}, {size}), ' ')"


def collocations(
    docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80, bits: int = 27, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` best phrases of 2 to 4 words of each language.

    ``a`` is how often the phrase occurs, at least ``least`` times, and ``n``
    the language's number of words. The phrase is cut in two where the score
    floor(2000000 * a / (l + r)) is lowest, ``l`` and ``r`` being how often its
    first and last part occur; of equal cuts the first counts. A phrase is left
    out when a longer one that holds it occurs at least ``covered`` percent as
    often. Equal scores are ranked by ``a``, then by the phrase's bytes.

    Words are what spaces and tabs separate, A-Z in lower case; phrases don't
    cross marks or line ends. A null text is empty, a null language ``und``.
    Repeated rows count each time; other columns aren't read. Tables without a
    frequent phrase give an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    chunks = scratch.write(parse(docs, text, lang), "text-chunks")
    counts = scratch.write(phrase_counts(chunks, least, bits), "phrase-counts")
    scratch.drop(chunks)
    phrases = counts.filter("size > 1").select("lang", "size", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))
    known = counts.filter("size > 0").select("lang", F.col("phrase").alias("part"), "times")

    cuts = phrases.select("lang", "size", "phrase", "a", "words", F.expr("explode(sequence(1, size - 1)) cut")).select(
        "lang", "phrase", "a", "cut", F.expr(_run_of("words", "1", "cut")).alias("left"), F.expr(_run_of("words", "cut + 1", "size - cut")).alias("right")
    )
    cuts = cuts.join(known.withColumnsRenamed({"part": "left", "times": "l"}), ["lang", "left"]).join(
        known.withColumnsRenamed({"part": "right", "times": "r"}), ["lang", "right"]
    )
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = phrases.filter("size > 2").select("lang", "size", "a", "words", F.expr("explode(sequence(2, size - 1)) part_size"))
    inner = inner.select("lang", "a", "words", "part_size", F.expr("explode(sequence(1, size - part_size + 1)) begin"))
    inner = inner.groupBy("lang", F.expr(_run_of("words", "begin", "part_size")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = best.join(inner, ["lang", "phrase"], "left").filter(
        F.expr(f"longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {covered}")
    )
    # A language's phrases are ranked in parts first, so that no task sorts all of them.
    order = [F.desc("best.score"), F.desc("a"), "phrase"]
    parts = shuffle_partitions(docs.sparkSession)
    alone = alone.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    for group in (["lang", "part"], ["lang"]):
        alone = alone.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= most)
    first = alone
    totals = counts.filter("size = 0").select("lang", F.col("times").alias("n"))
    return first.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
