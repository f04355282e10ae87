"""License texts and notices inside documents.

Templates are winnowed: of every few neighbouring word shingles the one with the
smallest hash stays, and an inverted index leads from those hashes to template
and place. Shingles of a document that stand in the index are joined to pieces
that run along with the template, and pieces to chains: words may be inserted
between two pieces, such as page headers or a comment, or be missing there.
Banded alignments of what lies between and around the pieces then measure how
much of the template is there, and where. Many
licenses differ in a word or a number: of templates that match one place, the one
with the most words there, less those that are missing, is reported.

Templates are few, so their index goes to every task, and documents are read
once without a shuffle.
"""

from __future__ import annotations

import json
import pkgutil
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.text_arrays import ALPHANUMERIC, as_bytes, shingle_keys, text_slices, words_of

SHINGLE = 5
WINDOW = 4
#: Words by which a text may drift before its first and after its last piece, and most words inserted between two pieces.
BAND = 12
INSERTED = 2000
#: Pieces before one that it may follow in a chain.
LOOK_BACK = 64
LEAST_COVERAGE = 0.8

#: Notices and full license texts by SPDX identifier.
TEMPLATES = tuple((x["license"], x["text"]) for x in json.loads(pkgutil.get_data(__package__, "license_templates.json")))


class TemplateIndex(NamedTuple):
    """Word keys of each template; and sorted shingle hashes with the template and place each one stands at."""

    words: list[np.ndarray]
    hashes: np.ndarray
    template: np.ndarray
    place: np.ndarray


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in every ``window`` neighbours, the rightmost one in ties."""
    if len(hashes) <= window:
        return np.flatnonzero(hashes == hashes.min())[-1:] if len(hashes) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes[::-1], window)
    return np.unique(len(hashes) - 1 - (np.arange(len(views)) + views.argmin(axis=1)))


def index_templates(texts: list[str]) -> TemplateIndex:
    """Inverted index of the templates' winnowed shingles. A template of fewer words than a shingle can't be found."""
    words, entries = [], []
    for number, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        words.append(words_of(data, np.array([0, len(data)]), ALPHANUMERIC).key)
        hashes = shingle_keys(words[-1], SHINGLE)
        entries += [(hashes[at], number, at) for at in winnow(hashes, WINDOW)]
    entries.sort()
    columns = list(zip(*entries)) or [(), (), ()]
    return TemplateIndex(words, *(np.array(c, dtype=t) for c, t in zip(columns, (np.uint64, np.int64, np.int64))))


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most template words that stand in ``words`` in order, near the diagonal ``shift``; and their first and last place.

    Row by row over the template, each cell of the band holds the best count so far and where its matches begin and end.
    """
    if not len(words):
        return 0, -1, -1
    width = 2 * band + 1
    count, begin, end = np.zeros(width, np.int64), np.full(width, -1), np.full(width, -1)
    for i, word in enumerate(template):
        at = shift + i - band + np.arange(width)
        inside = (at >= 0) & (at < len(words))
        same = inside & (words[np.clip(at, 0, len(words) - 1)] == word)
        above, above_begin, above_end = np.append(count[1:], 0), np.append(begin[1:], -1), np.append(end[1:], -1)
        take = same & (count + 1 > above)
        now = np.where(take, count + 1, above)
        first = np.where(take, np.where(begin < 0, at, begin), above_begin)
        last = np.where(take, at, above_end)
        best = np.maximum.accumulate(now * width + np.arange(width)[::-1])
        source = width - 1 - best % width
        count, begin, end = now[source], first[source], last[source]
    best = int(np.argmax(count))
    return int(count[best]), int(begin[best]), int(end[best])


class Match(NamedTuple):
    """Template, its words found in order, and the first and last place of them in the document."""

    template: int
    count: int
    first: int
    last: int


class Piece(NamedTuple):
    """Template words from ``place`` to ``until`` stand in the document ``shift`` words further, by so many ``hits``."""

    place: int
    until: int
    shift: int
    hits: int


def join_hits(place: np.ndarray, at: np.ndarray) -> list[Piece]:
    """Pieces from the places of shingles in a template and in a document, in order of the document."""
    shift = at - place
    order = np.lexsort((place, shift))
    place, shift = place[order], shift[order]
    new = np.ones(len(place), dtype=bool)
    new[1:] = (shift[1:] != shift[:-1]) | (np.diff(place) > 2 * (SHINGLE + WINDOW))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    found = zip(place[first].tolist(), (place[last] + SHINGLE).tolist(), shift[first].tolist(), (last - first + 1).tolist())
    return sorted((Piece(*x) for x in found), key=lambda x: (x.place + x.shift, x.place))


def chains(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Pieces that follow each other in template and document, those with most hits first; each piece is in one chain."""
    score, before = [], []
    for i, x in enumerate(pieces):
        best, back = x.hits, -1
        for j in range(max(0, i - LOOK_BACK), i):
            y = pieces[j]
            gap = x.place + x.shift - y.until - y.shift
            if y.until < x.place + SHINGLE and -SHINGLE < gap <= INSERTED and score[j] + x.hits - 1 > best:
                best, back = score[j] + x.hits - 1, j
        score.append(best)
        before.append(back)
    used = [False] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(pieces[i])
            i = before[i]
        if chain:
            yield chain[::-1]


def measure(own: np.ndarray, words: np.ndarray, chain: list[Piece]) -> tuple[int, int, int]:
    """How many template words stand in the document in order along ``chain``; and their first and last place."""
    begin = chain[0].place + chain[0].shift
    low = max(0, begin - chain[0].place - BAND)
    head, tail = own[: chain[0].place], own[chain[-1].until :]
    count, first, _ = align(head, words[low:begin], begin - low - len(head), BAND)
    first, last = low + first if count else begin, begin
    known, at = chain[0].place, begin
    for piece in chain:
        place = max(piece.place, known, at - piece.shift)
        between, inserted = own[known:place], words[at : place + piece.shift]
        if len(between) and len(inserted):
            count += align(between, inserted, 0, max(len(between), len(inserted)))[0]
        known, at = max(piece.until, place), max(piece.until, place) + piece.shift
        count, last = count + int((own[place:known] == words[place + piece.shift : at]).sum()), at - 1
    more, _, end = align(tail, words[at : at + len(tail) + BAND], 0, BAND)
    return count + more, first, at + end if more else last


def _same_place(a: Match, b: Match) -> bool:
    """Whether two matches share more than half of the shorter one."""
    return 2 * (min(a.last, b.last) - max(a.first, b.first) + 1) > min(a.last - a.first, b.last - b.first) + 1


def _in_common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words the two have in common in any order, repeats included."""
    (a, of_a), (b, of_b) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, x, y = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return int(np.minimum(of_a[x], of_b[y]).sum())


def best_matches(index: TemplateIndex, words: np.ndarray, hits: np.ndarray, least: float) -> list[Match]:
    """The best match of each place in one document, from rows (template, place in it, place in the document) sorted by template."""
    score = lambda m: 2 * m.count - len(index.words[m.template])
    possible, found = [], []
    for some in np.split(hits, np.flatnonzero(np.diff(hits[:, 0])) + 1):
        template = int(some[0, 0])
        own = index.words[template]
        for chain in chains(join_hits(some[:, 1], some[:, 2])):
            begin, end = chain[0].shift, chain[-1].shift + len(own)
            present = _in_common(own, words[max(0, begin - BAND) : end + BAND])
            if present >= least * len(own):
                possible.append((Match(template, present, max(0, begin), min(len(words), end) - 1), chain))
    for most, chain in sorted(possible, key=lambda x: (-score(x[0]), x[0].template, x[0].first)):
        if any(score(m) >= score(most) and _same_place(m, most) for m in found):
            continue
        match = Match(most.template, *measure(index.words[most.template], words, chain))
        if match.count >= least * len(index.words[most.template]):
            found.append(match)
    kept: list[Match] = []
    for match in sorted(found, key=lambda m: (-score(m), m.template, m.first)):
        if not any(_same_place(match, k) for k in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m.first)


def matches(index: TemplateIndex, data: np.ndarray, begins: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, template, matched words, begin, end in bytes of the text) of the best template at each place that one covers well enough."""
    words = words_of(data, begins, ALPHANUMERIC)
    hashes = shingle_keys(words.key, SHINGLE)
    low, high = np.searchsorted(index.hashes, hashes, "left"), np.searchsorted(index.hashes, hashes, "right")
    hit = np.flatnonzero(high > low)
    n = (high - low)[hit]
    entry = np.repeat(low[hit], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat(hit, n)
    bounds = np.searchsorted(words.begin, begins)
    text = np.searchsorted(begins, words.begin[at], "right") - 1
    found = np.unique(np.stack([text, index.template[entry], index.place[entry], at - bounds[text]], axis=1), axis=0)
    for some in np.split(found, np.flatnonzero(np.diff(found[:, 0])) + 1) if len(found) else ():
        row = int(some[0, 0])
        own = slice(bounds[row], bounds[row + 1])
        for m in best_matches(index, words.key[own], some[:, 1:], least):
            yield row, m.template, m.count, int(words.begin[own][m.first] - begins[row]), int(words.end[own][m.last] - begins[row])


def license_matches(
    docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least_coverage: float = LEAST_COVERAGE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, license, template, n_words, coverage, begin, end) for every place in ``docs`` that holds a template.

    ``coverage`` is the share of the template's words that stand there in order,
    at least ``least_coverage``. Offsets count characters from 0, end exclusive.
    A template that occurs twice is reported twice; words inserted into one, up to
    :data:`INSERTED` in a row, belong to its span. Null and empty texts match
    nothing; rows that repeat an id are each reported. Columns other than id and
    text are not read.
    """
    index = index_templates([words for _, words in templates])
    kind = docs.schema[doc_id].dataType.simpleString()
    shape = {"license": pa.string(), "template": pa.int64(), "n_words": pa.int64(), "coverage": pa.float64(), "begin": pa.int64(), "end": pa.int64()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, begins in text_slices(batch.column(1)):
                rows, found = [], []
                for row, template, count, begin, end in matches(index, data, begins, least_coverage):
                    whole = data[begins[row] : begins[row + 1]]
                    chars = lambda at: int(((whole[:at] & 0xC0) != 0x80).sum())
                    rows.append(low + row)
                    found.append((templates[template][0], template, count, count / len(index.words[template]), chars(begin), chars(end)))
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*found), shape.values())]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names=["doc_id", *shape])

    rows = docs.select(F.col(doc_id).alias("doc_id"), as_bytes(text))
    return rows.mapInArrow(run, f"doc_id {kind}, license string, template long, n_words long, coverage double, begin long, end long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License texts and notices in all documents."""
    return license_matches(spark.read.parquet(f"{folder}/documents.parquet"))
