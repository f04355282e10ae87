"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Labels mark whole documents, though often only
some passages tell why. Each passage is encoded by how it is written (character
classes, repetition, new words) and by its words: those that stand in good and bad
documents unequally often have learned vectors, which add up. A gated attention
layer learns from the document labels how much each passage matters, and the
weighted sum of passages is scored.

The model is small and fitted on the driver from a bounded sample of labelled
documents; every document is scored where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.text_arrays import NOT_SPACE, as_bytes, text_slices, words_of
from petledger.llm.toxicity import LEAST_DOCUMENTS, Presence, telling_words
from petledger.llm.training import labelled_texts

SAMPLE_ROWS = 8000
PASSAGE_WORDS = 64
HIDDEN = 12
BATCH = 128
STEPS = 500
PENALTY = 1e-4

#: Character classes: other, small letter, capital, digit, mark within sentences, other mark, line end, non-ASCII.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[33:127] = 5
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[10], _CLASS[128:] = 1, 2, 3, 6, 7
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 4
FEATURES = 13
WORD_KINDS = 1 << 15

#: A passage: how it is written, and the kind of each word, a hash from 1 on; 0 where it has no more words.
PASSAGE = np.dtype([("style", np.float32, FEATURES), ("words", np.uint16, PASSAGE_WORDS)])


def passages(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each text's first passage (one more entry than texts), and all passages as ``PASSAGE``.

    Passages hold ``PASSAGE_WORDS`` words, the last of a text what is left. A text without words is one passage.
    """
    words = words_of(data, begins, NOT_SPACE)
    first = np.searchsorted(words.begin, begins)
    held = np.diff(first)
    start = np.concatenate([[0], np.cumsum(np.maximum(1, -(-held // PASSAGE_WORDS)))])
    text = np.repeat(np.arange(len(held)), held)
    of_word = start[text] + (np.arange(len(text)) - first[text]) // PASSAGE_WORDS
    total = int(start[-1])
    begin = np.full(total + 1, len(data))
    begin[start[:-1]] = begins[:-1]
    later = np.flatnonzero(np.diff(of_word, prepend=-1) > 0)
    later = later[~np.isin(of_word[later], start[:-1])]
    begin[of_word[later]] = words.begin[later]
    size = np.diff(begin)
    classes = np.zeros((total, 8))
    for low in range(0, total, 4096):  # bounds memory for long texts
        part = size[low : low + 4096]
        kinds = _CLASS[data[begin[low] : begin[low] + part.sum()]]
        classes[low : low + len(part)] = np.bincount(np.repeat(np.arange(len(part)) * 8, part) + kinds, minlength=8 * len(part)).reshape(-1, 8)
    count = np.bincount(of_word, minlength=total)
    share = lambda flag: np.bincount(of_word, flag, total) / np.maximum(1, count)
    same = np.zeros(len(text))
    same[1:] = (words.key[1:] == words.key[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words.key, text))
    new = np.ones(len(text))
    new[order[1:]] = (words.key[order[1:]] != words.key[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    ends = _CLASS[data[words.end - 1]] if len(text) else text
    values = [classes / np.maximum(1, size)[:, None], np.log1p(count), share(same), share(new), share(ends == 5), count / np.maximum(1, size)]
    found = np.zeros(total, PASSAGE)
    found["style"] = np.column_stack(values)
    found["words"][of_word, (np.arange(len(text)) - first[text]) % PASSAGE_WORDS] = words.key % np.uint64(WORD_KINDS - 1) + np.uint64(1)
    return start, found


def encode(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, code): each text's passages as bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, begins in text_slices(batch.column(1)):
                start, found = passages(data, begins)
                codes = [found[a:b].tobytes() for a, b in zip(start[:-1], start[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(codes, pa.binary())], names=["doc_id", "code"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), as_bytes(text)).mapInArrow(run, f"doc_id {kind}, code binary")


def telling_kinds(start: np.ndarray, found: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each kind of word its row in the table of word vectors; 0 for kinds about as common in documents of either label."""
    text = np.repeat(np.arange(len(start) - 1), np.diff(start) * PASSAGE_WORDS)
    pairs = np.unique(text * WORD_KINDS + found["words"].ravel())
    presence = Presence(pairs // WORD_KINDS, pairs % WORD_KINDS, len(wanted))
    telling = telling_words(presence, wanted, np.ones(len(wanted), dtype=bool), WORD_KINDS)
    telling &= np.bincount(presence.term, minlength=WORD_KINDS) >= LEAST_DOCUMENTS
    telling[0] = False
    return np.where(telling, np.cumsum(telling), 0)


class AttentionModel:
    """Encoder, gated attention over the passages of a document, and a logistic output.

    ``rows`` gives each kind of word its row in the table of word vectors; kinds with row 0 don't count.
    """

    def __init__(self, found: np.ndarray, rows: np.ndarray):
        pick = np.random.default_rng(5)
        self.rows = rows
        self.centre, self.spread = found["style"].mean(axis=0, dtype=float), found["style"].std(axis=0, dtype=float) + 1e-3
        shapes = ((FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,))
        self.weights = [pick.normal(0, 1 / np.sqrt(shape[0]), shape) if len(shape) == 2 else np.zeros(shape) for shape in shapes]
        self.weights[4:6] = pick.normal(0, 0.3, (2, HIDDEN))
        self.weights.append(np.zeros((int(rows.max()) + 1, HIDDEN)))

    def forward(self, start: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Each document's score, and what the gradient needs."""
        into, shift, content, gate, focus, out, constant, vectors = self.weights
        x = np.clip((found["style"] - self.centre) / self.spread, -8, 8)
        row = self.rows[found["words"]]
        passage, place = np.nonzero(row)
        word = row[passage, place]
        said = np.column_stack([np.bincount(passage, v[word], len(found)) for v in vectors.T]) / PASSAGE_WORDS**0.5
        h = np.tanh(x @ into + said + shift)
        c, g = np.tanh(h @ content), 1 / (1 + np.exp(-(h @ gate)))
        raw = (c * g) @ focus
        of = np.repeat(np.arange(len(start) - 1), np.diff(start))
        power = np.exp(raw - np.maximum.reduceat(raw, start[:-1])[of])
        attention = power / np.add.reduceat(power, start[:-1])[of]
        bag = np.add.reduceat(attention[:, None] * h, start[:-1])
        return 1 / (1 + np.exp(-np.clip(bag @ out + constant, -30, 30))), (x, passage, word, h, c, g, of, attention, bag)

    def slopes(self, start: np.ndarray, found: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log loss for every weight."""
        _, _, content, gate, focus, out, _, vectors = self.weights
        score, (x, passage, word, h, c, g, of, attention, bag) = self.forward(start, found)
        miss = (score - wanted) / len(wanted)
        to_bag = (miss[:, None] * out)[of]
        pull = (to_bag * h).sum(axis=1)
        to_raw = attention * (pull - np.add.reduceat(attention * pull, start[:-1])[of])
        to_c, to_g = to_raw[:, None] * focus * g * (1 - c**2), to_raw[:, None] * focus * c * g * (1 - g)
        to_h = (attention[:, None] * to_bag + to_c @ content.T + to_g @ gate.T) * (1 - h**2)
        to_words = np.column_stack([np.bincount(word, t[passage], len(vectors)) for t in to_h.T]) / PASSAGE_WORDS**0.5
        return [x.T @ to_h, to_h.sum(axis=0), h.T @ to_c, h.T @ to_g, (c * g).T @ to_raw, bag.T @ miss, np.array([miss.sum()]), to_words]

    def fit(self, bags: list[np.ndarray], wanted: np.ndarray) -> AttentionModel:
        """Adam over batches of documents, each given as its passages."""
        mean, spread = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        parts = -(-len(bags) // BATCH)
        batches = [(np.cumsum([0, *map(len, bags[k::parts])]), np.concatenate(bags[k::parts]), wanted[k::parts]) for k in range(parts)]
        for step in range(1, STEPS + 1):
            for i, slope in enumerate(self.slopes(*batches[step % parts])):
                slope = slope + PENALTY * self.weights[i]
                mean[i], spread[i] = 0.9 * mean[i] + 0.1 * slope, 0.99 * spread[i] + 0.01 * slope**2
                self.weights[i] = self.weights[i] - 0.02 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
        return self


def score_quality(docs: DataFrame, labels: DataFrame, column: str = "quality", sample_rows: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, attention, n_passages) for every row of ``docs``: score 0 to 1, higher for likelier label 1.

    ``attention`` is the largest weight that one passage has. At most
    ``sample_rows`` labelled documents are fitted. Null and empty texts are one
    empty passage. Without any labels every score is 0.5.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    codes, wanted = labelled_texts(docs, labels, (column,), encode, sample_rows, doc_id, text)
    model = None
    if codes:
        bags = [np.frombuffer(code, PASSAGE) for code in codes]
        every = np.concatenate(bags)
        rows = telling_kinds(np.cumsum([0, *map(len, bags)]), every, wanted[:, 0])
        model = AttentionModel(every, rows).fit(bags, wanted[:, 0])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, begins in text_slices(batch.column(1)):
                start, found = passages(data, begins)
                if model is None:
                    score, most = np.full(high - low, 0.5), np.zeros(high - low)
                else:
                    score, (*_, attention, _) = model.forward(start, found)
                    most = np.maximum.reduceat(attention, start[:-1])
                columns = [batch.column(0).slice(low, high - low), pa.array(score), pa.array(most), pa.array(np.diff(start))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "attention", "n_passages"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), as_bytes(text))
    return rows.mapInArrow(run, f"doc_id {kind}, score double, attention double, n_passages long")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the ids, by hash, is held out from training."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scores = score_quality(docs, labels.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "attention", "n_passages")
