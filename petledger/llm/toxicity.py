"""Toxicity of documents by a chain of linear classifiers over the words and marks that stand in them.

The chain predicts one category after another. Each model sees which words a
text has and, beside them, how likely the categories before it are. While
training, those likelihoods come from models that didn't see the document, so
that later models learn to weigh them as they will be when scoring.

A bounded sample of labelled documents is fitted on the driver; every document
is then scored where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.text_arrays import ALPHANUMERIC, NOT_SPACE, as_bytes, text_slices, words_of
from petledger.llm.training import labelled_texts
from petledger.session import Scratch, text_batches

SAMPLE_ROWS = 6000
LEAST_DOCUMENTS = 5
FOLDS = 5
LEAST_DEVIATION = 5
STEPS = 150
PENALTY = 1e-4
FLOOR = 1e-4

#: Visible ASCII characters that belong to no word; a run of them is a term of its own.
MARKS = ~ALPHANUMERIC & NOT_SPACE
MARKS[:33] = False


class Presence(NamedTuple):
    """Which words stand in which texts: pairs of text number and place in a vocabulary."""

    text: np.ndarray
    term: np.ndarray
    texts: int

    def sums(self, weight: np.ndarray) -> np.ndarray:
        """For each text the total weight of its words."""
        return np.bincount(self.text, weight[self.term], self.texts)


class Chain(NamedTuple):
    """Per category: a weight for each term of ``vocabulary``, one for each category before it, a constant, and the chance from which it counts."""

    vocabulary: np.ndarray
    words: list[np.ndarray]
    before: list[np.ndarray]
    constant: list[float]
    limit: list[float]


def _likely(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _odds(chance: np.ndarray) -> np.ndarray:
    chance = np.clip(chance, FLOOR, 1 - FLOOR)
    return np.log(chance / (1 - chance))


def telling_words(presence: Presence, wanted: np.ndarray, rows: np.ndarray, terms: int) -> np.ndarray:
    """Words whose share among texts of the category differs from their share among all by ``LEAST_DEVIATION`` standard deviations."""
    seen = rows[presence.text]
    count = np.bincount(presence.term[seen], minlength=terms)
    share = wanted[rows].mean() if rows.any() else 0.0
    within = np.bincount(presence.term[seen], wanted[presence.text[seen]], terms)
    return np.abs(within - count * share) > LEAST_DEVIATION * np.sqrt(count * share * (1 - share) + 1e-9)


def fit_linear(presence: Presence, extra: np.ndarray, wanted: np.ndarray, rows: np.ndarray, terms: int) -> np.ndarray:
    """Logistic regression on the texts marked in ``rows``: weights of words, of ``extra`` columns, and a constant.

    Only telling words get a weight, and both outcomes weigh alike in total.
    """
    telling = telling_words(presence, wanted, rows, terms)
    used = telling[presence.term] & rows[presence.text]
    text, term = presence.text[used], presence.term[used]
    balance = rows * np.where(wanted > 0, 0.5 / max(1, wanted[rows].sum()), 0.5 / max(1, (1 - wanted[rows]).sum()))
    at = np.zeros(terms + extra.shape[1] + 1)
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, STEPS + 1):
        chance = _likely(np.bincount(text, at[term], len(rows)) + extra @ at[terms:-1] + at[-1])
        miss = (chance - wanted) * balance
        slope = np.concatenate([np.bincount(term, miss[text], terms), extra.T @ miss, [miss.sum()]])
        slope[:-1] += PENALTY * at[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return at


def best_limit(chance: np.ndarray, wanted: np.ndarray) -> float:
    """The chance that best parts texts of the category from others, by F1; halfway between neighbours."""
    order = np.argsort(-chance, kind="stable")
    ranked, right = chance[order], np.cumsum(wanted[order])
    score = np.where(np.append(ranked[1:] < ranked[:-1], True), 2 * right / (np.arange(1, len(order) + 1) + max(1, wanted.sum())), 0)
    best = int(np.argmax(score))
    return float((ranked[best] + (ranked[best + 1] if best + 1 < len(ranked) else 0)) / 2)


def fit_chain(words: list[np.ndarray], wanted: np.ndarray) -> Chain:
    """Fit one model a column of ``wanted`` (texts by categories), from each text's different term keys."""
    keys = np.concatenate([*words, np.zeros(0, np.uint64)])
    vocabulary, term, count = np.unique(keys, return_inverse=True, return_counts=True)
    common = count >= LEAST_DOCUMENTS
    text = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
    used = common[term]
    presence = Presence(text[used], (np.cumsum(common, dtype=np.int32) - 1)[term[used]], len(words))
    vocabulary, terms = vocabulary[common], int(common.sum())
    fold, everyone = np.arange(len(words)) % FOLDS, np.ones(len(words), dtype=bool)
    known, chain = np.zeros((len(words), 0)), Chain(vocabulary, [], [], [], [])
    for category in wanted.T:
        score = lambda at: presence.sums(at[:terms]) + known @ at[terms:-1] + at[-1]
        unseen = np.zeros(len(words))
        for k in range(FOLDS):
            unseen = np.where(fold == k, score(fit_linear(presence, known, category, fold != k, terms)), unseen)
        at = fit_linear(presence, known, category, everyone, terms)
        for part, value in zip(chain[1:], (at[:terms], at[terms:-1], float(at[-1]), best_limit(_likely(unseen), category))):
            part.append(value)
        known = np.column_stack([known, _odds(_likely(unseen))])
    return chain


def terms_of(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and key of every word and every run of marks."""
    found = [words_of(data, begins, kind) for kind in (ALPHANUMERIC, MARKS)]
    text = np.searchsorted(begins, np.concatenate([x.begin for x in found]), "right") - 1
    return text, np.concatenate([x.key for x in found])


def term_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, code): the different term keys of each text as bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, begins in text_slices(batch.column(1)):
                text, key = terms_of(data, begins)
                order = np.argsort(text, kind="stable")
                parts = np.split(key[order], np.searchsorted(text[order], np.arange(1, high - low)))
                found = pa.array([np.unique(part).tobytes() for part in parts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), found], names=["doc_id", "code"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), as_bytes(text)).mapInArrow(run, f"doc_id {kind}, code binary")


def _score(chain: Chain, columns: list[str]):
    """Chance of each category for every text, and whether it counts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = len(chain.vocabulary)
        for batch in batches:
            for low, high, data, begins in text_slices(batch.column(1)):
                text, key = terms_of(data, begins)
                place = np.searchsorted(chain.vocabulary, key)
                known = np.flatnonzero(chain.vocabulary[np.minimum(place, terms - 1)] == key) if terms else place[:0]
                pairs = np.unique(text[known] * max(1, terms) + place[known])
                presence = Presence(pairs // max(1, terms), pairs % max(1, terms), high - low)
                odds = np.zeros((high - low, 0))
                for weight, before, constant in zip(*chain[1:4]):
                    odds = np.column_stack([odds, _odds(_likely(presence.sums(weight) + odds @ before + constant))])
                chances = [_likely(x) for x in odds.T]
                values = [pa.array(x) for x in (*chances, *(x >= limit for x, limit in zip(chances, chain.limit)))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), *values], names=["doc_id", *columns])

    return run


def score_toxicity(
    docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], sample_rows: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, chance_x for each category x, is_x for each) for every row of ``docs``.

    ``categories`` are 0/1 columns of ``labels``, predicted in that order from at
    most ``sample_rows`` labelled documents.

    ``is_x`` holds from the chance on that best parted labelled documents which
    the model hadn't seen. Null and empty texts are scored as texts without
    words. Without any labels nothing is known to be toxic: all chances are 0.
    Columns other than id and text are not read.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    columns = {**{f"chance_{c}": "double" for c in categories}, **{f"is_{c}": "boolean" for c in categories}}
    codes, wanted = labelled_texts(docs, labels, categories, term_sets, sample_rows, doc_id, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), as_bytes(text))
    if not codes:
        return rows.select("doc_id", *[F.lit(0).cast(t).alias(c) for c, t in columns.items()])
    chain = fit_chain([np.frombuffer(code, np.uint64) for code in codes], wanted)
    return rows.mapInArrow(_score(chain, list(columns)), f"doc_id {kind}, " + ", ".join(f"`{c}` {t}" for c, t in columns.items()))


def label_categories(labels: DataFrame) -> DataFrame:
    """Labels as the chain takes them: whether a document is junk, then whether it is toxic."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be junk and to be toxic, and whether it counts as either."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs, label_categories(labels), ("junk", "toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the chain finds toxic. Rows without an id stay, since they can't be told apart."""
    with text_batches(docs.sparkSession):
        scores = score_toxicity(docs, label_categories(labels), ("junk", "toxic"))
        # Written, so that Spark knows how few they are and need not shuffle all texts to drop them.
        toxic = Scratch(docs.sparkSession).write(scores.filter("is_toxic and doc_id is not null").select("doc_id").distinct(), "toxic-documents")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
