"""Toxicity and quality scores on documents that training didn't see. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from petledger.llm import quality, toxicity


def corpus(spark):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    docs, labels = [], []
    for i in range(900):
        text = pick.choices(words, k=pick.randrange(20, 300))
        toxic, junk = i % 6 == 0, i % 5 == 0
        if toxic:
            text[pick.randrange(len(text))] = pick.choice(["Grobble", "snark"])
        if junk:
            text = [w.upper() + "!!" for w in text]
        docs.append((i, " ".join(text), i))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(2000, None, 0), (2001, "", 0), (None, "grobble", 0), (5, docs[5][1], 0)]
    labels += [(None, 1, 1), (7, None, None), (6, 0, 0), (3000, 1, 0)]
    return spark.createDataFrame(docs, "doc_id long, text string, score int"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxic_documents_are_found(spark):
    docs, labels = corpus(spark)
    known = labels.filter("doc_id % 2 = 0")
    got = toxicity.score_toxicity(docs, toxicity.label_categories(known), ("junk", "toxic")).collect()
    assert len(got) == 904
    unseen = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 900 and r["doc_id"] % 2]
    assert np.mean([r["is_junk"] == (r["doc_id"] % 5 == 0) for r in unseen]) > 0.95
    kept = {r["doc_id"] for r in toxicity.without_toxic(docs, labels).collect()}
    assert {2000, 2001, None, 5} <= kept
    assert np.mean([(i in kept) != (i % 6 == 0) for i in range(900)]) > 0.98


def test_without_labels_nothing_is_known(spark):
    docs, labels = corpus(spark)
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 904
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_quality_on_held_out_documents(spark, tmp_path):
    docs, labels = corpus(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(got) == 904 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 900]
    assert 200 < len(held) < 400
    assert np.mean([r["predicted"] == (r["doc_id"] % 5 > 0) for r in held]) > 0.95


def test_fluent_spam_is_told_from_good_prose(spark):
    """Both kinds are written alike and share most words; only what they speak of differs."""
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    shared, prose, spam = ([word() for _ in range(n)] for n in (2000, 60, 60))
    docs, labels = [], []
    for i in range(1200):
        text = pick.choices(shared, k=pick.randrange(80, 400))
        for at in pick.sample(range(len(text)), 8):
            text[at] = pick.choice(prose if i % 3 else spam)
        docs.append((i, " ".join(text)))
        labels.append((i, int(i % 3 > 0)))
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    got = quality.score_quality(docs, labels.filter("doc_id % 4 > 0")).filter("doc_id % 4 = 0").collect()
    assert len(got) == 300
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in got]) > 0.95


def test_attention_gradient_matches_differences():
    pick = np.random.default_rng(3)
    start, found, wanted = np.array([0, 2, 3, 7]), np.zeros(7, quality.PASSAGE), np.array([1.0, 0.0, 1.0])
    found["style"] = pick.normal(size=(7, quality.FEATURES))
    found["words"] = pick.integers(0, 6, found["words"].shape)
    model = quality.AttentionModel(found, np.array([0, 0, 1, 0, 2, 3]))
    model.weights[-1] = pick.normal(size=(4, quality.HIDDEN))
    loss = lambda: -np.mean(np.log(np.abs(1 - wanted - model.forward(start, found)[0])))
    slopes = model.slopes(start, found, wanted)
    assert len(slopes) == len(model.weights)
    for weight, slope in zip(model.weights, slopes):
        at = tuple(n - 1 for n in weight.shape)
        kept = weight[at]
        weight[at] = kept + 1e-5
        more = loss()
        weight[at] = kept - 1e-5
        less = loss()
        weight[at] = kept
        assert slope[at] == pytest.approx((more - less) / 2e-5, abs=1e-6)
