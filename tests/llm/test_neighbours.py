"""Nearest neighbours against all inner products, on made-up vectors."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from petledger.llm.neighbours import best_pairs, hilbert_keys, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def by_hand(rows, k, every):
    ids = np.array([i for i, _ in rows])
    values = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        score = (values * values[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:k]
        out[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def found_by(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_hilbert_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)), dtype=np.int64)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_ties_go_to_the_smaller_id():
    vectors = np.ones((50, 3))
    ids = np.arange(50)[::-1]
    query, vector, score = (np.concatenate(x) for x in zip(*best_pairs(np.ones((2, 3)), vectors, ids, 4)))
    assert query.tolist() == [0] * 4 + [1] * 4 and ids[vector].tolist() == [0, 1, 2, 3] * 2 and set(score) == {3.0}


def test_small_table_with_copies_is_exact(spark):
    random = np.random.default_rng(1)
    values = random.normal(size=(600, 6)).round(1)
    values[100:400] = values[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(1000, None), (1020, [0.0] * 6), (1040, [1.0] * 5 + [None]), (1060, [float("inf")] * 6), (1080, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "other") for r in rows + odd], SCHEMA).repartition(4)
    found = found_by(nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5))
    assert found == by_hand(rows, 5, 10)


def test_recall_on_many_vectors_of_different_lengths(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 24))
    values = centres[random.integers(0, 40, 6000)] + 0.6 * random.normal(size=(6000, 24))
    values *= random.uniform(0.5, 2, (6000, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    found, true = found_by(nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, block_rows=256)), by_hand(rows, 10, 20)
    assert found.keys() == true.keys() and all(len(f) == 10 for f in found.values())
    shared = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
    assert shared >= 0.9 * 10 * len(true)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], None)], SCHEMA)
    assert nearest_vectors(table, F.lit(True)).count() == 0
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
