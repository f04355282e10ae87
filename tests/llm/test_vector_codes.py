"""Vector codes against a plain version of their rules, on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import Row

from petledger.llm.vector_codes import choose_pivots, compressed_vectors, nearest_entries, pivot_distances


def by_hand(rows, parts, entries, rounds):
    """All distances, plain Python integers."""
    kept = sorted((i, [int(np.floor(1024 * x)) for x in v], lab) for i, v, lab in rows)
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for _, v, _ in kept] for p in range(parts)]
    books = [[list(x) for x in c[:entries]] for c in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            found = [nearest(x, books[p])[1] for x in cut[p]]
            for k in range(len(books[p])):
                mine = [x for x, f in zip(cut[p], found) if f == k]
                if mine:
                    books[p][k] = [sum(c) // len(mine) for c in zip(*mine)]
    best = [[nearest(x, books[p]) for x in cut[p]] for p in range(parts)]
    errors = [sum(best[p][i][0] for p in range(parts)) for i in range(len(kept))]
    by_label = {}
    for (_, _, lab), e in zip(kept, errors):
        by_label[lab] = by_label.get(lab, 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {
        (i, "".join(f"{best[p][n][1]:02x}" for p in range(parts)), errors[n], by_label[lab], digest)
        for n, (i, _, lab) in enumerate(kept)
    }


SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_codes_match_plain_rules(spark):
    random = np.random.default_rng(5)
    vectors = np.round(random.normal(size=(400, 8)), 2).astype(np.float32)
    vectors[50:90] = vectors[3]
    rows = [(int(i), [float(x) for x in v], None if i % 7 == 0 else int(i % 3)) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None] + [0.0] * 6, 1), (902, [float("nan")] * 8, 2), (903, [float("inf")] * 8, 2), (904, [], 0), (905, [1.0], 0)]
    table = spark.createDataFrame([(*r, "other") for r in rows + odd], SCHEMA).repartition(5)
    found = compressed_vectors(table, parts=4, entries=16, rounds=3)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in found.collect()} == by_hand(rows, 4, 16, 3)


def test_few_rows_repeated_rows_and_none(spark):
    two = spark.createDataFrame([Row(vec_id=4, embedding=[0.5, 1.5], label=None), Row(vec_id=4, embedding=[0.5, 1.5], label=None)], "vec_id long, embedding array<double>, label int")
    rows = compressed_vectors(two, parts=2, entries=4, rounds=2).collect()
    assert [(r["vec_id"], r["code"], r["error"], r["label_error"]) for r in rows] == [(4, "0000", 0, 0)] * 2
    assert compressed_vectors(two.limit(0)).count() == 0
    with pytest.raises(ValueError):
        compressed_vectors(two, entries=300)


@pytest.mark.parametrize("size", [3, 1000, 1 << 26])
def test_pivots_never_rule_out_the_nearest(size):
    random = np.random.default_rng(size)
    points, entries = random.integers(-size, size + 1, (3000, 5)), random.integers(-size, size + 1, (60, 5))
    entries[30] = entries[7]
    pivots = choose_pivots(entries, 6)
    index, error = nearest_entries(points, pivot_distances(points, pivots), entries, pivot_distances(entries, pivots))
    apart = points[:, None] - entries[None]
    squared = (apart * apart).sum(axis=2)
    assert (index == squared.argmin(axis=1)).all() and (error == squared.min(axis=1)).all()
