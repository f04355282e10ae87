"""Pairs within baskets against a plain count, and recommendations on held-out purchases."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from petledger.plans.baskets import companions, recommendations, shared_baskets


def test_pairs_with_a_basket_of_thousands(spark):
    random.seed(4)
    baskets = {b: set(random.sample(range(40), random.randrange(1, 12))) for b in range(80)} | {99: set(range(2500)), 98: {7}}
    items = spark.createDataFrame([(b, p) for b, ps in baskets.items() for p in ps], "basket int, product_id long")
    expected = Counter(pair for ps in baskets.values() if len(ps) < 99 for pair in itertools.permutations(ps, 2))
    found = shared_baskets(items, ["basket"], block=100)
    assert found.count() == 2500 * 2499
    small = {(r[0], r[1]): r[2] for r in found.filter("product_id < 40 and companion_id < 40").collect()}
    assert small == {(a, b): expected[a, b] + 1 for a, b in itertools.permutations(range(40), 2)}


def test_companions_rank_ties_by_id(spark):
    items = spark.createDataFrame([(1, 5), (1, 3), (1, 4), (2, 5), (2, 4), (3, 9)], "basket int, product_id long")
    rows = sorted(tuple(r) for r in companions(items, ["basket"], most=2).collect())
    assert rows == [(3, 1, 4, 1, 1, 1.0), (3, 2, 5, 1, 1, 1.0), (4, 1, 5, 2, 2, 1.0), (4, 2, 3, 1, 2, 0.5), (5, 1, 4, 2, 2, 1.0), (5, 2, 3, 1, 2, 0.5)]


def test_recommendations_beat_the_most_popular_products(spark):
    # Made-up customers of six tastes: most of what one buys comes from the 30 products of its taste.
    random.seed(11)
    bought = {}
    for c in range(600):
        own = [30 * (c % 6) + i for i in range(30)]
        bought[c] = {random.choice(own) if random.random() < 0.85 else random.randrange(180) for _ in range(14)}
    held = {c: random.choice(sorted(ps)) for c, ps in bought.items()}
    rows = [(c, p) for c, ps in bought.items() for p in ps if p != held[c]]
    popular = [p for p, _ in Counter(p for _, p in rows).most_common()]
    found = {}
    for r in recommendations(spark.createDataFrame(rows, "customer_id long, product_id long")).collect():
        found.setdefault(r["customer_id"], []).append(r["product_id"])
    assert len(found) == 600 and all(len(set(ps)) == 10 and not set(ps) & (bought[c] - {held[c]}) for c, ps in found.items())
    hits = sum(held[c] in ps for c, ps in found.items())
    guesses = sum(held[c] in [p for p in popular if p not in bought[c] or p == held[c]][:10] for c in bought)
    assert hits > 2 * guesses


def test_recommendations_with_large_customers_match_a_plain_count(spark):
    """Twelve made-up customers buy much, more of them than are set apart, and overlap in many ways."""
    pick = random.Random(5)
    bought = {c: set(pick.sample(range(240), pick.randrange(30, 160))) for c in range(12)} | {c: set(pick.sample(range(240), pick.randrange(1, 6))) for c in range(12, 90)}
    bought[90] = {500}
    buyers, shared = Counter(p for ps in bought.values() for p in ps), Counter(pair for ps in bought.values() for pair in itertools.permutations(ps, 2))
    alike = {}
    for (a, b), n in shared.items():
        alike.setdefault(a, []).append((-n / math.sqrt(buyers[a] * buyers[b]), b))
    wanted = {}
    for c, ps in bought.items():
        scores = {p: n / max(buyers.values()) * 1e-9 for p, n in sorted(buyers.items(), key=lambda x: (-x[1], x[0]))[:100]}
        found = Counter()
        for p in ps:
            found.update({b: -x for x, b in sorted(alike.get(p, []))[:50]})
        wanted[c] = sorted((s for p, s in (scores | found).items() if p not in ps), reverse=True)[:10]
    items = spark.createDataFrame([(c, p) for c, ps in bought.items() for p in ps], "customer_id long, product_id long")
    got = {}
    for r in recommendations(items, large_products=25).orderBy("customer_id", "rank").collect():
        assert r["product_id"] not in bought[r["customer_id"]]
        got.setdefault(r["customer_id"], []).append(r["score"])
    assert got.keys() == wanted.keys()
    assert all(got[c] == pytest.approx(wanted[c], rel=1e-9, abs=0) for c in wanted)


def test_a_customer_with_very_many_products_makes_few_pairs(spark):
    items = spark.range(60_000).selectExpr("1L as customer_id", "id as product_id").unionByName(spark.createDataFrame([(2, 7), (2, 8), (3, 7)], "customer_id long, product_id long"))
    found = recommendations(items).filter("customer_id = 3").orderBy("rank").collect()
    assert [r["product_id"] for r in found] == [8, 0, 1, 2, 3, 4, 5, 6, 9, 10]
