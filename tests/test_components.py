"""Connected components against a plain union-find, and the identity rule on long chains."""

from __future__ import annotations

import random

import pytest

from petledger.operators.components import connected_components
from petledger.plans.identity import linked_ids
from petledger.session import Scratch


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def found(spark, edges):
    table = spark.createDataFrame(edges, "a long, b long")
    rows = connected_components(table, "a", "b").collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    pick = random.Random(seed)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)]
    assert found(spark, edges) == union_find(edges)


def test_hub_loops_nulls_and_no_edges(spark):
    edges = [(7, x) for x in range(100, 200)] + [(3, 3), (150, 2), (2, 150)]
    assert found(spark, edges + [(None, 5), (5, None)]) == union_find(edges)
    assert found(spark, []) == {}


def test_long_chain_with_the_smallest_ids_at_its_ends(spark):
    """1,000 ids in a row, each sharing an e-mail with the next, all other ids in mixed order."""
    middle = list(range(3, 1001))
    random.Random(5).shuffle(middle)
    chain = [1, *middle, 2]
    rows = [(i, f"{k}@x") for k, pair in enumerate(zip(chain, chain[1:])) for i in pair]
    pairs = Scratch(spark).write(spark.createDataFrame(rows, "customer_id long, email string"), "pairs")
    people = linked_ids(pairs).collect()
    assert len(people) == 1000 and {r["component"] for r in people} == {1}
