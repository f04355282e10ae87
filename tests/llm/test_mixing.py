"""Source mixing: targets against a plain version, totals near their targets, and odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from petledger.llm import mixing


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total >= 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def documents():
    pick = random.Random(2)
    rows = [(i, " ".join(["w"] * pick.choice([1, 5, 40, 300])), pick.choice(["a", "a", "a", "B", "é", "z", None])) for i in range(900)]
    return rows + [(901, None, "a"), (902, "", "empty"), (903, " \t", "empty"), (904, "one", "lone"), (5, rows[5][1], rows[5][2])]


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_mix_meets_its_targets(spark, block_rows):
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' as size", "1 as target")
    mix = [r.asDict() for r in mixing.mix_sources(docs, block_rows=block_rows).collect()]
    assert sorted(r["doc_id"] for r in mix) == sorted(r[0] for r in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mix:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    wanted = plain_targets(sizes)
    for r in mix:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(wanted[r["source"]])
    for source, target in wanted.items():
        if source != "lone":
            assert abs(taken[source] - target) <= max(2, 0.02 * target)
    again = [r.asDict() for r in mixing.mix_sources(docs.repartition(5), block_rows=block_rows).collect()]
    key = lambda r: (r["doc_id"], r["taken"])
    assert sorted(again, key=key) == sorted(mix, key=key)


def test_settling_keeps_both_totals():
    pick = random.Random(1)
    sizes = [pick.randrange(1, 500) for _ in range(400)]
    chance = mixing.settle(sizes, 0.37, pick, last=False)
    assert sum(0 < c < 1 for c in chance) <= 2
    assert sum(chance) == pytest.approx(0.37 * len(sizes))
    assert sum(c * s for c, s in zip(chance, sizes)) == pytest.approx(0.37 * sum(sizes))


def test_taking_the_mix(spark):
    docs = spark.createDataFrame(documents(), "doc_id long, text string, source string")
    taken = mixing.take_mix(docs)
    assert taken.columns == ["doc_id", "text", "source", "copies"]
    assert {r["copies"] for r in taken.collect()} <= {1, 2}
    assert mixing.take_mix(docs.limit(0)).count() == 0


def test_texts_are_not_moved_for_a_long_list_of_taken_documents(spark, tmp_path):
    spark.createDataFrame(documents(), "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        taken = mixing.take_mix(spark.read.parquet(f"{tmp_path}/documents"))
        plan = taken._jdf.queryExecution().executedPlan().toString()
        assert taken.count() > 300
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
