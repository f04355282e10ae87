"""Versioned tables and the JSON-lines serving encoding."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from petledger.sources.serving import json_rows, read_served, served_schema, write_served
from petledger.sources.store import TableNotFound, VersionedStore
from petledger.sources.warehouse import range_options


def test_versions_replace_and_append(spark, scratch_dir):
    store = VersionedStore(spark, scratch_dir)
    assert not store.exists("t")
    store.write(spark.createDataFrame([(1,), (2,)], "x int"), "t")
    store.write(spark.createDataFrame([(3,)], "x int"), "t")
    assert sorted(r.x for r in store.read("t").collect()) == [3]
    store.append(spark.createDataFrame([(4,)], "x int"), "t")
    assert sorted(r.x for r in store.read("t").collect()) == [3, 4]
    store.write(spark.createDataFrame([(5,)], "x int"), "t")
    assert [r.x for r in store.read("t").collect()] == [5]


def test_tables_change_together_and_old_parts_are_named(spark, scratch_dir):
    rows = lambda *x: spark.createDataFrame([(i,) for i in x], "x int")
    store = VersionedStore(spark, scratch_dir)
    for i in range(20):
        store.write(rows(i), "busy")
    store.write(rows(1), "a")
    store.write(rows(2), "b")
    first = store.current_paths("a") + store.current_paths("b")
    text = store.stage(spark.createDataFrame([("line",)], "value string"), "t", fmt="text")
    store.publish({"b": store.stage(rows(3), "b"), "t": text}, {"a": store.stage(rows(4), "a")}, {"t": "text"})
    reader = VersionedStore(spark, scratch_dir)
    assert [sorted(r[0] for r in reader.read(n).collect()) for n in ("a", "b", "t", "busy")] == [[1, 4], [3], ["line"], [19]]
    store.publish({"a": [reader.current_paths("a")[1]]})
    assert [r.x for r in VersionedStore(spark, scratch_dir).read("a").collect()] == [4]
    old = {r["path"] for r in reader.superseded().filter("name <> 'busy'").collect()}
    assert old == set(first)


def test_missing_table(spark, scratch_dir):
    store = VersionedStore(spark, scratch_dir)
    try:
        store.read("nope")
    except TableNotFound:
        return
    raise AssertionError("expected TableNotFound")


def test_a_failed_read_is_not_a_missing_table(spark, scratch_dir):
    class Unreadable:
        @property
        def read(self):
            raise OSError("storage is away")

    store = VersionedStore(spark, scratch_dir)
    store.write(spark.range(3), "t")
    other = VersionedStore(Unreadable(), scratch_dir)
    with pytest.raises(OSError):
        other.exists("t")
    assert VersionedStore(spark, scratch_dir).read("t").count() == 3


def test_database_reads_are_split_by_size():
    assert range_options("id", 1, 90, 2_500_000, 1_000_000) == {
        "partitionColumn": "id", "lowerBound": "1", "upperBound": "91", "numPartitions": "3"}
    assert range_options("id", None, None, 0, 10) == {}


def test_json_rows_keep_nulls_and_text(spark, scratch_dir):
    # Made-up report rows: Cyrillic, quotes, a newline, nulls and a decimal.
    rows = [
        ("Барсик \"кот\"\nвторой", None, Decimal("12.50"), 3, dt.date(2021, 3, 7)),
        (None, 1.5, None, None, None),
    ]
    df = spark.createDataFrame(rows, "name string, score double, price decimal(12,2), n bigint, d date")
    lines = [json.loads(r.row_json) for r in json_rows(df).collect()]
    assert list(lines[0]) == ["name", "score", "price", "n", "d"]
    assert lines[0]["name"] == "Барсик \"кот\"\nвторой" and lines[0]["score"] is None
    assert lines[0]["price"] == 12.5 and lines[0]["n"] == 3
    assert lines[1] == {"name": None, "score": 1.5, "price": None, "n": None, "d": None}
    raw = json_rows(df).collect()[0].row_json
    assert "Барсик" in raw

    store = VersionedStore(spark, scratch_dir, fmt="text")
    write_served(store, df, "report")
    back = read_served(store, "report", served_schema(df.schema)).collect()
    assert sorted(back, key=lambda r: r.n or 0) == sorted(
        [(r[0], r[1], float(r[2]) if r[2] is not None else None, r[3], r[4]) for r in rows],
        key=lambda r: r[3] or 0,
    )


def test_empty_report_is_still_a_table(spark, scratch_dir):
    store = VersionedStore(spark, scratch_dir, fmt="text")
    write_served(store, spark.createDataFrame([], "a int"), "empty")
    assert store.exists("empty") and store.read("empty").count() == 0
