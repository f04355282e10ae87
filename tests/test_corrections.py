"""Repairs of a star: corrected files, doubled stores and suppliers, and the preview of a reload."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from petledger import schema
from petledger.plans import corrections
from petledger.sources.partial import files_holding, stage_changed
from petledger.sources.star import read_star
from petledger.sources.store import VersionedStore


def test_reload_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    store = VersionedStore(spark, os.path.join(scratch_dir, "a b"))
    for i in range(4):
        store.append(spark.createDataFrame([(f"file {i}", i), (f"file {i}", -i), ("every", i)] if i < 3 else [("last", 9)], "source_file string, n int").coalesce(1), "t")
    keys = spark.createDataFrame([("file 1",), ("last",), ("file 1",), (None,)], "source_file string")
    touched, kept = files_holding(store, "t", keys, "source_file")
    assert len(touched) == 2 and len(kept) == 2
    parts = stage_changed(store, "t", keys, "source_file", lambda rows: rows.filter("source_file = 'every'"))
    assert parts[:-1] == kept and store.read("t").count() == 10
    store.publish({"t": parts})
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("every", 0), ("every", 1), ("every", 2), ("file 0", 0), ("file 0", 0), ("file 2", -2), ("file 2", 2)]


def test_second_reload_changes_only_ids_and_a_failed_one_nothing(spark, scratch_dir, monkeypatch):
    folder, store = data_dir("odd"), VersionedStore(spark, scratch_dir)
    rows = lambda: sorted(map(repr, store.read("fact_sales").drop("sale_id").collect()))
    corrections.corrected_file_reload(spark, folder, store)
    once, version = rows(), store.current("fact_sales")
    with monkeypatch.context() as m:
        m.setattr(store, "stage", lambda *_: (_ for _ in ()).throw(OSError("made up for the test")))
        with pytest.raises(OSError):
            corrections.corrected_file_reload(spark, folder, store)
    assert VersionedStore(spark, scratch_dir).current("fact_sales") == version
    again = corrections.corrected_file_reload(spark, folder, store)
    assert rows() == once and again.select("sale_id").distinct().count() == len(once)


STORES = [(1, "Paws", "Rome", "Italy"), (2, " PAWS", "rome ", "ITALY"), (3, "paws", "Rome", "italy"), (4, "Paws", None, "Italy"), (5, "paws", None, "Italy"), (6, "Лапы", "Омск", "Россия"), (7, "ЛАПЫ", "омск", "россия")]


def test_spelling_duplicates_keep_the_most_used(spark):
    stores = spark.createDataFrame(STORES, "store_id long, store_name string, store_city string, store_country string")
    sales = spark.createDataFrame([(i,) for i in [1, 2, 2, 3, 3, 4, None, 99]], "store_id long")
    found = corrections.spelling_duplicates(stores, "store_id", schema.STORE_KEY, sales).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1), (3, 2, 2), (7, 6, 0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merged_star_has_no_doubles_and_loses_nothing(spark, scratch_dir, folder):
    store = VersionedStore(spark, scratch_dir)
    merged = corrections.merge_spelling_duplicates(spark, data_dir(folder), store).collect()
    raw = spark.read.parquet(f"{data_dir(folder)}/sale_file_rows.parquet").count()
    assert merged and store.read("fact_sales").count() == raw
    for entity, dimension, id_col, key, linked in (
        ("store", "dim_store", "store_id", schema.STORE_KEY, "fact_sales"), ("supplier", "dim_supplier", "supplier_id", schema.SUPPLIER_KEY, "dim_product"),
    ):
        gone = {r["duplicate_id"] for r in merged if r["entity"] == entity}
        rows, links = store.read(dimension), store.read(linked)
        ids = {r[0] for r in rows.select(id_col).collect()}
        assert not gone & ids and {r["kept_id"] for r in merged if r["entity"] == entity} <= ids
        assert {r[0] for r in links.select(id_col).dropna().distinct().collect()} <= ids
        assert corrections.spelling_duplicates(rows, id_col, key, links).count() == 0
    before = corrections.load_typed(spark, data_dir(folder)).agg(F.sum("sale_total_price")).first()
    assert store.read("fact_sales").agg(F.sum("sale_total_price")).first() == before


def test_differences_of_made_up_tables(spark):
    old = spark.createDataFrame([(2, "a", 1), (1, "a", 2), (3, None, 5), (4, "gone", None), (5, "same", None)], "__id int, k string, v int")
    new = spark.createDataFrame([(9, "a", 2), (9, None, 6), (9, "came", 1), (9, "same", None)], "__id int, k string, v int")
    found = corrections.table_differences(old, new, ["k"]).collect()
    assert {tuple(r) for r in found if r["change"] != "same"} == {
        ("added", 1, None, '{"k":"came","v":1}'), ("changed", 1, '{"k":null,"v":5}', '{"k":null,"v":6}'),
        ("removed", 1, '{"k":"a","v":1}', None), ("removed", 1, '{"k":"gone","v":null}', None),
    }
    assert len(found) == 6
    bag = corrections.table_differences(old.select("k"), new.select("k").union(new.select("k")), None)
    assert {(r["change"], r["rows"], r["old_row"] or r["new_row"]) for r in bag.collect()} == {
        ("same", 2, None), ("same", 1, None), ("removed", 1, '{"k":"gone"}'), ("added", 1, '{"k":null}'), ("added", 1, '{"k":"same"}'), ("added", 2, '{"k":"came"}'),
    }


def test_preview_counts_every_row_and_changes_nothing(spark, scratch_dir):
    folder, store = data_dir("odd"), VersionedStore(spark, scratch_dir)
    rows = {r["table_name"]: r for r in corrections.star_reload_preview(spark, folder, store).collect()}
    star = read_star(spark, folder)
    new = {"fact_sales": spark.read.parquet(f"{folder}/sale_file_rows.parquet").count()}
    for name in schema.STAR_TABLES:
        r = rows[name]
        assert r["same_rows"] + r["changed_rows"] + r["removed_rows"] == star[name].count()
        if name in new:
            assert r["same_rows"] + r["changed_rows"] + r["added_rows"] == new[name]
    listed = {(r["table_name"], r["change"]): r["rows"] for r in store.read("star_reload_differences").groupBy("table_name", "change").agg(F.sum("rows").alias("rows")).collect()}
    assert all(listed.get((n, c), 0) == rows[n][f"{c}_rows"] for n in rows for c in ("changed", "added", "removed"))


def test_changes_are_counted_before_tables_are_joined(spark):
    found = spark.createDataFrame([("dim_date", "same", 2), ("dim_date", "same", 1), ("dim_date", "added", 4)], "table_name string, change string, rows long")
    counts = corrections.change_counts(found)
    assert {r[0]: tuple(r)[1:] for r in counts.collect()} == {n: (3, 0, 4, 0) if n == "dim_date" else (0, 0, 0, 0) for n in schema.STAR_TABLES}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
