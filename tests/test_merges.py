"""Dimension merges and the fact append are idempotent and keep existing rows."""

from __future__ import annotations

import pytest
from conftest import data_dir

from petledger.plans import merges
from petledger.sources.star import read_table
from petledger.sources.store import VersionedStore


@pytest.mark.parametrize(
    "job,table",
    [
        (merges.dim_customer_merge, "dim_customer"),
        (merges.dim_seller_merge, "dim_seller"),
        (merges.dim_supplier_merge, "dim_supplier"),
        (merges.dim_store_merge, "dim_store"),
        (merges.dim_product_merge, "dim_product"),
        (merges.fact_sales_append, "fact_sales"),
    ],
)
def test_merge_twice_is_merge_once(spark, scratch_dir, job, table):
    folder = data_dir("odd")
    store = VersionedStore(spark, scratch_dir)
    once = job(spark, folder, store=store).collect()
    twice = job(spark, folder, store=store).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, twice))
    existing = read_table(spark, folder, table)
    merged = store.read(table)
    assert existing.exceptAll(merged).count() == 0


def test_lines_of_loaded_files_are_left_out_before_any_shuffle(spark, scratch_dir):
    for name, files in (("raw", ["a", "b", "b", "c"]), ("fact", ["b", "b", "d"])):
        spark.createDataFrame([(f, i) for i, f in enumerate(files)], "source_file string, line long").write.parquet(f"{scratch_dir}/{name}")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list of files were long
    try:
        new = merges.unloaded_lines(spark.read.parquet(f"{scratch_dir}/fact"), spark.read.parquet(f"{scratch_dir}/raw"))
        assert sorted(tuple(r) for r in new.collect()) == [("a", 0), ("c", 3)]
        assert "SortMergeJoin" not in new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
