"""The whole load: counts, reruns, empty input, missing columns and the warehouse round trip."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from petledger import schema
from petledger.plans import jobs
from petledger.sources.raw import MissingExportColumns, raw_lines
from petledger.sources.store import warehouse


def test_run_summary_counts(spark):
    folder = data_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.etl_run_summary(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/sale_file_rows.parquet").count()
    assert counts["typed_sales"] == raw == counts["fact_sales"]
    assert set(counts) == set(jobs.ETL_TABLES)
    assert all(counts[t] > 0 for t in counts)
    again = {r.table_name: r.row_count for r in jobs.etl_run_summary(spark, folder).collect()}
    assert again == counts


def test_a_failed_load_changes_no_table(spark, monkeypatch):
    raw = jobs.raw_feed(spark, data_dir("sf0.001"))
    jobs.run_etl(spark, raw)
    before = {n: warehouse(spark).current_paths(n) for n in schema.STAR_TABLES}

    def fail(*_):
        raise ValueError("made up for the test")

    monkeypatch.setattr(jobs.reports, "check_required", fail)
    with pytest.raises(ValueError):
        jobs.run_etl(spark, raw.limit(5))
    assert {n: warehouse(spark).current_paths(n) for n in schema.STAR_TABLES} == before


def test_empty_input_gives_empty_tables(spark):
    folder = data_dir("sf0.001")
    empty = jobs.raw_feed(spark, folder).limit(0)
    written = jobs.run_etl(spark, empty)
    assert all(df.count() == 0 for name, df in written.items())


def test_missing_export_column_fails(spark):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/sale_file_rows.parquet").drop("product_rating")
    with pytest.raises(MissingExportColumns):
        raw_lines(raw)


def test_star_round_trip(spark):
    rows = jobs.star_persist_roundtrip(spark, data_dir("odd")).collect()
    assert {r.table_name for r in rows} == set(schema.STAR_TABLES)
    assert all(r.same_rows and r.rows_written == r.rows_read for r in rows)


def test_serving_rows_parse_back(spark):
    import json

    folder = data_dir("odd")
    rows = jobs.report_serving_rows(spark, folder)
    counts = {r.table_name: r["count"] for r in rows.groupBy("table_name").count().collect()}
    product = jobs.report_product_sales(spark, folder)
    assert counts["report_product_sales"] == product.count()
    first = json.loads(rows.filter(F.col("table_name") == "report_time_sales").first().row_json)
    assert list(first) == [n for n, _ in schema.REPORT_SCHEMAS["report_time_sales"]]
