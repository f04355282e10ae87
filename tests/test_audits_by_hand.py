"""Audits and star building on a few lines written out by hand, with the rows they must give."""

from __future__ import annotations

import datetime as dt

import pytest

from petledger import schema
from petledger.plans import jobs, quality

COLUMNS = [*schema.EXPORT_COLUMNS, schema.SOURCE_FILE]


def lines(*rows):
    """Export lines of a made-up file; cells not given are null."""
    return [(*[{"source_file": "a.csv", **row}.get(c) for c in COLUMNS], dt.datetime(2021, 6, 1)) for row in rows]


@pytest.fixture
def feed(spark, scratch_dir):
    def write(*rows):
        shape = ", ".join(f"{c} string" for c in COLUMNS) + ", file_modified_at timestamp"
        spark.createDataFrame(lines(*rows), shape).write.mode("overwrite").parquet(f"{scratch_dir}/sale_file_rows.parquet")
        return scratch_dir

    return write


def test_first_line_wins_and_ids_are_dense(spark, feed):
    folder = feed(
        {"id": "10", "sale_customer_id": "1", "customer_first_name": "Later", "store_name": "B"},
        {"id": "9", "sale_customer_id": "1", "customer_first_name": "First", "store_name": "A"},
        {"id": "11", "sale_customer_id": None, "customer_first_name": "Nobody"},
    )
    customers = {r.customer_id: r.customer_first_name for r in jobs.build_dim_customer(spark, folder).collect()}
    assert customers == {1: "First", None: "Nobody"}
    assert [(r.store_id, r.store_name) for r in jobs.build_dim_store(spark, folder).orderBy("store_id").collect()] == [(1, None), (2, "A"), (3, "B")]
    typed = jobs.typed_sales(spark, folder).orderBy(schema.ROW_NUMBER).collect()
    assert [(r[schema.ROW_NUMBER], r.id) for r in typed] == [(1, 9), (2, 10), (3, 11)]


def test_rejects_conflicts_and_late_lines(spark, feed):
    folder = feed(
        {"id": "1", "sale_quantity": "n/a", "sale_date": "5/20/2021", "sale_customer_id": "4", "customer_email": "a@x.example"},
        {"id": "2", "sale_quantity": " ", "sale_date": "1/2/2021", "sale_customer_id": "4", "customer_email": "b@x.example"},
    )
    assert [(r.column_name, r.raw_value) for r in quality.load_rejects(spark, folder).collect()] == [("sale_quantity", "n/a")]
    (conflict,) = quality.key_attribute_conflicts(spark, folder).collect()
    assert (conflict.entity, conflict.entity_id, conflict.column_name, conflict.distinct_values, conflict.first_value) == ("customer", 4, "customer_email", 2, "a@x.example")
    late = quality.late_sale_lines(spark, folder)
    assert [(r.sale_date, r.days_late) for r in late.collect()] == [(dt.date(2021, 1, 2), 150)]


def test_a_profile_of_no_lines_still_names_every_column(spark, feed):
    rows = quality.column_quality_profile(spark, feed()).collect()
    assert sorted(r.column_name for r in rows) == sorted(schema.EXPORT_COLUMNS)
    assert {tuple(r)[1:] for r in rows} == {(0, 0, 0, 0, 0)}


def test_repeated_lines_are_found_without_shuffling_their_texts(spark, feed):
    """Made-up lines, some of which differ only in where a text ends or in null against empty."""
    folder = feed(
        {"id": "1", "product_name": "ab", "product_category": "c"}, {"id": "1", "product_name": "a", "product_category": "bc"},
        {"id": "1", "product_name": "ab", "product_category": "c"}, {"id": "2", "store_name": ""}, {"id": "2"}, {"id": "2", "store_name": "-"},
        {}, {}, {}, {"source_file": "b.csv"}, {"product_name": "a1:b"}, {"product_name": "a", "product_category": "b"},
    )
    found = quality.raw_duplicate_lines(spark, folder)
    assert sorted(map(tuple, found.collect()), key=str) == [("a.csv", "1", 2), ("a.csv", None, 3)]
    shuffled = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("product_description" in line for line in shuffled)


def test_only_cells_that_differ_from_the_first_line_are_counted(spark, feed):
    """Made-up lines of one customer with a conflict and one without."""
    folder = feed(
        {"id": "1", "sale_customer_id": "4", "customer_email": None, "customer_age": "30"}, {"id": "2", "sale_customer_id": "4", "customer_email": "a", "customer_age": "030"},
        {"id": "3", "sale_customer_id": "4", "customer_email": "b"}, {"id": "4", "sale_customer_id": "4", "customer_email": "a"},
        *({"id": str(i), "sale_customer_id": "5", "customer_email": "c"} for i in range(5, 9)), {"id": "9", "customer_email": "d"}, {"id": "10"},
    )
    cells = quality.differing_cells(jobs.typed_sales(spark, folder)).distinct().collect()
    assert {tuple(c) for c in cells} == {
        ("customer", 4, "customer_email", "a", None), ("customer", 4, "customer_email", "b", None), ("customer", 4, "customer_age", None, "30"),
    }
    assert {tuple(r) for r in quality.key_attribute_conflicts(spark, folder).collect()} == {
        ("customer", 4, "customer_email", 3, None), ("customer", 4, "customer_age", 2, "30"),
    }
