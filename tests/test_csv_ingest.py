"""Export CSV files: columns bound by header name, quoted newlines, lineage and file order."""

from __future__ import annotations

import csv
import os

import pytest

from petledger import schema
from petledger.plans.typing import typed_sales
from petledger.sources.raw import MissingExportColumns, read_export_csv


def write_export(path, rows, columns):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(columns)
        for r in rows:
            w.writerow([r.get(c, "") for c in columns])


def test_csv_files_read_by_header_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    # Made-up export lines: a quoted description with a newline and quotes, Cyrillic text.
    line = {c: "" for c in schema.EXPORT_COLUMNS}
    line.update(id="1", sale_quantity="3", sale_total_price="29.97", sale_date="3/7/2021",
                product_description='Мягкий "плед"\nдля кота', customer_first_name="Анна")
    reversed_cols = list(reversed(schema.EXPORT_COLUMNS))
    for name in ["pet_sales (1).csv", "pet_sales (10).csv", "pet_sales (2).csv"]:
        write_export(os.path.join(folder, name), [line, dict(line, id="2")], reversed_cols)
    raw = read_export_csv(spark, folder)
    assert raw.count() == 6
    typed = typed_sales(raw).orderBy(schema.ROW_NUMBER).collect()
    assert typed[0].product_description == 'Мягкий "плед"\nдля кота'
    assert typed[0].customer_first_name == "Анна"
    assert str(typed[0].sale_total_price) == "29.97"
    files = [r.source_file.rsplit("/", 1)[-1] for r in typed]
    # Paths are percent-encoded file URIs, so names sort as (1), (10), (2).
    assert files == ["pet_sales%20(1).csv"] * 2 + ["pet_sales%20(10).csv"] * 2 + ["pet_sales%20(2).csv"] * 2
    assert [r.id for r in typed] == [1, 2] * 3


def test_csv_missing_column_fails(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    cols = [c for c in schema.EXPORT_COLUMNS if c != "store_city"]
    write_export(os.path.join(folder, "pet_sales.csv"), [{"id": "1"}], cols)
    with pytest.raises(MissingExportColumns):
        read_export_csv(spark, folder)


def test_command_line_load_of_csv_exports(spark, scratch_dir, capsys):
    from petledger import pipeline

    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    # Made-up export lines for a two-line load.
    line = {c: "" for c in schema.EXPORT_COLUMNS}
    line.update(id="1", sale_customer_id="7", sale_product_id="3", sale_quantity="2", sale_total_price="5.00",
                sale_date="1/2/2022", store_name="Shop", store_city="Town", store_country="Land")
    write_export(os.path.join(folder, "pet_sales.csv"), [line, dict(line, id="2")], schema.EXPORT_COLUMNS)
    pipeline.main(["--input", folder, "--format", "csv"])
    counts = dict(l.split("\t") for l in capsys.readouterr().out.strip().splitlines())
    assert counts["typed_sales"] == "2" and counts["fact_sales"] == "2" and counts["dim_store"] == "1"
