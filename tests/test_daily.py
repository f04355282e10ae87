"""The daily run: what it adds, that a second run adds nothing, and that a failed one changes nothing."""

from __future__ import annotations

import json

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from petledger import schema
from petledger.plans import daily, jobs, reports
from petledger.plans.merges import seed_star
from petledger.plans.typing import type_lines
from petledger.sources.star import read_star
from petledger.sources.store import VersionedStore

REPORTS = list(reports.REPORT_BUILDERS)


def distinct_new(old, lines, columns, names):
    """Different values of ``names`` in the lines that no old row has in ``columns``."""
    known = {tuple(r) for r in old.select(*columns).collect()}
    return len({tuple(r) for r in lines.select(*names).collect()} - known)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_run_adds_new_files_once(spark, scratch_dir, folder):
    folder, store = data_dir(folder), VersionedStore(spark, scratch_dir)
    star = read_star(spark, folder)
    # Half of the files count as loaded already.
    files = sorted(r[0] for r in jobs.raw_feed(spark, folder).select(schema.SOURCE_FILE).distinct().collect())
    loaded = star["fact_sales"].limit(len(files) // 2 + 1).collect()
    extra = [r.asDict() | {"sale_id": -i - 1, schema.SOURCE_FILE: f} for i, (r, f) in enumerate(zip(loaded, files[: len(files) // 2]))]
    seed_star(store, folder, schema.STAR_TABLES)
    if extra:
        store.append(spark.createDataFrame(extra, star["fact_sales"].schema), "fact_sales")
    star["fact_sales"] = store.read("fact_sales")
    held = [r[0] for r in star["fact_sales"].select(schema.SOURCE_FILE).distinct().collect()]
    new = type_lines(jobs.raw_feed(spark, folder)).filter(~F.col(schema.SOURCE_FILE).isin(held)).cache()
    rows = {r["table_name"]: r for r in daily.incremental_star_run(spark, folder, store).collect()}
    assert list(rows) == [*schema.STAR_TABLES, *REPORTS]
    expected = {
        "fact_sales": new.count(),
        "dim_customer": distinct_new(star["dim_customer"], new, ["customer_id"], ["sale_customer_id"]),
        "dim_seller": distinct_new(star["dim_seller"], new, ["seller_id"], ["sale_seller_id"]),
        "dim_product": distinct_new(star["dim_product"], new, ["product_id"], ["sale_product_id"]),
        "dim_store": distinct_new(star["dim_store"], new, schema.STORE_KEY, schema.STORE_KEY),
        "dim_supplier": distinct_new(star["dim_supplier"], new, schema.SUPPLIER_KEY, schema.SUPPLIER_KEY),
        "dim_date": distinct_new(star["dim_date"], new.filter("sale_date is not null"), ["sale_date"], ["sale_date"]),
    }
    for name, added in expected.items():
        before = star[name].count()
        assert rows[name][1:] == (before, added, before + added)
        assert star[name].exceptAll(store.read(name)).isEmpty()
        id_col = jobs.STAR_KEYS[name]
        if name not in ("dim_customer", "dim_seller", "dim_product"):
            assert store.read(name).select(id_col).distinct().count() == before + added
    for name in REPORTS:
        whole = reports.build_report(name, {t: store.read(t) for t in schema.STAR_TABLES}).count()
        assert rows[name][1:] == (None, None, whole) and store.read(name).count() == whole > 0
    again = {r["table_name"]: r for r in daily.incremental_star_run(spark, folder, store).collect()}
    assert all(again[n]["rows_added"] == 0 and again[n]["row_count"] == rows[n]["row_count"] for n in schema.STAR_TABLES)


def test_a_failed_run_changes_no_table(spark, scratch_dir, monkeypatch):
    folder, store = data_dir("sf0.001"), VersionedStore(spark, scratch_dir)
    raw = jobs.raw_feed(spark, folder, spread_small=False)
    seed_star(store, folder, schema.STAR_TABLES)
    daily.update_star(store, raw.limit(0))
    before = {n: store.current(n) for n in [*schema.STAR_TABLES, *REPORTS]}
    monkeypatch.setattr(jobs.reports, "check_required", lambda *_: (_ for _ in ()).throw(ValueError("made up for the test")))
    with pytest.raises(ValueError):
        daily.update_star(store, raw)
    reopened = VersionedStore(spark, scratch_dir)
    assert {n: reopened.current(n) for n in before} == before


def test_record_changes_turn_old_reports_into_new_ones(spark, scratch_dir):
    folder, store = data_dir("odd"), VersionedStore(spark, scratch_dir)
    old = read_star(spark, folder)
    changes = daily.report_record_changes(spark, folder, store).collect()
    new, _ = daily.stage_additions(store, jobs.raw_feed(spark, folder, spread_small=False))
    assert changes and store.read("report_record_changes").count() == len(changes)

    def records(star):
        out = {}
        for name in REPORTS:
            for r in daily.report_records(name, reports.build_report(name, star)).collect():
                key = (name, r["metric"], tuple(r["item"]))
                assert key not in out
                out[key] = r["row"].asDict()
        return out

    kept, wanted = records(old), records(new)
    for _ in range(2):  # a repeated transfer leaves the same records
        for c in changes:
            key = (c["report_name"], c["metric"], tuple(c["item"]))
            if c["action"] == "delete":
                kept.pop(key, None)
            else:
                kept[key] = json.loads(c["value"])
    assert kept.keys() == wanted.keys()
    for key, row in wanted.items():
        assert list(kept[key]) == list(row)
        assert all(a == b if not isinstance(b, float) else a == pytest.approx(b, rel=1e-8) for a, b in zip(kept[key].values(), row.values()))
    same = daily.changed_records("report_time_sales", *[reports.build_report("report_time_sales", old)] * 2)
    assert same.count() == 0
