"""The daily run: newly arrived export files brought into a persisted star, and all reports refreshed.

Lines of files that the fact doesn't hold yet are typed and numbered once and
written; every addition to the star comes from these few lines. Dimensions and
the fact get a new part each, so the rows they had aren't written again. The six
reports are replaced. One publication shows all of it: a run that fails on the
way leaves every table as it was, and a second run finds no new file and adds
nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger import schema
from petledger.operators.first_row import first_per_key
from petledger.plans import reports, star_build
from petledger.plans.jobs import concurrently, raw_feed, stage_report
from petledger.plans.merges import append_ids, fact_rows, fresh_store, natural_key_lookup, seed_star, unloaded_lines
from petledger.plans.typing import number_typed_lines
from petledger.session import Scratch, materialize
from petledger.sources.raw import scan_width
from petledger.sources.serving import json_rows
from petledger.sources.store import VersionedStore

REPORTS = list(reports.REPORT_BUILDERS)


def missing_rows(existing: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` whose ``key`` no existing row has; null equals null."""
    known = existing.select(*[F.col(c).alias(f"__{c}") for c in key]).distinct()
    same: Column = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    return rows.join(known, same, "left_anti")


def _new_keys(existing: DataFrame, typed: DataFrame, key: list[str], attributes: list[str], id_col: str) -> DataFrame:
    """First lines of natural keys that the dimension lacks, with ids after its largest, in key order."""
    first = first_per_key(typed, key, [F.col(schema.ROW_NUMBER).asc()]).select(*attributes)
    return append_ids(existing, missing_rows(existing, first, key), id_col, [F.col(c).asc_nulls_first() for c in key])


def _new_dates(existing: DataFrame, typed: DataFrame) -> DataFrame:
    dates = typed.filter(F.col("sale_date").isNotNull()).select("sale_date").distinct()
    numbered = append_ids(existing, missing_rows(existing, dates, ["sale_date"]), "date_id", [F.col("sale_date").asc()])
    return numbered.select("date_id", "sale_date", *star_build.date_attributes(F.col("sale_date")))


def stage_additions(store: VersionedStore, raw: DataFrame) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Rows that each star table of ``store`` gains from new files of ``raw``, written but not published.

    Returns the star as it will be, and the folder of each table that gains rows.
    """
    star = {name: store.read(name) for name in schema.STAR_TABLES}
    scratch = Scratch(raw.sparkSession)
    typed = number_typed_lines(unloaded_lines(star["fact_sales"], raw), scan_width(raw), scratch=scratch)
    paths: dict[str, str] = {}

    def stage(name: str, rows: DataFrame) -> DataFrame:
        path = store.stage(rows.select(*star[name].columns), name)
        added = store.open(path)
        if added.isEmpty():
            return star[name]
        paths[name] = path
        return star[name].unionByName(added)

    customers, sellers = star["dim_customer"], star["dim_seller"]
    updated = concurrently({
        name: partial(stage, name, rows)
        for name, rows in {
            "dim_customer": missing_rows(customers, star_build.dim_customer(typed), ["customer_id"]),
            "dim_seller": missing_rows(sellers, star_build.dim_seller(typed), ["seller_id"]),
            "dim_supplier": _new_keys(star["dim_supplier"], typed, schema.SUPPLIER_KEY, schema.SUPPLIER_ATTRS, "supplier_id"),
            "dim_store": _new_keys(star["dim_store"], typed, schema.STORE_KEY, schema.STORE_ATTRS, "store_id"),
            "dim_date": _new_dates(star["dim_date"], typed),
        }.items()
    })
    first = first_per_key(typed, ["sale_product_id"], [F.col(schema.ROW_NUMBER).asc()])
    first = missing_rows(star["dim_product"], first.withColumn("product_id", F.col("sale_product_id")), ["product_id"])
    updated |= concurrently({
        name: partial(stage, name, rows)
        for name, rows in {
            "dim_product": natural_key_lookup(first, updated["dim_supplier"], schema.SUPPLIER_KEY, "supplier_id"),
            "fact_sales": fact_rows(typed, star["fact_sales"], updated["dim_store"], updated["dim_date"]),
        }.items()
    })
    scratch.drop_all()
    return updated, paths


def update_star(store: VersionedStore, raw: DataFrame) -> dict[str, str]:
    """Add new files of ``raw`` to the star in ``store`` and replace its reports; the folder added to each star table."""
    updated, added = stage_additions(store, raw)
    served = concurrently({n: partial(lambda name: stage_report(store, name, reports.build_report(name, updated))[0], n) for n in REPORTS})
    store.publish(served, added, dict.fromkeys(REPORTS, "text"))
    return added


def incremental_star_run(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Bring the star up to date with the folder's new export files and refresh the reports; rows of each table.

    ``store`` is the scope that holds the star between runs; it starts with the
    folder's tables. Without one, each call works in a fresh scope.
    """
    store = store or fresh_store(spark)
    seed_star(store, folder, schema.STAR_TABLES)
    before = {name: store.read(name) for name in schema.STAR_TABLES}
    added = update_star(store, raw_feed(spark, folder, spread_small=False))

    out = None
    for name in [*schema.STAR_TABLES, *REPORTS]:
        sides = {"row_count": store.read(name)}
        if name in before:
            sides["rows_before"] = before[name]
        if name in added:
            sides["rows_added"] = store.open(added[name])
        counted = None
        for side, df in sides.items():
            one = df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(side).alias("side"), "rows")
            counted = one if counted is None else counted.unionByName(one)
        found = lambda side: F.max(F.when(F.col("side") == side, F.col("rows")))
        row = counted.groupBy().agg(
            found("rows_before").alias("rows_before"),
            (F.coalesce(found("rows_added"), F.lit(0)) if name in before else F.lit(None)).cast("bigint").alias("rows_added"),
            found("row_count").alias("row_count"),
        ).select(F.lit(name).alias("table_name"), "rows_before", "rows_added", "row_count")
        out = row if out is None else out.unionByName(row)
    return out


#: What each metric block has one row for, where its rows have no rank.
RECORD_ITEMS = {
    "category_revenue": ["product_category"], "product_rating_reviews": ["product_id"],
    "country_distribution": ["customer_country"], "customer_avg_check": ["customer_id"],
    "city_country_sales": ["store_city", "store_country"], "store_avg_check": ["store_id"],
    "supplier_avg_price": ["supplier_id"], "supplier_country_sales": ["supplier_country"],
    "rating_sales_correlation": [],
}
#: Sums of doubles in another order may differ by so much.
SAME_WITHIN = 1e-9


def report_records(name: str, report: DataFrame) -> DataFrame:
    """(metric, item, row): each row of a report under the texts it is known by, the row as a struct."""
    texts = lambda columns: F.array(*[F.col(c).cast("string") for c in columns]).cast("array<string>")
    if "metric" in report.columns:
        item = F.when(F.col("rank").isNotNull(), texts(["rank"]))
        for metric, columns in RECORD_ITEMS.items():
            if set(columns) <= set(report.columns):
                item = item.when(F.col("metric") == metric, texts(columns))
        metric = F.col("metric")
    else:
        metric, item = F.lit(None).cast("string"), texts(["period"])
    row = F.struct(*[F.col(c).cast(t).alias(c) for c, t in schema.REPORT_SCHEMAS[name]])
    return report.select(metric.alias("metric"), item.alias("item"), row.alias("row"))


def changed_records(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """(report_name, metric, item, action, value): what turns the records of report ``old`` into those of ``new``.

    Applying a change twice gives the same records as applying it once, since
    each names its record and holds it whole.
    """
    sides = report_records(name, old).withColumn("side", F.lit("old")).unionByName(report_records(name, new).withColumn("side", F.lit("new")))
    pick = lambda side: F.first(F.when(F.col("side") == side, F.col("row")), ignorenulls=True).alias(side)
    both = sides.groupBy("metric", "item").agg(pick("old"), pick("new"))
    same: Column = F.lit(True)
    for column, kind in schema.REPORT_SCHEMAS[name]:
        a, b = F.col(f"old.{column}"), F.col(f"new.{column}")
        equal = a.eqNullSafe(b)
        if kind.simpleString() == "double":
            equal = equal | F.coalesce(F.abs(a - b) <= SAME_WITHIN * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        same = same & equal
    differing = both.filter(F.col("old").isNull() | F.col("new").isNull() | ~same)
    return differing.select(
        F.lit(name).alias("report_name"), "metric", "item", F.when(F.col("new").isNull(), "delete").otherwise("set").alias("action"),
        F.when(F.col("new").isNotNull(), F.to_json("new", {"ignoreNullFields": "false"})).alias("value"),
    )


def report_record_changes(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Report records that the daily run over the folder's new files sets or deletes.

    The changes are also written as JSON lines, for a key-value store to read.
    A transfer that is repeated or resumed leaves the same records.
    """
    store = store or fresh_store(spark)
    seed_star(store, folder, schema.STAR_TABLES)
    old = {name: store.read(name) for name in schema.STAR_TABLES}
    new, _ = stage_additions(store, raw_feed(spark, folder, spread_small=False))
    out = None
    for name in REPORTS:
        part = changed_records(name, reports.build_report(name, old), reports.build_report(name, new))
        out = part if out is None else out.unionByName(part)
    changes = materialize(out, "record-changes")
    store.publish({"report_record_changes": store.stage(json_rows(changes).withColumnRenamed("row_json", "value"), "report_record_changes", fmt="text")}, formats={"report_record_changes": "text"})
    return changes
