"""Data-quality audits of the raw feed and the star.

Wide checks unpivot the columns they inspect into (column, value) rows and
aggregate those, so every check is one scan and one shuffle of pre-combined
values, whatever the number of columns; a value that fills a third of a
column is combined map-side before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger import schema
from petledger.functions.casts import is_blank, typed_column, utc_date
from petledger.functions.text import normal_form
from petledger.operators.first_row import first_per_key
from petledger.plans import star_build
from petledger.plans.jobs import raw_feed
from petledger.plans.typing import (
    CONVERTED_COLUMNS,
    is_rejected,
    number_lines,
    number_typed_lines,
    rejected_cells,
)
from petledger.session import Scratch
from petledger.sources.raw import scan_width
from petledger.sources.star import read_table
from petledger.sources.store import warehouse


def _numbered_typed(raw: DataFrame, columns: list[str]) -> DataFrame:
    return number_typed_lines(raw, scan_width(raw), columns, (schema.SOURCE_FILE, schema.FILE_MODIFIED_AT))


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank raw cell whose conversion fails, written to the quarantine table."""
    raw = raw_feed(spark, folder, spread_small=False)
    store, scratch = warehouse(spark), Scratch(spark)
    converted = [F.col(c) for c in (*CONVERTED_COLUMNS, schema.SOURCE_FILE)]
    rejects = rejected_cells(number_lines(raw, scan_width(raw), converted, scratch))
    store.write(rejects, "load_rejects")
    scratch.drop_all()
    return store.read("load_rejects")


def _cells(raw: DataFrame) -> DataFrame:
    """One row per raw cell of the 50 export columns: column, text, blank and rejected flags."""
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("value"),
                is_blank(F.col(c)).alias("blank"),
                (is_rejected(c) if c in CONVERTED_COLUMNS else F.lit(False)).alias("rejected"),
            )
            for c in schema.EXPORT_COLUMNS
        ]
    )
    return raw.select(F.inline(cells))


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per export column: rows, null cells, blank cells, rejected cells and distinct texts."""
    values = (
        _cells(raw_feed(spark, folder))
        .groupBy("column_name", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.col("blank").cast("int")).alias("blank"),
            F.max(F.col("rejected").cast("int")).alias("rejected"),
        )
    )
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_cells"),
        F.coalesce(F.sum(F.when(F.col("blank") == 1, F.col("n"))), F.lit(0)).alias("blank_cells"),
        F.coalesce(F.sum(F.when(F.col("rejected") == 1, F.col("n"))), F.lit(0)).alias("rejected_cells"),
        F.count("value").alias("distinct_values"),
    )
    return _every_name(found, "column_name", schema.EXPORT_COLUMNS)


def _every_name(counts: DataFrame, column: str, names: Iterable[str]) -> DataFrame:
    """``counts`` with a row for each of ``names``, all zeros for those that nothing was counted for."""
    listed = counts.sparkSession.range(1).select(F.explode(F.lit(list(names))).alias(column))
    return listed.join(counts, column, "left").na.fill(0)


def _digest(columns: list[str]) -> Column:
    """SHA-256 of a line's texts, each after its length, so that only equal lines agree; nulls are equal."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]), 256)


def raw_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of raw lines equal in all 52 columns (nulls equal), with their size.

    Lines are compared by digest, so their long texts are neither kept nor shuffled.
    """
    raw = raw_feed(spark, folder, spread_small=False)
    others = [c for c in schema.EXPORT_COLUMNS if c != "id"]
    groups = raw.groupBy(schema.SOURCE_FILE, schema.FILE_MODIFIED_AT, "id", _digest(others).alias("others")).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select(
        schema.SOURCE_FILE, F.col("id").alias("raw_id"), "copies"
    )


_ENTITIES = {
    "customer": ("sale_customer_id", schema.CUSTOMER_ATTRS),
    "seller": ("sale_seller_id", schema.SELLER_ATTRS),
    "product": ("sale_product_id", schema.PRODUCT_ATTRS),
}


def differing_cells(typed: DataFrame) -> DataFrame:
    """(entity, entity_id, column_name, value, first_value): attributes in which lines differ from their key's first line.

    Lines of a key that agree in all its attributes become one row first, so a
    key without a conflict leaves no cells.
    """
    cells = None
    for entity, (key, attrs) in _ENTITIES.items():
        versions = typed.filter(F.col(key).isNotNull()).groupBy(key, *attrs).agg(F.min(schema.ROW_NUMBER).alias("first_line"))
        so_far = Window.partitionBy(key).orderBy("first_line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        compared = versions.withColumn("first", F.first(F.struct(*attrs)).over(so_far))
        pairs = [
            F.struct(F.lit(a).alias("column_name"), F.col(a).cast("string").alias("value"), F.col(f"first.{a}").cast("string").alias("first_value"))
            for a in attrs
        ]
        part = compared.select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), F.inline(F.array(*pairs)))
        part = part.filter(~F.col("value").eqNullSafe(F.col("first_value")))
        cells = part if cells is None else cells.unionByName(part)
    return cells


def key_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose lines disagree on an attribute, with the first line's value."""
    columns = [c for key, attrs in _ENTITIES.values() for c in (key, *attrs)]
    cells = differing_cells(_numbered_typed(raw_feed(spark, folder, spread_small=False), columns))
    # The first line's value is one more than those that differ from it.
    counted = cells.distinct().groupBy("entity", "entity_id", "column_name", "first_value").agg((F.count(F.lit(1)) + 1).alias("distinct_values"))
    return counted.select("entity", "entity_id", "column_name", "distinct_values", "first_value")


def product_supplier_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: its lines and how many name a supplier other than its first-seen one."""
    typed = _numbered_typed(raw_feed(spark, folder, spread_small=False), ["sale_product_id", *schema.SUPPLIER_KEY]).filter(
        F.col("sale_product_id").isNotNull()
    )
    per_triple = typed.groupBy("sale_product_id", *schema.SUPPLIER_KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.min(schema.ROW_NUMBER).alias("first_line")
    )
    first = first_per_key(per_triple, ["sale_product_id"], [F.col("first_line").asc()])
    totals = per_triple.groupBy("sale_product_id").agg(F.sum("lines").alias("lines"))
    return first.join(totals, "sale_product_id").select(
        F.col("sale_product_id").alias("product_id"),
        F.col("supplier_name").alias("first_supplier_name"),
        totals["lines"].alias("lines"),
        (totals["lines"] - first["lines"]).alias("other_supplier_lines"),
    )


_LINKS = [
    ("fact_sales.date_id", "fact_sales", "date_id", "dim_date", "date_id"),
    ("fact_sales.customer_id", "fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales.seller_id", "fact_sales", "seller_id", "dim_seller", "seller_id"),
    ("fact_sales.product_id", "fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales.store_id", "fact_sales", "store_id", "dim_store", "store_id"),
    ("dim_product.supplier_id", "dim_product", "supplier_id", "dim_supplier", "supplier_id"),
]


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per foreign key of the star: rows, null values, values with no target row, matched values.

    Each referring table is unpivoted into (link, value) and counted per
    value in one pass; only those per-value counts meet the targets' keys.
    """
    tables = {n: read_table(spark, folder, n) for n in {l[1] for l in _LINKS} | {l[3] for l in _LINKS}}
    counts = None
    for source in sorted({l[1] for l in _LINKS}):
        links = [l for l in _LINKS if l[1] == source]
        cells = F.array(*[F.struct(F.lit(l[0]).alias("link"), F.col(l[2]).alias("value")) for l in links])
        per = tables[source].select(F.inline(cells)).groupBy("link", "value").agg(F.count(F.lit(1)).alias("n"))
        counts = per if counts is None else counts.unionByName(per)
    targets = None
    for link, _, _, target, key in _LINKS:
        keys = tables[target].select(F.lit(link).alias("link"), F.col(key).alias("value")).filter(
            F.col("value").isNotNull()
        ).distinct().withColumn("found", F.lit(True))
        targets = keys if targets is None else targets.unionByName(keys)
    joined = counts.join(targets, ["link", "value"], "left")
    out = joined.groupBy("link").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(
            F.sum(F.when(F.col("value").isNotNull() & F.col("found").isNull(), F.col("n"))), F.lit(0)
        ).alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(F.col("found"), F.col("n"))), F.lit(0)).alias("matched_rows"),
    )
    counted = out.select("link", *[F.col(c).cast("bigint") for c in ["rows", "null_rows", "unmatched_rows", "matched_rows"]])
    return _every_name(counted, "link", [link[0] for link in _LINKS])


def price_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose total differs from quantity times the product's list price (exact decimals)."""
    fact = read_table(spark, folder, "fact_sales")
    products = read_table(spark, folder, "dim_product").select("product_id", "product_price")
    priced = fact.filter(
        F.col("product_id").isNotNull() & F.col("sale_quantity").isNotNull() & F.col("sale_total_price").isNotNull()
    ).join(products.filter(F.col("product_price").isNotNull()), "product_id")
    expected = F.col("sale_quantity") * F.col("product_price")
    out = priced.select(
        "sale_id", "product_id", "sale_quantity", "product_price", expected.alias("expected_total"),
        "sale_total_price",
    ).filter(F.col("sale_total_price") != F.col("expected_total"))
    return out.withColumn("difference", F.col("sale_total_price") - F.col("expected_total"))


_COUNTRY_COLUMNS = ["customer_country", "seller_country", "store_country", "supplier_country"]


def country_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Country names written more than one way (same trimmed, lower-cased form)."""
    raw = raw_feed(spark, folder)
    written = raw.select(F.explode(F.array(*[F.col(c) for c in _COUNTRY_COLUMNS])).alias("written")).filter(
        F.col("written").isNotNull()
    )
    counts = written.groupBy("written").agg(F.count(F.lit(1)).alias("lines")).withColumn(
        "normal_form", normal_form(F.col("written"))
    )
    forms = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    return counts.withColumn("forms", forms).filter(F.col("forms") >= 2).select(
        "normal_form", "written", "lines"
    )


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: landing time, lines, id range, unconvertible and missing ids."""
    raw = raw_feed(spark, folder)
    ids = raw.select(schema.SOURCE_FILE, schema.FILE_MODIFIED_AT, typed_column("id").alias("line_id"))
    per_file = ids.groupBy(schema.SOURCE_FILE).agg(
        F.min(schema.FILE_MODIFIED_AT).alias(schema.FILE_MODIFIED_AT),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line_id").isNull(), 1)).alias("null_ids"),
        F.min("line_id").alias("min_id"),
        F.max("line_id").alias("max_id"),
        F.count_distinct("line_id").alias("distinct_ids"),
        F.count_distinct(F.when(F.col("line_id") >= 1, F.col("line_id"))).alias("positive_ids"),
    )
    missing = F.when(F.col("max_id").isNull(), F.lit(0)).otherwise(
        F.greatest(F.col("max_id"), F.lit(0)) - F.col("positive_ids")
    )
    return per_file.select(
        schema.SOURCE_FILE, schema.FILE_MODIFIED_AT, "lines", "null_ids", "min_id", "max_id",
        "distinct_ids", missing.cast("bigint").alias("missing_ids"),
    )


def sales_after_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dated after their product's expiry date."""
    fact = read_table(spark, folder, "fact_sales").select("sale_id", "product_id", "date_id")
    products = read_table(spark, folder, "dim_product").select("product_id", "product_expiry_date").filter(
        F.col("product_expiry_date").isNotNull()
    )
    dates = read_table(spark, folder, "dim_date").select("date_id", "sale_date")
    joined = fact.join(products, "product_id").join(dates, "date_id")
    late = joined.filter(F.col("sale_date") > F.col("product_expiry_date"))
    return late.select(
        "sale_id", "product_id", "sale_date", "product_expiry_date",
        F.datediff("sale_date", "product_expiry_date").alias("days_after"),
    )


#: Columns that fact rows and their store and date ids are made from.
RECONCILED_COLUMNS = [
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity", "sale_total_price", *schema.STORE_ATTRS,
]


def raw_to_star_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines and revenue against the fact built from them: none lost, revenue kept."""
    typed = _numbered_typed(raw_feed(spark, folder, spread_small=False), RECONCILED_COLUMNS)
    fact = star_build.fact_sales(typed, star_build.dim_store(typed), star_build.dim_date(typed))
    raw_side = typed.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.sum("sale_total_price").alias("raw_revenue"),
    ).withColumn("__one", F.lit(1))
    fact_side = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("sale_total_price").alias("fact_revenue"),
        F.count(F.when(F.col("date_id").isNull(), 1)).alias("null_date_rows"),
        F.count(F.when(F.col("store_id").isNull(), 1)).alias("null_store_rows"),
    ).withColumn("__one", F.lit(1))
    return raw_side.join(fact_side, "__one").select(
        "raw_lines", "fact_rows",
        F.col("raw_revenue").cast("decimal(22,2)").alias("raw_revenue"),
        F.col("fact_revenue").cast("decimal(22,2)").alias("fact_revenue"),
        "null_date_rows", "null_store_rows",
    )


def late_lines(typed: DataFrame, days: int = 30, columns: Iterable[str] = ("sale_date",)) -> DataFrame:
    """``columns`` of typed lines whose sale date lies more than ``days`` days before their file landed (UTC)."""
    landed = utc_date(F.col(schema.FILE_MODIFIED_AT))
    lag = F.datediff(landed, F.col("sale_date"))
    cols = [c for c in [schema.ROW_NUMBER, schema.SOURCE_FILE] if c in typed.columns]
    return typed.filter(F.col("sale_date").isNotNull() & (lag > days)).select(
        *cols, *columns, schema.FILE_MODIFIED_AT, lag.alias("days_late")
    )


def late_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines that arrived more than 30 days after their sale date."""
    return late_lines(_numbered_typed(raw_feed(spark, folder, spread_small=False), ["sale_date"]))
