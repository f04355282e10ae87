"""Incremental upserts into the star: new raw lines merged into dimensions and the fact.

Existing rows never change. New keys take the attributes of their first raw
line (the first in the load's line order, the same line ``source_row_number``
1 would pick), and new surrogate ids continue after the largest existing id.
Each merge is idempotent: a rerun finds nothing new and leaves the table as
it was.

Jobs take an optional ``store``: the warehouse scope holding the star being
maintained. When a scope has no table yet, the input folder's table is
adopted as its starting version without being copied. Without a ``store``,
each call works in a fresh scope seeded from the folder, so its result
depends only on the folder's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger import schema
from petledger.functions.casts import typed_column
from petledger.operators.first_row import first_per_key
from petledger.operators.numbering import number_rows
from petledger.plans.jobs import raw_feed
from petledger.plans.typing import line_order, number_typed_lines, type_lines
from petledger.sources.raw import scan_width
from petledger.sources.star import table_path
from petledger.sources.store import VersionedStore, warehouse


def fresh_store(spark: SparkSession) -> VersionedStore:
    """A new, empty warehouse scope."""
    return warehouse(spark).scoped(f"star-{uuid.uuid4().hex}")


def current_table(spark: SparkSession, store: VersionedStore, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the scope, adopting the folder's table the first time."""
    if not store.exists(name):
        store.adopt(table_path(folder, name), name)
    return store.read(name)


def seed_star(store: VersionedStore, folder: str, names: list[str]) -> None:
    """Let the scope adopt those of the folder's tables that it lacks, all at once and uncopied."""
    missing = {name: table_path(folder, name) for name in names if not store.exists(name)}
    if missing:
        store.publish(missing)


def first_lines(raw: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Typed first line (in line order) per distinct value of the typed ``keys``."""
    keyed = raw.select("*", *[c.alias(k) for k, c in keys.items()])
    first = first_per_key(keyed, list(keys), line_order())
    return type_lines(first.drop(*keys))


def append_ids(existing: DataFrame, new: DataFrame, id_col: str, order: list[Column]) -> DataFrame:
    """``new`` rows numbered max(existing id) + 1, + 2, ... in ``order``."""
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("__base")).withColumn("__one", F.lit(1))
    numbered = number_rows(new, order, "__pos")
    return (
        numbered.withColumn("__one", F.lit(1))
        .join(F.broadcast(top), "__one")
        .withColumn(id_col, F.col("__base") + F.col("__pos"))
        .drop("__one", "__base", "__pos")
    )


def merge_by_id(existing: DataFrame, raw: DataFrame, raw_key: str, id_col: str, attrs: list[str]) -> DataFrame:
    """Rows for ids not yet in ``existing``; a null id only when ``existing`` has no null-id row."""
    firsts = first_lines(raw, {"__key": typed_column(raw_key)}).select(
        F.col(raw_key).alias(id_col), *attrs
    )
    known = existing.select(id_col).distinct()
    new = firsts.join(known, firsts[id_col].eqNullSafe(known[id_col]), "left_anti")
    return new.select(id_col, *attrs)


def merge_natural_key(
    existing: DataFrame, raw: DataFrame, key: list[str], id_col: str, attrs: list[str]
) -> DataFrame:
    """New natural-key groups with ids after the existing ones, in ascending key order.

    A key with a null part never equals an existing key, so it is new the
    first time; once merged it is found again by null-safe comparison, which
    keeps a second run from adding it twice.
    """
    firsts = first_lines(raw, {f"__k{i}": F.col(c) for i, c in enumerate(key)}).select(*attrs)
    known = existing.select(*key).distinct()
    cond = None
    for c in key:
        part = firsts[c].eqNullSafe(known[c])
        cond = part if cond is None else cond & part
    new = firsts.join(known, cond, "left_anti")
    return append_ids(existing, new, id_col, [F.col(c).asc_nulls_first() for c in key])


def _merge_job(spark: SparkSession, folder: str, name: str, build, store: VersionedStore | None) -> DataFrame:
    store = store or fresh_store(spark)
    existing = current_table(spark, store, folder, name)
    added = build(existing, raw_feed(spark, folder))
    merged = existing.unionByName(added.select(*existing.columns))
    store.write(merged, name)
    return store.read(name)


def dim_customer_merge(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Customer dimension with the raw feed's new customers added."""
    return _merge_job(
        spark, folder, "dim_customer",
        lambda ex, raw: merge_by_id(ex, raw, "sale_customer_id", "customer_id", schema.CUSTOMER_ATTRS),
        store,
    )


def dim_seller_merge(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Seller dimension with the raw feed's new sellers added."""
    return _merge_job(
        spark, folder, "dim_seller",
        lambda ex, raw: merge_by_id(ex, raw, "sale_seller_id", "seller_id", schema.SELLER_ATTRS),
        store,
    )


def dim_supplier_merge(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Supplier dimension with new (name, city, country) groups given the next ids."""
    return _merge_job(
        spark, folder, "dim_supplier",
        lambda ex, raw: merge_natural_key(ex, raw, schema.SUPPLIER_KEY, "supplier_id", schema.SUPPLIER_ATTRS),
        store,
    )


def dim_store_merge(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Store dimension with new (name, city, country) groups given the next ids."""
    return _merge_job(
        spark, folder, "dim_store",
        lambda ex, raw: merge_natural_key(ex, raw, schema.STORE_KEY, "store_id", schema.STORE_ATTRS),
        store,
    )


def natural_key_lookup(lines: DataFrame, dim: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """``lines`` with the dimension id whose key parts all equal the line's (plain equality).

    Should a dimension hold one key twice, the smallest id is taken, so a
    line is never repeated by the lookup.
    """
    ids = dim.filter(F.col(id_col).isNotNull()).groupBy(*key).agg(F.min(id_col).alias(id_col))
    return lines.join(ids, key, "left")


def dim_product_merge(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Product dimension with the raw feed's new products, linked to existing suppliers."""
    store = store or fresh_store(spark)
    suppliers = current_table(spark, store, folder, "dim_supplier")

    def build(existing: DataFrame, raw: DataFrame) -> DataFrame:
        firsts = first_lines(raw, {"__key": typed_column("sale_product_id")})
        linked = natural_key_lookup(firsts, suppliers, schema.SUPPLIER_KEY, "supplier_id")
        rows = linked.select(F.col("sale_product_id").alias("product_id"), "supplier_id", *schema.PRODUCT_ATTRS)
        known = existing.select("product_id").distinct()
        return rows.join(known, rows["product_id"].eqNullSafe(known["product_id"]), "left_anti")

    return _merge_job(spark, folder, "dim_product", build, store)


#: Raw columns that a fact row is made from.
FACT_SOURCES = [
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity", "sale_total_price", *schema.STORE_KEY,
]


def fact_rows(typed: DataFrame, existing: DataFrame, stores: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows of typed, numbered lines, with sale ids after the largest of ``existing``.

    Of dimension rows with equal keys the smallest id counts; a line with a null part finds none.
    """
    top = existing.agg(F.coalesce(F.max("sale_id"), F.lit(0)).alias("__base")).withColumn("__one", F.lit(1))
    with_ids = typed.withColumn("__one", F.lit(1)).join(F.broadcast(top), "__one").withColumn(
        "sale_id", F.col("__base") + F.col(schema.ROW_NUMBER)
    )
    looked_up = natural_key_lookup(
        natural_key_lookup(with_ids, stores, schema.STORE_KEY, "store_id"), dates, ["sale_date"], "date_id"
    )
    return looked_up.select(
        "sale_id", "date_id",
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        "store_id", "sale_quantity", "sale_total_price", schema.SOURCE_FILE,
    )


def new_fact_rows(
    existing: DataFrame, raw: DataFrame, stores: DataFrame, dates: DataFrame
) -> DataFrame:
    """Fact rows for lines of files the fact does not hold yet, with sale ids after the largest."""
    new_lines = unloaded_lines(existing, raw)
    return fact_rows(number_typed_lines(new_lines, scan_width(raw), FACT_SOURCES), existing, stores, dates)


def unloaded_lines(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw lines of files that ``fact`` holds no row of.

    The list of loaded files, one short row each, is sent to every task, so that
    lines of these files are left out where they are read.
    """
    return raw.join(F.broadcast(fact.select(schema.SOURCE_FILE).distinct()), schema.SOURCE_FILE, "left_anti")


def fact_sales_append(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """The fact with lines of not-yet-loaded files appended once; a rerun appends nothing."""
    store = store or fresh_store(spark)
    existing = current_table(spark, store, folder, "fact_sales")
    stores = current_table(spark, store, folder, "dim_store")
    dates = current_table(spark, store, folder, "dim_date")
    added = new_fact_rows(existing, raw_feed(spark, folder, spread_small=False), stores, dates)
    store.append(added.select(*existing.columns), "fact_sales")
    return store.read("fact_sales")
