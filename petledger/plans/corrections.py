"""Repairs of a persisted star: corrected files, doubled stores and suppliers, and a look before a full reload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger import schema
from petledger.functions.text import normal_form
from petledger.operators.first_row import first_per_key
from petledger.plans import star_build
from petledger.plans.jobs import load_typed, raw_feed
from petledger.plans.merges import FACT_SOURCES, fact_rows, fresh_store, seed_star
from petledger.plans.typing import number_typed_lines
from petledger.session import Scratch, materialize
from petledger.sources.partial import stage_changed
from petledger.sources.raw import scan_width
from petledger.sources.star import read_star
from petledger.sources.store import VersionedStore


def corrected_file_reload(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """The fact after the folder's export files, delivered whole again, have taken the place of their old sales.

    Only the parts of the fact that hold sales of these files are written anew,
    and the new lines are kept together by file, so that the next correction of a
    file touches little. The fact changes with one publication: a failed reload
    leaves the old one whole.
    """
    store = store or fresh_store(spark)
    seed_star(store, folder, ["fact_sales", "dim_store", "dim_date"])
    raw, scratch = raw_feed(spark, folder, spread_small=False), Scratch(spark)
    fact = store.read("fact_sales")
    lines = number_typed_lines(raw, scan_width(raw), FACT_SOURCES, scratch=scratch)
    added = fact_rows(lines, fact, store.read("dim_store"), store.read("dim_date")).select(*fact.columns)
    files = raw.select(schema.SOURCE_FILE).distinct()
    remaining = stage_changed(store, "fact_sales", files, schema.SOURCE_FILE, lambda rows: rows.join(files, schema.SOURCE_FILE, "left_anti"))
    store.publish({"fact_sales": [*remaining, store.stage(added.repartitionByRange(schema.SOURCE_FILE, "sale_id"), "fact_sales")]})
    scratch.drop_all()
    return store.read("fact_sales")


def spelling_duplicates(dimension: DataFrame, id_col: str, key: list[str], links: DataFrame) -> DataFrame:
    """(duplicate_id, kept_id, relinked_rows): rows that equal another but for case and padding of their ``key``.

    The row that most ``links`` point to is kept, of equally linked ones that
    with the smallest id. Rows with a null part have no equal.
    """
    used = links.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("used"))
    forms = [f"__{c}" for c in key]
    rows = dimension.select(id_col, *[normal_form(F.col(c)).alias(f) for c, f in zip(key, forms)]).dropna(subset=forms)
    rows = materialize(rows.join(used, id_col, "left").na.fill(0, ["used"]), "spellings")
    kept = first_per_key(rows, forms, [F.col("used").desc(), F.col(id_col).asc()]).select(*forms, F.col(id_col).alias("kept_id"))
    return rows.join(kept, forms).filter(F.col(id_col) != F.col("kept_id")).select(
        F.col(id_col).alias("duplicate_id"), "kept_id", F.col("used").alias("relinked_rows")
    )


def merge_duplicates(store: VersionedStore) -> DataFrame:
    """Merge doubled stores and suppliers of the star in ``store``, and relink sales and products to those kept."""
    spark = store.spark
    tables = {"store": ("dim_store", "store_id", schema.STORE_KEY, "fact_sales"), "supplier": ("dim_supplier", "supplier_id", schema.SUPPLIER_KEY, "dim_product")}
    changed, out = {}, None
    for entity, (dimension, id_col, key, linked) in tables.items():
        doubled = materialize(spelling_duplicates(store.read(dimension), id_col, key, store.read(linked).select(id_col)), f"{entity}-duplicates")
        old = doubled.select(F.col("duplicate_id").alias(id_col), "kept_id")

        def relinked(rows: DataFrame) -> DataFrame:
            found = rows.join(old, id_col, "left")
            return found.withColumn(id_col, F.coalesce("kept_id", id_col)).select(*rows.columns)

        changed[dimension] = stage_changed(store, dimension, old, id_col, lambda rows: rows.join(old, id_col, "left_anti"))
        changed[linked] = stage_changed(store, linked, old, id_col, relinked)
        part = doubled.select(F.lit(entity).alias("entity"), "duplicate_id", "kept_id", "relinked_rows")
        out = part if out is None else out.unionByName(part)
    store.publish(changed)
    return out


def merge_spelling_duplicates(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Build the star from the folder's raw lines and merge stores and suppliers that differ in case or padding only."""
    store = store or fresh_store(spark)
    typed = load_typed(spark, folder)
    paths = {"dim_store": store.stage(star_build.dim_store(typed), "dim_store"), "dim_supplier": store.stage(star_build.dim_supplier(typed), "dim_supplier")}
    stores, suppliers = store.open(paths["dim_store"]), store.open(paths["dim_supplier"])
    paths["dim_product"] = store.stage(star_build.dim_product(typed, suppliers), "dim_product")
    paths["fact_sales"] = store.stage(star_build.fact_sales(typed, stores, star_build.dim_date(typed)), "fact_sales")
    store.publish(paths)
    return merge_duplicates(store)


def _linked(rows: DataFrame, dimension: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` of the dimension row that ``id_col`` points to, all null if it leads nowhere."""
    known = first_per_key(dimension.filter(F.col(id_col).isNotNull()).select(id_col, *columns), [id_col], [F.col(c) for c in columns])
    return rows.join(known, id_col, "left")


def _known_key(typed: DataFrame, key: list[str]) -> list[Column]:
    """The parts of a natural key, all null if one is: such a line is linked to no row."""
    whole = F.lit(True)
    for c in key:
        whole = whole & F.col(c).isNotNull()
    return [F.when(whole, F.col(c)).alias(c) for c in key]


FACT_VALUES = ["customer_id", "seller_id", "product_id", "sale_quantity", "sale_total_price", schema.SOURCE_FILE, "sale_date", *schema.STORE_KEY]


def comparable_star(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star's tables with what their surrogate ids point to, and the id itself as ``__id`` where a table has one."""
    surrogate = lambda name, id_col: star[name].withColumnRenamed(id_col, "__id")
    fact = _linked(star["fact_sales"], star["dim_store"], "store_id", schema.STORE_KEY)
    return {
        "fact_sales": _linked(fact, star["dim_date"], "date_id", ["sale_date"]).select(*FACT_VALUES),
        "dim_customer": star["dim_customer"].withColumn("__id", F.lit(0)),
        "dim_seller": star["dim_seller"].withColumn("__id", F.lit(0)),
        "dim_product": _linked(star["dim_product"], star["dim_supplier"], "supplier_id", schema.SUPPLIER_KEY).drop("supplier_id").withColumn("__id", F.lit(0)),
        "dim_store": surrogate("dim_store", "store_id"),
        "dim_supplier": surrogate("dim_supplier", "supplier_id"),
        "dim_date": surrogate("dim_date", "date_id"),
    }


def comparable_lines(typed: DataFrame) -> dict[str, DataFrame]:
    """The tables that a full load of ``typed`` lines would give, as :func:`comparable_star` states them."""
    first = lambda key: first_per_key(typed, key, [F.col(schema.ROW_NUMBER).asc()]).withColumn("__id", F.lit(0))
    product = first(["sale_product_id"])
    fact = typed.withColumnsRenamed({"sale_customer_id": "customer_id", "sale_seller_id": "seller_id", "sale_product_id": "product_id"})
    return {
        "fact_sales": fact.select(*[c for c in FACT_VALUES if c not in schema.STORE_KEY], *_known_key(fact, schema.STORE_KEY)),
        "dim_customer": star_build.dim_customer(typed).withColumn("__id", F.lit(0)),
        "dim_seller": star_build.dim_seller(typed).withColumn("__id", F.lit(0)),
        "dim_product": product.select("__id", F.col("sale_product_id").alias("product_id"), *schema.PRODUCT_ATTRS, *_known_key(product, schema.SUPPLIER_KEY)),
        "dim_store": first(schema.STORE_KEY).select("__id", *schema.STORE_ATTRS),
        "dim_supplier": first(schema.SUPPLIER_KEY).select("__id", *schema.SUPPLIER_ATTRS),
        "dim_date": star_build.dim_date(typed).withColumnRenamed("date_id", "__id"),
    }


ROW_KEYS = {
    "dim_customer": ["customer_id"], "dim_seller": ["seller_id"], "dim_product": ["product_id"],
    "dim_store": schema.STORE_KEY, "dim_supplier": schema.SUPPLIER_KEY, "dim_date": ["sale_date"],
}


def table_differences(old: DataFrame, new: DataFrame, key: list[str] | None) -> DataFrame:
    """(change, rows, old_row, new_row): how many rows stay the same, change, come and go.

    With a ``key``, rows correspond by it, null equal to null; of several old
    rows with one key the smallest ``__id`` corresponds and the others are
    removed. Without one, equal rows pair off. Rows are JSON objects, those that
    stay the same null.
    """
    columns = sorted(c for c in old.columns if c != "__id")
    whole = F.struct(*columns)
    side = lambda df, name: df.select(*(columns if key is None else ["__id", *columns]), F.lit(name).alias("__side"))
    both = side(old, "old").unionByName(side(new, "new"))
    is_old = F.col("__side") == "old"
    count = lambda here: F.count(F.when(here, 1))
    text = lambda row: F.to_json(row, {"ignoreNullFields": "false"})
    if key is None:
        groups = both.groupBy(*columns).agg(count(is_old).alias("old"), count(~is_old).alias("new"))
        rows = groups.select(whole.alias("row"), F.inline(F.array(
            F.struct(F.lit("same").alias("change"), F.least("old", "new").alias("rows")),
            F.struct(F.lit("removed").alias("change"), (F.col("old") - F.col("new")).alias("rows")),
            F.struct(F.lit("added").alias("change"), (F.col("new") - F.col("old")).alias("rows")),
        ))).filter("rows > 0")
        shown = lambda change: F.when(F.col("change") == change, text("row"))
        return rows.select("change", "rows", shown("removed").alias("old_row"), shown("added").alias("new_row"))
    place = F.row_number().over(Window.partitionBy("__side", *key).orderBy("__id"))
    ranked = both.select("*", whole.alias("row"), place.alias("__place")).select(*key, "__side", "__place", "row")
    pick = lambda here: F.first(F.when(here, F.col("row")), ignorenulls=True)
    groups = ranked.filter("__place = 1").groupBy(*key).agg(pick(is_old).alias("old"), pick(~is_old).alias("new"))
    further = ranked.filter("__place > 1").select(F.col("row").alias("old"), F.lit(None).cast(ranked.schema["row"].dataType).alias("new"))
    pairs = groups.select("old", "new").unionByName(further)
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.col("old").eqNullSafe(F.col("new")), "same").otherwise("changed")
    )
    shown = lambda row: F.when(F.col("change") != "same", text(row))
    return pairs.withColumn("change", change).select(
        "change", F.lit(1).cast("bigint").alias("rows"), shown("old").alias("old_row"), shown("new").alias("new_row")
    )


def change_counts(found: DataFrame) -> DataFrame:
    """Per star table, how many of the ``found`` (table_name, change, rows) are the same, changed, added and removed.

    Rows are counted before the join, which would bring all those of a table to one task.
    """
    rows = lambda change: F.coalesce(F.sum(F.when(F.col("change") == change, F.col("rows"))), F.lit(0)).alias(f"{change}_rows")
    counts = found.groupBy("table_name").agg(*[rows(c) for c in ("same", "changed", "added", "removed")])
    names = found.sparkSession.createDataFrame([(n,) for n in schema.STAR_TABLES], "table_name string")
    return names.join(counts, "table_name", "left").na.fill(0)


def star_reload_preview(spark: SparkSession, folder: str, store: VersionedStore | None = None) -> DataFrame:
    """Per star table, the rows that a full load of the folder's raw lines would keep, change, add and remove.

    The differing rows are written to table ``star_reload_differences`` for
    inspection; the persisted star is only read.
    """
    store, scratch = store or fresh_store(spark), Scratch(spark)
    raw = raw_feed(spark, folder, spread_small=False)
    old, new = comparable_star(read_star(spark, folder)), comparable_lines(number_typed_lines(raw, scan_width(raw), scratch=scratch))
    out = None
    for name in schema.STAR_TABLES:
        part = table_differences(old[name], new[name], ROW_KEYS.get(name)).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    found = materialize(out, "reload-differences")
    store.write(found.filter("change <> 'same'"), "star_reload_differences")
    scratch.drop_all()
    return change_counts(found)
