"""Star schema from typed, numbered lines: six dimensions and the sales fact.

Rules, all from the load's contract with its readers:

* first line wins: a dimension row takes every attribute from the line with
  the smallest ``source_row_number`` for its key, even when later lines
  differ or hold nulls;
* null is a key value of its own when grouping (null ids form one row), but a
  null never matches in a lookup join, so a fact line with a null store part
  gets a null ``store_id``;
* store and supplier ids are dense 1..N in ascending (name, city, country)
  code-point order, nulls first; date ids are 1..N in date order;
* the fact keeps every line: its two lookups are left joins against sides
  that are unique on the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petledger import schema
from petledger.operators.first_row import first_per_key
from petledger.operators.numbering import dense_ids

def _first():
    """Order that puts a key's first line first."""
    return [F.col(schema.ROW_NUMBER).asc()]


def dim_customer(typed: DataFrame) -> DataFrame:
    """One row per ``sale_customer_id`` with its first line's nine attributes."""
    first = first_per_key(typed, ["sale_customer_id"], _first())
    return first.select(F.col("sale_customer_id").alias("customer_id"), *schema.CUSTOMER_ATTRS)


def dim_seller(typed: DataFrame) -> DataFrame:
    """One row per ``sale_seller_id`` with its first line's five attributes."""
    first = first_per_key(typed, ["sale_seller_id"], _first())
    return first.select(F.col("sale_seller_id").alias("seller_id"), *schema.SELLER_ATTRS)


def _natural_order(key: list[str]):
    return [F.col(c).asc_nulls_first() for c in key]


def dim_supplier(typed: DataFrame) -> DataFrame:
    """One row per (name, city, country), null a value, with dense ids in key order."""
    first = first_per_key(typed, schema.SUPPLIER_KEY, _first()).select(*schema.SUPPLIER_ATTRS)
    numbered = dense_ids(first, _natural_order(schema.SUPPLIER_KEY), "supplier_id")
    return numbered.select("supplier_id", *schema.SUPPLIER_ATTRS)


def dim_store(typed: DataFrame) -> DataFrame:
    """One row per (name, city, country), null a value, with dense ids in key order."""
    first = first_per_key(typed, schema.STORE_KEY, _first()).select(*schema.STORE_ATTRS)
    numbered = dense_ids(first, _natural_order(schema.STORE_KEY), "store_id")
    return numbered.select("store_id", *schema.STORE_ATTRS)


def supplier_lookup(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """``lines`` with the ``supplier_id`` whose name, city and country all equal the line's.

    Plain equality: a line with any null part finds no supplier. The right
    side is unique on the triple for non-null parts, so no line is repeated.
    """
    keys = suppliers.select(*schema.SUPPLIER_KEY, "supplier_id")
    return lines.join(keys, schema.SUPPLIER_KEY, "left")


def dim_product(typed: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per ``sale_product_id``; the supplier is that of its first line."""
    first = first_per_key(typed, ["sale_product_id"], _first())
    linked = supplier_lookup(first, suppliers)
    return linked.select(
        F.col("sale_product_id").alias("product_id"), "supplier_id", *schema.PRODUCT_ATTRS
    )


def date_attributes(d):
    """Calendar attributes of a date column: year, month, quarter and English month name."""
    return [
        F.year(d).alias("sale_year"),
        F.month(d).alias("sale_month"),
        F.quarter(d).alias("sale_quarter"),
        F.date_format(d, "MMMM").alias("sale_month_name"),
    ]


def dim_date(typed: DataFrame) -> DataFrame:
    """One row per distinct non-null sale date, ids 1..N in date order.

    The table has at most one row per calendar day, so numbering it with a
    single ordered window handles a bounded, tiny input.
    """
    dates = typed.select("sale_date").filter(F.col("sale_date").isNotNull()).distinct()
    ids = F.row_number().over(Window.orderBy("sale_date")).cast("bigint")
    return dates.select(ids.alias("date_id"), "sale_date", *date_attributes(F.col("sale_date")))


def fact_sales(typed: DataFrame, stores: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per typed line: ``sale_id`` is its line number, store and date are looked up."""
    store_keys = stores.select(*schema.STORE_KEY, "store_id")
    date_keys = dates.select("sale_date", "date_id")
    joined = typed.join(store_keys, schema.STORE_KEY, "left").join(date_keys, "sale_date", "left")
    return joined.select(
        F.col(schema.ROW_NUMBER).alias("sale_id"),
        "date_id",
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        "store_id",
        "sale_quantity",
        "sale_total_price",
        schema.SOURCE_FILE,
    )


def build_star(typed: DataFrame) -> dict[str, DataFrame]:
    """All seven star tables from typed, numbered lines."""
    suppliers = dim_supplier(typed)
    stores = dim_store(typed)
    dates = dim_date(typed)
    return {
        "fact_sales": fact_sales(typed, stores, dates),
        "dim_customer": dim_customer(typed),
        "dim_seller": dim_seller(typed),
        "dim_product": dim_product(typed, suppliers),
        "dim_store": stores,
        "dim_supplier": suppliers,
        "dim_date": dates,
    }
