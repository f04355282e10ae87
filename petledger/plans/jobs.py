"""Load, star and report jobs. Each takes a Spark session and a folder of input tables.

The folder holds one parquet table per name (``sale_file_rows.parquet``,
``fact_sales.parquet``, ...). Jobs that the load's contract says must persist
a table write it to the warehouse or serving store of the session (see
:mod:`petledger.sources.store`) and return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger import schema
from petledger.plans import reports, star_build
from petledger.plans.typing import typed_sales as type_and_number
from petledger.session import Scratch
from petledger.sources.raw import read_feed, scan_width
from petledger.sources.serving import parse_served, served_schema, stage_served
from petledger.sources.star import read_table
from petledger.sources.store import VersionedStore, serving_store, warehouse
from petledger.sources.warehouse import JdbcOptions, Warehouse, row_fingerprint, write_jdbc

T = TypeVar("T")

FEED = "sale_file_rows"


def raw_feed(spark: SparkSession, folder: str, spread_small: bool = True) -> DataFrame:
    """The raw export lines of ``folder``, checked for all 50 export columns."""
    return read_feed(spark, f"{folder.rstrip('/')}/{FEED}.parquet", spread_small)


def star_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def load_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Type and number every raw line, write the typed table once, and return it read back."""
    store, scratch = warehouse(spark), Scratch(spark)
    raw = raw_feed(spark, folder, spread_small=False)
    store.write(type_and_number(raw, scan_width(raw), scratch), "typed_sales")
    scratch.drop_all()
    return store.read("typed_sales")


def typed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line typed, with a stable global line number."""
    return load_typed(spark, folder)


def _write_star_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    store = warehouse(spark)
    store.write(df, name)
    return store.read(name)


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: first line wins per customer id."""
    return _write_star_table(spark, star_build.dim_customer(load_typed(spark, folder)), "dim_customer")


def build_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension: first line wins per seller id."""
    return _write_star_table(spark, star_build.dim_seller(load_typed(spark, folder)), "dim_seller")


def build_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier dimension keyed by name, city and country, with dense ids."""
    return _write_star_table(spark, star_build.dim_supplier(load_typed(spark, folder)), "dim_supplier")


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension keyed by name, city and country, with dense ids."""
    return _write_star_table(spark, star_build.dim_store(load_typed(spark, folder)), "dim_store")


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: first line wins, linked to its first-seen supplier's id."""
    typed = load_typed(spark, folder)
    suppliers = _write_star_table(spark, star_build.dim_supplier(typed), "dim_supplier")
    return _write_star_table(spark, star_build.dim_product(typed, suppliers), "dim_product")


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension: one row per distinct sale date."""
    return _write_star_table(spark, star_build.dim_date(load_typed(spark, folder)), "dim_date")


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: one row per line, with store and date surrogates."""
    typed = load_typed(spark, folder)
    stores = _write_star_table(spark, star_build.dim_store(typed), "dim_store")
    dates = _write_star_table(spark, star_build.dim_date(typed), "dim_date")
    return _write_star_table(spark, star_build.fact_sales(typed, stores, dates), "fact_sales")


def stage_report(store: VersionedStore, name: str, df: DataFrame) -> tuple[str, DataFrame]:
    """Write report ``name`` and check what was written; its folder, and its rows parsed back."""
    path = stage_served(store, df, name)
    back = parse_served(store.open(path, fmt="text"), served_schema(df.schema))
    if name in reports.REQUIRED_COLUMNS:
        reports.check_required(back, reports.REQUIRED_COLUMNS[name], name)
    return path, back


def _serve(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish report ``name`` to the serving store and return it parsed back."""
    store = serving_store(spark)
    path, back = stage_report(store, name, df)
    store.publish({name: path})
    return back


def _report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    star = dict(zip(reports.REPORT_INPUTS[name], star_tables(spark, folder, *reports.REPORT_INPUTS[name])))
    return _serve(spark, name, reports.build_report(name, star))


def report_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Top products by quantity, revenue per category, every product's rating and reviews."""
    return _report(spark, folder, "report_product_sales")


def report_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Top customers by spend, customers per country, every buyer's average check."""
    return _report(spark, folder, "report_customer_sales")


def report_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trend against the previous month that has sales."""
    return _report(spark, folder, "report_time_sales")


def report_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Top stores, sales per city and country, each store's average check."""
    return _report(spark, folder, "report_store_sales")


def report_supplier_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Top suppliers, sales-weighted average price, sales per supplier country."""
    return _report(spark, folder, "report_supplier_sales")


def report_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Best and worst rated, most reviewed, and rating to quantity correlation."""
    return _report(spark, folder, "report_product_quality")


def yearly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals against the previous year that has sales."""
    fact, dates = star_tables(spark, folder, "fact_sales", "dim_date")
    return reports.yearly_sales_trend(fact, dates)


def report_serving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All six reports published as JSON lines; returns (table_name, row_json) as served."""
    star = dict(zip(schema.STAR_TABLES, star_tables(spark, folder, *schema.STAR_TABLES)))
    store = serving_store(spark)
    paths = {name: stage_report(store, name, df)[0] for name, df in reports.build_reports(star).items()}
    store.publish(paths)
    out = None
    for name, path in paths.items():
        lines = store.open(path).select(F.lit(name).alias("table_name"), F.col("value").alias("row_json"))
        out = lines if out is None else out.unionByName(lines)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        c = df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out


def star_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every star table, null keys included."""
    return row_counts(dict(zip(schema.STAR_TABLES, star_tables(spark, folder, *schema.STAR_TABLES))))


def report_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the six reports over the folder's star."""
    star = dict(zip(schema.STAR_TABLES, star_tables(spark, folder, *schema.STAR_TABLES)))
    return reports.report_row_counts(star)


def report_previews(spark: SparkSession, folder: str) -> DataFrame:
    """The head of each of the six reports, for a look at a fresh load."""
    star = dict(zip(schema.STAR_TABLES, star_tables(spark, folder, *schema.STAR_TABLES)))
    return reports.report_previews(star)


def fact_revenue_total(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sales, priced sales and exact total revenue of the fact."""
    (fact,) = star_tables(spark, folder, "fact_sales")
    return fact.agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.count("sale_total_price").alias("priced_rows"),
        F.sum("sale_total_price").cast("decimal(22,2)").alias("total_revenue"),
    )


def concurrently(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent write-and-read-back steps as concurrent Spark jobs.

    Each step is its own job; running them from a few driver threads lets the
    scheduler fill the cluster with tasks of several small jobs at once.
    """
    with ThreadPoolExecutor(max_workers=min(len(tasks), 6)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def run_etl(spark: SparkSession, raw: DataFrame, num_partitions: int | None = None) -> dict[str, DataFrame]:
    """The whole load: typed table, star, six served reports.

    All tables are written and checked first and only then published, so a load
    that fails on the way leaves every old table in place. With a JDBC warehouse
    configured, the star also replaces the tables there. Returns each written
    table as read back.
    """
    store, served = warehouse(spark), serving_store(spark)
    paths: dict[str, str] = {}

    def persist(name: str, df: DataFrame) -> DataFrame:
        paths[name] = store.stage(df, name)
        return store.open(paths[name])

    scratch = Scratch(spark)
    typed = persist("typed_sales", type_and_number(raw, num_partitions, scratch))
    scratch.drop_all()
    star = star_build.build_star(typed)
    # Dimensions first: the product and fact lookups then read the written tables.
    first = ["dim_supplier", "dim_store", "dim_date", "dim_customer", "dim_seller"]
    written = concurrently({n: partial(persist, n, star[n]) for n in first})
    star["dim_product"] = star_build.dim_product(typed, written["dim_supplier"])
    star["fact_sales"] = star_build.fact_sales(typed, written["dim_store"], written["dim_date"])
    written |= concurrently({n: partial(persist, n, star[n]) for n in ["dim_product", "fact_sales"]})
    staged = concurrently(
        {n: lambda n=n: stage_report(served, n, reports.build_report(n, written)) for n in reports.REPORT_BUILDERS}
    )
    store.publish(paths)
    served.publish({name: path for name, (path, _) in staged.items()})
    if options := JdbcOptions.from_session(spark):
        for name in schema.STAR_TABLES:
            write_jdbc(written[name], name, options)
    return written | {"typed_sales": typed} | {name: back for name, (_, back) in staged.items()}


ETL_TABLES = [
    "typed_sales", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier",
    "dim_date", "fact_sales", "report_product_sales", "report_customer_sales",
    "report_time_sales", "report_store_sales", "report_supplier_sales", "report_product_quality",
]


def etl_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole load over the folder's raw feed; row count of every written table."""
    raw = raw_feed(spark, folder, spread_small=False)
    written = run_etl(spark, raw, scan_width(raw))
    return row_counts({name: written[name] for name in ETL_TABLES})


STAR_KEYS = {
    "fact_sales": "sale_id", "dim_customer": "customer_id", "dim_seller": "seller_id",
    "dim_product": "product_id", "dim_store": "store_id", "dim_supplier": "supplier_id",
    "dim_date": "date_id",
}


def star_persist_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write each star table to the warehouse, read it back split by key, and compare.

    ``same_rows`` holds when names, types and the multiset of rows all match;
    rows are compared through an order-free fingerprint (one scan per side).
    """
    wh = Warehouse(spark)
    out = None
    for name in schema.STAR_TABLES:
        (df,) = star_tables(spark, folder, name)
        wh.write(df, name)
        back = wh.read(name, key=STAR_KEYS[name])
        same_schema = [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in back.schema.fields
        ]
        sides = row_fingerprint(df).withColumn("side", F.lit("written")).unionByName(
            row_fingerprint(back.select(*df.columns) if same_schema else back).withColumn(
                "side", F.lit("read")
            )
        )

        def side(col: str, which: str):
            return F.max(F.when(F.col("side") == which, F.col(col)))

        row = sides.agg(
            side("rows", "written").alias("rows_written"),
            side("rows", "read").alias("rows_read"),
            (
                F.lit(same_schema)
                & (side("rows", "written") == side("rows", "read"))
                & (side("h1", "written") == side("h1", "read"))
                & (side("h2", "written") == side("h2", "read"))
            ).alias("same_rows"),
        ).select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "same_rows")
        out = row if out is None else out.unionByName(row)
    return out
