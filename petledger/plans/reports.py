"""The six report tables and the yearly trend, built from the star.

Every report first pre-aggregates the fact on the dimension key it needs
(partial aggregation on the map side, so a hot key costs one row per map task
in the shuffle), then joins that per-key table with the dimension. A report
whose metric blocks share that per-key table writes it once, so the fact is
read once per report rather than once per block. Joins are
inner: a fact row whose key is null or unknown to the dimension drops out.
Money is summed exactly as decimal and turned to double at the end; averages
are that exact sum divided by the count of non-null prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petledger import schema
from petledger.operators.metrics import (
    RANK,
    pearson_from_sums,
    previous_present,
    ratio,
    stack_metrics,
    top_k,
)
from petledger.session import materialize


def sales_by(fact: DataFrame, key: str) -> DataFrame:
    """Per non-null ``key``: rows, quantity, exact revenue and count of priced rows."""
    return (
        fact.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("sale_quantity").alias("total_quantity"),
            F.sum("sale_total_price").alias("total_revenue"),
            F.count("sale_total_price").alias("priced_rows"),
        )
    )


def product_totals(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with sales: quantity, revenue, its rating and reviews times its sales."""
    per = sales_by(fact, "product_id")
    prod = products.filter(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "product_category", "product_rating", "product_reviews"
    )
    return per.join(prod, "product_id").select(
        "product_id",
        "product_name",
        "product_category",
        "orders_count",
        "total_quantity",
        "total_revenue",
        F.col("product_rating").cast("double").alias("avg_rating"),
        (F.col("product_reviews").cast("bigint") * F.col("orders_count")).alias("total_reviews"),
    )


def report_product_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Top 10 products by quantity, revenue per category, and every product's rating and reviews."""
    totals = materialize(product_totals(fact, products), "product_totals")
    top = top_k(totals, 10, [F.col("total_quantity").desc_nulls_last(), F.col("product_id").asc()])
    categories = totals.groupBy("product_category").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_quantity").alias("total_quantity"),
    )
    return stack_metrics(
        schema.REPORT_SCHEMAS["report_product_sales"],
        {"top_10_products": top, "category_revenue": categories, "product_rating_reviews": totals},
    )


def customer_totals(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with sales: orders, spend and average check, with its details."""
    per = sales_by(fact, "customer_id")
    cust = customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_email",
        "customer_country",
    )
    return per.join(cust, "customer_id").select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_email",
        "customer_country", "orders_count",
        F.col("total_revenue").alias("total_spent"),
        ratio(F.col("total_revenue"), F.col("priced_rows")).alias("avg_check"),
    )


def report_customer_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Top 10 customers by spend, customers per country, and every buyer's average check."""
    totals = materialize(customer_totals(fact, customers), "customer_totals")
    top = top_k(totals, 10, [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()])
    countries = customers.groupBy("customer_country").agg(
        F.count_distinct("customer_id").alias("customers_count")
    )
    return stack_metrics(
        schema.REPORT_SCHEMAS["report_customer_sales"],
        {"top_10_customers": top, "country_distribution": countries, "customer_avg_check": totals},
    )


def dated_sales(fact: DataFrame, dates: DataFrame, grain: list[str]) -> DataFrame:
    """Per calendar ``grain`` (columns of dim_date) with sales: rows, quantity, revenue, priced rows.

    The fact is first reduced to one row per ``date_id``; only that small
    table meets the date dimension.
    """
    per_day = sales_by(fact, "date_id")
    days = dates.select("date_id", *grain)
    return (
        per_day.join(days, "date_id")
        .groupBy(*grain)
        .agg(
            F.sum("orders_count").alias("orders_count"),
            F.sum("total_quantity").alias("total_quantity"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("priced_rows").alias("priced_rows"),
        )
    )


def period_label(year: str, part: str, fmt: str = "%04d-%02d"):
    return F.format_string(fmt, F.col(year), F.col(part))


def report_time_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per month with sales, compared with the nearest earlier month that has sales.

    A month in which no sale has a price has revenue and average 0.
    """
    months = dated_sales(fact, dates, ["sale_year", "sale_month"])
    out = months.select(
        period_label("sale_year", "sale_month").alias("period"),
        "sale_year",
        "sale_month",
        "orders_count",
        F.coalesce("total_quantity", F.lit(0)).alias("total_quantity"),
        F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(ratio(F.col("total_revenue"), F.col("priced_rows")), F.lit(0.0)).alias("avg_order_value"),
    )
    out = previous_present(out, ["sale_year", "sale_month"], "total_revenue", "previous_period_revenue")
    out = out.withColumn("revenue_delta", F.col("total_revenue") - F.col("previous_period_revenue"))
    cols = schema.REPORT_SCHEMAS["report_time_sales"]
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in cols])


def yearly_sales_trend(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per year with sales, compared with the nearest earlier year that has sales."""
    per_day = sales_by(fact, "date_id")
    days = dates.select("date_id", "sale_year", "sale_month")
    years = (
        per_day.join(days, "date_id")
        .groupBy("sale_year")
        .agg(
            F.count_distinct("sale_month").alias("months_with_sales"),
            F.sum("orders_count").alias("orders_count"),
            F.sum("total_quantity").alias("total_quantity"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("priced_rows").alias("priced_rows"),
        )
    )
    out = years.select(
        "sale_year",
        "months_with_sales",
        "orders_count",
        "total_quantity",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        ratio(F.col("total_revenue"), F.col("priced_rows")).alias("avg_order_value"),
    )
    out = previous_present(out, ["sale_year"], "total_revenue", "previous_year_revenue")
    return out.withColumn("revenue_delta", F.col("total_revenue") - F.col("previous_year_revenue"))


def store_totals(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store with sales: orders, quantity, revenue and average check."""
    per = sales_by(fact, "store_id")
    st = stores.select("store_id", "store_name", "store_city", "store_country")
    return per.join(st, "store_id").select(
        "store_id", "store_name", "store_city", "store_country", "orders_count",
        "total_quantity", "total_revenue",
        ratio(F.col("total_revenue"), F.col("priced_rows")).alias("avg_check"),
    )


def report_store_sales(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Top 5 stores by revenue, sales per city and country, and each store's average check."""
    totals = materialize(store_totals(fact, stores), "store_totals")
    top = top_k(totals, 5, [F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc()])
    cities = totals.groupBy("store_city", "store_country").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return stack_metrics(
        schema.REPORT_SCHEMAS["report_store_sales"],
        {"top_5_stores": top, "city_country_sales": cities, "store_avg_check": totals},
    )


def supplier_totals(fact: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier, through each product's first-seen supplier: sales and sales-weighted price.

    The fact is reduced per product first; the product's list price times its
    number of sales gives the exact sum of prices over its sales rows.
    """
    per = sales_by(fact, "product_id")
    prod = products.filter(F.col("product_id").isNotNull()).select(
        "product_id", "supplier_id", "product_price"
    )
    sup = suppliers.select("supplier_id", "supplier_name", "supplier_country")
    linked = per.join(prod, "product_id").join(sup, "supplier_id")
    priced = F.col("product_price").isNotNull()
    grouped = linked.groupBy("supplier_id", "supplier_name", "supplier_country").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum(F.col("product_price") * F.col("orders_count")).alias("price_sum"),
        F.sum(F.when(priced, F.col("orders_count"))).alias("price_rows"),
    )
    return grouped.select(
        "supplier_id", "supplier_name", "supplier_country", "orders_count", "total_quantity",
        "total_revenue", ratio(F.col("price_sum"), F.col("price_rows")).alias("avg_product_price"),
    )


def report_supplier_sales(fact: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Top 5 suppliers, their sales-weighted average product price, and sales per supplier country."""
    totals = materialize(supplier_totals(fact, products, suppliers), "supplier_totals")
    top = top_k(totals, 5, [F.col("total_revenue").desc_nulls_last(), F.col("supplier_id").asc()])
    countries = totals.groupBy("supplier_country").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return stack_metrics(
        schema.REPORT_SCHEMAS["report_supplier_sales"],
        {"top_5_suppliers": top, "supplier_avg_price": totals, "supplier_country_sales": countries},
    )


def rating_quantity_correlation(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row: Pearson correlation of product rating and sale quantity over sales rows.

    The rating is constant within a product, so the six sums the correlation
    needs come from per-product sums of quantity and squared quantity: the
    fact is reduced per product before it meets the dimension.
    """
    per = (
        fact.filter(F.col("product_id").isNotNull() & F.col("sale_quantity").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("sale_quantity").cast("bigint")).alias("sq"),
            F.sum((F.col("sale_quantity").cast("bigint") * F.col("sale_quantity")).cast("decimal(38,0)")).alias("sqq"),
        )
    )
    rated = products.filter(F.col("product_id").isNotNull() & F.col("product_rating").isNotNull())
    # Ratings have one decimal: tenths are integers, so every sum below is exact.
    x = (F.col("product_rating") * 10).cast("bigint")
    sums = per.join(rated.select("product_id", "product_rating"), "product_id").agg(
        F.sum("n").alias("n"),
        F.sum(x * F.col("n")).alias("sx"),
        F.sum("sq").alias("sy"),
        F.sum(x * x * F.col("n")).alias("sxx"),
        F.sum("sqq").alias("syy"),
        F.sum(x * F.col("sq")).alias("sxy"),
    )
    return sums.select(
        pearson_from_sums(
            F.coalesce(F.col("n"), F.lit(0)), F.col("sx"), F.col("sy"), F.col("sxx"),
            F.col("syy"), F.col("sxy"),
        ).alias("rating_sales_correlation")
    )


def _when_any(row: DataFrame, rows: DataFrame) -> DataFrame:
    """The one-row frame ``row``, or no row at all when ``rows`` is empty."""
    present = rows.agg(F.count(F.lit(1)).alias("__rows")).withColumn("__one", F.lit(1))
    return (
        row.withColumn("__one", F.lit(1))
        .join(F.broadcast(present), "__one")
        .filter(F.col("__rows") > 0)
        .drop("__one", "__rows")
    )


def report_product_quality(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Best and worst rated, most reviewed, and the rating to quantity correlation."""
    totals = materialize(product_totals(fact, products), "product_totals")
    pid = F.col("product_id").asc()
    blocks = {
        "highest_rating": top_k(totals, 10, [F.col("avg_rating").desc_nulls_last(), pid]),
        "lowest_rating": top_k(totals, 10, [F.col("avg_rating").asc_nulls_first(), pid]),
        "most_reviews": top_k(totals, 10, [F.col("total_reviews").desc_nulls_last(), pid]),
        "rating_sales_correlation": _when_any(
            rating_quantity_correlation(fact, products), fact.limit(1)
        ),
    }
    return stack_metrics(schema.REPORT_SCHEMAS["report_product_quality"], blocks)


REPORT_INPUTS = {
    "report_product_sales": ("fact_sales", "dim_product"),
    "report_customer_sales": ("fact_sales", "dim_customer"),
    "report_time_sales": ("fact_sales", "dim_date"),
    "report_store_sales": ("fact_sales", "dim_store"),
    "report_supplier_sales": ("fact_sales", "dim_product", "dim_supplier"),
    "report_product_quality": ("fact_sales", "dim_product"),
}

REPORT_BUILDERS = {
    "report_product_sales": report_product_sales,
    "report_customer_sales": report_customer_sales,
    "report_time_sales": report_time_sales,
    "report_store_sales": report_store_sales,
    "report_supplier_sales": report_supplier_sales,
    "report_product_quality": report_product_quality,
}


def build_report(name: str, star: dict[str, DataFrame]) -> DataFrame:
    """Report ``name`` from a star given as a dict of tables."""
    return REPORT_BUILDERS[name](*[star[t] for t in REPORT_INPUTS[name]])


def build_reports(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six reports from a star."""
    return {name: build_report(name, star) for name in REPORT_BUILDERS}


def check_required(df: DataFrame, columns: list[str], table: str) -> None:
    """Fail when any of ``columns`` holds a null (one aggregate pass, no rows fetched)."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]).first()
    bad = [c for c in columns if counts[c]]
    if bad:
        raise ValueError(f"{table}: nulls in non-null columns {', '.join(bad)}")


REQUIRED_COLUMNS = {"report_time_sales": schema.TIME_REPORT_REQUIRED}


#: Metric blocks, id column and revenue column that a preview of each ranked report shows.
PREVIEWS = {
    "report_product_sales": (["top_10_products"], "product_id", "total_revenue"),
    "report_customer_sales": (["top_10_customers"], "customer_id", "total_spent"),
    "report_store_sales": (["top_5_stores"], "store_id", "total_revenue"),
    "report_supplier_sales": (["top_5_suppliers"], "supplier_id", "total_revenue"),
    "report_product_quality": (["highest_rating", "lowest_rating", "most_reviews"], "product_id", "total_revenue"),
}
PREVIEW_ROWS = 30
PREVIEW_MONTHS = 12


def report_preview(report: DataFrame, metrics: str | list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of one or more metric blocks of a stacked report, by metric, then rank."""
    wanted = [metrics] if isinstance(metrics, str) else metrics
    return report.filter(F.col("metric").isin(wanted)).orderBy("metric", F.col(RANK).asc_nulls_last()).limit(n)


def report_previews(star: dict[str, DataFrame]) -> DataFrame:
    """The ranked blocks of five reports and the first 12 months of the time report, in one table."""
    months = build_report("report_time_sales", star).orderBy("sale_year", "sale_month").limit(PREVIEW_MONTHS)
    nothing = F.lit(None)
    shown = {"report_time_sales": (months, ["sale_year", "sale_month"], nothing, nothing, nothing, F.col("period"), F.col("total_revenue"))}
    for name, (metrics, entity, revenue) in PREVIEWS.items():
        rows = report_preview(build_report(name, star), metrics, PREVIEW_ROWS)
        shown[name] = (rows, ["metric", RANK], F.col("metric"), F.col(RANK), F.col(entity), nothing, F.col(revenue))
    out = None
    for name, (rows, order, metric, rank, entity, period, revenue) in shown.items():
        part = rows.select(
            F.lit(name).alias("report_name"),
            # At most PREVIEW_ROWS rows are left to number.
            F.row_number().over(Window.orderBy(*order)).alias("position"),
            metric.cast("string").alias("metric"), rank.cast("int").alias(RANK), entity.cast("bigint").alias("entity_id"),
            period.cast("string").alias("period"), revenue.alias("revenue"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def report_row_counts(star: dict[str, DataFrame]) -> DataFrame:
    """Row count of each of the six reports built from ``star``."""
    out = None
    for name, df in build_reports(star).items():
        c = df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out
