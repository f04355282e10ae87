"""Sales analytics over the star: periods, categories, customers, sellers, countries and stores.

As in the reports, the fact is reduced per join key before it meets a
dimension wherever the result allows, and only period-sized tables (one row
per month, quarter or year) are ever ordered by a single window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger import schema
from petledger.functions.casts import typed_column, utc_date
from petledger.operators.metrics import (
    previous_present,
    ratio,
    top_k,
    top_k_per_group,
    with_grand_total,
)
from petledger.operators.numbering import number_rows
from petledger.plans.jobs import raw_feed
from petledger.plans.reports import dated_sales, period_label, sales_by
from petledger.session import materialize
from petledger.sources.star import read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def dated_fact(fact: DataFrame, dates: DataFrame, *cols: str) -> DataFrame:
    """Fact rows whose ``date_id`` is in dim_date, with the date columns ``cols`` attached.

    dim_date has one row per calendar day, so it is the small side of this
    join; Spark broadcasts it when its measured size is under the threshold.
    """
    return fact.join(dates.select("date_id", *cols), "date_id")


def quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly totals against the nearest earlier quarter that has sales."""
    fact, dates = _t(spark, folder, "fact_sales", "dim_date")
    q = dated_sales(fact, dates, ["sale_year", "sale_quarter"])
    out = q.select(
        F.format_string("%04d-Q%d", F.col("sale_year"), F.col("sale_quarter")).alias("period"),
        "sale_year", "sale_quarter", "orders_count", "total_quantity",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        ratio(F.col("total_revenue"), F.col("priced_rows")).alias("avg_order_value"),
    )
    out = previous_present(out, ["sale_year", "sale_quarter"], "total_revenue", "previous_period_revenue")
    return out.withColumn("revenue_delta", F.col("total_revenue") - F.col("previous_period_revenue"))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and quantity per month and product category, with the category's share of the month."""
    fact, dates, products = _t(spark, folder, "fact_sales", "dim_date", "dim_product")
    per = (
        fact.filter(F.col("date_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("date_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("sale_quantity").alias("total_quantity"),
            F.sum("sale_total_price").alias("total_revenue"),
        )
    )
    prod = products.filter(F.col("product_id").isNotNull()).select("product_id", "product_category")
    joined = per.join(dates.select("date_id", "sale_year", "sale_month"), "date_id").join(prod, "product_id")
    cells = joined.groupBy("sale_year", "sale_month", "product_category").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    month_total = F.sum("total_revenue").over(Window.partitionBy("sale_year", "sale_month"))
    return cells.select(
        period_label("sale_year", "sale_month").alias("period"),
        "product_category",
        "orders_count",
        "total_quantity",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        ratio(F.col("total_revenue"), month_total).alias("category_share"),
    )


def yearly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and quantity per year and product category, with the category's share of the year.

    The fact is first reduced per (date_id, product_id), so the dimension joins
    see at most one row per day and product however many sales there are.
    """
    fact, dates, products = _t(spark, folder, "fact_sales", "dim_date", "dim_product")
    per = (
        fact.filter(F.col("date_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("date_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("sale_quantity").alias("total_quantity"),
            F.sum("sale_total_price").alias("total_revenue"),
        )
    )
    prod = products.filter(F.col("product_id").isNotNull()).select("product_id", "product_category")
    joined = per.join(dates.select("date_id", "sale_year"), "date_id").join(prod, "product_id")
    cells = joined.groupBy("sale_year", "product_category").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    year_total = F.sum("total_revenue").over(Window.partitionBy("sale_year"))
    return cells.select(
        "sale_year",
        "product_category",
        "orders_count",
        "total_quantity",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        ratio(F.col("total_revenue"), year_total).alias("category_share"),
    )


def year_over_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue against the same month one year earlier."""
    fact, dates = _t(spark, folder, "fact_sales", "dim_date")
    months = dated_sales(fact, dates, ["sale_year", "sale_month"]).select(
        "sale_year", "sale_month", F.col("total_revenue").cast("double").alias("total_revenue")
    )
    # Partitioned by calendar month, each window holds one row per year of that
    # month; the frame is exactly the row one year earlier, if it has sales.
    same_month = Window.partitionBy("sale_month").orderBy("sale_year").rangeBetween(-1, -1)
    out = months.withColumn("last_year_revenue", F.max("total_revenue").over(same_month))
    return out.select(
        "sale_year", "sale_month", "total_revenue", "last_year_revenue",
        F.when(F.col("last_year_revenue") != 0, F.col("total_revenue") / F.col("last_year_revenue") - 1).alias(
            "growth"
        ),
    )


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 products by revenue within each category."""
    fact, products = _t(spark, folder, "fact_sales", "dim_product")
    per = sales_by(fact, "product_id")
    prod = products.filter(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "product_category"
    )
    totals = per.join(prod, "product_id")
    ranked = top_k_per_group(
        totals, ["product_category"], 3, [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()]
    )
    return ranked.select(
        "product_category", "rank", "product_id", "product_name",
        F.col("total_revenue").cast("double").alias("total_revenue"), "total_quantity",
    )


def customer_purchase_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last purchase day, buying days, orders and revenue."""
    fact, dates = _t(spark, folder, "fact_sales", "dim_date")
    per_day = (
        fact.filter(F.col("customer_id").isNotNull() & F.col("date_id").isNotNull())
        .groupBy("customer_id", "date_id")
        .agg(F.count(F.lit(1)).alias("orders_count"), F.sum("sale_total_price").alias("total_revenue"))
    )
    days = per_day.join(dates.select("date_id", "sale_date"), "date_id")
    out = days.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count_distinct("sale_date").alias("buying_days"),
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return out.select(
        "customer_id", "first_sale_date", "last_sale_date",
        F.datediff("last_sale_date", "first_sale_date").alias("span_days"),
        "buying_days", "orders_count", F.col("total_revenue").cast("double").alias("total_revenue"),
    )


def new_and_returning_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: buyers, first-time buyers, returning buyers and first-timers' revenue."""
    fact, dates = _t(spark, folder, "fact_sales", "dim_date")
    monthly = (
        dated_fact(fact.filter(F.col("customer_id").isNotNull()), dates, "sale_year", "sale_month")
        .groupBy("customer_id", "sale_year", "sale_month")
        .agg(F.sum("sale_total_price").alias("revenue"))
        .withColumn("month_index", F.col("sale_year") * 12 + F.col("sale_month"))
    )
    # A customer's window holds one row per month the customer bought in, so it
    # stays small however many sales one customer has.
    first = F.min("month_index").over(Window.partitionBy("customer_id"))
    tagged = monthly.withColumn("is_new", F.col("month_index") == first)
    out = tagged.groupBy("sale_year", "sale_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_buyers"),
        F.sum(F.when(F.col("is_new"), F.col("revenue"))).alias("new_buyer_revenue"),
    )
    return out.select(
        period_label("sale_year", "sale_month").alias("period"), "buyers", "new_buyers",
        (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"),
        F.col("new_buyer_revenue").cast("double").alias("new_buyer_revenue"),
    )


def revenue_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer country and its share of all countries' revenue."""
    fact, customers = _t(spark, folder, "fact_sales", "dim_customer")
    per = sales_by(fact, "customer_id")
    cust = customers.filter(F.col("customer_id").isNotNull()).select("customer_id", "customer_country")
    countries = per.join(cust, "customer_id").groupBy("customer_country").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    # One row per country: written once, so the rows and their grand total come
    # from the same small table and the fact is scanned a single time.
    countries = materialize(countries, "customer_countries")
    shares = with_grand_total(countries, "total_revenue", "grand_revenue")
    return shares.select(
        "customer_country", "buyers", "orders_count",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        ratio(F.col("total_revenue"), F.col("grand_revenue")).alias("revenue_share"),
    )


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 sellers by revenue with their details."""
    fact, sellers = _t(spark, folder, "fact_sales", "dim_seller")
    per = sales_by(fact, "seller_id")
    sel = sellers.filter(F.col("seller_id").isNotNull()).select(
        "seller_id", "seller_first_name", "seller_last_name", "seller_country"
    )
    totals = per.join(sel, "seller_id")
    top = top_k(totals, 10, [F.col("total_revenue").desc_nulls_last(), F.col("seller_id").asc()])
    return top.select(
        "rank", "seller_id", "seller_first_name", "seller_last_name", "seller_country",
        "orders_count", "total_quantity", F.col("total_revenue").cast("double").alias("total_revenue"),
        ratio(F.col("total_revenue"), F.col("priced_rows")).alias("avg_check"),
    )


def seller_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers, sales, revenue, average check and revenue share per seller country.

    The fact is reduced per seller before it meets dim_seller, so the join and
    the country grouping handle one row per seller rather than one per sale.
    The per-country table is written once, as in ``revenue_share_by_country``.
    """
    fact, sellers = _t(spark, folder, "fact_sales", "dim_seller")
    per = sales_by(fact, "seller_id")
    sel = sellers.filter(F.col("seller_id").isNotNull()).select("seller_id", "seller_country")
    countries = per.join(sel, "seller_id").groupBy("seller_country").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("priced_rows").alias("priced_rows"),
    )
    countries = materialize(countries, "seller_countries")
    shares = with_grand_total(countries, "total_revenue", "grand_revenue")
    return shares.select(
        "seller_country", "sellers", "orders_count", "total_quantity",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        ratio(F.col("total_revenue"), F.col("priced_rows")).alias("avg_check"),
        ratio(F.col("total_revenue"), F.col("grand_revenue")).alias("revenue_share"),
    )


def pet_type_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, buyers and spend per customer country and pet type."""
    fact, customers = _t(spark, folder, "fact_sales", "dim_customer")
    per = sales_by(fact, "customer_id").select("customer_id", "orders_count", "total_revenue")
    cust = customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_country", "customer_pet_type"
    )
    out = cust.join(per, "customer_id", "left").groupBy("customer_country", "customer_pet_type").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(F.col("orders_count").isNotNull(), F.col("customer_id"))).alias("buyers"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return out.select(
        "customer_country", "customer_pet_type", "customers", "buyers",
        F.col("total_revenue").cast("double").alias("total_revenue"),
    )


_WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per day of the week, Monday = 1 to Sunday = 7."""
    fact, dates = _t(spark, folder, "fact_sales", "dim_date")
    days = dates.select(
        "date_id", ((F.dayofweek("sale_date") + 5) % 7 + 1).alias("weekday")
    )
    per_day = sales_by(fact, "date_id")
    out = per_day.join(days, "date_id").groupBy("weekday").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("priced_rows").alias("priced_rows"),
    )
    names = F.element_at(F.array(*[F.lit(n) for n in _WEEKDAYS]), F.col("weekday"))
    return out.select(
        "weekday", names.alias("weekday_name"), "orders_count", "total_quantity",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        ratio(F.col("total_revenue"), F.col("priced_rows")).alias("avg_order_value"),
    )


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with running totals overall and within each year."""
    fact, dates = _t(spark, folder, "fact_sales", "dim_date")
    months = dated_sales(fact, dates, ["sale_year", "sale_month"])
    upto = Window.unboundedPreceding, Window.currentRow
    overall = Window.orderBy("sale_year", "sale_month").rowsBetween(*upto)
    in_year = Window.partitionBy("sale_year").orderBy("sale_month").rowsBetween(*upto)
    return months.select(
        period_label("sale_year", "sale_month").alias("period"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.sum("total_revenue").over(overall).cast("double").alias("running_revenue"),
        F.sum("total_revenue").over(in_year).cast("double").alias("year_to_date_revenue"),
    )


def store_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Stores by revenue with cumulative share and the set that makes 80 % of revenue.

    The fact is reduced per store before the join; the ranking and running
    revenue come from range-partitioned numbering, so no single task has to
    order all stores however many there are.
    """
    fact, stores = _t(spark, folder, "fact_sales", "dim_store")
    per = sales_by(fact, "store_id").filter(F.col("total_revenue").isNotNull())
    totals = per.join(stores.select("store_id", "store_name"), "store_id").select(
        "store_id", "store_name", "total_revenue"
    )
    ranked = number_rows(
        totals, [F.col("total_revenue").desc(), F.col("store_id").asc()], "rank",
        running={"total_revenue": "running_revenue"},
    )
    shares = with_grand_total(ranked, "total_revenue", "grand_revenue")
    share = ratio(F.col("running_revenue"), F.col("grand_revenue"))
    share_before = ratio(F.col("running_revenue") - F.col("total_revenue"), F.col("grand_revenue"))
    return shares.select(
        F.col("rank").cast("int").alias("rank"), "store_id", "store_name",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        share.alias("cumulative_share"),
        (F.coalesce(share_before, F.lit(0.0)) < 0.8).alias("in_top_80"),
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue grew with every month in which export files landed.

    Lines are reduced to one row for each pair of months first, so the running
    sums order no more than a few rows for each month.
    """
    month = lambda day: F.date_format(day, "yyyy-MM")
    lines = raw_feed(spark, folder).select(
        month(typed_column("sale_date")).alias("period"),
        month(utc_date(F.col(schema.FILE_MODIFIED_AT))).alias("landed"),
        typed_column("sale_total_price").alias("price"),
    )
    pairs = lines.filter(F.col("period").isNotNull()).groupBy("period", "landed").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,2)").alias("revenue_added")
    )
    so_far = Window.partitionBy("period").orderBy("landed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum("revenue_added").over(so_far).cast("decimal(22,2)")
    return pairs.select(
        "period", "landed", "lines", "revenue_added", known.alias("revenue_known"),
        ratio(known, F.sum("revenue_added").over(Window.partitionBy("period"))).alias("share_known"),
    )
