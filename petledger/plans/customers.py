"""What is known about each customer: history of attributes, documents, retention and the chance to return."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger import schema
from petledger.operators.first_row import first_per_key
from petledger.operators.metrics import ratio, top_k_per_group
from petledger.plans.jobs import raw_feed
from petledger.plans.reports import period_label
from petledger.plans.typing import number_typed_lines
from petledger.session import Scratch, materialize
from petledger.sources.raw import scan_width
from petledger.sources.serving import write_served
from petledger.sources.star import read_table
from petledger.sources.store import serving_store, warehouse


def attribute_history(states: DataFrame, attributes: list[str]) -> DataFrame:
    """Versions of each ``customer_id`` from its states at ``valid_from``, one for each point in time.

    A version begins at the first state and wherever an attribute differs from
    the state before, null being a value; it ends where the next one begins.
    """
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    differs: Column = F.row_number().over(in_time) == 1
    for c in attributes:
        differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(in_time))
    begins = states.withColumn("__differs", differs).filter("__differs")
    return begins.select(
        "customer_id", F.row_number().over(in_time).alias("version"), *attributes, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's attributes in the folder's raw lines, with the period in which it held.

    A customer's lines are first reduced to the last one of each landing time, so
    a busy customer has no more states than there are deliveries.
    """
    raw, scratch, store = raw_feed(spark, folder, spread_small=False), Scratch(spark), warehouse(spark)
    columns = ["sale_customer_id", *schema.CUSTOMER_ATTRS]
    lines = number_typed_lines(raw, scan_width(raw), columns, (schema.FILE_MODIFIED_AT,), scratch)
    known = lines.filter(F.col("sale_customer_id").isNotNull())
    states = first_per_key(known, ["sale_customer_id", schema.FILE_MODIFIED_AT], [F.col(schema.ROW_NUMBER).desc()])
    states = states.withColumnsRenamed({"sale_customer_id": "customer_id", schema.FILE_MODIFIED_AT: "valid_from"})
    store.write(attribute_history(states, schema.CUSTOMER_ATTRS), "customer_history")
    scratch.drop_all()
    return store.read("customer_history")


FAVOURITES = 5


def documents(fact: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per known customer: profile, totals, purchases by month, and the products bought most often.

    The fact is read once and reduced per customer and day and per customer and
    product. Favourites are chosen before they are collected, so a list is never
    longer than it is in the result.
    """
    bought = fact.filter(F.col("customer_id").isNotNull())
    reduced = bought.groupingSets(
        [["customer_id", "date_id"], ["customer_id", "product_id"]], "customer_id", "date_id", "product_id"
    ).agg(
        F.grouping("product_id").alias("by_day"), F.count(F.lit(1)).alias("orders_count"), F.sum("sale_total_price").alias("total_spent")
    )
    reduced = materialize(reduced, "customer-purchases")
    days, pairs = reduced.filter("by_day = 1"), reduced.filter("by_day = 0")
    sums = [F.sum("orders_count").alias("orders_count"), F.sum("total_spent").cast("decimal(22,2)").alias("total_spent")]
    totals = days.groupBy("customer_id").agg(*sums)
    calendar = dates.select("date_id", period_label("sale_year", "sale_month").alias("period"))
    months = days.join(calendar, "date_id").groupBy("customer_id", "period").agg(*sums)
    months = months.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("period", "orders_count", "total_spent"))).alias("months"))
    named = pairs.join(products.filter(F.col("product_id").isNotNull()).select("product_id", "product_name"), "product_id")
    best = top_k_per_group(named, ["customer_id"], FAVOURITES, [F.col("orders_count").desc(), F.col("product_id").asc()])
    best = best.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("rank", "product_id", "product_name", "orders_count"))).alias("ranked"))
    profile = customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_email", "customer_country"
    )
    out = profile.join(totals, "customer_id", "left").join(months, "customer_id", "left").join(best, "customer_id", "left")
    favourite = lambda x: F.struct(x["product_id"].alias("product_id"), x["product_name"].alias("product_name"), x["orders_count"].alias("orders_count"))
    empty = lambda c, kind: F.coalesce(c, F.array().cast(kind))
    return out.select(
        *profile.columns, F.coalesce("orders_count", F.lit(0)).alias("orders_count"), "total_spent",
        empty(F.col("months"), "array<struct<period:string,orders_count:bigint,total_spent:decimal(22,2)>>").alias("months"),
        empty(F.transform("ranked", favourite), "array<struct<product_id:bigint,product_name:string,orders_count:bigint>>").alias("top_products"),
    )


def customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One nested document per customer, served as JSON lines for a document database."""
    tables = [read_table(spark, folder, n) for n in ("fact_sales", "dim_customer", "dim_product", "dim_date")]
    found = materialize(documents(*tables), "customer-documents")
    write_served(serving_store(spark), found, "customer_documents")
    return found


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in each later month.

    Sales are reduced per customer and day before they meet the calendar, so each
    customer has at most one row per month when cohorts are found.
    """
    fact, dates = read_table(spark, folder, "fact_sales"), read_table(spark, folder, "dim_date")
    sold = fact.filter(F.col("customer_id").isNotNull() & F.col("date_id").isNotNull())
    days = sold.groupBy("customer_id", "date_id").agg(F.sum("sale_total_price").alias("revenue"))
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    months = days.join(dates.select("date_id", month.alias("month")), "date_id").groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue"))
    months = months.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    cells = months.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("first"))
    label = F.format_string("%04d-%02d", F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"))
    return cells.select(
        label.alias("cohort"), F.col("months_since").cast("int").alias("months_since"), size.alias("cohort_size"), "buyers", ratio(F.col("buyers"), size).alias("retention"), "revenue"
    )


RETURN_DAYS = 90
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ["since_last", "known_for", "days", "orders", "pace", *[f"days_in_{n}" for n in RECENT_DAYS]]


def buying_habits(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with sales up to ``as_of``: last sale, orders, and what its return is judged by."""
    ago = F.datediff(F.lit(as_of), "sale_date")
    per = days.filter(ago >= 0).groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale_date"), F.sum("orders").alias("orders_count"), F.min(ago).alias("last"), F.max(ago).alias("first"),
        F.count(F.lit(1)).alias("buying_days"), *[F.count(F.when(ago < n, 1)).alias(f"recent_{n}") for n in RECENT_DAYS],
    )
    return per.select(
        "customer_id", "last_sale_date", "orders_count",
        F.log1p("last").alias("since_last"), F.log1p("first").alias("known_for"), F.log1p("buying_days").alias("days"), F.log1p("orders_count").alias("orders"),
        (F.col("buying_days") / (F.col("first") + RETURN_DAYS)).alias("pace"), *[F.log1p(f"recent_{n}").alias(f"days_in_{n}") for n in RECENT_DAYS],
    )


def return_chances(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Chance of each customer to buy in the :data:`RETURN_DAYS` after ``as_of``; ``days`` has its orders by sale date.

    A logistic regression learns from the same span before ``as_of``: what
    customers had done until then, and whether they bought in it. Where no
    customer is old enough to learn from, or all of them did the same, everyone
    gets the smoothed share of those who bought.
    """
    before = as_of - dt.timedelta(days=RETURN_DAYS)
    came = days.filter((F.col("sale_date") > F.lit(before)) & (F.col("sale_date") <= F.lit(as_of))).select("customer_id").distinct()
    past = buying_habits(days, before).join(came.withColumn("came", F.lit(1.0)), "customer_id", "left").na.fill(0.0, ["came"])
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = materialize(past.select("came", *FEATURES), "past-habits")
    seen = past.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("came"), F.lit(0.0)).alias("came")).first()
    now = buying_habits(days, as_of)
    if 0 < seen["came"] < seen["n"]:
        model = LogisticRegression(labelCol="came", regParam=1e-3).fit(assemble.transform(past))
        scored = model.transform(assemble.transform(now)).withColumn("return_chance", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("return_chance", F.lit((seen["came"] + 1) / (seen["n"] + 2)))
    return scored.select("customer_id", "last_sale_date", "orders_count", "return_chance")


def customer_return_chance(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Chance of every customer to buy again within 90 days of ``as_of``, by default the day of the latest sale."""
    fact, dates = read_table(spark, folder, "fact_sales"), read_table(spark, folder, "dim_date")
    sold = fact.filter(F.col("customer_id").isNotNull() & F.col("date_id").isNotNull())
    days = sold.groupBy("customer_id", "date_id").agg(F.count(F.lit(1)).alias("orders")).join(dates.select("date_id", "sale_date"), "date_id")
    days = materialize(days.groupBy("customer_id", "sale_date").agg(F.sum("orders").alias("orders")), "customer-days")
    if as_of is None:
        # All sales count here, those without a customer too.
        used = fact.select("date_id").distinct()
        as_of = dates.join(used, "date_id", "left_semi").agg(F.max("sale_date").alias("last")).first()["last"] or dt.date(1970, 1, 1)
    return return_chances(days, as_of)
