"""Fast approximate answers: distinct buyers, price quantiles, heavy hitters and a seeded sample.

All use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), which combine per partition before
the shuffle, so their cost and memory per group stay bounded however many
rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.plans.reports import period_label
from petledger.session import materialize
from petledger.sources.star import read_table

# Relative standard deviation asked of HyperLogLog++; 1 % keeps nearly every
# estimate within 5 % of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_buyers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers and exact sales per customer country."""
    fact = read_table(spark, folder, "fact_sales").select("customer_id")
    customers = read_table(spark, folder, "dim_customer").select("customer_id", "customer_country")
    per = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = per.join(customers.filter(F.col("customer_id").isNotNull()), "customer_id")
    return joined.groupBy("customer_country").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("buyers_estimate"),
        F.sum("n").alias("orders_count"),
    )


def approx_distinct_buyers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers and exact sales per month."""
    fact = read_table(spark, folder, "fact_sales").select("date_id", "customer_id")
    dates = read_table(spark, folder, "dim_date").select("date_id", "sale_year", "sale_month")
    rows = fact.filter(F.col("customer_id").isNotNull()).join(dates, "date_id")
    out = rows.groupBy("sale_year", "sale_month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("buyers_estimate"),
        F.count(F.lit(1)).alias("orders_count"),
    )
    return out.select(period_label("sale_year", "sale_month").alias("period"), "buyers_estimate", "orders_count")


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of sale totals per product category."""
    fact = read_table(spark, folder, "fact_sales").select("product_id", "sale_total_price")
    products = read_table(spark, folder, "dim_product").select("product_id", "product_category")
    rows = fact.filter(F.col("sale_total_price").isNotNull()).join(
        products.filter(F.col("product_id").isNotNull()), "product_id"
    )
    q = F.percentile_approx(F.col("sale_total_price").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("product_category").agg(F.count(F.lit(1)).alias("sales"), q.alias("q"))
    return out.select(
        "product_category", "sales", F.col("q")[0].alias("median_total"), F.col("q")[1].alias("p90_total")
    )


def heavy_hitter_products(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Products making at least ``threshold`` of all sales rows, with their counts and shares.

    Counting per product is a partially aggregated ``groupBy``: the shuffle
    carries one row per product per map task, and the counts are exact, so
    the list is exactly the products at or above the threshold.
    """
    fact = read_table(spark, folder, "fact_sales").select("product_id")
    # One row per product, written once: the total and the filter both read it,
    # so the fact is scanned a single time.
    per = materialize(fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product_counts")
    total = per.agg(F.sum("n").alias("total")).withColumn("__one", F.lit(1))
    joined = per.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    hot = joined.filter(F.col("product_id").isNotNull() & (F.col("n") >= F.col("total") * threshold))
    return hot.select(
        "product_id",
        F.col("n").cast("double").alias("sales_estimate"),
        (F.col("n") / F.col("total")).alias("share_estimate"),
    )


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the row's key and the seed, not on how the
    table is split into partitions or which task reads it, so the same seed
    gives the same rows after retries, lost executors or a re-layout.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.filter(u < fraction)


def sample_sales(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded random sample of about ``fraction`` of the sales rows, each kept once, unchanged."""
    return bernoulli_sample(read_table(spark, folder, "fact_sales"), "sale_id", fraction, seed)
