"""Approximate answers stay within their stated error of brute-force exact answers."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from petledger.plans import approx
from petledger.sources.star import read_table


def test_distinct_buyers_per_country_within_error(spark):
    folder = data_dir("sf0.01")
    got = {r.customer_country: r for r in approx.approx_buyers_per_country(spark, folder).collect()}
    fact = read_table(spark, folder, "fact_sales")
    cust = read_table(spark, folder, "dim_customer")
    exact = fact.join(cust, "customer_id").groupBy("customer_country").agg(
        F.count_distinct("customer_id").alias("b"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[r.customer_country]
        assert g.orders_count == r.n
        assert abs(g.buyers_estimate - r.b) <= 0.05 * r.b + 10


def test_distinct_buyers_per_month_within_error(spark):
    folder = data_dir("sf0.01")
    got = {r.period: r for r in approx.approx_distinct_buyers_per_month(spark, folder).collect()}
    fact = read_table(spark, folder, "fact_sales").filter(F.col("customer_id").isNotNull())
    dates = read_table(spark, folder, "dim_date")
    exact = fact.join(dates, "date_id").groupBy(F.date_format("sale_date", "yyyy-MM").alias("p")).agg(
        F.count_distinct("customer_id").alias("b"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert len(exact) == len(got)
    for r in exact:
        assert got[r.p].orders_count == r.n
        assert abs(got[r.p].buyers_estimate - r.b) <= 0.05 * r.b + 10


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = approx.approx_price_quantiles(spark, folder).collect()
    fact = read_table(spark, folder, "fact_sales").filter(F.col("sale_total_price").isNotNull())
    prod = read_table(spark, folder, "dim_product")
    rows = fact.join(prod, "product_id").select("product_category", F.col("sale_total_price").cast("double").alias("v"))
    by_cat = {}
    for r in rows.collect():
        by_cat.setdefault(r.product_category, []).append(r.v)
    assert len(got) == len(by_cat)
    for g in got:
        values = sorted(by_cat[g.product_category])
        n = len(values)
        assert g.sales == n
        for q, v in [(0.5, g.median_total), (0.9, g.p90_total)]:
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_sample_is_seeded_and_sized(spark):
    folder = data_dir("sf0.1")
    fact = read_table(spark, folder, "fact_sales")
    n = fact.count()
    a = approx.sample_sales(spark, folder, seed=3)
    b = approx.sample_sales(spark, folder, seed=3)
    ids_a = sorted(r.sale_id for r in a.select("sale_id").collect())
    assert ids_a == sorted(r.sale_id for r in b.select("sale_id").collect())
    assert len(set(ids_a)) == len(ids_a)
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(len(ids_a) - 0.01 * n) <= 4 * sd
    assert a.exceptAll(fact).count() == 0
