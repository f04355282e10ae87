"""Physical plans: top-k and first-row-per-key stay bounded before their shuffles."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from petledger.operators.first_row import first_per_key
from petledger.operators.metrics import top_k


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_k_is_a_per_partition_top_k(spark):
    df = spark.range(10_000).withColumn("v", F.col("id") % 101)
    p = plan(top_k(df, 10, [F.col("v").desc(), F.col("id").asc()]))
    assert "TakeOrderedAndProject" in p


def test_first_per_key_limits_groups_before_the_shuffle(spark):
    df = spark.range(10_000).withColumn("k", F.col("id") % 3)
    p = plan(first_per_key(df, ["k"], [F.col("id").asc()]))
    assert "WindowGroupLimit" in p
    assert p.index("WindowGroupLimit") < p.rindex("Exchange") or p.count("WindowGroupLimit") >= 2


def test_typed_feed_scan_prunes_columns(spark):
    from conftest import data_dir

    from petledger.plans.jobs import raw_feed

    raw = raw_feed(spark, data_dir("sf0.001")).select("sale_product_id")
    p = plan(raw)
    assert "ReadSchema: struct<sale_product_id:string>" in p


def test_report_filters_reach_the_scan(spark):
    from conftest import data_dir

    from petledger.plans import reports
    from petledger.sources.star import read_table

    folder = data_dir("sf0.001")
    df = reports.report_time_sales(read_table(spark, folder, "fact_sales"), read_table(spark, folder, "dim_date"))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(date_id)]" in p
    assert "ReadSchema: struct<date_id:bigint,sale_quantity:int,sale_total_price:decimal(12,2)>" in p
