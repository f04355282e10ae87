"""Range-partitioned numbering equals a global ordered window, without one partition."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from petledger.operators.numbering import number_rows


def test_numbering_matches_global_window(spark):
    # A skewed key: half the rows share k = 0, with ties broken by v.
    rows = [(0 if i % 2 else i, i % 97, float(i % 13)) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long, v long, x double")
    order = [F.col("k").asc(), F.col("v").asc(), F.col("x").asc()]
    got = number_rows(df, order, "n", running={"x": "running_x"})
    w = Window.orderBy(*order)
    expected = df.select(
        "k", "v", "x", F.row_number().over(w).alias("n"),
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_x"),
    )
    a = sorted((r.n, r.k, r.v, r.x, round(r.running_x, 6)) for r in got.collect())
    b = sorted((r.n, r.k, r.v, r.x, round(r.running_x, 6)) for r in expected.collect())
    # Rows tying on all order columns are identical, so only their numbers may swap.
    assert [r[0] for r in a] == list(range(1, 5001))
    assert [r[1:] for r in a] == [r[1:] for r in b]


def test_numbering_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert number_rows(df, [F.col("k")], "n").count() == 0


def test_lines_without_ids_are_spread_over_ranges(spark):
    """A made-up file whose lines lack ids is still cut into several ranges, and numbered as one ordered table."""
    from petledger import schema
    from petledger.plans.typing import line_order, line_ranges, number_lines

    row = dict.fromkeys(schema.EXPORT_COLUMNS)
    rows = [row | {"customer_email": f"{i % 50:02d}{'x' * 12}{i}", "store_name": str(i), "source_file": "f"} for i in range(2000)]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*schema.EXPORT_COLUMNS, "source_file"]))
    spread = lines.repartitionByRange(8, *line_ranges()).groupBy(F.spark_partition_id()).count()
    assert spread.count() == 8 and spread.agg(F.max("count")).first()[0] < 500
    expected = lines.select("store_name", F.row_number().over(Window.orderBy(*line_order())).alias("n"))
    assert number_lines(lines).select("store_name", F.col(schema.ROW_NUMBER).cast("int")).exceptAll(expected).isEmpty()
