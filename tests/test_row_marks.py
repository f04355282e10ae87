"""Joining marks to long rows by their places in files: same rows as a join by id, and no row moves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from petledger.operators.row_marks import BITS, join_marks


@pytest.fixture
def stored(spark, scratch_dir):
    """Three files, one of them longer than a bitmap; ids repeat and some are null."""
    path = os.path.join(scratch_dir, "rows")
    key = F.when(F.col("id") % 11 > 0, F.col("id") % 50_000).alias("key")
    for first, last in ((0, 2 * BITS + 5), (70_000, 70_009), (80_000, 80_001)):
        spark.range(first, last, numPartitions=1).select(key, F.concat(F.lit("text "), "id").alias("text")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("shape", ["stored", "some rows", "several made from one", "unstored", "none"])
def test_same_rows_as_a_join_by_id(spark, stored, shape):
    rows = {
        "stored": lambda: stored,
        "some rows": lambda: stored.filter("key % 3 = 1 or key > 49990"),
        "several made from one": lambda: stored.withColumn("key", F.explode(F.array("key", F.col("key") + 1))),
        "unstored": lambda: stored.unionByName(stored),
        "none": lambda: stored.limit(0),
    }[shape]()
    marks = spark.range(60_000).filter("id % 7 < 3").select(F.col("id").alias("key"), (F.col("id") % 7).alias("mark"))
    found, wanted = join_marks(rows, marks, "key", "mark"), rows.join(marks, "key")
    assert found.columns == ["key", "text", "mark"]
    assert found.count() == wanted.count()
    assert found.exceptAll(wanted).isEmpty()
