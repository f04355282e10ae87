"""Restarts: the file loader and the streams lose no line and write none twice."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from petledger import schema
from petledger.plans.jobs import raw_feed
from petledger.sources.store import VersionedStore
from petledger.streaming import feed
from petledger.streaming.incremental import FileLoader


def land_files(spark, folder, landing, files):
    """Write each named export file's lines as its own parquet folder, in the given order."""
    raw = spark.read.parquet(f"{folder}/sale_file_rows.parquet")
    for i, f in enumerate(files):
        raw.filter(F.col(schema.SOURCE_FILE) == f).coalesce(1).write.parquet(os.path.join(landing, f"part{i:03d}"))


def test_loader_restart_loads_each_file_once(spark, scratch_dir):
    raw = raw_feed(spark, data_dir("sf0.001"))
    store = VersionedStore(spark, scratch_dir)
    first = FileLoader(store, files_per_batch=1)
    assert first.load(raw, max_batches=1) == 1
    # A new loader over the same store plays the restarted job.
    again = FileLoader(store, files_per_batch=1)
    again.load(raw)
    assert again.load(raw) == 0
    rows = again.summary(raw).collect()
    assert rows and all(r.lines == r.typed_lines for r in rows)
    assert again.typed_table().count() == raw.count()


def test_a_load_stopped_halfway_keeps_its_finished_batches(spark, scratch_dir, monkeypatch):
    raw = raw_feed(spark, data_dir("sf0.01"))
    files = raw.select(schema.SOURCE_FILE).distinct().count()
    store = VersionedStore(spark, scratch_dir)
    append = store.append

    def stop_at_second(df, name):
        if store.exists(name):
            raise OSError("made up for the test")
        return append(df, name)

    monkeypatch.setattr(store, "append", stop_at_second)
    with pytest.raises(OSError):
        FileLoader(store, files_per_batch=1, batches_per_commit=2).load(raw)
    again = FileLoader(VersionedStore(spark, scratch_dir), files_per_batch=1, batches_per_commit=2)
    assert again.manifest().count() == 2
    assert again.load(raw) == files - 2
    assert all(r.lines == r.typed_lines for r in again.summary(raw).collect())


def test_ingest_stream_restart_equals_one_run(spark, scratch_dir):
    folder = data_dir("sf0.001")
    files = [r[0] for r in spark.read.parquet(f"{folder}/sale_file_rows.parquet")
             .groupBy(schema.SOURCE_FILE).agg(F.min(schema.FILE_MODIFIED_AT).alias("t")).orderBy("t").collect()]
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(scratch_dir, "typed")
    ckpt = os.path.join(scratch_dir, "ckpt")
    half = len(files) // 2
    land_files(spark, folder, landing, files[:half])
    feed.start_ingest(feed.feed_stream(spark, landing, files_per_batch=1), table, ckpt).awaitTermination()
    # Stop, more files land, and the query restarts from its checkpoint.
    for i, f in enumerate(files[half:]):
        spark.read.parquet(f"{folder}/sale_file_rows.parquet").filter(F.col(schema.SOURCE_FILE) == f).coalesce(
            1
        ).write.parquet(os.path.join(landing, f"late{i:03d}"))
    feed.start_ingest(feed.feed_stream(spark, landing, files_per_batch=1), table, ckpt).awaitTermination()
    got = spark.read.parquet(table)
    raw = spark.read.parquet(f"{folder}/sale_file_rows.parquet")
    assert got.count() == raw.count()
    cols = ["id", "sale_customer_id", schema.SOURCE_FILE]
    assert got.groupBy(schema.SOURCE_FILE).count().exceptAll(raw.groupBy(schema.SOURCE_FILE).count()).count() == 0
    assert set(got.columns) >= set(cols)


def test_monthly_stream_state_survives_restart(spark, scratch_dir):
    folder = data_dir("sf0.001")
    files = [r[0] for r in spark.read.parquet(f"{folder}/sale_file_rows.parquet").select(schema.SOURCE_FILE).distinct().collect()]
    landing = os.path.join(scratch_dir, "landing")
    ckpt = os.path.join(scratch_dir, "ckpt")
    store = VersionedStore(spark, os.path.join(scratch_dir, "store"))
    land_files(spark, folder, landing, files[:1])
    feed.start_snapshots(feed.monthly_totals(feed.feed_stream(spark, landing)), store, "m", ckpt).awaitTermination()
    for i, f in enumerate(files[1:]):
        spark.read.parquet(f"{folder}/sale_file_rows.parquet").filter(F.col(schema.SOURCE_FILE) == f).coalesce(
            1
        ).write.parquet(os.path.join(landing, f"late{i:03d}"))
    feed.start_snapshots(feed.monthly_totals(feed.feed_stream(spark, landing)), store, "m", ckpt).awaitTermination()
    one_run = feed.streaming_monthly_revenue(spark, folder)
    a = sorted(tuple(r) for r in store.read("m").collect())
    b = sorted(tuple(r) for r in one_run.collect())
    assert a == b


def test_late_lines_stream_matches_batch_audit(spark, scratch_dir):
    from petledger.plans.quality import late_sale_lines

    folder = data_dir("sf0.001")
    files = [r[0] for r in spark.read.parquet(f"{folder}/sale_file_rows.parquet").select(schema.SOURCE_FILE).distinct().collect()]
    landing = os.path.join(scratch_dir, "landing")
    land_files(spark, folder, landing, files)
    table = os.path.join(scratch_dir, "late")
    feed.start_late_lines(feed.feed_stream(spark, landing, files_per_batch=2), table, os.path.join(scratch_dir, "ck")).awaitTermination()
    streamed = spark.read.parquet(table)
    batch = late_sale_lines(spark, folder).drop(schema.ROW_NUMBER)
    assert streamed.count() == batch.count() > 0
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0
