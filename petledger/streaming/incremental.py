"""Restartable batch load of export files in arrival order, each file exactly once.

Files are taken in ``file_modified_at`` order, a fixed number per batch. A few
batches are read together, so that the cluster has enough to do, and committed
together: their typed lines and rejected cells go to fresh folders, then one
manifest part names those folders and the files. The manifest is the only thing
readers trust: the typed table is the union of the folders it lists. A stop
before a commit leaves unlisted folders that nothing reads, and the restarted
load redoes only them; files committed before are skipped. Running the load
again over loaded files adds nothing.
"""

from __future__ import annotations

import time
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger import schema
from petledger.operators.numbering import number_rows
from petledger.plans.jobs import concurrently, raw_feed
from petledger.plans.typing import rejected_cells, type_lines
from petledger.session import materialize
from petledger.sources.store import TableNotFound, VersionedStore, warehouse

MANIFEST = "file_manifest"


class FileLoader:
    """Loads raw export lines into a typed table and a quarantine, one batch of files at a time."""

    def __init__(self, store: VersionedStore, files_per_batch: int = 4, batches_per_commit: int = 16):
        self.store = store
        self.spark = store.spark
        self.files_per_batch = files_per_batch
        self.batches_per_commit = batches_per_commit

    def manifest(self) -> DataFrame | None:
        try:
            return self.store.read(MANIFEST)
        except TableNotFound:
            return None

    def _pending(self, raw: DataFrame) -> DataFrame:
        """Files not in the manifest, with their batch number in arrival order."""
        files = raw.groupBy(schema.SOURCE_FILE).agg(
            F.min(schema.FILE_MODIFIED_AT).alias(schema.FILE_MODIFIED_AT), F.max(schema.FILE_MODIFIED_AT).alias("__latest")
        )
        done = self.manifest()
        if done is not None:
            files = files.join(done.select(schema.SOURCE_FILE), schema.SOURCE_FILE, "left_anti")
        # One row per file; numbering is range-partitioned, so no single task orders them all.
        numbered = number_rows(
            files, [F.col(schema.FILE_MODIFIED_AT).asc(), F.col(schema.SOURCE_FILE).asc()], "__arrival"
        )
        return materialize(
            numbered.withColumn("batch", F.floor((F.col("__arrival") - 1) / self.files_per_batch)).drop(
                "__arrival"
            ),
            "pending-files",
        )

    def load(self, raw: DataFrame, max_batches: int | None = None) -> int:
        """Load pending files in arrival order, ``max_batches`` batches at most. Returns batches loaded."""
        pending = self._pending(raw)
        if max_batches is not None:
            pending = pending.filter(F.col("batch") < max_batches)
        last = pending.agg(F.max("batch").alias("b")).first()["b"]
        if last is None:
            return 0
        for first in range(0, int(last) + 1, self.batches_per_commit):
            self._commit(raw, pending.filter(F.col("batch").between(first, first + self.batches_per_commit - 1)))
        return int(last) + 1

    def _commit(self, raw: DataFrame, files: DataFrame) -> None:
        """Load ``files`` whole and name them in the manifest."""
        # Files arrive in time order, so the scan skips what landed before or after these.
        begin, end = files.agg(F.min(schema.FILE_MODIFIED_AT), F.max("__latest")).first()
        landed = raw.filter(F.col(schema.FILE_MODIFIED_AT).between(F.lit(begin), F.lit(end)))
        lines = landed.join(files.select(schema.SOURCE_FILE), schema.SOURCE_FILE, "left_semi")
        tag = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        typed_path = f"{self.store.root}/typed_lines/part={tag}"
        rejects_path = f"{self.store.root}/quarantine/part={tag}"
        typed = type_lines(lines, keep=(schema.SOURCE_FILE, schema.FILE_MODIFIED_AT))
        # Each of the two has too few tasks to fill a cluster for long.
        concurrently({"typed": partial(typed.write.parquet, typed_path), "rejects": partial(rejected_cells(lines).write.parquet, rejects_path)})
        entry = files.select(
            schema.SOURCE_FILE, schema.FILE_MODIFIED_AT,
            F.lit(typed_path).alias("typed_path"), F.lit(rejects_path).alias("rejects_path"),
        )
        self.store.append(entry, MANIFEST)

    def _parts(self, column: str) -> list[str]:
        done = self.manifest()
        if done is None:
            return []
        # One path per committed batch: bounded by the number of batches, not files or lines.
        return [r[0] for r in done.select(column).distinct().collect()]

    def typed_table(self) -> DataFrame | None:
        parts = self._parts("typed_path")
        return self.spark.read.parquet(*parts) if parts else None

    def quarantine(self) -> DataFrame | None:
        parts = self._parts("rejects_path")
        return self.spark.read.parquet(*parts) if parts else None

    def summary(self, raw: DataFrame) -> DataFrame:
        """Per raw file: lines, typed lines in the table and rejected cells in the quarantine."""
        files = raw.groupBy(schema.SOURCE_FILE).agg(
            F.min(schema.FILE_MODIFIED_AT).alias(schema.FILE_MODIFIED_AT), F.count(F.lit(1)).alias("lines")
        )
        typed = self.typed_table()
        rejects = self.quarantine()
        if typed is not None:
            files = files.join(
                typed.groupBy(schema.SOURCE_FILE).agg(F.count(F.lit(1)).alias("typed_lines")),
                schema.SOURCE_FILE, "left",
            )
        else:
            files = files.withColumn("typed_lines", F.lit(None).cast("bigint"))
        if rejects is not None:
            files = files.join(
                rejects.groupBy(schema.SOURCE_FILE).agg(F.count(F.lit(1)).alias("rejected_cells")),
                schema.SOURCE_FILE, "left",
            )
        else:
            files = files.withColumn("rejected_cells", F.lit(None).cast("bigint"))
        return files.select(
            schema.SOURCE_FILE, schema.FILE_MODIFIED_AT, "lines",
            F.coalesce("typed_lines", F.lit(0)).cast("bigint").alias("typed_lines"),
            F.coalesce("rejected_cells", F.lit(0)).cast("bigint").alias("rejected_cells"),
        )


def incremental_file_load(
    spark: SparkSession, folder: str, store: VersionedStore | None = None, files_per_batch: int = 16
) -> DataFrame:
    """Load the folder's raw feed file batch by file batch; per-file load summary."""
    store = store or warehouse(spark).scoped(f"incremental-{uuid.uuid4().hex}")
    raw = raw_feed(spark, folder)
    loader = FileLoader(store, files_per_batch)
    loader.load(raw)
    return loader.summary(raw)
