"""Session-level helpers: where materialised tables live and how they are cut from lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Of the texts that a task hands to Python at a time.
TEXT_BATCH = 4 << 20


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand rows to Python functions in batches of about ``TEXT_BATCH`` bytes.

    Spark's own batches are made for short rows: of texts they take tens of
    megabytes, several times over, outside the executor's heap. The session's
    setting is put back afterwards.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, TEXT_BATCH)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local-mode session with
    no setting gets a fresh folder of its own, since a machine-local folder is
    invisible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="petledger-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one written table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint folder and read it back.

    The result's lineage starts at those files: later actions, and tasks rerun
    after a lost executor, read them instead of recomputing the upstream plan.
    """
    return Scratch(df.sparkSession).write(df, name)


class Scratch:
    """Intermediate tables of one job, in the shared checkpoint folder, dropped when done with.

    Only folders that this object wrote itself can be dropped through it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
        """``df`` written once, with the writer's ``options``, and read back, so that its lineage starts at the files."""
        path = scratch_path(self.spark, name)
        df.write.options(**(options or {})).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._written.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of ``tables``, which this object wrote and nothing reads any more."""
        for table in tables:
            for entry in [e for e in self._written if e[0] is table]:
                where = self.spark._jvm.org.apache.hadoop.fs.Path(entry[1])
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
                self._written.remove(entry)

    def drop_all(self, keep: tuple[DataFrame, ...] = ()) -> None:
        """Delete every table written so far but those in ``keep``."""
        self.drop(*[t for t, _ in list(self._written) if not any(t is k for k in keep)])


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size range-partitioned steps."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
