"""The raw sales feed: export files as lines of text plus their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger import schema


SPLITS_IN_RANGE = 8


class MissingExportColumns(ValueError):
    """Raised when a feed lacks export columns the load binds by name."""


def check_export_columns(df: DataFrame) -> DataFrame:
    """Fail unless every export column is present (bound by header name)."""
    missing = [c for c in schema.EXPORT_COLUMNS if c not in df.columns]
    if missing:
        raise MissingExportColumns(f"export columns missing: {', '.join(missing)}")
    return df


def raw_lines(df: DataFrame) -> DataFrame:
    """The export columns as text plus the two lineage columns, in header order."""
    check_export_columns(df)
    cols = [F.col(c).cast("string").alias(c) for c in schema.EXPORT_COLUMNS]
    return df.select(*cols, F.col(schema.SOURCE_FILE), F.col(schema.FILE_MODIFIED_AT))


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame read as fewer partitions than the cluster has cores.

    A feed landed as one large file (or one row group) is read by one task;
    every per-line step after it would run on one core. Large feeds read as
    many partitions already and pass through unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def scan_width(df: DataFrame) -> int:
    """Ranges to split a scanned feed into: one for every few input splits, at least the shuffle width.

    Input splits are sized by ``spark.sql.files.maxPartitionBytes``, so ranges
    keep about a gigabyte each however large the feed grows, and the shuffle
    has far fewer blocks than with a range for each split. Meant for a plain
    scan (no shuffle below it).
    """
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, df.rdd.getNumPartitions() // SPLITS_IN_RANGE)


def read_feed(spark: SparkSession, path: str, spread_small: bool = True) -> DataFrame:
    """Read a feed already landed as a table (parquet) with its lineage columns.

    Callers that range-partition the lines next (numbering) pass
    ``spread_small=False``: that shuffle spreads the lines already.
    """
    lines = raw_lines(spark.read.parquet(path))
    return spread(lines) if spread_small else lines


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read export CSV files (a folder or glob) as text, binding columns by header name.

    No schema is imposed, so column order in the files does not matter. A
    multi-line CSV file cannot be split, so each file is read by one task and
    parallelism comes from the number of files.
    """
    df = (
        spark.read.option("header", "true")
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .csv(path)
    )
    check_export_columns(df)
    return raw_lines(
        df.withColumn(schema.SOURCE_FILE, F.col("_metadata.file_path")).withColumn(
            schema.FILE_MODIFIED_AT, F.col("_metadata.file_modification_time")
        )
    )
