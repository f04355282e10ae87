"""The relational warehouse: star tables written and read back, over JDBC or as parquet folders.

With a JDBC URL configured (``petledger.warehouse.jdbc.url``, plus optional
``petledger.warehouse.jdbc.user``/``password``/``driver``), tables go to that
database: written in parallel batches, replaced on each write, and read back
split into ranges of their key so the read is parallel too. Without one, the
warehouse is a :class:`~petledger.sources.store.VersionedStore` of parquet
tables under ``petledger.warehouse.dir``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.sources.store import VersionedStore, warehouse


@dataclass
class JdbcOptions:
    """Connection of a JDBC warehouse; credentials come from configuration, never code."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 10_000
    write_partitions: int | None = None
    rows_per_read: int = 1_000_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> JdbcOptions | None:
        url = spark.conf.get("petledger.warehouse.jdbc.url", None)
        if not url:
            return None
        props = {}
        for key in ("user", "password", "driver"):
            value = spark.conf.get(f"petledger.warehouse.jdbc.{key}", None)
            if value:
                props[key] = value
        return cls(url=url, properties=props)


def write_jdbc(df: DataFrame, table: str, options: JdbcOptions) -> None:
    """Replace ``table`` with ``df``: the table is truncated and refilled, keeping its definition."""
    out = df if options.write_partitions is None else df.coalesce(options.write_partitions)
    (
        out.write.format("jdbc")
        .mode("overwrite")
        .option("url", options.url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(options.batch_size))
        .options(**options.properties)
        .save()
    )


def read_jdbc(spark: SparkSession, table: str, options: JdbcOptions, key: str | None = None) -> DataFrame:
    """Read ``table``; with a numeric ``key``, split the read into ranges of it.

    The bounds are the key's min and max, fetched by a one-row query with the
    row count, which sets the number of ranges; rows outside the bounds
    (including null keys) still land in the first or last range, so every row is
    read once.
    """
    whole = {"url": options.url, **options.properties}
    if key is not None:
        query = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {table}"
        bounds = spark.read.format("jdbc").options(**whole, query=query).load().first()
        whole |= range_options(key, *bounds, options.rows_per_read)
    return spark.read.format("jdbc").options(**whole, dbtable=table).load()


def range_options(key: str, low: int | None, high: int | None, rows: int, rows_per_read: int) -> dict[str, str]:
    """Reader options that split ``low`` to ``high`` into ranges of about ``rows_per_read`` rows; none for a table without keys."""
    if low is None or high is None:
        return {}
    ranges = str(-(-int(rows) // rows_per_read))
    return {"partitionColumn": key, "lowerBound": str(low), "upperBound": str(int(high) + 1), "numPartitions": ranges}


class Warehouse:
    """Writes and reads named tables in the configured warehouse."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.jdbc = JdbcOptions.from_session(spark)
        self.files: VersionedStore | None = None if self.jdbc else warehouse(spark)

    @property
    def kind(self) -> str:
        return "jdbc" if self.jdbc else "parquet"

    def write(self, df: DataFrame, name: str) -> None:
        if self.jdbc:
            write_jdbc(df, name, self.jdbc)
        else:
            self.files.write(df, name)

    def read(self, name: str, key: str | None = None) -> DataFrame:
        if self.jdbc:
            return read_jdbc(self.spark, name, self.jdbc, key)
        return self.files.read(name)


def row_fingerprint(df: DataFrame) -> DataFrame:
    """One row: the row count and two order-free 64-bit hash sums of ``df``.

    Two tables with equal fingerprints hold the same multiset of rows except
    with negligible probability; computing it is a single scan with no
    shuffle, unlike a set difference over every column.
    """
    # Hashes skip nulls, so the null pattern is hashed too.
    cols = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    big = "decimal(38,0)"
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.xxhash64(*cols).cast(big)), F.lit(0).cast(big)).alias("h1"),
        F.coalesce(F.sum(F.xxhash64(F.lit("salt"), *cols).cast(big)), F.lit(0).cast(big)).alias("h2"),
    )
