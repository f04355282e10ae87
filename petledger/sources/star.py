"""The persisted star schema: one parquet table per dimension and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petledger import schema


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All seven star tables of ``folder`` by name."""
    return {name: read_table(spark, folder, name) for name in schema.STAR_TABLES}


def write_star(star: dict[str, DataFrame], folder: str) -> None:
    """Write every star table to ``folder``, replacing each table wholly."""
    for name, df in star.items():
        df.write.mode("overwrite").parquet(table_path(folder, name))
