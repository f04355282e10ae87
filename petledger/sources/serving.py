"""Serving-store encoding: report rows as JSON lines, written per partition and swapped in whole.

A report row becomes one JSON object whose keys are the report's columns in
order. Nulls are written as ``null`` (Spark's default would drop them),
decimals are turned to doubles first so they are JSON numbers, and text keeps
its non-ASCII characters. Encoding is a column expression, so every executor
encodes and writes its own partitions; no row passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petledger.sources.store import VersionedStore

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _servable(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.DecimalType):
        return F.col(field.name).cast("double").alias(field.name)
    return F.col(field.name)


def json_rows(df: DataFrame) -> DataFrame:
    """One ``row_json`` string per row of ``df``, keys in column order, nulls kept."""
    cols = [_servable(f) for f in df.schema.fields]
    return df.select(F.to_json(F.struct(*cols), _JSON_OPTIONS).alias("row_json"))


def served_schema(df_schema: T.StructType) -> T.StructType:
    """Schema of a report once served: decimals become doubles."""
    return T.StructType(
        [
            T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.DecimalType) else f.dataType)
            for f in df_schema.fields
        ]
    )


def write_served(store: VersionedStore, df: DataFrame, name: str) -> None:
    """Encode ``df`` and publish it as a new version of table ``name``.

    The text writer writes each partition as its own file in parallel; the
    version becomes visible only after the whole job commits, so a retried or
    failed run never leaves a half table or duplicate lines.
    """
    store.publish({name: stage_served(store, df, name)})


def stage_served(store: VersionedStore, df: DataFrame, name: str) -> str:
    """Encode and write ``df`` without publishing it; returns its folder."""
    return store.stage(json_rows(df).withColumnRenamed("row_json", "value"), name, fmt="text")


def read_served(store: VersionedStore, name: str, schema: T.StructType) -> DataFrame:
    """Parse the newest version of served table ``name`` back into ``schema`` columns."""
    return parse_served(store.read(name), schema)


def parse_served(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Served lines as the columns of ``schema``."""
    parsed = lines.select(F.from_json(F.col("value"), schema).alias("r"))
    return parsed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields])
