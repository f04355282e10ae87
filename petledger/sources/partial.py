"""Changes to a few rows of a large stored table that leave its other files as they are."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petledger.sources.store import VersionedStore


def files_holding(store: VersionedStore, name: str, keys: DataFrame, column: str) -> tuple[list[str], list[str]]:
    """Parquet files of table ``name`` with a row whose ``column`` is among ``keys``, and the files without one.

    Only that column is read. A file without rows is in neither list.
    """
    wanted = keys.select(F.col(column).alias("__key")).distinct().withColumn("__hit", F.lit(True))
    rows = store.read(name).select(F.col(column), F.col("_metadata.file_path").alias("__file"))
    # One row per file of the table, no more than Spark itself lists to read it.
    found = rows.join(wanted, F.col(column) == F.col("__key"), "left").groupBy("__file").agg(F.max("__hit").alias("hit")).collect()
    return [unquote(r["__file"]) for r in found if r["hit"]], [unquote(r["__file"]) for r in found if not r["hit"]]


def stage_changed(store: VersionedStore, name: str, keys: DataFrame, column: str, change) -> list[str]:
    """Write anew the files that hold ``keys`` in ``column``, their rows passed through ``change``.

    Returns what the table then consists of, ready to be published: the untouched files and the new folder.
    """
    touched, kept = files_holding(store, name, keys, column)
    if not touched:
        return store.current_paths(name)
    rows = store.open(*touched)
    return [*kept, store.stage(change(rows).select(*rows.columns), name)]
