"""Versioned table folders: every write is a new version, published only once complete.

A table lives under ``<root>/<name>/``. A write goes to a fresh version folder
through Spark's own commit protocol (task attempts that fail or are retried
leave nothing behind), and only after that job succeeds is the version
published by one small marker file under ``<root>/_published``. One marker can
replace some tables and append to others, which then change together.
Readers take the newest published version, so a table is swapped in whole: a
failed or repeated write never shows half a table or duplicate rows, and
nothing already written is deleted.

A version is a list of folders or files, so a change to a small part of a large
table writes that part anew and lists the untouched files again. Existing parquet
folders can be adopted as a table without copying them. One writer at a time may
change a table; readers need no lock.

Readers list the markers' names and open only the newest ones. Data that no
current version uses stays until an administrator deletes it:
:meth:`VersionedStore.superseded` names it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger.session import checkpoint_root

_PUBLISHED = "_published"
_MARKER = "version string, name string, paths array<string>, mode string, format string"
#: Markers opened first when looking for a table; each further look opens four times as many.
NEWEST_MARKERS = 16


class TableNotFound(LookupError):
    """Raised when a table has no published version."""


class Version(NamedTuple):
    """What a table consists of: folders or files, all in one format."""

    paths: list[str]
    fmt: str


class VersionedStore:
    """A folder of named tables, in one file format (parquet or JSON lines) unless told otherwise."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        if fmt not in ("parquet", "text"):
            raise ValueError(f"unsupported format {fmt}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        # Tables this object replaced itself, so reading them back needs no listing of the markers.
        self._known: dict[str, Version] = {}

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(
        self, replaced: Mapping[str, str | list[str]], appended: Mapping[str, str] | None = None, formats: Mapping[str, str] | None = None
    ) -> str:
        """Make written folders, by table name, visible to readers all at once; returns the version.

        Tables in ``replaced`` then consist of the folders or files given, and tables in
        ``appended`` have one folder more. ``formats`` names tables in another format than the store's.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        fmt = lambda name: (formats or {}).get(name, self.fmt)
        whole = {name: [paths] if isinstance(paths, str) else list(paths) for name, paths in replaced.items()}
        rows = [(version, n, paths, "replace", fmt(n)) for n, paths in whole.items()]
        rows += [(version, n, [path], "append", fmt(n)) for n, path in (appended or {}).items()]
        marker = self.spark.createDataFrame(rows, _MARKER)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/{_PUBLISHED}/{version}")
        self._known |= {n: Version(paths, fmt(n)) for n, paths in whole.items()}
        for name, path in (appended or {}).items():
            if name in self._known:
                self._known[name].paths.append(path)
        return version

    def stage(self, df: DataFrame, name: str, fmt: str | None = None) -> str:
        """Write ``df`` to a new folder for table ``name`` that no reader sees yet; returns the folder."""
        path = f"{self._table(name)}/v={time.time_ns():020d}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if (fmt or self.fmt) == "parquet":
            writer.parquet(path)
        else:
            writer.text(path)
        return path

    def open(self, *paths: str, fmt: str | None = None) -> DataFrame:
        """The rows in written folders, published or not."""
        return self.spark.read.parquet(*paths) if (fmt or self.fmt) == "parquet" else self.spark.read.text(list(paths))

    def write(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as a new whole version of ``name`` and publish it; returns the version."""
        return self.publish({name: self.stage(df, name)})

    def append(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as a new part of ``name``'s current version and publish it."""
        return self.publish({}, {name: self.stage(df, name)})

    def adopt(self, path: str, name: str) -> None:
        """Publish the existing parquet folder ``path`` as a whole version of ``name``, uncopied."""
        self.publish({name: path})

    def _marker_names(self) -> list[str]:
        """Names of all markers, the newest first."""
        try:
            files = self.spark.read.format("binaryFile").load(f"{self.root}/{_PUBLISHED}/*/part-*").select("path").collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted({r["path"].split("/")[-2] for r in files}, reverse=True)

    def _markers(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema(_MARKER).json([f"{self.root}/{_PUBLISHED}/{n}" for n in names])

    def current(self, name: str) -> Version:
        """What ``name`` consists of: its newest whole version and every part appended after it."""
        if name in self._known:
            return Version(list(self._known[name].paths), self._known[name].fmt)
        names, paths, fmt, opened = self._marker_names(), [], self.fmt, NEWEST_MARKERS
        while names:
            rows = self._markers(names[:opened]).filter(F.col("name") == name).orderBy(F.desc("version")).collect()
            for row in rows:
                paths, fmt = row["paths"] + paths, row["format"]
                if row["mode"] == "replace":
                    return Version(paths, fmt)
            names, opened = names[opened:], opened * 4
        if not paths:
            raise TableNotFound(name)
        return Version(paths, fmt)

    def current_paths(self, name: str) -> list[str]:
        """Folders or files that ``name`` consists of."""
        return self.current(name).paths

    def exists(self, name: str) -> bool:
        try:
            self.current(name)
            return True
        except TableNotFound:
            return False

    def read(self, name: str) -> DataFrame:
        """The current contents of ``name``: newest version plus later appended parts."""
        version = self.current(name)
        return self.open(*version.paths, fmt=version.fmt)

    def superseded(self) -> DataFrame:
        """(name, path): everything once published that no current version uses, to be deleted when no reader needs it."""
        names = self._marker_names()
        if not names:
            return self.spark.createDataFrame([], "name string, path string")
        later = Window.partitionBy("name").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
        replaced = F.coalesce(F.max(F.col("mode") == "replace").over(later), F.lit(False))
        parts = self._markers(names).withColumn("old", replaced).select("name", "old", F.explode("paths").alias("path"))
        return parts.groupBy("name", "path").agg(F.min("old").alias("old")).filter("old").select("name", "path")

    def scoped(self, scope: str) -> VersionedStore:
        """A store of the same format in sub-folder ``scope``."""
        return VersionedStore(self.spark, f"{self.root}/{scope}", self.fmt)


def _root(spark: SparkSession, key: str, leaf: str) -> str:
    configured = spark.conf.get(key, None)
    if configured:
        return configured
    return f"{checkpoint_root(spark).rstrip('/')}/{leaf}"


def warehouse(spark: SparkSession) -> VersionedStore:
    """Where typed tables and the star are persisted (``petledger.warehouse.dir``)."""
    return VersionedStore(spark, _root(spark, "petledger.warehouse.dir", "petledger-warehouse"))


def serving_store(spark: SparkSession) -> VersionedStore:
    """Where report tables are served as JSON lines (``petledger.serving.dir``)."""
    return VersionedStore(
        spark, _root(spark, "petledger.serving.dir", "petledger-serving"), fmt="text"
    )
