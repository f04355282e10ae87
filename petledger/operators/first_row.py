"""First row per key under an order: the "first line wins" rule of every dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__first_rank"


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per distinct ``keys`` (nulls group together): the first row in ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a per-partition
    group limit before the shuffle, so a hot key sends one row per map
    partition across the network, not all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)
