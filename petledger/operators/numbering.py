"""Dense 1..N numbering of a DataFrame under a total order, without a global window.

A window with ``orderBy`` and no ``partitionBy`` pulls every row through one
task. Here rows are range-partitioned on the order columns and sorted inside
each partition; each partition then counts its rows (one small row per
partition), a running sum over those counts gives each partition's offset, and
the offsets are broadcast back. The broadcast side has exactly one row per
partition, so its size is bounded by the partition count, not by the data.

The partitioned, sorted rows are written once before they are
counted, so the counts and the in-partition positions come from the same stored
rows, and nothing upstream is computed twice. Rows that tie on every order
column are identical and interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petledger.session import Scratch, shuffle_partitions

_ROW = "__row_in_partition"
_PART = "__partition"
_OFFSET = "__partition_offset"


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str,
    num_partitions: int | None = None,
    running: dict[str, str] | None = None,
    range_by: list[Column] | None = None,
    keep: list[Column] | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add bigint column ``name`` numbering the rows 1..N in ``order``.

    ``order`` must be total (append unique or all-column tie-breaks); rows that
    tie on every order column receive consecutive numbers in arbitrary order.
    ``running`` maps value columns to output columns holding the sum of that
    value over this row and every earlier row; each partition sums its own
    rows and adds the broadcast totals of the partitions before it.

    ``range_by``, the first few columns of ``order``, keeps the range bounds
    short where the order is wide. ``keep`` are the columns of the result, worked
    out before rows are written; by default all of ``df``. With ``scratch``, the
    caller can drop the written rows once it has written the result.
    """
    running = running or {}
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *(range_by or order))
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    # monotonically_increasing_id packs (partition << 33) + index in partition.
    ranged = ranged.withColumn(_ROW, F.col(_ROW) - F.shiftleft(F.col(_PART).cast("bigint"), 33))
    ranged = (scratch or Scratch(df.sparkSession)).write(ranged.select(*keep, _PART, _ROW) if keep else ranged, "numbered")
    totals = ranged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(v).alias(f"__sum_{i}") for i, v in enumerate(running)],
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a window over it is bounded by the partition count.
    offsets = totals.select(
        _PART,
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias(_OFFSET),
        *[F.sum(f"__sum_{i}").over(before).alias(f"__before_{i}") for i in range(len(running))],
    )
    out = ranged.join(F.broadcast(offsets), _PART, "inner").withColumn(
        name, F.col(_OFFSET) + F.col(_ROW) + F.lit(1)
    )
    if running:
        within = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for i, (value, target) in enumerate(running.items()):
            own = F.sum(value).over(within)
            out = out.withColumn(
                target,
                F.when(F.col(f"__before_{i}").isNull(), own).otherwise(
                    F.col(f"__before_{i}") + F.coalesce(own, F.lit(0))
                ),
            )
        out = out.drop(*[f"__before_{i}" for i in range(len(running))])
    return out.drop(_PART, _ROW, _OFFSET)


def dense_ids(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Ids 1..N for rows already unique on ``order`` (a dense rank over distinct keys)."""
    return number_rows(df, order, name)
