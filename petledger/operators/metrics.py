"""Report building blocks: ranked top-k, metric stacking, period comparison, correlation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANK = "rank"


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``order`` must end in a unique key so ties resolve the same way every run.
    The limit is planned as a per-partition top-k (``TakeOrderedAndProject``);
    the numbering window then sees at most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(RANK, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, groups: list[str], k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` within each group, with ``rank`` 1..k.

    ``rank <= k`` over a partitioned window becomes a group limit applied
    before the shuffle, so a large group ships at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(RANK, F.row_number().over(w)).filter(F.col(RANK) <= k)


def stack_metrics(columns: list[tuple[str, T.DataType]], blocks: dict[str, DataFrame]) -> DataFrame:
    """Union metric blocks into one table with the given columns.

    Each block is tagged with its metric name; columns it lacks become typed
    nulls and the ones it has are cast to the column's type, so the stacked
    schema never depends on union type widening.
    """
    out = None
    for metric, block in blocks.items():
        present = set(block.columns)
        cols = []
        for name, dtype in columns:
            if name == "metric":
                cols.append(F.lit(metric).alias(name))
            elif name in present:
                cols.append(F.col(name).cast(dtype).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        frame = block.select(*cols)
        out = frame if out is None else out.unionByName(frame)
    return out


def previous_present(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``name`` = ``value`` of the nearest earlier row in ``order`` (null for the first).

    Meant for one row per period (months, quarters, years): the input is
    bounded by the calendar, so one ordered window is the right tool.
    """
    return df.withColumn(name, F.lag(value).over(Window.orderBy(*order)))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is null or zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson correlation from exact integer sums; null for fewer than two rows or zero variance.

    The centred terms such as ``n*sxx - sx*sx`` are computed as 38-digit
    integers, so a zero variance is detected exactly, not by a float threshold.
    """
    big = T.DecimalType(38, 0)
    n_ = n.cast(big)
    vx = n_ * sxx.cast(big) - sx.cast(big) * sx.cast(big)
    vy = n_ * syy.cast(big) - sy.cast(big) * sy.cast(big)
    cxy = n_ * sxy.cast(big) - sx.cast(big) * sy.cast(big)
    return F.when(
        (n >= 2) & (vx > 0) & (vy > 0),
        cxy.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")),
    )


def with_grand_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with column ``name`` = the sum of ``value`` over all its rows.

    The total is a one-row aggregate joined back on a constant key; a single
    row is a proven-small broadcast side.
    """
    total = df.agg(F.sum(value).alias(name)).withColumn("__one", F.lit(1))
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one").drop("__one")
