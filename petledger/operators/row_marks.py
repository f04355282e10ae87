"""Join long rows with a value by id, without moving the rows.

A join by id sends both sides over the network once the list of ids is too long
to be sent to every task. Rows with whole texts are far larger than any list of
their ids. Here only ids are joined; the outcome is put down as bits by the
rows' places in their Parquet files, and those few bytes are sent to the tasks
that read the files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petledger.session import Scratch

#: Places in one bitmap, as many as ``bitmap_construct_agg`` takes.
BITS = 32768

PLACE = ["__file", "__part", "__bit"]


def with_places(rows: DataFrame) -> DataFrame:
    """``rows`` of Parquet files with their file, the bitmap in it and the bit in that."""
    row = F.col("_metadata.row_index")
    return rows.withColumns(dict(zip(PLACE, (F.col("_metadata.file_path"), F.floor(row / BITS), F.pmod(row, F.lit(BITS))))))


def placed_rows(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows`` with columns for their places in Parquet files, which no two of them share.

    Rows that aren't read from such files, or of which several were made from a stored one, are written first.
    """
    try:
        placed = with_places(rows)
        places = placed.groupBy("__file", "__part").agg(F.count(F.lit(1)).alias("rows"), F.bitmap_construct_agg("__bit").alias("bits"))
        if places.filter(F.bitmap_count("bits") != F.col("rows")).isEmpty():
            return placed
    except AnalysisException:  # no files, so no places
        pass
    return with_places(scratch.write(rows, "placed-rows"))


def join_marks(rows: DataFrame, marks: DataFrame, key: str, mark: str) -> DataFrame:
    """Inner join of ``rows`` with ``marks``, which has each ``key`` once and few different values of ``mark``."""
    scratch = Scratch(rows.sparkSession)
    placed = placed_rows(rows, scratch)
    length = F.floor(F.max("__bit") / 8).cast("int") + 1
    bits = placed.select(key, *PLACE).join(marks.select(key, mark), key).groupBy("__file", "__part", mark).agg(
        F.substring(F.bitmap_construct_agg("__bit"), F.lit(1), length).alias("__bits")
    )
    marked = scratch.write(bits.withColumnsRenamed({"__file": "__marked_file", "__part": "__marked_part"}), "row-marks")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(F.col("__bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    here = (F.col("__file") == F.col("__marked_file")) & (F.col("__part") == F.col("__marked_part"))
    is_marked = F.getbit(byte, F.pmod("__bit", F.lit(8)).cast("int")) == 1
    return placed.join(F.broadcast(marked), here & is_marked).select(*rows.columns, mark)
