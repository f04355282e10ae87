"""A table of bits that marks 64-bit keys: small enough for every task, however many keys there are.

Keys may share a bit, so some keys count as marked that aren't. A pass that skips
unmarked keys loses none of the marked ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_keys(keys: DataFrame, key: str, bits: int) -> np.ndarray:
    """The table of 2**``bits`` bits, 32 in a number, for the long column ``key``."""
    place = F.col(key).bitwiseAND((1 << bits) - 1)
    marks = (
        keys.groupBy(F.shiftrightunsigned(place, 5).alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, int(`{key}` & 31))")).alias("marks"))
        .toArrow()
    )
    table = np.zeros(1 << max(bits - 5, 0), dtype=np.uint32)
    table[marks["word"].to_numpy()] = marks["marks"].to_numpy().astype(np.uint32)
    return table


def is_marked(table: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    """Which of ``keys``, unsigned, have their bit set."""
    place = keys & np.uint64((1 << bits) - 1)
    return (table[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
