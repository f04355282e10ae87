"""Vectors of many rows at once, as numpy matrices over an Arrow list column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The length that most vectors have, the longer of two equally common ones; 0 without vectors."""
    lengths = vectors.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def finite_rows(column: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the vectors with ``length`` components, all finite and none null, and these vectors as a matrix."""
    fitting = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    at = np.flatnonzero(fitting.to_numpy(zero_copy_only=False))
    values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.float64).reshape(len(at), length)
    good = np.isfinite(values).all(axis=1)
    return at[good], values[good]


def packed(matrix: np.ndarray) -> pa.Array:
    """Each row of ``matrix`` as the bytes of its numbers."""
    width = matrix.shape[1] * matrix.itemsize
    offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * width)
    return pa.BinaryArray.from_buffers(pa.binary(), len(matrix), [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(matrix).tobytes())])


def unpacked(column: pa.Array, dtype: str, length: int) -> np.ndarray:
    """The matrix whose rows :func:`packed` wrote; all rows must have ``length`` numbers."""
    wide = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = (column.buffers()[2] or b"")[int(offsets[0]) : int(offsets[-1])] if len(column) else b""
    return np.frombuffer(data, dtype=dtype).reshape(len(column), length)
