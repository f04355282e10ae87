"""Labelled training texts, gathered in a bounded number for fitting on the driver."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, columns: tuple[str, ...], encode: Callable[[DataFrame, str, str], DataFrame], sample_rows: int, doc_id: str, text: str
) -> tuple[list[bytes], np.ndarray]:
    """Encoded texts and their 0/1 label columns, of at most ``sample_rows`` labelled ids, chosen by hash.

    ``encode`` turns (docs, doc_id, text) into (doc_id, code). Labels with a null
    are left out; ids labelled twice count as 1 if either does; of documents
    that repeat an id one is used.
    """
    marks = [f"__{i}" for i in range(len(columns))]
    marked = labels.select(F.col("doc_id").alias("__id"), *[F.col(c).cast("int").alias(m) for c, m in zip(columns, marks)]).dropna()
    chosen = marked.groupBy("__id").agg(*[F.max(m).alias(m) for m in marks]).orderBy(F.xxhash64("__id"), "__id").limit(sample_rows)
    texts = docs.select(doc_id, text).join(F.broadcast(chosen.select("__id")), F.col(doc_id) == F.col("__id"), "left_semi")
    codes = encode(texts, doc_id, text).groupBy("doc_id").agg(F.min("code").alias("code"))
    rows = codes.join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).orderBy("doc_id").collect()
    return [bytes(r["code"]) for r in rows], np.array([[r[m] for m in marks] for r in rows], dtype=float).reshape(len(rows), len(marks))
