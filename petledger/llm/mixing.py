"""Mix sources to target sizes by balanced sampling of whole documents.

Every source gets a target in words. A document is taken once or twice for
certain, or with a probability between 0 and 1, so that its source's expected
words equal the target. The probabilities are then settled by the cube method:
they move along directions that leave both the number of documents and the
number of words unchanged, until each has reached 0 or 1. With two totals to
keep, any three open documents allow such a move, so at most two stay open.

A source is settled in blocks of bounded size side by side. The few documents
that blocks leave open are settled again together, until one block is left. Of
that block a few documents of all sizes wait for the landing, in which every way
to take them is weighed and the one nearest to the expected words is chosen.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.operators.numbering import number_rows
from petledger.operators.row_marks import join_marks
from petledger.session import Scratch

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
BLOCK_ROWS = 2048
LANDING = 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``sources`` (source, source_size) with column ``target``.

    Sources in order of code points, null last, weigh ``weights`` in turn and
    divide ``share`` of all words. A target stops at ``most`` times its source's
    size; what is over is divided again by weight among the others.
    """
    scratch = Scratch(sources.sparkSession)
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "__number")
    weight = F.element_at(F.lit(list(weights)), (F.pmod(F.col("__number") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = scratch.write(numbered.withColumn("__weight", weight), "weighed-sources")
    limit = most * F.col("source_size")
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        is_full = limit <= level * F.col("__weight")
        now = weighed.agg(
            F.coalesce(F.sum(F.when(is_full, 1)), F.lit(0)).alias("full"),
            F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0)).alias("given"),
            F.coalesce(F.sum(F.when(~is_full, F.col("__weight"))), F.lit(0)).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            break
        full, level = now["full"], (total - now["given"]) / now["open"]
    target = F.least(limit.cast("double"), F.lit(float(level)) * F.col("__weight"))
    return weighed.withColumn("target", target).drop("__number", "__weight")


def settle(sizes: list[int], share: float | list[float], pick: random.Random, last: bool) -> list[float]:
    """Move inclusion probabilities to 0 or 1, keeping their sum and their sum weighted by size.

    At most two stay in between; with ``last`` those are settled by ``land``,
    together with some units of all sizes that were left out for it.
    """
    chance = list(share) if isinstance(share, list) else [share] * len(sizes)
    expected = sum(c * s for c, s in zip(chance, sizes))
    waiting = [i for i, c in enumerate(chance) if 0 < c < 1]
    landing = set(waiting[:: -(-len(waiting) // LANDING)]) if last and waiting else set()
    active: list[int] = []
    for unit in waiting:
        if unit in landing:
            continue
        active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = (sizes[i] for i in active)
        move = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        up = min((1 - chance[i]) / m if m > 0 else chance[i] / -m for i, m in zip(active, move) if m)
        down = min(chance[i] / m if m > 0 else (1 - chance[i]) / -m for i, m in zip(active, move) if m)
        step = up if pick.random() * (up + down) < down else -down
        for i, m in zip(active, move):
            chance[i] += step * m
            if chance[i] < 1e-9 or chance[i] > 1 - 1e-9:
                chance[i] = float(round(chance[i]))
        active = [i for i in active if 0 < chance[i] < 1]
    if last:
        few = sorted(landing.union(active))
        open_words = expected - sum(c * s for i, (c, s) in enumerate(zip(chance, sizes)) if i not in few)
        for i, taken in zip(few, land([sizes[i] for i in few], sum(chance[i] for i in few), open_words)):
            chance[i] = taken
    return chance


def land(sizes: list[int], number: float, words: float) -> list[float]:
    """The choice among a few units that comes nearest to ``words``, of those within one of the expected ``number``."""
    ways = (np.arange(1 << len(sizes))[:, None] >> np.arange(len(sizes))) & 1
    ways = ways[np.abs(ways.sum(axis=1) - number) <= 1]
    return ways[np.argmin(np.abs(ways @ np.array(sizes, dtype=float) - words))].astype(float).tolist()


def _settle_block(block: pd.DataFrame) -> pd.DataFrame:
    """One block of one source, largest documents first, so that small ones stay open."""
    block = block.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable", ignore_index=True)
    pick = random.Random(int(block["order"].iloc[0]))
    last = bool(block["blocks"].iloc[0] == 1)
    return block.assign(chance=settle(block["size"].tolist(), block["chance"].tolist(), pick, last))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST,
    block_rows: int = BLOCK_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 7,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of ``docs``.

    ``size`` counts words (0 for null and empty texts), ``copies`` says how many
    times the mix reads the document, ``taken`` how many words that is. Null is
    a source of its own. Reruns agree; rows that repeat an id are sampled one by
    one. A source without words has target 0 and is not taken.
    """
    scratch = Scratch(docs.sparkSession)
    sizes = scratch.write(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = scratch.write(source_targets(sources, weights, share, most), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (
        sizes.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
        .drop("__source")
        .withColumn("certain", F.floor(rate + 1e-12))
        .withColumn("chance", F.greatest(F.lit(0.0), rate - F.col("certain")))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    )
    current, settled = scratch.write(planned, "mixing-plan"), []
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    settled.append(current.filter(~is_open))
    while True:
        waiting = current.filter(is_open)
        counts = scratch.write(
            waiting.groupBy(F.col("source").alias("__source")).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks")), "mixing-blocks"
        )
        if not counts.limit(1).count():
            break
        dealt = waiting.join(counts, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
        dealt = dealt.withColumn("block", F.pmod("order", "blocks"))
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
        current = scratch.write(dealt.groupBy("source", "block").applyInPandas(_settle_block, kinds).drop("blocks", "block"), "mixing-plan")
        settled.append(current.filter(~is_open))
        scratch.drop(counts)
    whole = settled[0]
    for part in settled[1:]:
        whole = whole.unionByName(part)
    copies = (F.col("certain") + F.round("chance")).cast("long")
    return whole.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: words each one contributes, beside its source's size and target."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, with column ``copies``: how many times it reads each.

    Rows that repeat an id are taken as often as the first of them; rows without an id aren't taken.
    """
    mix = mix_sources(docs, **options).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return join_marks(docs.drop("copies"), mix, "doc_id", "copies")
