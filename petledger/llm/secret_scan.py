"""Secrets in document texts, with how widely across the corpus each one is copied.

Patterns find candidate secrets with their places. Every candidate's value is
then counted over the whole corpus: in how many repositories and with how many
owners it stands. A value that many owners share is an example out of some
manual; one that stays with its owner and looks random may still open a door.

Besides the plain kinds, long mixed tokens of unknown format are candidates.
They are too many to report on looks alone, so only those that stay with their
owner become spans.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger.llm.pattern_spans import Pattern, blank_spans, pattern_spans
from petledger.session import Scratch


class Kind(NamedTuple):
    """``pattern`` finds candidates; one counts if ``value`` in it (a group of the pattern) has ``least`` characters."""

    name: str
    pattern: str
    value: int
    least: int


#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings.
KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    Kind("hex", "[0-9a-f]{16,}", 0, 16),
)
#: Tokens with a digit and a letter beyond f, wherever in them, which no plain kind describes.
TOKEN = Kind("token", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9a-f+/_-]*+[A-Zg-z])[A-Za-z0-9+/_-]{20,}+", 0, 20)

#: Least entropy of a live secret, and words that examples are made of.
LIVE_BITS = 2.5
EXAMPLE = r"(?i)example|sample|dummy|placeholder|change.?me|your.?(key|token|secret|pass)|(.)\2{5}|12345678|abcdefgh"
WIDE_OWNERS = 3
PLACEHOLDER = "[SECRET]"


def looks_live(value: Column) -> Column:
    """Whether a secret looks drawn at random: characters as mixed as in a key, and no word that marks an example.

    The mix is the entropy of the characters in bits, which a random key of 12
    characters almost always exceeds.
    """
    letters = F.split(value, "")
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.length(value)
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return (entropy >= LIVE_BITS) & ~value.rlike(EXAMPLE)


def find_secrets(docs: DataFrame, kinds: tuple[Kind, ...], repository: str, owner: str, doc_id: str, text: str, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Two tables: (row, doc_id) for every row of ``docs``, and its spans (row, kind, start, end, live, n_owners, n_repositories)."""
    named = docs.select(
        F.struct(F.col(doc_id).alias("doc_id"), F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner")).alias("from"), text
    )
    rows, found = pattern_spans(named, tuple(Pattern(k.name, k.pattern) for k in kinds), "from", text, scratch)
    rows = rows.select("row", "doc_id.*")
    value = F.lit(None)
    for i, kind in enumerate(kinds):
        inner = F.regexp_extract("match", kind.pattern, kind.value) if kind.value else F.col("match")
        value = F.when(F.col("kind") == i, F.when(F.length(inner) >= kind.least, inner)).otherwise(value)
    spans = scratch.write(
        found.withColumn("value", value).filter("value is not null")
        .join(rows.select("row", "repository", "owner"), "row")
        .select("row", "repository", "owner", "kind", "start", "end", looks_live(F.col("value")).alias("live"), F.sha2("value", 256).alias("value")),
        "secret-spans",
    )
    unknown = lambda name: F.coalesce(F.col(name), F.lit(""))
    owners = (
        spans.select("value", unknown("owner").alias("owner"), unknown("repository").alias("repository"))
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))
    )
    counted = spans.join(scratch.write(owners, "secret-owners"), "value").drop("value", "repository", "owner")
    return rows.select("row", "doc_id"), counted


def secret_spans(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    wide_owners: int = WIDE_OWNERS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, base, added) for every row of ``docs``.

    ``base`` lists the spans (start, kind, end, live, n_owners, n_repositories) of
    ``KINDS``, ``added`` those of mixed tokens that fewer than ``wide_owners``
    owners have and that touch no base span. Places count characters from 0, end
    exclusive; both lists are in order and empty where nothing is found. A null
    text counts as empty; null repositories and owners count as one unnamed one.
    In a corpus without repository names each document stands for its own.
    """
    scratch = Scratch(docs.sparkSession)
    rows, spans = find_secrets(docs, (*KINDS, TOKEN), repository, owner, doc_id, text, scratch)
    token = len(KINDS)
    whole = F.array_sort(F.collect_list(F.struct("start", "kind", "end", "live", "n_owners", "n_repositories")))
    grouped = spans.filter((F.col("kind") < token) | (F.col("n_owners") < wide_owners)).groupBy("row").agg(whole.alias("spans"))
    both = rows.join(grouped, "row", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(grouped.schema["spans"].dataType))
    )
    base = F.filter("spans", lambda x: x["kind"] < token)
    touches = lambda x: F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    return both.withColumn("base", base).select(
        "doc_id", "base", F.filter("spans", lambda x: (x["kind"] == token) & ~touches(x)).alias("added")
    )


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.lit([kind.name for kind in (*KINDS, TOKEN)])
    one = lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, how many are copied widely, and how many look live and stay with their owner."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    of_kind = lambda i: F.size(F.filter("base", lambda x: x["kind"] == i)).cast("long")
    every = F.array_sort(F.concat("base", "added"))
    return found.select(
        "doc_id",
        *[of_kind(i).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS)],
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(every).alias("spans"),
        F.size(F.filter(every, lambda x: x["n_owners"] >= WIDE_OWNERS)).cast("long").alias("n_copied"),
        F.size(F.filter(every, lambda x: (x["n_owners"] < WIDE_OWNERS) & x["live"])).cast("long").alias("n_owner_specific"),
    )


def without_secrets(docs: DataFrame, wide_owners: int = WIDE_OWNERS, text: str = "text") -> DataFrame:
    """``docs`` with a placeholder in place of every secret that fewer than ``wide_owners`` owners have.

    Overlapping secrets get one placeholder. ``n_chars`` follows the new text.
    Rows without an id stay as they are; of rows that repeat an id, one row's
    spans are used for all.
    """
    found = secret_spans(docs.select("doc_id", "source", text), wide_owners=wide_owners, text=text)
    own = F.filter(F.concat("base", "added"), lambda x: x["n_owners"] < wide_owners)
    return blank_spans(docs, found.select("doc_id", own.alias("spans")), PLACEHOLDER, text)
