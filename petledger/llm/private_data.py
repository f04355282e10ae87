"""Personal data in documents: strict formats, and looser candidates that boosted trees recognise.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers. Two
generous patterns also propose whatever looks like an address or a number, so
spans overlap. What is proposed where a valid strict span stands is known to be
personal data, and what is proposed where a strict format fails its checks (a
card number with a wrong check digit, an IP address with a part of 300) is known
not to be. Gradient-boosted trees learn from form and context to tell personal
data from all else. They don't see the marks that make a format strict, since
these would tell nothing about the proposals without them.

Only proposals that touch no strict span can be added. The chance from which they
are is set on known cases that training left out: strict spans played as if
their format were unknown, and the invalid ones.

Everything here is DataFrame expressions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petledger.llm.pattern_spans import Pattern, blank_spans, pattern_spans
from petledger.session import Scratch

#: Strict formats. A match may only begin where a run of its characters does, which finds the same spans in linear time.
STRICT = (
    Pattern("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Pattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Pattern("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
#: An at sign as people write it to hide an address.
AT_SIGN = r"(?:@|\s?[\[(]at[\])]\s?)"
#: Generous formats: anything around an at sign, and any long group of digits with marks between them.
LOOSE = (
    Pattern("address", r"(?<![^\s<>()\[\]])[^\s@<>()\[\]]++" + AT_SIGN + r"[^\s@<>()\[\]]{3,}+"),
    Pattern("number", r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])"),
)
PRECISION = 0.9
#: Proposals of unknown kind count as other text in training, but little: some of them are what is looked for.
UNKNOWN_WEIGHT = 0.2
CUES = r"(?i)(mail|phone|tel|fax|call|mobile|card|visa|iban|account|contact|ip)\W*$"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends with the right check digit."""
    doubled = lambda x, i: F.when(i % 2 == 1, 2 * x - F.when(x > 4, 9).otherwise(0)).otherwise(x)
    each = F.transform(F.transform(F.split(F.reverse(digits), ""), lambda c: c.try_cast("int")), doubled)
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def is_valid(kind: Column, match: Column) -> Column:
    """The rules that a strict match must also meet: parts up to 255, numbers of digits, check digit."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    small = F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(match, r"\."), lambda part: F.coalesce(F.right(part, F.lit(9)).try_cast("int"), F.lit(0)) <= 255
    )
    return (
        F.when(kind == 0, True)
        .when(kind == 1, small)
        .when(kind == 2, F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False))
        .otherwise(F.length(digits).between(8, 15))
    )


def features(match: Column, before: Column) -> dict[str, Column]:
    """Form of a proposal, an at sign written out counting as one, and the characters before it."""
    match = F.regexp_replace(match, AT_SIGN, "@")
    count = lambda pattern: F.regexp_count(match, F.lit(pattern)).cast("double")
    return {
        "length": F.length(match).cast("double"),
        "digits": count("[0-9]"),
        "letters": count("[A-Za-z]"),
        "dots": count(r"\."),
        "gaps": count(r"[\x20()/-]"),
        "groups": count("[0-9]+"),
        "cue": F.regexp_like(before, F.lit(CUES)).cast("double"),
        "marked": F.regexp_like(before, F.lit(r"[:=(<\"]\s*$")).cast("double"),
    }


def fit_trees(proposals: DataFrame, names: list[str]) -> tuple[GBTClassificationModel | None, float]:
    """Trees that tell ``valid`` proposals from others by ``names``, and the smallest chance that adds few wrong ones.

    At least a share of :data:`PRECISION` of the left-out proposals that are known
    to be ``valid`` or ``invalid`` is right from that chance on. All proposals are
    used, repeated ones once. Those of one form are a single row that weighs as much
    as they do together, so there are far fewer rows than proposals. Without both
    kinds there is nothing to learn and no model.
    """
    scratch = Scratch(proposals.sparkSession)
    different = proposals.groupBy("order").agg(*[F.max(c).alias(c) for c in ("valid", "invalid", *names)])
    held = F.pmod("order", F.lit(4)) == 0
    forms = scratch.write(different.groupBy(held.alias("held"), "valid", "invalid", *names).agg(F.count(F.lit(1)).alias("n")), "proposal-forms")
    counts = {r["valid"]: r["n"] for r in forms.groupBy("valid").agg(F.sum("n").alias("n")).collect()}
    if min(counts.get(True, 0), counts.get(False, 0)) < 10:
        return None, 1.0
    weight = F.col("n") * F.when(F.col("valid") | F.col("invalid"), 1.0).otherwise(UNKNOWN_WEIGHT)
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(
        forms.withColumn("label", F.col("valid").cast("double")).withColumn("weight", weight)
    )
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=3, weightCol="weight").fit(rows.filter("not held"))
    known = model.transform(rows.filter("held and (valid or invalid)"))
    scored = known.groupBy(F.round(vector_to_array("probability")[1], 3).alias("chance")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("valid"), F.col("n")).otherwise(0)).alias("right")
    )
    limit, taken, right = 1.0, 0, 0
    for r in sorted(scored.collect(), key=lambda r: -r["chance"]):
        taken, right = taken + r["n"], right + r["right"]
        if right >= PRECISION * taken:
            limit = max(0.5, r["chance"] - 0.0005)
    return model, limit


def touching(condition: Column) -> Column:
    """Whether a span shares a character with another one of its text for which ``condition`` holds.

    Spans are compared in the order of their starts: of those before, the
    farthest end counts, of those after, the nearest start.
    """
    until = lambda order: Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max(F.when(condition, F.col("end"))).over(until(F.col("start").asc()))
    following = F.min(F.when(condition, F.col("start"))).over(until(F.col("start").desc()))
    return F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))


def private_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, added) for every row of ``docs``: spans (kind, start, end) in order of kind, then start.

    ``base`` holds the strict spans, ``added`` the proposals that the trees take
    for personal data and that touch no base span. Offsets count characters from
    0, end exclusive. A null text counts as empty; both lists are empty where
    nothing is found. Rows that repeat an id are each returned. Other columns
    are not read.
    """
    scratch = Scratch(docs.sparkSession)
    rows, found = pattern_spans(docs, (*STRICT, *LOOSE), doc_id, text, scratch)
    strict = F.col("kind") < len(STRICT)
    # Digits in a row match the card format whatever their number; only as many as a card has can fail as a card.
    valid = is_valid(F.col("kind"), F.col("match"))
    is_case = (F.col("kind") != 2) | F.regexp_count("match", F.lit("[0-9]")).between(16, 19)
    checked = found.withColumn("right", F.when(strict & is_case, valid)).filter(~strict | F.col("right").isNotNull())
    known = features(F.col("match"), F.col("before"))
    spans = scratch.write(
        checked.select(
            "row", "kind", "start", "end", "right", touching(F.col("right")).alias("valid"), touching(~F.col("right")).alias("invalid"),
            F.xxhash64("match", "before").alias("order"), *[F.when(~strict, c).alias(n) for n, c in known.items()],
        ).filter("right is null or right"),  # failed strict matches have served
        "private-spans",
    )
    listed = F.array_sort(F.collect_list(F.struct("kind", "start", "end")))
    proposals = spans.filter("right is null")
    model, limit = fit_trees(proposals.withColumn("invalid", F.expr("invalid and not valid")), list(known))
    chosen = spans.filter("right").select("row", "kind", "start", "end")
    if model is not None:
        scored = model.transform(VectorAssembler(inputCols=list(known), outputCol="features").transform(proposals.filter("not valid")))
        chosen = chosen.unionByName(scored.filter(vector_to_array("probability")[1] >= limit).select("row", "kind", "start", "end"))
    joined = rows.join(chosen.groupBy("row").agg(listed.alias("spans")), "row", "left")
    every = F.coalesce("spans", F.array().cast("array<struct<kind: int, start: bigint, end: bigint>>"))
    of = lambda condition: F.filter(every, condition)
    return joined.select("doc_id", of(lambda x: x["kind"] < len(STRICT)).alias("base"), of(lambda x: x["kind"] >= len(STRICT)).alias("added"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.lit([p.name for p in (*STRICT, *LOOSE)])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by strict kind and all spans."""
    found = private_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    of_kind = lambda i: F.size(F.filter("base", lambda x: x["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[of_kind(i).alias(f"n_{p.name}") for i, p in enumerate(STRICT)],
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.concat("base", "added")).alias("spans"),
    )


def redact(docs: DataFrame, placeholder: str = "[PRIVATE]") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced; ``n_chars`` follows the new text.

    Rows without an id stay as they are; of rows that repeat an id, one row's
    spans are used for all.
    """
    found = private_spans(docs.select("doc_id", "text")).select("doc_id", F.concat("base", "added").alias("spans"))
    return blank_spans(docs, found, placeholder)
