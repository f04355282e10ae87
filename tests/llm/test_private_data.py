"""Personal data against a plain scan. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.ml.linalg import Vectors

from petledger.llm import private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def plain(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_base_spans_match_a_plain_scan(spark, tmp_path):
    pick = random.Random(9)
    card = lambda: next(c for c in iter(lambda: str(pick.randrange(10**15, 10**16)), None) if luhn(c))
    parts = [
        lambda: "ann.b+c@mail.example.com", lambda: "a@b.c_d@e.f@g.h", lambda: "x@y", lambda: "é ", lambda: "10.0.255.7", lambda: "1.2.3.4.5.6.7.8", lambda: "300.1.1.1",
        lambda: "000255.1.1.01", card, lambda: "-".join(re.findall("....", card())), lambda: "1234567812345678", lambda: "+49 (30) 123-4567", lambda: "+1 2", lambda: "tel ",
        lambda: " ", lambda: ".", lambda: "-", lambda: "\n", lambda: "😀",
    ]
    rows = [(i, "".join(pick.choice(parts)() for _ in range(pick.randrange(0, 16)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "1 " * 30_000), (403, "a" * 50_000), (7, "second +4930123456"), (None, "ann@mail.example")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kind string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = private_data.document_private_data(spark, str(tmp_path)).collect()
    wanted = []
    for i, text in rows:
        spans = plain(text)
        counts = [sum(s.startswith(k + ":") for s in spans) for k in PLAIN]
        wanted.append((i, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(wanted, key=key)
    by_id = {r["doc_id"]: set(r["spans"].split(",")) for r in got}
    assert all(set(plain(t)) <= by_id[i] for i, t in rows if i not in (7, None))


def test_redaction(spark):
    rows = [(1, "é write to ann@mail.example or bob@mail.example.", 48), (2, "nothing here", 12), (3, None, None), (None, "ann@mail.example", 16)]
    clean = {r["doc_id"]: r for r in private_data.redact(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()}
    assert clean[1]["text"].startswith("é write to [PRIVATE] or [PRIVATE]") and clean[1]["n_chars"] == len(clean[1]["text"])
    assert clean[2]["text"] == "nothing here" and clean[3]["text"] is None and clean[None]["text"] == "ann@mail.example"
    assert private_data.redact(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_added_spans_are_mostly_right(spark):
    """Made-up texts: strict contacts and loose ones to be found, and numbers that mean something else."""
    pick = random.Random(12)
    digits = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    name = lambda: "".join(pick.choice("abcdefgh") for _ in range(6))
    local = lambda: f"{digits(pick.randrange(2, 5))} {digits(pick.randrange(5, 9))}"
    strict = [lambda: f"call +{digits(2)} {local()} now", lambda: f"mail {name()}@{name()}.example today"]
    loose = [lambda: f"call 0{digits(2)} {local()} now", lambda: f"mail {name()} [at] {name()}.example today"]
    other = [
        lambda: f"order {digits(12)} sent", lambda: f"on {pick.randrange(10, 29)}.{pick.randrange(10, 13)}.20{digits(2)} we", lambda: f"see 300.{digits(3)}.1.{digits(2)} there",
        lambda: f"sum {digits(4)}/{digits(4)}/{digits(4)} due", lambda: f"room@{digits(2)} at noon",
    ]
    rows, wanted = [], {}
    for i in range(1500):
        text = ""
        for _ in range(3):
            make = pick.choice([strict, strict, loose, other, other])
            part = pick.choice(make)()
            if make is loose:
                at = part.index(" ") + 1
                wanted.setdefault(i, set()).add((len(text) + at, len(text) + part.rindex(" ")))
            text += part + ". "
        rows.append((i, text))
    rows += [(2000 + i, "call +49 30 1234567 now") for i in range(10_000)]
    found = private_data.private_spans(spark.createDataFrame(rows, "doc_id long, text string")).filter("size(added) > 0").collect()
    added = {(r["doc_id"], x["start"], x["end"]) for r in found for x in r["added"]}
    right = {(i, *span) for i, spans in wanted.items() for span in spans}
    assert len(added & right) > 0.8 * len(added) and len(added & right) > 0.3 * len(right)


def test_many_addresses_in_one_text(spark):
    text = " ".join(f"10.{i // 65536}.{i // 256 % 256}.{i % 256}" for i in range(100_000))
    (row,) = private_data.private_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("base").collect()
    assert len(row["base"]) == 100_000 and row["base"][-1]["end"] == len(text)


def test_trees_learn_from_all_proposals(spark):
    """Made-up forms: the valid proposals come after thousands of others in the order of their hashes."""
    proposals = spark.range(9000).selectExpr(
        "id as order", "id >= 6000 as valid", "id < 6000 as invalid", "double(if(id >= 6000, 12, 5) + id % 3) as length", "double(id % 7) as digits"
    )
    model, chance = private_data.fit_trees(proposals.unionByName(proposals), ["length", "digits"])
    assert model is not None and 0.5 <= chance < 1
    assert [model.predict(Vectors.dense([n, 3.0])) for n in (5.0, 7.0, 12.0, 14.0)] == [0, 0, 1, 1]
