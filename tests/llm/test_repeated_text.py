"""Repeated spans against all word runs of made-up texts."""

from __future__ import annotations

import random
import re

from petledger.llm import repeated_text

WORD = r"[\u3000-\u9fff\uf000-\uffff]|[^\x20\x09-\x0D\u3000-\u9fff\uf000-\uffff]+"


def words(text):
    """(begin, end, word in small letters), each character of a script without spaces being a word."""
    low = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    return [(m.start(), m.end(), low(m[0])) for m in re.finditer(WORD, text or "")]


def earlier_runs(rows, size):
    """For each row, where runs of ``size`` words begin that stand at an earlier place without touching it."""
    first, out = {}, []
    for number, (_, text) in enumerate(rows):
        found, begins = [w for _, _, w in words(text)], []
        for i in range(len(found) - size + 1):
            where = first.setdefault(tuple(found[i : i + size]), (number, i))
            if where[0] < number or where[1] + size <= i:
                begins.append(i)
        out.append(begins)
    return out


def check(spark, rows, least, slack):
    """Spans cover only words of earlier runs, and of longer runs all but ``slack`` words at either end."""
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, begin long").repartition(5)
    spans, checked = {}, 0
    for r in repeated_text.repeated_spans(docs, least).collect():
        assert r["n_words"] >= least and r["first_doc_id"] <= r["doc_id"]
        spans.setdefault(r["doc_id"], []).append((r["begin"], r["end"]))
    long = least + 2 * slack
    for (i, text), begins, sure in zip(rows, earlier_runs(rows, least), earlier_runs(rows, long)):
        found = [any(a <= begin and end <= b for a, b in spans.get(i, ())) for begin, end, _ in words(text)]
        inside = {w for begin in begins for w in range(begin, begin + least)}
        assert all(w in inside for w, hit in enumerate(found) if hit), i
        for begin in sure:
            assert all(found[begin + slack : begin + long - slack]), (i, begin)
            checked += 1
    assert checked > 100


def test_spans_match_all_word_runs(spark):
    pick = random.Random(8)
    vocabulary = [f"{w}{n}" for n in range(60) for w in ("Un", "été", "c.d", "EE", "f,", "g.")] + list("中文字符詞語日本語")
    fresh = lambda n: "".join(pick.choice(vocabulary) + pick.choice(["  ", " ", " ", "\n"]) for _ in range(n))
    passages = [fresh(pick.randrange(30, 90)) for _ in range(12)]
    rows = [(i, "".join(pick.choice([fresh(pick.randrange(1, 40)), pick.choice(passages)]) for _ in range(pick.randrange(0, 6)))) for i in range(80)]
    rows = [(i, t.upper().replace("É", "é") if i % 7 == 0 else t) for i, t in rows] + [(80, None), (81, ""), (82, " \n\t"), (83, "again " * 500)]
    for least in (12, 20):
        check(spark, rows, least, repeated_text.LONG_CLAUSE + 8)
    assert repeated_text.repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_clauses_of_different_documents_are_no_passage(spark):
    clauses = [f"clause {i} says five words," for i in range(6)]
    rows = [(i, f"only here {i}a {i}b. {c} and more {i}c {i}d.") for i, c in enumerate(clauses)] + [(9, " ".join(clauses))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_text.repeated_spans(docs).count() == 0
    assert {r["text"] for r in repeated_text.without_repeats(docs).collect()} == {t for _, t in rows}


def test_passages_cut_at_any_word_are_found(spark):
    pick = random.Random(3)
    fresh = lambda n, every: " ".join(f"w{pick.randrange(10**6)}" + ("," if pick.randrange(every) == 0 else "") for _ in range(n))
    rows, planted = [], []
    for i in range(300):
        whole = fresh(51, pick.choice([4, 9, 1000]))
        planted.append((1000 + i, whole))
        rows += [(i, f"{fresh(15, 9)} {whole} {fresh(15, 9)}"), (1000 + i, f"{fresh(7, 9)} {whole} {fresh(9, 9)}")]
    chinese = "".join(chr(pick.randrange(0x4E00, 0x9FA0)) for _ in range(60))
    rows += [(5000, f"前{chinese}後"), (5001, f"其他{chinese}文字")]
    found = {r["doc_id"]: r["n_words"] for r in repeated_text.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {i for i, _ in planted} | {5001}


def test_later_copies_are_cut_with_their_offsets_kept(spark):
    passage = " ".join(f"word{i}" for i in range(30)) + "."
    rows = [(1, f"é first. {passage} end"), (2, f"Other words. {passage} More here."), (2, "own text"), (None, passage)]
    cut = {(r["doc_id"], r["text"]): r["removed"] for r in repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cut[1, rows[0][1]] is None and cut[None, passage] is None
    assert [tuple(x) for x in cut[2, "Other words.  More here."]] == [(13, 13 + len(passage))]
