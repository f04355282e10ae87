"""Collocations against a plain count of all phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import Row

from petledger.llm.phrases import chunks_of, collocations


def by_hand(rows, least, most):
    """Every phrase of every piece, counted one by one."""
    times, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            times.update((lang, tuple(found[i : i + k])) for k in range(1, 5) for i in range(len(found) - k + 1))
    frequent = {k: a for k, a in times.items() if len(k[1]) > 1 and a >= least}
    out = {}
    for (lang, phrase), a in frequent.items():
        score, _, left, right = min(
            (2000000 * a // (times[lang, phrase[:k]] + times[lang, phrase[k:]]), k, times[lang, phrase[:k]], times[lang, phrase[k:]])
            for k in range(1, len(phrase))
        )
        inside = any(
            other == lang and len(longer) > len(phrase) and 100 * b >= 80 * a
            and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
            for (other, longer), b in frequent.items()
        )
        if not inside:
            out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, i, p.decode(), -a, left, right, words[lang], -s)
        for lang, found in out.items()
        for i, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)
    }


def made_up_texts():
    random.seed(3)
    vocabulary = ["red", "Blue", "the", "of", "São", "tea", "x\u000b", "naïve", "中文", "a\u0001b", "é"]
    marks = [" ", " ", " ", " ", "\t", "  ", ", ", ". ", "\n", "!"]
    passage = "".join(random.choice(vocabulary) + random.choice(marks) for _ in range(400))
    rows = [("".join(random.choice(vocabulary) + random.choice(marks) for _ in range(random.choice([1, 3, 60, 300]))), random.choice(["en", "fr", None])) for _ in range(120)]
    rows += [(passage[i % 7 :], "en") for i in range(40)]
    return rows + [(None, "en"), ("", None), ("...", "fr"), ("the the " * 3000, "de")]


def test_collocations_match_plain_counts(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([Row(text=t, lang=g, phrase="other", n=1) for t, g in rows]).repartition(4)
    found = collocations(docs, least=30, most=50)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == by_hand(rows, 30, 50)
    assert {tuple(r) for r in collocations(docs, least=30, most=50, bits=5).collect()} == by_hand(rows, 30, 50)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_chunks_of_a_repeated_passage_are_equal():
    random.seed(8)
    words = [f"w{random.randrange(900)}" for _ in range(5000)]
    texts = [" ".join(words), "another start " + " ".join(words)]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    found = [set(), set()]
    own = [0, 0]
    for number, count, chunk in chunks_of(data, np.array([0, len(texts[0]), len(data)])):
        found[number].add(chunk)
        own[number] += count
    assert own == [5000, 5002]
    assert len(found[0] - found[1]) <= 1 and len(found[0]) > 50
