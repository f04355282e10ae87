"""Fingerprints of edited texts against a plain version. Texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from petledger.llm import fingerprints


def shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edited_texts_meet_the_next_document(spark):
    pick = random.Random(12)
    words = ["Un", "été", "b", "c-d", "EE", "f,", "😀", "gg", "hh"]
    texts = [" ".join(pick.choices(words, k=pick.choice([0, 1, 3, 40, 200]))) for _ in range(70)]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(500, texts[9], "x"), (501, None, "x"), (502, texts[9], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(6)
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    for here, following in zip(order, order[1:] + order[:1]):
        own, after, r = here[1] or "", following[1] or "", got[here[0]]
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(r["near_edited"] - jaccard(own, edited)) < 0.25 and abs(r["near_next"] - jaccard(own, after)) < 0.25
    assert got[500]["fingerprint"] == got[502]["fingerprint"] == got[27]["fingerprint"]
    single = fingerprints.edited_fingerprints(docs.filter("doc_id = 27")).collect()
    assert len(single) == 1 and single[0]["near_next"] == 1
    assert fingerprints.edited_fingerprints(docs.limit(0)).count() == 0


def test_likeness_follows_jaccard_similarity():
    pick, errors = random.Random(1), []
    for share in (0.0, 0.02, 0.1, 0.5):
        words = [str(pick.random()) for _ in range(900)]
        other = [w if pick.random() > share else "new" for w in words]
        a, b = " ".join(words).encode(), " ".join(other).encode()
        both = fingerprints.shorten(fingerprints.signatures(np.frombuffer(a + b, np.uint8), np.array([0, len(a), len(a) + len(b)])))
        errors.append(abs(fingerprints.likeness(both[0], both[1]) - jaccard(a.decode(), b.decode())))
    assert max(errors) < 0.15


def test_similar_texts_share_a_class(spark):
    pick = random.Random(4)
    rows = []
    for group in range(40):
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.choice([30, 120, 400]))]
        for _ in range(pick.choice([1, 2, 3, 30])):
            changed = list(words)
            for _ in range(pick.randrange(0, 1 + len(words) // 100)):
                changed[pick.randrange(len(words))] = "other"
            rows.append((len(rows), " ".join(changed)))
    rows += [(9000, None), (9001, " . "), (9002, "two words"), (9003, "Two, words"), (5, rows[5][1]), (None, rows[7][1]), (None, "nobody's text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    prints = fingerprints.edited_fingerprints(docs).selectExpr("doc_id", "fingerprint", "xxhash64(fingerprint) as node")
    got = prints.join(fingerprints.similar_classes(docs, prints), "node", "left").selectExpr("doc_id", "coalesce(class_id, doc_id) as class_id")
    found = {r["doc_id"]: r["class_id"] for r in got.collect() if r["doc_id"] is not None}
    named = dict(r for r in rows if r[0] is not None)
    root = {i: i for i in named}
    for i in sorted(named):
        for j in sorted(named):
            if j < i and root[i] != root[j] and jaccard(named[i] or "", named[j] or "") >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert found == root
    assert fingerprints.similar_classes(docs.limit(0), prints.limit(0)).count() == 0


def test_pairs_in_a_large_group_of_less_similar_texts_share_a_class(spark):
    pick = random.Random(6)
    template, new = [f"t{i}" for i in range(200)], iter(range(10**9))

    def changed(words, n):
        at = pick.randrange(len(words) - n)
        return [*words[:at], *(f"n{next(new)}" for _ in range(n)), *words[at + n :]]

    singles = [changed(changed(template, 8), 8) for _ in range(3000)]
    texts = [" ".join(x) for x in singles] + [" ".join(changed(x, 14)) for x in singles[:600]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    prints = fingerprints.edited_fingerprints(docs).selectExpr("doc_id", "fingerprint", "xxhash64(fingerprint) as node")
    got = prints.join(fingerprints.similar_classes(docs, prints), "node", "left").selectExpr("doc_id", "coalesce(class_id, doc_id) as class_id")
    found = {r["doc_id"]: r["class_id"] for r in got.collect()}
    similar = [i for i in range(600) if jaccard(texts[i], texts[3000 + i]) >= 0.8]
    assert len(similar) > 500
    assert [i for i in similar if found[i] != found[3000 + i]] == []
    assert len(set(found.values())) > 2000


def test_sketches_never_rule_out_a_similar_pair():
    pick = np.random.default_rng(5)
    for size in (1, 7, 90, 127, 128, 700, 5000):
        one = np.unique(pick.integers(0, 1 << 32, size, dtype=np.uint32))
        for kept in (1.0, 0.95, 0.9, 0.85, 0.7):
            other = np.unique(np.concatenate([one[: round(len(one) * kept)], pick.integers(0, 1 << 32, round(size * (1 - kept)), dtype=np.uint32)]))
            common = len(np.intersect1d(one, other))
            (a,), (b,) = (fingerprints._sides([(n, n, len(x), fingerprints.odd_sketch(x))]).values() for n, x in ((1, one), (2, other)))
            passed = sum(len(x) for x, _ in fingerprints.maybe_similar(a, b, 0.8))
            assert passed or common < 0.8 * (len(one) + len(other) - common)
            assert not passed or kept > 0.7 or size < 90
