"""License templates in texts: whole, edited, cut short and absent."""

from __future__ import annotations

import numpy as np

from petledger.llm import licenses


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


def test_alignment_matches_the_full_table():
    pick = np.random.default_rng(1)
    for _ in range(50):
        a, b = (pick.integers(0, 6, n).astype(np.uint64) for n in pick.integers(1, 12, 2))
        count, begin, end = licenses.align(a, b, 0, 12)
        assert count == longest_common(a.tolist(), b.tolist())
        if count:
            assert longest_common(a.tolist(), b[begin : end + 1].tolist()) == count


def test_matches_and_their_places(spark):
    notice = licenses.TEMPLATES[6][1]
    words = notice.split()
    edited = " ".join(words[:12] + ["quite"] + words[13:])
    rows = [
        (1, "é " + notice + " More."), (2, "x\n" + edited.upper()), (3, " ".join(words[: len(words) // 2])), (4, None), (5, ""),
        (6, "Text. Released under the MIT License. Text. Released under the MIT License."), (None, "Licensed under CC BY-NC 4.0."), (8, "plain words " * 40),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, license string")
    got = sorted((r["doc_id"] or 0, r["license"], round(r["coverage"], 2), r["begin"], r["end"]) for r in licenses.license_matches(docs).collect())
    assert [g for g in got if g[0] == 1] == [(1, "GPL-3.0", 1.0, 2, 1 + len(notice))]
    near = [g for g in got if g[0] == 2]
    assert len(near) == 1 and near[0][1] == "GPL-3.0" and 0.9 < near[0][2] < 1 and near[0][3] == 2
    assert [g[:3] for g in got if g[0] == 6] == [(6, "MIT", 1.0)] * 2
    assert [g[:2] for g in got if g[0] == 0] == [(0, "CC-BY-NC-4.0")]
    assert {g[0] for g in got} == {0, 1, 2, 6}
    assert licenses.license_matches(docs.limit(0)).count() == 0


def test_the_best_template_of_each_place_is_reported(spark):
    full = {name: max((t for n, t in licenses.TEMPLATES if n == name), key=len) for name in ("MIT", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1")}
    rows = [
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License.", "GPL-1.0-or-later"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        *((text, name) for name, text in full.items()),
    ]
    docs = spark.createDataFrame([(i, f"Some words. {text} Other words.") for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["license"], r["coverage"], r["end"] - r["begin"]) for r in licenses.license_matches(docs).collect())
    assert [g[:3] for g in got] == [(i, name, 1.0) for i, (_, name) in enumerate(rows)]
    assert all(len(text) - 2 <= g[3] <= len(text) for g, (text, _) in zip(got, rows))


def test_full_texts_keep_their_license_when_words_are_inserted(spark):
    full = {name: max((t for n, t in licenses.TEMPLATES if n == name), key=len) for name in ("BSD-3-Clause", "GPL-2.0", "Apache-2.0", "MIT")}
    rows = []
    for name, text in full.items():
        words = text.split(" ")
        for n in (1, 13, 50, 500):
            rows.append((name, " ".join([*words[: len(words) // 2], *(f"other{i}" for i in range(n)), *words[len(words) // 2 :]])))
        # Made-up page headers every 60 words.
        rows.append((name, " ".join(w + (" Page 7 of the printed handbook" if i % 60 == 59 else "") for i, w in enumerate(words))))
        gone = words[: len(words) // 3] + words[len(words) // 3 + 12 :]
        rows.append((name, " ".join(gone)))
    docs = spark.createDataFrame([(i, f"Some words. {text} Other words.") for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["license"], r["begin"], r["end"], r["coverage"]) for r in licenses.license_matches(docs).collect())
    assert [g[:2] for g in got] == [(i, name) for i, (name, _) in enumerate(rows)]
    assert all(abs(g[2] - 12) <= 2 and abs(g[3] - 12 - len(text)) <= 3 for g, (_, text) in zip(got, rows))
    assert all(g[4] > 0.99 for i, g in enumerate(got) if i % 6 < 5)


def test_a_text_with_many_copies_of_a_notice(spark):
    notice = "Released under the MIT License."
    docs = spark.createDataFrame([(1, f"{notice} Text. " * 3000)], "doc_id long, text string")
    assert licenses.license_matches(docs).filter("license = 'MIT' and coverage = 1").count() == 3000


def test_a_text_that_begins_or_ends_within_a_license(spark):
    words = licenses.TEMPLATES[6][1].split()
    rows = [(1, " ".join(words[3:])), (2, " ".join(words[:-3])), (3, " ".join(words[2:-2]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.license_matches(docs).collect()}
    assert sorted(got) == [1, 2, 3] and {r["license"] for r in got.values()} == {"GPL-3.0"}
    assert all(got[i]["begin"] == 0 and len(text) - 1 <= got[i]["end"] <= len(text) and got[i]["coverage"] < 1 for i, text in rows)
