"""Benchmark overlap against a plain search over every window; texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from petledger.llm import decontamination as decon
from petledger.session import TEXT_BATCH, Scratch, text_batches


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)


def plain(docs, items):
    out = []
    for doc_id, text in docs:
        have, hit, found = words(text), set(), set()
        for item_id, item in items:
            want = words(item)
            size = min(10, len(want))
            windows = {tuple(want[i : i + size]) for i in range(len(want) - size + 1)} if want else set()
            for i in range(len(have) - size + 1):
                if tuple(have[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(have), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


def test_matches_a_plain_search(spark, monkeypatch):
    pick = random.Random(11)
    vocabulary = ["the", "of", "And", "é1", "x", "Straße", "b2"]
    text = lambda n: "".join(pick.choice(vocabulary) + pick.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(pick.choice([4, 10, 11, 40]))) for i in range(30)] + [(100, ""), (101, None), (102, "rare"), (7, "x x")] + [(103, "x b2 é1 x")] * 50
    docs = [(i, text(pick.choice([0, 3, 30, 400]))) for i in range(60)]
    docs += [(100 + i, text(9) + items[i][1].upper() + text(5)) for i in range(20)]
    docs += [(200, None), (201, ""), (202, items[0][1]), (203, items[0][1]), (204, "a rare word"), (204, "a rare word")]
    tables = [spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")]
    for block in (8_000_000, 200):
        monkeypatch.setattr(decon, "BLOCK_CHARS", block)
        got = decon.contaminated_documents(*tables, Scratch(spark)).drop("n_near_items").collect()
        assert sorted(tuple(r) for r in got) == plain(docs, items)


def test_proximity_and_clean_documents(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, "ten nine eight seven one six five four three two"), (2, "one two three"), (3, "so " + item), (None, item)]
    table = spark.createDataFrame([(i, t, "n") for i, t in docs], "doc_id long, text string, n_words string")
    tests = spark.createDataFrame([(5, item)], "item_id long, text string")
    got = {r["doc_id"]: r for r in decon.search_index(decon.positional_index(table), tests).collect()}
    assert [got[i]["items"] for i in (1, 2, 3)] == [[], [], ["5"]]
    assert [got[i]["near_items"] for i in (1, 2, 3)] == [["5"], [], []]
    assert [tuple(x) for x in got[3]["spans"]] == [(1, 11)]
    assert sorted(r["doc_id"] or 0 for r in decon.without_contaminated(table, tests).collect()) == [0, 1, 2]
    assert decon.without_contaminated(table, tests.limit(0)).count() == 4
    assert decon.without_contaminated(table.limit(0), tests).count() == 0


def test_each_large_index_row_has_its_own_page(spark):
    texts = [(i, "a b " * (1 << 20)) for i in range(3)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    scratch = Scratch(spark)
    decon.contaminated_documents(docs, spark.createDataFrame([(1, "c")], "item_id long, text string"), scratch)
    (path,) = [f for table, where in scratch._written if "positional-index" in where for f in table.inputFiles()]
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(path), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
    pages = 0
    for block in reader.getFooter().getBlocks():
        (column,) = [c for c in block.getColumns() if c.getPath().toDotString() == "positions"]
        stats = column.getEncodingStats()
        pages += sum(stats.getNumDataPagesEncodedAs(e) for e in stats.getDataEncodings())
    reader.close()
    assert pages == len(texts)


def test_texts_come_in_small_batches(spark):
    texts = spark.range(200).selectExpr("repeat('made up ', 16384) as text").coalesce(1)
    sizes = lambda batches: (b.from_pydict({"size": [b.nbytes]}) for b in batches)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with text_batches(spark):
        found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 5 * TEXT_BATCH and max(found) < 2 * TEXT_BATCH
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
