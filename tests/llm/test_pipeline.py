"""The whole corpus pipeline on planted documents. All texts and secrets are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_does_its_work(spark, tmp_path):
    pick = random.Random(2)
    text = lambda n: " ".join(pick.choice("abcdefghklmnoprstuvw") + str(pick.randrange(3000)) for _ in range(n))
    passage, secret = text(30), "password=kT9vQ2mXw7Lp"
    docs = {i: text(pick.randrange(60, 200)) for i in range(900)}
    toxic, leaks, secrets = range(0, 900, 6), range(1, 60, 6), range(2, 30, 6)
    for i in toxic:
        docs[i] += " grobble snark"
    for i in leaks:
        docs[i] += " " + passage
    for i in secrets:
        docs[i] = f"{docs[i]} {secret}{i}"
    copies = {1000 + i: 3 + 6 * (i % 20) for i in range(60)}
    docs |= {copy: docs[i] for copy, i in copies.items()}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in docs.items()] + [(2000, None, None, None, 0), (2001, "", "en", "s1", 0)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(0, 900, 2)] + [(i, 1, 0) for i in range(1, 900, 4)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("item", passage)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    seen, before = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near duplicates", "benchmark decontamination", "secrets", "source mix"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, before, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = {r["doc_id"]: r["text"] for r in before.collect()}
        if name != "source mix":
            assert before.columns == tables["documents"].columns
    everything = {r[0] for r in rows}
    gone = everything - seen["toxicity"].keys()
    assert gone == set(toxic)
    # The two empty texts are copies of each other.
    assert seen["toxicity"].keys() - seen["near duplicates"].keys() == copies.keys() | {2001}
    assert seen["near duplicates"].keys() - seen["benchmark decontamination"].keys() == set(leaks)
    changed = {i for i, t in seen["secrets"].items() if t != docs.get(i, t)}
    assert changed == set(secrets) and all("[SECRET]" in seen["secrets"][i] for i in changed)
    assert seen["source mix"].keys() <= seen["secrets"].keys() and len(seen["source mix"]) > 300
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen["source mix"])
