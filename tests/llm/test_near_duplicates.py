"""SimHash groups against a plain pairwise version on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from petledger.llm import near_duplicates as near
from petledger.session import Scratch


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits, distance):
    label = list(range(len(bits)))
    changed = True
    while changed:
        changed = False
        for i in range(len(bits)):
            for j in range(i):
                if (bits[i] ^ bits[j]).bit_count() <= distance and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def texts():
    pick = random.Random(3)
    words = ["alpha", "Bé", "c1", "d\x1cx", "École", "f", "gg", "ñu", " nb", "i"]
    rows = [None, "", " \t\n", "one", "One", "two words", "ÉCOLE école"]
    for _ in range(25):
        rows.append("\n".join(" ".join(pick.choices(words, k=12)) for _ in range(12)))
    for text in list(rows[7:17]):
        rows += [text, text.upper(), text + " tail", text.replace("gg", "g", 1)]
    return rows


def test_groups_match_the_plain_version(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, bits string")
    got = {r["doc_id"]: r for r in near.near_duplicate_groups(docs).collect()}
    bits = [plain_fingerprint(t) for t in rows]
    assert [got[i]["fingerprint"] for i in range(len(rows))] == [f"{b:016x}" for b in bits]
    assert [got[i]["component_id"] for i in range(len(rows))] == plain_components(bits, 4)


def test_long_texts_are_taken_in_blocks_without_losing_shingles():
    text = " ".join(f"word{i % 977}" for i in range(300_000))
    assert len(text) > 2 * near.BLOCK_BYTES
    assert int.from_bytes(near.fingerprint_bytes(text.encode(), 4)) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [5, 40, 4096])
def test_crowds_of_close_fingerprints_keep_every_link(spark, crowd):
    pick = random.Random(crowd)
    bits = {pick.getrandbits(64) for _ in range(60)}
    for centre in list(bits)[:3]:
        for _ in range(60):
            centre ^= sum(1 << b for b in pick.sample(range(64), pick.choice([1, 2, 4])))
            bits.add(centre)
    bits = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    table = spark.createDataFrame([(b,) for b in bits], "bits long")
    links = near.close_fingerprints(table, 4, 7, crowd, Scratch(spark)).collect()
    mask = (1 << 64) - 1
    assert all(((r["a"] ^ r["b"]) & mask).bit_count() <= 4 for r in links)
    place = {b: i for i, b in enumerate(bits)}
    label = list(range(len(bits)))
    for _ in bits:
        for r in links:
            a, b = place[r["a"]], place[r["b"]]
            label[a] = label[b] = min(label[a], label[b])
    assert label == plain_components([b & mask for b in bits], 4)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e"), (2, "A b c d e"), (2, "A b c d e"), (9, "other words stand here"), (None, "x"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in near.without_near_duplicates(docs).collect()) == [0, 0, 2, 9]
    assert near.without_near_duplicates(docs.limit(0)).count() == 0
