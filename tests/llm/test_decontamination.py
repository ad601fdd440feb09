"""Contaminated words against a direct search for every span."""

from __future__ import annotations

import re

from feedlens.llm.decontamination import find_contamination
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(text, items):
    mine, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(mine) - size + 1):
            if tuple(mine[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id).lower() if item_id is not None else "null")
    return len(mine), len(hit), sorted(found)


def test_equals_a_direct_search(spark):
    long = prose(1, 40)
    items = [(1, long), (2, prose(2, 12)), (3, prose(3, 10)), (4, "Rare Short item"), (5, None), (6, "!!"), (7, "a"),
             (8, prose(4, 9)), (10, long), (9, "w1 " * 14), (None, prose(5, 11)), (3, prose(6, 15))]
    cut = long.split()
    texts = [*ODD_TEXTS, *(item for _, item in items), prose(7, 50) + " " + long.upper() + "!" + prose(8, 30),
             " ".join(cut[5:15]), " ".join(cut[5:14]), " ".join(cut[:10] + ["x"] + cut[11:]), "w1 " * 60,
             f"{prose(9, 2000)} RARE, short-item {prose(2, 12)} {' '.join(cut[20:])} {prose(3, 10)}",
             *(" ".join(cut[i:i + 12]) for i in range(28)), *(prose(20 + i, 100, 3) for i in range(4))]
    items.append((11, prose(20, 30, 3)))
    docs = documents(spark, texts, extra=True).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id")
    for r in find_contamination(docs, benchmark).collect():
        assert (r["n_words"], r["n_hit"], r["items"]) == direct(texts[r["doc_id"]], items), texts[r["doc_id"]][:80]
        assert r["n_hit"] == sum(s["end"] - s["start"] for s in r["spans"])


def test_repeated_rows_and_empty_tables(spark):
    item = prose(1, 12)
    docs = spark.createDataFrame([(1, item), (1, "other"), (None, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_hit"]) for r in find_contamination(docs, benchmark).collect())
    assert got == [(0, 12), (1, 0), (1, 12)]
    assert [r["n_hit"] for r in find_contamination(docs, benchmark.limit(0)).collect()] == [0, 0, 0]
    assert find_contamination(docs.limit(0), benchmark).count() == 0
