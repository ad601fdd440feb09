"""Near-duplicate classes and link counts against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from feedlens.llm import similar
from feedlens.llm.similar import similar_documents
from tests.llm.rows import ODD_TEXTS, documents, prose


def shingle_set(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


def direct(texts):
    """Class and number of links of every text, by comparing all pairs."""
    sets = [shingle_set(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)]
            for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(texts))]
    return {i: (root[i], len(near[i])) for i in range(len(texts))}


def edited(text, edits, seed):
    words, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(1000)}"
    return " ".join(words)


def corpus():
    base = [prose(i, 60 + 40 * i) for i in range(12)]
    passage = prose(99, 60)
    return [*ODD_TEXTS, *base, *base[:4], base[3].upper() + "!", *(edited(base[i], e, e) for i in range(12) for e in range(1, 7)),
            *(f"{prose(200 + i, 150)} {passage} {prose(300 + i, 150)}" for i in range(60)),
            *(edited(base[9], 3, 50 + i) for i in range(90)), "one two three", "One, two three.", "one two three four"]


@pytest.mark.parametrize("limits", [{}, {"bucket": 10, "block": 25}])
def test_equals_comparing_all_pairs(spark, limits):
    texts = corpus()
    got = {r["doc_id"]: (r["class_id"], r["n_links"])
           for r in similar_documents(documents(spark, texts, extra=True).repartition(3), **limits).collect()}
    assert got == direct(texts)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (None, ""), (2, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["class_id"] or 0, r["n_links"]) for r in similar_documents(docs).collect())
    assert got == [(0, 0, 0), (2, 2, 0), (4, 4, 1), (4, 4, 1)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_short_texts_that_share_a_line_in_full_buckets(spark):
    lines = [prose(5000 + i, 8, 10**9) for i in range(250)]
    texts = [text for i, line in enumerate(lines) for text in [line, *(f"{line} own{i}x{j}" for j in range(8))]]
    got = {r["doc_id"]: (r["class_id"], r["n_links"])
           for r in similar_documents(documents(spark, texts), bucket=6).collect()}
    assert got == {9 * i + j: (9 * i, 1 if j else 8) for i in range(250) for j in range(9)}


def test_texts_that_share_a_phrase_are_not_compared(spark, monkeypatch):
    phrase = "read more on our page"  # a line made up for the test
    docs = spark.createDataFrame([(i, f"{phrase} today word{i}") for i in range(60)], "doc_id long, text string")
    compare, compared = similar._exact, []

    def counted(rows, *args):
        compared.append(rows.count())
        return compare(rows, *args)

    monkeypatch.setattr(similar, "_exact", counted)
    assert similar_documents(docs, bucket=10).where("n_links > 0 OR class_id <> doc_id").count() == 0
    assert compared == [0]


def test_texts_are_not_shuffled(spark, monkeypatch):
    compare, plans = similar._exact, []

    def planned(rows, *args):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return compare(rows, *args)

    monkeypatch.setattr(similar, "_exact", planned)
    docs = spark.createDataFrame([(i, prose(i % 5, 40)) for i in range(20)], "doc_id int, text string")
    assert {r["n_links"] for r in similar_documents(docs).collect()} == {3}
    joined = plans[0][plans[0].index("Join"):]
    assert "MapInArrow" in joined  # below the join, only shingles of texts to compare leave the scan


def test_small_sets_differ_in_few_sketch_bits():
    def pair(size, other_size):
        return [(np.array([bits]), np.array([0]), np.array([n])) for bits, n in ((0b111, size), (0, other_size))]

    assert [bool(similar._may_be_similar(*pair(*sizes), 0.8)[0]) for sizes in ((5, 5), (13, 13), (14, 14), (80, 100), (79, 100))] == [
        False, False, True, True, False]
