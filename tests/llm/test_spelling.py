"""Spelling variants against a comparison of all pairs of words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from feedlens.llm import spelling
from tests.llm.rows import ODD_TEXTS, documents


def counted(texts, misspell_every=97):
    """Occurrences of words, one at a time."""
    total = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in run)
            mark = zlib.crc32(f"{doc_id}:{word}".encode())
            if mark % misspell_every == 0:
                word = word[:mark % len(word)] + word[mark % len(word) + 1:]
            total[word] += 1
    return {w: n for w, n in total.items() if len(w) >= 5}


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants(counts):
    """Every word against every other."""
    words = {w: n for w, n in counts.items() if n >= 3}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 2 * n else None for w, n in words.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    stems = ["".join(draw.choice("abé") for _ in range(draw.randint(4, 9))) for _ in range(300)]
    many = [" ".join(draw.choices(stems, k=200)) for _ in range(60)]
    return [*ODD_TEXTS, *many, "Ünder Éclair éclair ÷÷÷÷÷÷ " * 5, "x" * 3000 + " " + "x" * 2999, "aaaaaaa " * 40 + "aaaaaab " * 16 + "aaaaabb " * 6, *["y" * 400 + " " + "y" * 399] * 4]


def rows_of(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


def test_counts_and_planted_misspellings(spark, texts):
    docs = documents(spark, texts, extra=True)
    for every in (97, 3):
        got = {r["word"]: r["n"] for r in spelling.count_words(docs, every).collect()}
        assert got == counted(texts, every)


@pytest.mark.parametrize("group, block", [(8192, 256), (20, 3)])
def test_variants_equal_those_of_all_pairs(spark, texts, group, block):
    want = variants(counted(texts))
    assert any(form and form != root for form, root, *_ in want.values())
    assert rows_of(spelling.spelling_variants(spelling.count_words(documents(spark, texts), 97), group=group, block=block)) == want


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.count_words(documents(spark, []))).count() == 0
    assert spelling.spelling_variants(spelling.count_words(documents(spark, [None, "", "a b c"]))).count() == 0
