"""Counts against plain Python, and rules learned from made-up labels."""

from __future__ import annotations

import re
from collections import Counter

from feedlens.llm.quality_rules import MEASURES, case_expression, learn_rules, text_counts
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    texts = [*ODD_TEXTS, prose(1, 30) + " " + prose(2, 9) + " x " + prose(2, 9), "a b c d e f g h " * 3, "a b c d e f g h",
             "# | $$ <x>\n# | $$ <x>\nend", prose(3, 300, 2), "a " * 7, "\v a\f\rb "]
    rows = text_counts(documents(spark, texts, extra=True)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {i: direct(t) for i, t in enumerate(texts)}


def test_rules_are_readable_and_right_on_new_rows(spark):
    def corpus(first):
        good = [prose(first + i, 50 + i % 90) for i in range(300)]
        return [" ".join(w + "###" for w in t.split()) if i % 5 == 0 else t.upper() if i % 7 == 0 else t for i, t in enumerate(good)]

    measures = [f"{sql} AS {name}" for name, sql in MEASURES.items()]
    learn = text_counts(documents(spark, corpus(0))).selectExpr("doc_id", *measures, "IF(doc_id % 5 = 0 OR doc_id % 7 = 0, 1, 0) AS junk")
    rules = learn_rules(learn)
    assert 1 <= len(rules) <= 4 and case_expression(rules).startswith("CASE WHEN ")
    fresh = text_counts(documents(spark, corpus(5000))).selectExpr("doc_id", *measures)
    kept = {r["doc_id"]: r["kept"] for r in fresh.selectExpr("doc_id", f"{case_expression(rules)} AS kept").collect()}
    assert sum(kept[i] == (i % 5 != 0 and i % 7 != 0) for i in kept) >= 290
    assert learn_rules(learn.limit(0)) == [] and case_expression([]) == "true"
