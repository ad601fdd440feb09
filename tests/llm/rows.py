"""Small document tables for the tests. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a  b", " a\n b\t c ", "x" * 5000, "word " * 3000, "naïve café — Σίσυφος 東京 😀😀",
    "tab\tand\x1cseparator\x85next\xa0line", "Don't stop: it's 3,000 <b>tags</b>!!", "é combining ́x",
    "<|endoftext|> is text", "line one\nline one\n\nline two  \n",
]


def documents(spark, texts, first_id=0, extra=False):
    """A documents table with ids from ``first_id``; ``extra`` adds columns named like results."""
    rows = [(first_id + i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", "1 AS shard", "'x' AS record", "2 AS n_words", "'y' AS path", "3 AS bucket") if extra else df


def prose(seed: int, n_words: int, vocabulary: int = 4000) -> str:
    """Random words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary):x}" for _ in range(n_words))
