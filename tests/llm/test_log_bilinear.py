"""Counted scores against plain Python, and the model against counts on held-out made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from feedlens.llm.log_bilinear import BROAD, SINGLE, Model, _contexts, numbered_tokens, score_texts, with_totals
from tests.llm.rows import ODD_TEXTS, documents


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_tokens_have_numbers():
    words, numbers, lengths = numbered_tokens(pa.array(ODD_TEXTS))
    want = [[b"\n" if t is None else t.encode() for t in tokens(text)] for text in ODD_TEXTS]
    assert [words[i] for i in numbers] == sum(want, []) and lengths.tolist() == [len(w) for w in want]
    assert len(words) == len(set(words))


def two_languages(seed, n):
    draw = random.Random(seed)
    letters = "abcde" if seed % 2 else "vwxyz"
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randrange(1, 5))) for _ in range(n))


def test_scores(spark):
    learn = [*ODD_TEXTS, *(two_languages(i, 150) for i in range(1500))]
    fresh = [*ODD_TEXTS, "Unseen words only", *(two_languages(1000 + i, 150) for i in range(40))]
    docs = documents(spark, fresh, extra=True)
    docs = docs.union(docs.where("doc_id = 8"))
    counts = Counter(t for text in learn for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    rows = score_texts(docs, documents(spark, learn).coalesce(2), most_words=300).collect()
    assert len(rows) == len(fresh) + 1
    for r in rows:
        own = tokens(fresh[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in own), rel_tol=1e-9)
    last = [r for r in rows if r["doc_id"] > len(ODD_TEXTS)]
    assert sum(r["score"] for r in last) > 0.97 * sum(r["base_score"] for r in last)
    assert score_texts(docs.limit(0), docs).count() == 0
    assert {r["n_known"] for r in score_texts(docs, docs.limit(0)).collect()} == {0}


def test_probabilities_add_up_to_one(spark):
    model = with_totals(Model(np.arange(300)), spark, units_per_task=70)
    for last, before in ((7, 300 + 3), (299, 300 + SINGLE + BROAD - 1), (0, -1), (-1, -1)):
        contexts = np.repeat([[last], [before]], 300, axis=1)
        assert np.isclose(np.exp(model.log_probabilities(np.arange(300), contexts)).sum(), 1, atol=1e-4)


def test_probabilities_equal_a_plain_softmax(spark):
    model = with_totals(Model(np.arange(90)), spark)
    given, target, scale, bias = (p.astype(float).tolist() for p in model.parts)
    units, lengths = np.array([5, 80, 5, 2, 60, 61]), np.array([4, 2])
    contexts = _contexts(units, lengths, 90)
    assert contexts.tolist() == [[-1, 5, 80, 5, -1, 60], [-1, -1, 95, 90 + SINGLE + (80 - SINGLE) * BROAD // (90 - SINGLE), -1, -1]]
    for unit, last, before, got in zip(units, *contexts, model.log_probabilities(units, contexts)):
        vector = [a * s + b * t for a, s, b, t in zip(given[last], scale[0], given[before], scale[1])]
        logits = [sum(x * y for x, y in zip(vector, row)) + add for row, add in zip(target, bias)]
        assert math.isclose(got, logits[unit] - math.log(sum(map(math.exp, logits))), abs_tol=1e-4)


def test_learns_which_of_many_words_follow_each_other(spark):
    def text(seed):
        draw = random.Random(seed)
        return " ".join(f"{k}first {k}second" for k in (draw.randrange(150) for _ in range(100)))

    learn = documents(spark, [text(i) for i in range(3000)]).coalesce(1)
    rows = score_texts(documents(spark, [text(10_000 + i) for i in range(20)]), learn).collect()
    # the score is negative, so a likelier text has less than the counts' score
    assert sum(r["score"] for r in rows) > 0.73 * sum(r["base_score"] for r in rows)
