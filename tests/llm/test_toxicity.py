"""The recurrent network's gradients, and toxicity on made-up texts whose insults are invented words."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from feedlens.llm.gru import Network, features
from feedlens.llm.toxicity import Scorer, fit, score_toxicity, windows_of
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_gradients_equal_differences():
    network = Network(3)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    parts = features([b"one", b"two", b"three", b"fourth"])
    windows, labels = np.array([[0, 1, 2, 1, -1], [3, 3, 0, -1, -1]]), np.array([1.0, 0.0])

    def loss():
        logit = network.logits(network.gates(network.inputs(*parts)), windows)
        return np.mean(np.logaddexp(0, logit) - labels * logit)

    gradients = network.gradients(*parts, windows, labels)
    for name, gradient in gradients.items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        before = network.p[name][at]
        network.p[name][at] = before + 1e-2
        up = loss()
        network.p[name][at] = before - 1e-2
        down = loss()
        network.p[name][at] = before
        assert np.isclose((up - down) / 2e-2, gradient[at], rtol=0.02, atol=2e-5), name


def test_windows_cover_every_word_and_overlap():
    lengths = np.array([0, 1, 48, 49, 500])
    windows, first = windows_of(lengths)
    assert sorted(set(windows[windows >= 0].tolist())) == list(range(lengths.sum()))
    assert np.diff([*first, len(windows)]).tolist() == [1, 1, 1, 2, 20]


def test_known_words_are_kept_without_copies():
    scorer = Scorer(Network(3))
    scorer.score([" ".join(f"w{i}" for i in range(30_000)).encode()])
    tracemalloc.start()
    scorer.score([b"w1 w2 another"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1 << 20  # what is kept of 30,000 words takes 5.8 MB


def test_forgotten_words_score_the_same():
    texts = [prose(i, 200, 300).encode() for i in range(6)] + [b""]
    few, many = Scorer(Network(3), max_words=50), Scorer(Network(3))
    for text in texts:
        assert np.allclose(few.score([text]), many.score([text]), atol=1e-6)


def test_learns_insults_and_scores_whole_texts(spark):
    draw = random.Random(4)

    def text(seed, toxic):
        words = prose(seed, draw.randrange(20, 400), 300).split()
        for _ in range(1 + len(words) // 40 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(["blorgface", "Snirk!", "wozzle"]))
        return " ".join(words)

    texts = [text(i, i % 5 == 0) for i in range(400)]
    docs = documents(spark, texts, extra=True)
    network = fit(docs, docs.selectExpr("doc_id", "IF(doc_id % 5 = 0, 1, 0) AS toxic"))
    fresh = [text(1000 + i, i % 2 == 0) for i in range(60)] + [prose(1, 5000, 300) + " snirk wozzle " + prose(2, 5000, 300)]
    rows = score_toxicity(documents(spark, [*fresh, *ODD_TEXTS], extra=True), network).collect()
    got = {r["doc_id"]: r["toxicity"] for r in rows}
    assert sum((got[i] >= 0.3) == (i % 2 == 0) for i in range(60)) >= 57
    assert got[60] >= 0.3 > got[61] and all(0 <= p <= 1 for p in got.values())
    assert score_toxicity(docs.limit(0), network).count() == 0


def test_a_capped_sample_keeps_the_share_of_toxic_rows(spark):
    texts = [prose(i, 40, 300) + (" blorgface snirk" if i % 10 == 0 else "") for i in range(600)]
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "IF(doc_id % 10 = 0, 1, 0) AS toxic")
    fresh = [None, "", "!!", *(prose(1000 + i, 40, 300) + (" snirk blorgface" if i % 2 else "") for i in range(40))]
    expected = [False] * 3 + [i % 2 == 1 for i in range(40)]
    bias = []
    for per_class in (50, 1500):
        network = fit(docs, labels, per_class)
        got = {r["doc_id"]: r["toxicity"] >= 0.3 for r in score_toxicity(documents(spark, fresh), network).collect()}
        assert [got[i] for i in range(len(fresh))] == expected
        bias.append(float(network.p["b"][0]))
    assert abs(bias[0] - bias[1]) < 1


def test_one_label_only(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, None, 0), (3, "c", None)], "doc_id long, text string, toxic int")
    assert {r["toxicity"] < 0.3 for r in score_toxicity(docs, fit(docs, docs)).collect()} == {True}
