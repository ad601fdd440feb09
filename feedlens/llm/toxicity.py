"""Toxicity of whole documents, by a recurrent network over all their overlapping windows.

A label says that a document is toxic, not where. Training therefore follows
the window that the network finds most toxic, after a start on random ones, and a document is as toxic as its
worst window; a single insult in a long text counts as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.batches import text_bytes, text_slices
from feedlens.llm.gru import Adam, Network, features
from feedlens.llm.words import plain_words

WIDTH, STRIDE = 48, 24


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of overlapping windows over texts in a row, -1 beyond a text's end, and each text's first window.

    Every text has a window, also one without words.
    """
    count = np.maximum(-(-(lengths - WIDTH) // STRIDE), 0) + 1
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(len(lengths)), count)
    start = (np.arange(len(text)) - first[text]) * STRIDE
    place = start[:, None] + np.arange(WIDTH)
    begins = np.cumsum(lengths) - lengths
    return np.where(place < lengths[text][:, None], begins[text][:, None] + place, -1), first


def train(texts: list[bytes], labels: np.ndarray, counts: tuple[int, int], steps: int = 500, batch: int = 48,
          seed: int = 1) -> Network:
    """Fit the network to labelled texts; half of each batch is toxic, which the bias makes up for in the end.

    ``counts`` are the numbers of clean and toxic rows that the texts were taken from.
    """
    network, draw = Network(seed), np.random.default_rng(seed)
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, classes)):
        network.p["w"][:] = 0
        network.p["b"][:] = 8 if len(classes[1]) else -8
        return network
    adam, numbers = Adam(network, 0.02), {}
    words = [np.array([numbers.setdefault(w, len(numbers)) for w in plain_words(t)], np.int32) for t in texts]
    own, rows, owners = features(list(numbers) or [b""])
    bounds = np.searchsorted(owners, np.arange(len(own) + 1))

    def parts_of(used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        count = np.diff(bounds)[used]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return own[used], rows[np.repeat(bounds[used], count) + within], np.repeat(np.arange(len(used)), count)

    def pick(numbers: np.ndarray, lengths: list[int]):
        used, at = np.unique(numbers, return_inverse=True)
        windows, first = windows_of(np.array(lengths))
        return used, parts_of(used), np.where(windows >= 0, np.append(at, 0)[windows], -1), first

    for step in range(steps):
        adam.rate = 0.02 * min(1, 2 * (1 - step / steps))
        chosen = np.concatenate([draw.choice(c, batch // 2) for c in classes])
        used, some, windows, first = pick(np.concatenate([words[i] for i in chosen]), [len(words[i]) for i in chosen])
        last = [*first[1:], len(windows)]
        if step < steps // 3:
            taken = [int(draw.integers(a, b)) for a, b in zip(first, last)]
        else:
            logits = network.logits(network.gates(network.inputs(*some)), windows)
            taken = [a + int(np.argmax(logits[a:b])) for a, b in zip(first, last)]
        inside = np.where(windows[taken] >= 0, used[windows[taken]], -1)
        used, at = np.unique(inside[inside >= 0], return_inverse=True)
        if len(used):
            inside[inside >= 0] = at
            adam.step(network.gradients(*parts_of(used), inside, labels[chosen].astype(np.float32)))
    network.p["b"] += np.float32(np.log(counts[1] / counts[0]))
    return network


class Scorer:
    """Scores texts with a trained network, keeping what words add to the gates for the next texts."""

    def __init__(self, network: Network, max_words: int = 400_000):
        self.network, self._max_words = network, max_words
        self._clear()

    def _clear(self, room: int = 0) -> None:
        """Forget all words; the last row of the gates stands for no word."""
        self._numbers: dict[bytes, int] = {}
        none = self.network.gates(np.zeros((0, len(self.network.p["W"])), np.float32))
        self._gates = np.empty((max(self._max_words, room) + 1, none.shape[1]), np.float32)
        self._gates[-1] = none[0]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each text's worst window."""
        split = [plain_words(text) for text in texts]
        words = [w for text in split for w in text]
        new = set(words).difference(self._numbers)
        if len(self._numbers) + len(new) > self._max_words:
            new = set(words)
            self._clear(len(new))
        if new:
            known = len(self._numbers)
            self._numbers.update(zip(new, range(known, known + len(new))))
            self._gates[known:known + len(new)] = self.network.gates(self.network.inputs(*features(list(new))))[:-1]
        numbers = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        windows, first = windows_of(np.array([len(text) for text in split], np.int64))
        numbers = np.append(numbers, -1)
        logits = [self.network.logits(self._gates, numbers[windows[i:i + 1024]]) for i in range(0, len(windows), 1024)]
        return 1 / (1 + np.exp(-np.maximum.reduceat(np.concatenate(logits), first).astype(np.float64)))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_bytes: int = 100_000) -> Network:
    """Train on the ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) mark, at most ``per_class`` of each label.

    Which ones is decided by a hash of ``doc_id``, among ids alone; only then are
    the texts read, in one scan. Texts of more than ``max_bytes`` are no training
    material, which bounds what reaches the driver. How common toxic rows are is counted over all labelled
    documents. Labels that are null, or have no ``doc_id`` or no document, are left out.
    """
    marked = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = {int(label): n for label, n in marked.groupBy("toxic").count().collect()}
    some = [marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))  # 2 * per_class rows at most
    texts = docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
    rows = sorted(texts.join(chosen, "doc_id").collect(), key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([(r["text"] or "").encode() for r in rows], np.array([r["toxic"] for r in rows]),
                 (counts.get(0, 0), counts.get(1, 0)))


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with each row's ``toxicity`` from 0 to 1, replacing a column of that name.

    Whole texts are scored, in windows that overlap by half. A text without
    words, null ones included, gets the network's score for no evidence, which
    is low. Rows and other columns stay as they are.
    """
    names = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(network)
        for part in text_slices(batches, max_bytes=1 << 20):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scorer.score(text_bytes(part)))],
                                             names=[*part.schema.names, "toxicity"])

    kept = docs.select(*[f"`{name}`" for name in names])
    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType())]))
