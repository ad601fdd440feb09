"""Log-probabilities of texts under a log-bilinear language model.

The model predicts a word's *unit* from the units of the words before it: the
context's vectors, scaled by position, add up to one vector, whose products
with all units' vectors become probabilities by a softmax. Of the word further
back the context keeps only a broad group, so there are few enough contexts to
sum the softmax once for each, by matrix products shared out among tasks. The most frequent
words are units of their own; their number grows with the vocabulary. The next
ones share units with words about as frequent, and the rarest, which tasks hold
no counts of, share units by their last letters. Within its unit a word is as
likely as its smoothed count in the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import text_slices
from feedlens.llm.workspace import Workspace

SIZE, CONTEXT, NOISE = 32, 2, 128
#: Groups of units that stand for the word before the last one: single frequent units, then others in order of frequency.
SINGLE, BROAD = 48, 16
END = b"\n"  # no word holds white space
_SCORED = ("row long, doc_id long, n_tokens long, n_known long, counts_log double, model_log double, rare array<bigint>")


def numbered_tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct tokens of texts, the number of every token, and each text's count of them.

    Tokens are the words between ASCII white space, A-Z in lower case, and an end behind each text, which has number 0.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    filled = pc.binary_length(words).to_numpy() > 0  # white space around a text leaves empty words
    lengths = np.add.reduceat(filled.astype(np.int64), split.offsets.to_numpy()[:-1])
    coded = words.filter(pa.array(filled)).dictionary_encode()
    numbers = np.insert(coded.indices.to_numpy() + 1, np.cumsum(lengths), 0)
    return [END, *coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)], numbers, lengths + 1


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _endings(words: list[bytes]) -> np.ndarray:
    """A hash of each word's last bytes."""
    return np.array([xxhash.xxh32_intdigest(w[-4:]) for w in words], np.int64)


def units_for(distinct: int) -> tuple[int, int, int]:
    """For a vocabulary of ``distinct`` words, the numbers of words with an own unit, of units by count and by ending."""
    root = math.isqrt(distinct)
    return 64 + 5 * root, 16 + root // 2, 16 + root // 2


class Vocabulary(NamedTuple):
    """Counts and units of the most frequent words, sorted by hash, and the totals of the whole corpus.

    The last ``endings`` units are those of all other words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    unit_counts: np.ndarray
    shared_log: np.ndarray
    endings: int
    total: int
    distinct: int


class _Words:
    """Unit, count and rarity of words, looked up once per distinct word of a slice."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary

    def read(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        distinct, at, lengths = numbered_tokens(texts)
        hashes = _hashes(distinct)
        place = np.minimum(np.searchsorted(self.v.hashes, hashes), len(self.v.hashes) - 1)
        frequent = self.v.hashes[place] == hashes
        others = len(self.v.unit_counts) - self.v.endings + _endings(distinct) % self.v.endings
        units = np.where(frequent, self.v.units[place], others)
        counts = np.where(frequent, self.v.counts[place], 0)
        return lengths, units[at], counts[at], frequent[at], hashes[at]


def broad_groups(n: int) -> np.ndarray:
    """The group of each of ``n`` units."""
    unit = np.arange(n)
    return np.where(unit < SINGLE, unit, SINGLE + (unit - SINGLE) * BROAD // max(n - SINGLE, 1))


def _contexts(units: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """For each word the unit of the last word and, behind the ``n`` units, the group of the one before; -1 before a text's start."""
    within = np.arange(len(units)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.stack([np.where(within >= 1, np.roll(units, 1), -1), np.where(within >= 2, n + np.roll(broad_groups(n)[units], 2), -1)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Model:
    """The vectors of context and predicted units, weights of positions, and biases."""

    def __init__(self, unit_counts: np.ndarray, flat: np.ndarray | None = None):
        n = len(unit_counts)
        self.totals: np.ndarray | None = None
        shapes = ((n + SINGLE + BROAD + 1, SIZE), (n, SIZE), (CONTEXT, SIZE), (n,))
        share = (unit_counts + 1) / (unit_counts.sum() + n)
        self.noise, self._squares = share, None
        if flat is None:
            draw = np.random.default_rng(5)
            self.parts = [draw.normal(0, 0.1, s).astype(np.float32) for s in shapes]
            self.parts[2][:] = 1
            self.parts[3][:] = np.log(share)
        else:
            ends = np.cumsum([np.prod(s) for s in shapes])
            self.parts = [p.reshape(s).astype(np.float32) for p, s in zip(np.split(flat, ends[:-1]), shapes)]

    def predicted(self, contexts: np.ndarray) -> np.ndarray:
        given, _, scale, _ = self.parts
        return sum(given[c] * scale[j] for j, c in enumerate(contexts))

    def context_numbers(self, contexts: np.ndarray) -> np.ndarray:
        """Contexts counted through: those with the same last unit stand together."""
        last, before = contexts
        return (last + 1) * (SINGLE + BROAD + 1) + np.where(before < 0, 0, before - len(self.noise) + 1)

    def log_totals(self, last: np.ndarray) -> np.ndarray:
        """For each unit in ``last`` (or -1) a row with the logarithm of the softmax's sum after it and every group."""
        given, target, scale, bias = self.parts
        groups = given[np.append(-1, len(target) + np.arange(SINGLE + BROAD))] * scale[1]
        rows = []
        for unit in last:
            logits = (groups + given[unit] * scale[0]) @ target.T + bias
            most = logits.max(1)
            logits -= most[:, None]
            rows.append(most + np.log(np.exp(logits, out=logits).sum(1)))
        return np.array(rows, np.float32).reshape(-1, SINGLE + BROAD + 1)

    def log_probabilities(self, units: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Normalised natural log-probability of each unit after its context; needs ``totals``, the rows for -1 and all units."""
        _, target, _, bias = self.parts
        out = bias[units] - self.totals.ravel()[self.context_numbers(contexts)]
        for i in range(0, len(units), 8192):
            out[i:i + 8192] += np.einsum("ij,ij->i", self.predicted(contexts[:, i:i + 8192]), target[units[i:i + 8192]])
        return out

    def learn(self, units: np.ndarray, contexts: np.ndarray, draw: np.random.Generator, rate: float,
              batch: int = 512) -> None:
        """Noise-contrastive steps: tell each word from ``NOISE`` words drawn by frequency."""
        given, target, scale, bias = self.parts
        if self._squares is None:
            self._squares = [np.full_like(p, 1e-3) for p in self.parts]
        odds, ends = np.log(NOISE * self.noise).astype(np.float32), np.cumsum(self.noise)

        def update(rows: np.ndarray, steps: dict[int, np.ndarray]) -> None:
            order = np.argsort(rows, kind="stable")
            rows = rows.take(order)
            starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            rows = rows.take(starts)
            for part, step in steps.items():
                move(part, rows, np.add.reduceat(step.take(order, 0), starts))

        def move(part: int, rows: np.ndarray, step: np.ndarray) -> None:
            step /= n
            squares = self._squares[part].take(rows, 0)
            squares += step * step
            self._squares[part][rows] = squares
            step *= rate
            step /= np.sqrt(squares, out=squares)
            step += self.parts[part].take(rows, 0)
            self.parts[part][rows] = step

        # numbers of 16 bits are sorted several times as fast
        small = np.uint16 if len(given) <= 1 << 16 else np.int64
        units, contexts = units.astype(small), (contexts % len(given)).astype(small)
        for i in range(0, len(units), batch):
            u, c = units[i:i + batch], contexts[:, i:i + batch]
            n = len(u)
            noise = np.minimum(np.searchsorted(ends, draw.random(NOISE)), len(ends) - 1).astype(small)
            before, own, drawn = [given.take(x, 0) for x in c], target.take(u, 0), target.take(noise, 0)
            vector = sum(g * s for g, s in zip(before, scale))
            false = vector @ drawn.T
            false += bias[noise] - odds[noise]
            _sigmoid(false)
            missed = _sigmoid(odds[u] - bias[u] - np.einsum("ij,ij->i", vector, own))
            back = own * missed[:, None]  # how the context's vector should move
            back -= false @ drawn
            to_scale = np.stack([np.einsum("ij,ij->j", back, g) for g in before])
            to_given = np.concatenate([back * s for s in scale])
            update(np.concatenate([u, noise]), {1: np.concatenate([missed[:, None] * vector, -(false.T @ vector)]),
                                                3: np.concatenate([missed, -false.sum(0)])})
            update(c.ravel(), {0: to_given})
            move(2, np.arange(CONTEXT), to_scale)


def count_words(docs: DataFrame) -> DataFrame:
    """Counts of all words and ends in ``docs`` (``text``): ``hash``, ``ending`` (a hash of the last letters) and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = list(counts)
            return pa.RecordBatch.from_arrays([pa.array(_hashes(words)), pa.array(_endings(words)),
                                               pa.array(list(counts.values()), pa.int64())], ["hash", "ending", "n"])

        for part in text_slices(batches):
            words, numbers, _ = numbered_tokens(part.column("text"))
            counts.update(dict(zip(words, np.bincount(numbers).tolist())))
            if len(counts) > 500_000:
                yield counted()
                counts.clear()
        if counts:
            yield counted()

    return docs.select("text").mapInArrow(count, "hash long, ending long, n long").groupBy("hash").agg(
        F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _vocabulary(words: DataFrame, most: int) -> tuple[Vocabulary, int]:
    """The words that tasks hold, at most about ``most``, and the count that they have at least."""
    level = F.floor(F.log2("n") * 8)
    levels = sorted(words.groupBy(level.alias("level")).agg(F.count("*").alias("k"), F.min("n").alias("n")).collect(),
                    key=lambda r: -r["level"])
    least, held = (levels[0]["n"] if levels else 1), 0
    for r in levels:
        held += r["k"]
        if held > most:
            break
        least = r["n"]
    rows = words.where(F.col("n") >= least).select("hash", "n").toPandas().sort_values(["n", "hash"], ascending=[False, True])
    hashes, counts = rows["hash"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    own, binned, endings = units_for(sum(r["k"] for r in levels))
    own = min(own, len(hashes))
    rest = np.cumsum(counts[own:])  # units by count hold about as many occurrences each
    units = np.append(np.arange(own), own + (rest - counts[own:]) * binned // max(int(rest[-1]) if len(rest) else 0, 1))
    size = own + binned + endings
    unit_counts, distinct = np.zeros(size, np.int64), np.bincount(units, minlength=size)
    np.add.at(unit_counts, units, counts)
    rare = words.where(F.col("n") < least).groupBy((F.col("ending") % endings).alias("ending"))
    for ending, n, k in rare.agg(F.sum("n"), F.count("*")).collect():
        unit_counts[own + binned + ending], distinct[own + binned + ending] = n, k
    total, kinds = int(unit_counts.sum()), int(distinct.sum())
    unseen = np.arange(size) >= own + binned  # these units also hold all words that the corpus lacks
    shared = np.log10(np.maximum(unit_counts + distinct + unseen, 1))
    if not len(hashes):
        hashes, counts, units = np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, size - 1)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], counts[order], units[order], unit_counts, shared, endings, total, kinds), int(least)


def train(docs: DataFrame, vocabulary: Vocabulary, rate: float = 0.1) -> Model:
    """One pass over all of ``docs`` by many tasks from the same start; their weighted mean is the model."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model, seen = _Words(vocabulary), Model(vocabulary.unit_counts), 0
        draw = np.random.default_rng(TaskContext.get().partitionId())
        for part in text_slices(batches):
            lengths, units, *_ = words.read(part.column("text"))
            model.learn(units, _contexts(units, lengths, len(vocabulary.unit_counts)), draw, rate)
            seen += len(units)
        if seen:
            flat = np.concatenate([p.ravel() for p in model.parts]).astype(np.float64) * seen
            parts = [flat[i:i + 1024] for i in range(0, len(flat), 1024)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(parts, pa.list_(pa.float64())),
                                              pa.array(np.full(len(parts), seen))], ["i", "x", "seen"])

    def mean(rows: pa.Table) -> pa.Table:
        x = sum(np.array(v) for v in rows.column("x").to_pylist()) / sum(rows.column("seen").to_pylist())
        return pa.table({"i": rows.column("i")[:1], "x": pa.array([x], pa.list_(pa.float64()))})

    parts = docs.select("text").mapInArrow(learn, "i long, x array<double>, seen long").groupBy("i").applyInArrow(
        mean, "i long, x array<double>").collect()
    flat = np.concatenate([r["x"] for r in sorted(parts, key=lambda r: r["i"])]) if parts else None
    return Model(vocabulary.unit_counts, flat)


def with_totals(model: Model, spark: SparkSession, units_per_task: int = 500) -> Model:
    """Sum the model's softmax for every context, in tasks of ``units_per_task`` last units."""
    n = len(model.noise)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = model.log_totals(batch.column("id").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(rows), pa.list_(pa.float32()))], ["id", "totals"])

    rows = spark.range(-1, n, 1, -(-n // units_per_task)).mapInArrow(total, "id long, totals array<float>").collect()
    model.totals = np.array([r["totals"] for r in sorted(rows, key=lambda r: r["id"])], np.float32)
    return model


def score_texts(docs: DataFrame, training: DataFrame, most_words: int = 200_000) -> DataFrame:
    """Score every document (``doc_id``, ``text``) with a model learned from all of ``training`` (``text``).

    Returns per row of ``docs``: ``doc_id``, ``n_tokens`` (words and an end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    probability by add-one smoothed counts) and ``score`` (log10 probability by
    the model). A null or empty text is just its end. Repeated rows are scored
    apart, other columns ignored; without training rows nothing is known.

    Tasks hold the counts of about ``most_words`` frequent words. All rarer ones
    are joined from the full table of counts, which grows with the corpus.
    """
    space = Workspace(docs.sparkSession, "language-model")
    counts = space.save(count_words(training), "counts")
    vocabulary, least = _vocabulary(counts, most_words)
    model = with_totals(train(training, vocabulary), docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = _Words(vocabulary), TaskContext.get().partitionId() << 40
        for part in text_slices(batches):
            lengths, units, count, frequent, hashes = words.read(part.column("text"))
            starts, log = np.cumsum(lengths) - lengths, np.log10(count + 1.0)
            likely = model.log_probabilities(units, _contexts(units, lengths, len(vocabulary.unit_counts))) / np.log(10)
            within = log - vocabulary.shared_log[units]
            bounds = np.append(0, np.cumsum(~frequent))[np.append(starts, len(units))]
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), part.column("doc_id").cast(pa.int64()), pa.array(lengths),
                 pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)), pa.array(np.add.reduceat(log, starts)),
                 pa.array(np.add.reduceat(likely.astype(np.float64) + within, starts)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[~frequent]))],
                [c.split()[0] for c in _SCORED.split(", ")])
            row += n

    scored = space.save(docs.select("doc_id", "text").mapInArrow(score, _SCORED), "scored")
    rare = (scored.select("row", F.explode("rare").alias("hash")).join(counts.where(F.col("n") < least), "hash")
            .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1.0)).alias("log")))
    log, known = F.coalesce("log", F.lit(0.0)), F.coalesce("known", F.lit(0))
    smoothed = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("counts_log") + log - F.col("n_tokens") * F.lit(smoothed)).alias("base_score"),
        (F.col("model_log") + log).alias("score"))
