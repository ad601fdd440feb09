"""Groups spellings of a word that differ by one letter added, dropped or replaced.

Two words are one edit apart if their common prefix and common suffix together
reach the longer length minus one. Words are compared in dense tiles: two blocks
of padded code-point matrices give the prefix and suffix lengths of all their
pairs at once. The position of an edit lies in one stretch of the longer word, and outside that
stretch both words agree, so only words that agree there share a tile. Groups
that are still large are split again by halves of their stretch, down to single
positions, where a group holds at most one word per letter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import key_groups, text_slices
from feedlens.llm.workspace import Workspace

#: Latin-1 bytes to what words consist of: letters, A-Z in lower case; all others become spaces.
_LETTERS = bytes(b if b >= 0xC0 or chr(b).isalpha() and b < 0x80 else 0x20 for b in range(256)).lower()


class _Words(dict):
    """Numbers of words in the order in which they were first asked for."""

    def __init__(self):
        self.names: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.names)
        self.names.append(word)
        return number


def _checksums(keys: list[str | None], documents: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What the text ``<key>:`` before a word adds, by xor, to the word's CRC-32.

    It depends on the word's size in bytes alone, so it is computed once for
    each size in a document. ``documents`` and ``sizes`` have an entry per word.
    """
    distinct = np.unique(sizes)
    cell = documents * len(distinct) + np.searchsorted(distinct, sizes)
    used = np.zeros(len(keys) * len(distinct), bool)
    used[cell] = True
    added = np.zeros(len(used), np.uint32)
    for at in np.flatnonzero(used).tolist():
        zeros = bytes(int(distinct[at % len(distinct)]))
        added[at] = zlib.crc32(zeros, zlib.crc32(f"{keys[at // len(distinct)]}:".encode())) ^ zlib.crc32(zeros)
    return added[cell]


class _Counts:
    """Occurrences of words, and each word's CRC-32 and size in UTF-8."""

    def __init__(self):
        self.known = _Words()
        self.n, self.sums, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def add(self, words: Iterator[bytes]) -> np.ndarray:
        """Count ``words`` and return their numbers."""
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64)
        new = [w if w.isascii() else w.decode("latin-1").encode() for w in self.known.names[len(self.n):]]
        self.n = np.concatenate([self.n, np.zeros(len(new), np.int64)])
        self.sums = np.concatenate([self.sums, np.fromiter(map(zlib.crc32, new), np.uint32, len(new))])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, new), np.int64, len(new))])
        np.add.at(self.n, numbers, 1)
        return numbers

    def batch(self) -> pa.RecordBatch:
        """The words of five letters or more."""
        found = [(word.decode("latin-1"), n) for word, n in zip(self.known.names, self.n.tolist()) if n and len(word) >= 5]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                                          names=["word", "n"])


def _count(batches: Iterator[pa.RecordBatch], misspell_every: int | None, max_words: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Counts of words, in parts of about ``max_words`` words."""
    counts = _Counts()
    for part in text_slices(batches):
        split = [(text or "").encode("latin-1", "replace").translate(_LETTERS).split() for text in part.column("text").to_pylist()]
        numbers = counts.add(chain.from_iterable(split))
        if misspell_every and len(numbers):
            documents = np.repeat(np.arange(len(split)), [len(words) for words in split])
            marks = counts.sums[numbers] ^ _checksums(part.column("key").to_pylist(), documents, counts.sizes[numbers])
            hit = np.flatnonzero(marks % misspell_every == 0)
            np.subtract.at(counts.n, numbers[hit], 1)
            words = [counts.known.names[k] for k in numbers[hit].tolist()]
            cuts = [mark % len(word) for mark, word in zip(marks[hit].tolist(), words)]
            counts.add(word[:cut] + word[cut + 1:] for word, cut in zip(words, cuts))
        if len(counts.n) > max_words:
            yield counts.batch()
            counts = _Counts()
    yield counts.batch()


def count_words(docs: DataFrame, misspell_every: int | None = None) -> DataFrame:
    """Occurrences of each word of five letters or more over all of ``docs``: ``word`` and ``n``.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z
    are lower-cased. With ``misspell_every`` each word of a document (``doc_id``)
    whose checksum that number divides loses one letter, which plants spelling
    errors that depend on nothing but the document and the word.
    """
    key = F.col("doc_id").cast("string").alias("key") if misspell_every else F.lit(None).cast("string").alias("key")
    parts = docs.select(key, "text").mapInArrow(lambda batches: _count(batches, misspell_every), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _lengths(words: list[bytes], others: list[bytes], last: bool) -> np.ndarray:
    """Common prefix (or, with ``last``, suffix) lengths of all pairs of two blocks of different words."""
    if last:
        words, others = [w[::-1] for w in words], [w[::-1] for w in others]
    left, right = (np.array(x, "S") for x in (words, others))
    a, b = (x.view(np.uint8).reshape(len(x), -1) for x in (left, right))
    same, common = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for k in range(min(a.shape[1], b.shape[1])):
        same &= a[:, k, None] == b[None, :, k]
        if not same.any():
            break
        common += same
    return np.minimum(common, [[len(w)] for w in words])


def _near(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """For each word with near words in its group: how many, and the most frequent of them."""
    for table, _ in key_groups(batches, "key"):
        words = [w.encode("latin-1") for w in table.column("word").to_pylist()]
        key, n, longer, start, end = (table.column(c).to_numpy() for c in ("key", "n", "longer", "start", "end"))
        sizes = np.array([len(w) for w in words])
        by_rank = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
        rank = np.empty(len(words), np.int64)
        rank[by_rank] = np.arange(len(words))
        found, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        for i in range(0, len(words), block):
            a = slice(i, min(i + block, len(words)))
            for j in range(i, len(words), block):
                b = slice(j, min(j + block, len(words)))
                if j > i and key[j] != key[a.stop - 1]:
                    break
                before = _lengths(words[a], words[b], last=False)
                after = _lengths(words[a], words[b], last=True)
                top = longer[a, None]
                edit = np.minimum(before, top - 1)
                pairs = ((before + after >= top - 1) & (key[a, None] == key[None, b]) & (top == longer[None, b])
                         & (np.maximum(sizes[a, None], sizes[None, b]) == top) & (edit >= start[a, None]) & (edit < end[a, None])
                         & (np.arange(a.start, a.stop)[:, None] < np.arange(b.start, b.stop)))
                one, other = np.nonzero(pairs)
                for x, y in ((one + i, other + j), (other + j, one + i)):
                    np.add.at(found, x, 1)
                    np.minimum.at(best, x, rank[y])
        rows = np.flatnonzero(found)
        forms = by_rank[best[rows]]
        column = table.column("word").combine_chunks()
        yield pa.RecordBatch.from_arrays([column.take(pa.array(rows)), pa.array(found[rows]), pa.array(-n[forms]), column.take(pa.array(forms))],
                                         names=["word", "n_near", "minus_n", "form"])


#: Both halves of a stretch; the first is empty when it has one position.
_HALVES = """inline(filter(array(
    struct(longer, start, shiftright(start + end, 1) AS end), struct(longer, shiftright(start + end, 1) AS start, end)), s -> s.start < s.end))"""
_KEY = "xxhash64(longer, start, end, left(word, start), right(word, longer - end)) AS key"


def near_words(words: DataFrame, space: Workspace, group: int = 8192, block: int = 256) -> DataFrame:
    """For each word one edit away from others in ``words`` (``word``, ``n``): ``n_near`` and the most frequent of them.

    ``most`` holds that one's count, negated, and the word; the smallest in code-point order among equals.
    A task compares up to ``group`` words that agree outside a stretch, ``block`` by ``block``; larger groups are split.
    """
    sized = words.selectExpr("word", "n", "explode(array(length(word), length(word) + 1)) AS longer")
    rows = sized.selectExpr("word", "n", "longer", "0 AS start", "longer AS end")
    parts = []
    while True:
        halves = rows.selectExpr("word", "n", _HALVES).selectExpr("*", _KEY)
        level = space.save(halves, f"level_{len(parts)}")
        sizes = level.groupBy("key").agg(F.count("*").alias("size"), F.max(F.col("end") - F.col("start")).alias("width"))
        large = space.save(sizes.where((F.col("size") > group) & (F.col("width") > 1)).select("key"), f"large_{len(parts)}")
        more = large.limit(1).count() > 0
        small = level.join(large, "key", "left_anti") if more else level
        found = small.repartition("key").sortWithinPartitions("longer", "key").mapInArrow(
            lambda batches: _near(batches, block), "word string, n_near long, minus_n long, form string")
        parts.append(found)
        if not more:
            break
        rows = level.join(large, "key", "left_semi").drop("key")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "form")).alias("most"))


def spelling_variants(words: DataFrame, min_count: int = 3, times: int = 2, **sizes: int) -> DataFrame:
    """Each word of ``words`` (``word``, ``n``) seen ``min_count`` times or more, with the spelling it is a variant of.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of
    them if it occurs at least ``times`` as often as the word, and ``form_n`` how
    often; else both are null. ``root`` is where the forms lead in the end, the word itself
    if it has none. ``words`` holds each word once; an empty table gives no rows.
    ``sizes`` are those of :func:`near_words`.
    """
    space = Workspace(words.sparkSession, "spelling")
    kept = space.save(words.where(F.col("n") >= min_count).select("word", "n"), "words")
    joined = kept.join(near_words(kept, space, **sizes), "word", "left")
    is_form = -F.col("most.minus_n") >= times * F.col("n")
    forms = space.save(joined.select(
        "word", F.when(is_form, F.col("most.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("most.minus_n")).alias("form_n")), "forms")
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for k in range(64):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = space.save(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots_{k}")
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return forms.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
