"""Finding benchmark passages in training documents by winnowing.

Of the hashes of all ``k`` words in a row, the smallest in each window of
consecutive ones is a fingerprint. Two texts that share ``k + window - 1``
words in a row share a whole window and so its fingerprint. Joining the
fingerprints of documents and benchmark items therefore finds every shared span
of that length, from about a third of the hashes. Each match is extended word
by word, which also rules out equal hashes of different words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.batches import text_bytes, text_slices
from feedlens.llm.hash_filter import BITS, hash_filter
from feedlens.llm.words import WORDS_BYTES, WordHashes, plain_words, shingles
from feedlens.llm.workspace import Workspace

_MARK = "print:bigint,at:int,before:int,need:int,around:binary"
_SCANNED = f"row long, id long, text_hash long, n_words long, marks array<struct<{_MARK}>>"


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Which hashes are the smallest in one of the windows of ``window`` hashes that hold them."""
    if len(grams) <= window:
        return grams == grams.min(initial=np.iinfo(np.uint64).max)
    smallest = np.lib.stride_tricks.sliding_window_view(grams, window).min(axis=1) if window > 1 else grams
    chosen = np.zeros(len(grams), bool)
    for j in range(window):
        chosen[j:j + len(smallest)] |= grams[j:j + len(smallest)] == smallest
    return chosen


def _scan(rows: DataFrame, span: int, k: int, short: list[int], wanted: np.ndarray | None) -> DataFrame:
    """Word counts and fingerprints of each row's text, each with the words around it.

    ``wanted`` is a bitmap of the fingerprints to keep; without it, rows are
    benchmark items, and one of fewer than ``span`` words is a fingerprint as a whole.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, row = WordHashes(), TaskContext.get().partitionId() << 40
        for part in text_slices(batches, max_bytes=WORDS_BYTES):
            texts = [plain_words(text) for text in text_bytes(part)]
            lengths = np.array([len(words) for words in texts], np.int64)
            words = [word for text in texts for word in text]
            hashes, starts = hasher.of(words), np.cumsum(lengths) - lengths
            owner = np.repeat(np.arange(len(texts)), lengths)
            marks = []
            for length, need in [(k, span), *((m, m) for m in short)]:
                grams, whole = shingles(hashes, lengths, length)
                chosen = whole & winnow(np.where(whole, grams, np.iinfo(np.uint64).max), need - length + 1)
                if wanted is None:
                    size = lengths[owner[:len(grams)]]
                    chosen &= size >= span if need == span else size == need
                else:
                    chosen &= wanted[(grams % np.uint64(BITS)).astype(np.int64)]
                for at in np.flatnonzero(chosen).tolist():
                    first, text = int(starts[owner[at]]), owner[at]
                    left = max(first, at - need + length)
                    around = words[left:min(first + int(lengths[text]), at + need)]
                    marks.append((text, grams[at].astype(np.int64), at - first, at - left, need, b" ".join(around)))
            marks.sort(key=lambda mark: mark[0])
            columns = list(zip(*marks)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            structs = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns[1:], kinds)],
                                                 [field.split(":")[0] for field in _MARK.split(",")])
            bounds = np.searchsorted(np.array(columns[0], np.int64), np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(texts))), part.column("id").cast(pa.int64()), part.column("text_hash"),
                 pa.array(lengths), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)],
                ["row", "id", "text_hash", "n_words", "marks"])
            row += len(texts)

    return rows.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(scan, _SCANNED)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of equal words around matching fingerprints, where they are long enough."""
    for batch in batches:
        out = []
        for row, at, before, around, item, need, item_before, item_around in zip(*(c.to_pylist() for c in batch.columns)):
            ours, theirs = around.split(b" "), item_around.split(b" ")
            left = right = 0
            while left < min(before, item_before) and ours[before - left - 1] == theirs[item_before - left - 1]:
                left += 1
            most = min(len(ours) - before, len(theirs) - item_before)
            while right < most and ours[before + right] == theirs[item_before + right]:
                right += 1
            if left + right >= need:
                out.append((row, at - left, at + right, item))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["row", "start", "end", "item"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10, k: int = 5) -> DataFrame:
    """Words of every document (``doc_id``, ``text``) that lie in a span shared with an item (``item_id``, ``text``).

    A span is ``span`` words in a row of an item, or the whole item if it has
    fewer. Returns per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of the text), ``n_words``, ``n_hit``,
    ``items`` (sorted ids of the items with a span there, as strings) and
    ``spans`` (merged, as word positions, end exclusive). Texts without words,
    null ones included, have no hits, and items without words match nothing.
    Repeated rows are judged apart; rows of ``benchmark`` with equal ids count
    as one item, those without an id as the item ``null``. Other columns are ignored.

    Documents are read once. A fixed-size bitmap of the benchmark's
    fingerprints leaves few of theirs to join, and Spark broadcasts the
    benchmark's side only if it is small.
    """
    space = Workspace(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    names = space.save(items.select("item").distinct().withColumn("id", F.xxhash64(F.coalesce("item", F.lit("null")))), "items")
    items = items.select(F.xxhash64(F.coalesce("item", F.lit("null"))).alias("id"), "text")
    prints = space.save(_scan(items, span, k, list(range(1, span)), None), "item_marks")
    short = [r[0] for r in prints.where(f"n_words between 1 and {span - 1}").select("n_words").distinct().collect()]
    prints = prints.select(F.col("id").alias("item"), F.explode("marks").alias("theirs")).distinct()

    wanted = hash_filter(prints, F.col("theirs.print"))
    scanned = space.save(_scan(docs.select(F.col("doc_id").alias("id"), "text"), span, k, short, wanted), "documents")
    pairs = scanned.select("row", F.explode("marks").alias("ours")).join(
        prints, (F.col("ours.print") == F.col("theirs.print")) & (F.col("ours.need") == F.col("theirs.need")))
    hits = space.save(pairs.select("row", "ours.at", "ours.before", "ours.around", "item", "theirs.need",
                                   F.col("theirs.before").alias("item_before"), F.col("theirs.around").alias("item_around"))
                      .mapInArrow(_extend, "row long, start long, end long, item long").distinct(), "hits")

    earlier = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = (hits.groupBy("row", "start").agg(F.max("end").alias("end"))
             .withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
             .withColumn("start", F.greatest("start", "covered")).where("start < end")
             .groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                                 F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    found = (hits.select("row", F.col("item").alias("id")).distinct().join(names, "id").groupBy("row")
             .agg(F.sort_array(F.collect_list(F.coalesce("item", F.lit("null")))).alias("items")))
    return (scanned.select("row", F.col("id").alias("doc_id"), "text_hash", "n_words").join(spans.join(found, "row"), "row", "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans")))
