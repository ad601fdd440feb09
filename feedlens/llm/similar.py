"""Near-duplicate documents: a join of word-shingle sets by their Jaccard similarity.

The join follows chosen paths. Every set samples a few of its shingles by
shared hashes, and sets that sampled the same shingle meet in a bucket; similar
sets share most shingles and so most samples. A bucket that is too full is
split again by a further sampled shingle. Small buckets are compared by brute
force on 128-bit sketches. Independent runs are repeated until a pair at the
threshold is missed less often than the target recall allows.

What met is only a candidate. Candidates that hang together are then compared
exactly, by matrix products over their shingles, in blocks of bounded size.
Equal sets are one node throughout, so copies are never paired with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import key_groups, text_bytes, text_slices
from feedlens.llm.components import connected_components
from feedlens.llm.hash_filter import BITS, hash_filter
from feedlens.llm.perfect_hash import mix
from feedlens.llm.words import WORDS_BYTES, WordHashes, plain_words, shingles
from feedlens.llm.workspace import Workspace

#: Shingles that a set samples in each run, and per further split of a full bucket.
SAMPLES, FURTHER = 4.0, 1.5
#: Shingles that a set keeps in each run for further splits; smaller sets keep all.
RESERVE = 12.0
#: Splits of a full bucket before its sets count as candidates together.
SPLITS = 2
#: Of 128 sketch bits, as many may differ: sets at a similarity of 0.8 differ in 13 on average.
MOST_DIFFERENT = 36
_OWNER = 44  # bits of a shingle beside its text's number while sorting


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair of this similarity has met, even in split buckets, with probability ``recall``."""
    stays = (1 - math.exp(-similarity * FURTHER)) ** SPLITS
    return math.ceil(-math.log(1 - recall) / (similarity * SAMPLES * stays))


def shingle_sets(texts: list[bytes], hasher: WordHashes, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, one text after another, and their texts' numbers.

    A text of fewer than ``k`` words has one shingle, all its words; one without words has none.
    """
    words = [plain_words(text) for text in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    hashes = hasher.of([w for text in words for w in text])
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)
    keys = []
    for size in range(1, k + 1):
        if size == k or (lengths == size).any():
            grams, whole = shingles(hashes, lengths, size)
            text = owner[:len(grams)]
            if size < k:
                whole &= lengths[text.astype(np.int64)] == size
            keys.append((text[whole] << np.uint64(_OWNER)) | (grams[whole] >> np.uint64(64 - _OWNER)))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return keys & np.uint64((1 << _OWNER) - 1), (keys >> np.uint64(_OWNER)).astype(np.int64)


def _lists(runs: list[tuple[np.ndarray, np.ndarray]], n: int) -> pa.ListArray:
    """For each of ``n`` texts a list per run, from the sorted text numbers and the values of every run."""
    place = np.concatenate([owner * len(runs) + run for run, (owner, _) in enumerate(runs)])
    order = np.argsort(place, kind="stable")
    bounds = np.searchsorted(place[order], np.arange(n * len(runs) + 1))
    values = np.concatenate([values for _, values in runs])[order].view(np.int64)
    inner = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(runs), pa.int32()), inner)


def _describe(docs: DataFrame, k: int, runs: int) -> DataFrame:
    """For each document its set's hash and size, sketch, and each run's sampled shingles and reserve."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHashes()
        for part in text_slices(batches, max_bytes=WORDS_BYTES):
            n = part.num_rows
            tokens, owner = shingle_sets(text_bytes(part), hasher, k)
            size = np.bincount(owner, minlength=n)
            mixed = mix(tokens, 1)
            total = np.zeros(n, np.uint64)
            np.add.at(total, owner, mixed)
            least = np.full(n * 128, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(least, owner * 128 + (mixed >> np.uint64(57)).astype(np.int64), mix(tokens, 2))
            bits = (least & np.uint64(1)).astype(np.uint8).reshape(n, 128)
            sketch = np.packbits(bits, axis=1).view(np.int64)
            share = np.maximum(size, 1)[owner]

            def sampled(seed: int, expected: float) -> np.ndarray:
                return np.flatnonzero(mix(tokens, seed) / 2.0**64 * share < expected)

            chosen = [(owner[s], tokens[s]) for run in range(runs) for s in [sampled(100 + run, SAMPLES)]]
            reserve = [(owner[s], tokens[s]) for run in range(runs) for s in [sampled(10_000 + run, RESERVE)]]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), part.column("text_hash"),
                 pa.array(mix(total + size.astype(np.uint64), 3).view(np.int64), mask=size == 0), pa.array(size),
                 pa.array(sketch[:, 0]), pa.array(sketch[:, 1]),
                 _lists(chosen, n), _lists(reserve, n)],
                ["doc_id", "text_hash", "node", "size", "s0", "s1", "chosen", "reserve"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        describe, "doc_id long, text_hash long, node long, size long, s0 long, s1 long, "
                  "chosen array<array<long>>, reserve array<array<long>>")


def _row_slices(n: int) -> list[slice]:
    """Slices of the rows of an n x n matrix, so that steps need no further matrices of its size."""
    return [slice(start, start + 256) for start in range(0, n, 256)]


def _least_linked(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each row of a symmetric link matrix reaches."""
    label = nodes
    while True:
        further = np.concatenate([np.where(linked[part], label[None, :], np.iinfo(np.int64).max).min(axis=1)
                                  for part in _row_slices(len(nodes))])
        if np.array_equal(further, label):
            return label
        label = further


def _may_be_similar(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], similarity: float) -> np.ndarray:
    """Whether sets, given as two halves of a sketch and a size, may reach ``similarity``.

    A shingle that only one set has changes one sketch bit at most, so sets can't differ in more bits than in
    shingles. This tells small sets apart, whose sketches are nearly empty and so look alike.
    """
    different = _bits(a[0] ^ b[0]) + _bits(a[1] ^ b[1])
    shingles_apart = (1 - similarity) / (1 + similarity) * (a[2] + b[2]) + 1e-6
    near_in_size = np.minimum(a[2], b[2]) >= similarity * np.maximum(a[2], b[2]) - 1e-6
    return near_in_size & (different <= np.minimum(shingles_apart, MOST_DIFFERENT))


def _brute_force(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Within each small bucket, links between sets whose sketches and sizes are alike."""
    for table, starts in key_groups(batches, "path"):
        node, *sketch = (table.column(c).to_numpy() for c in ("node", "s0", "s1", "size"))
        sizes = np.diff(starts)
        two = starts[:-1][sizes == 2]
        alike = _may_be_similar(tuple(c[two] for c in sketch), tuple(c[two + 1] for c in sketch), similarity)
        out = [np.stack([node[two], node[two + 1]], 1)[alike]]
        for start, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own, *held = (column[start:start + size] for column in (node, *sketch))
            root = _least_linked(_may_be_similar(tuple(c[:, None] for c in held), tuple(held), similarity), own)
            out.append(np.stack([own, root], 1)[own != root])
        pairs = np.concatenate(out)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _bits(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x.view(np.uint64)).astype(np.int16)


def _candidates(sets: DataFrame, space: Workspace, bucket: int, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between sets that met on a chosen path and look alike."""
    members = sets.select("node", F.posexplode("chosen").alias("run", "tokens")).select(
        "node", "run", F.explode("tokens").alias("token")).select(
        "node", "run", F.xxhash64("run", "token").alias("path"), F.array("token").alias("used"))
    links = []
    for depth in range(SPLITS + 1):
        members = space.save(members, f"members_{depth}")
        full = space.save(members.groupBy("path").agg(F.count("*").alias("n"), F.min("node").alias("least"))
                          .where("n > 1"), f"buckets_{depth}")
        met = members.join(full, "path")
        small = met.where(F.col("n") <= bucket).select("path", "node").join(sets.select("node", "s0", "s1", "size"), "node")
        links.append(space.save(small.repartition("path").sortWithinPartitions("path").mapInArrow(
            lambda batches: _brute_force(batches, similarity), "a long, b long").distinct(), f"links_{depth}"))
        more = met.where(F.col("n") > bucket)
        if depth == SPLITS:
            links.append(more.where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b")))
        else:
            # a shingle that all sets of the bucket have in common already can't split it
            share = F.lit(FURTHER) / F.least(F.greatest(F.col("size") - F.size("used"), F.lit(1)), F.lit(RESERVE))
            taken = F.filter(F.col("reserve")[F.col("run")], lambda t: ~F.array_contains("used", t) & (
                F.pmod(F.xxhash64("path", t), F.lit(1 << 20)) < share * (1 << 20)))
            members = more.select("path", "node", "run", "used").join(sets.select("node", "size", "reserve"), "node").select(
                "node", "run", "path", "used", F.explode(taken).alias("token")).select(
                "node", "run", F.xxhash64(F.lit(depth), "path", "token").alias("path"), F.array_append("used", F.col("token")).alias("used"))
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out.distinct()


def _exact(docs: DataFrame, k: int, similarity: float) -> DataFrame:
    """Compare the sets of a group with each other: for every node its links and the least node it reaches.

    ``docs``: ``part`` (a group, or two blocks of a large one), ``own`` and
    ``other`` (the blocks), ``block``, ``node``, ``weight`` and ``tokens``.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in key_groups(batches, "part"):
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                group = table.slice(start, end - start)
                node, weight, block, own, other = (
                    group.column(c).to_numpy() for c in ("node", "weight", "block", "own", "other"))
                tokens = [np.frombuffer(t, np.uint32) for t in group.column("tokens").to_pylist()]
                linked = _similar(tokens, similarity)
                counted = linked & (own[0] == other[0] or block[:, None] != block)
                np.fill_diagonal(counted, False)
                links = np.concatenate([counted[part] @ weight for part in _row_slices(len(node))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array(links), pa.array(_least_linked(linked, node))],
                    ["node", "links", "least"])

    return docs.mapInArrow(compare, "node long, links long, least long")


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``similarity``; each is similar to itself."""
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 2048):
        start, end = np.searchsorted(column, [first, first + 2048])
        holds = np.zeros((len(sets), 2048), np.float32)
        holds[row[start:end], column[start:end] - first] = 1
        common += holds @ holds.T
    linked = np.empty(common.shape, bool)
    for part in _row_slices(len(sets)):
        linked[part] = common[part] >= similarity * (size[part, None] + size - common[part]) - 1e-3
    np.fill_diagonal(linked, True)
    return linked


def similar_documents(docs: DataFrame, similarity: float = 0.8, k: int = 5, recall: float = 0.999,
                      bucket: int = 500, block: int = 1500) -> DataFrame:
    """Classes of documents (``doc_id``, ``text``) whose sets of ``k``-word shingles are alike.

    Returns per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of the
    text), ``class_id`` (the smallest ``doc_id`` that similar pairs connect it
    with, its own if none) and ``n_links`` (the number of other documents with
    a Jaccard similarity of at least ``similarity``, copies included). Letter
    case and punctuation don't count. Texts of fewer than ``k`` words are alike
    if all words are equal; texts without words, null ones included, are like
    nothing. Repeated rows are copies of each other. Other columns are ignored.

    A group of n different texts that are all alike has n² similarities to
    count. They are counted in blocks of ``block`` texts by as many tasks as
    there are pairs of blocks, and only sums per text leave a task.
    """
    space = Workspace(docs.sparkSession, "similar")
    texts = space.save(_describe(docs, k, runs_for(recall, similarity)), "texts")
    sets = space.save(texts.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("weight"), F.min(F.struct("doc_id", "text_hash")).alias("first"),
        *[F.first(c).alias(c) for c in ("size", "s0", "s1", "chosen", "reserve")]), "sets")
    groups = connected_components(_candidates(sets, space, bucket, similarity), space, "candidates")

    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    wanted = space.save(groups.withColumnRenamed("v", "node").join(sizes, "root").join(
        sets.select("node", "weight", "first"), "node").select("node", "root", "blocks", "weight", "first.*"), "wanted")

    chosen = hash_filter(wanted, F.xxhash64("doc_id", "text_hash"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHashes()
        wanted_rows = (batch.filter(pa.array(chosen[batch.column("mark").to_numpy() & (BITS - 1)])) for batch in batches)
        for part in text_slices(wanted_rows, max_bytes=WORDS_BYTES):
            found, owner = shingle_sets(text_bytes(part), hasher, k)
            bounds = np.searchsorted(owner, np.arange(part.num_rows + 1)).tolist()
            found = found.astype(np.uint32)
            packed = [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("hash"), pa.array(packed, pa.binary())],
                                             ["id", "hash", "tokens"])

    # texts stay where they are read: only the shingles of those to compare are shuffled
    source = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text")
    source = source.select("*", F.xxhash64("id", "hash").alias("mark")).mapInArrow(tokens, "id long, hash long, tokens binary")
    held = source.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    held = held.select("node", "root", "blocks", "weight", "tokens").dropDuplicates(["node"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    parts = (held.withColumn("block", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("own", F.least("block", "with")).withColumn("other", F.greatest("block", "with"))
             .withColumn("part", F.xxhash64("root", "own", "other")))
    compared = space.save(_exact(parts.repartition("part").sortWithinPartitions("part"), k, similarity), "compared")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("least").alias("b")), space, "classes")

    known = sets.select("node", "weight", "first.doc_id").join(links, "node", "left").join(
        roots.toDF("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = space.save(known.join(classes, "root").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")), "known")
    return texts.select("doc_id", "text_hash", "node").join(known, "node", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
