"""Packing documents into training sequences of a fixed length.

Pieces arrive in a stream and go at once to the open sequence they fill best.
The open sequences are kept by their free space, in a bitset whose lowest
fitting bit is the best fit. Only a fixed number stay open; when another one is
needed, the fullest is closed.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import text_bytes, text_slices
from feedlens.llm.tokens import text_encoder, tokenizer_path
from feedlens.llm.workspace import Workspace

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Bounded-space best fit over sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, max_open: int):
        self.capacity = capacity
        self.max_open = max_open
        self.started = 0
        self._open = 0
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._spaces = 0  # bit s is set while a sequence with s free places is open

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of 1 to ``capacity`` tokens."""
        fitting = self._spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self._open == self.max_open:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            space, sequence = self.capacity, self.started
            self.started += 1
        if space > length:
            self._by_space[space - length].append(sequence)
            self._spaces |= 1 << (space - length)
            self._open += 1
        return sequence, self.capacity - space

    def _take(self, space: int) -> int:
        same = self._by_space[space]
        sequence = same.pop()
        if not same:
            self._spaces ^= 1 << space
        self._open -= 1
        return sequence


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: whole sequences after a first piece that may be shorter."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    starts = [0, *range(first, n_tokens, capacity)]
    return [(start, first if start == 0 else capacity) for start in starts]


def pack_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None,
                   end_id: int = 2, capacity: int = 1024, max_open: int = 4096,
                   pieces_per_task: int = 200_000) -> DataFrame:
    """Place every document (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` in its
    document, ``length``, ``ids_crc32`` of its ids, ``sequence_id`` and
    ``offset`` there. Only documents longer than a sequence are cut. A null or
    empty text is a document of just the end id; repeated rows are documents
    of their own; other columns are ignored; no rows give no rows.

    Texts are encoded where they are read. Only the pieces' lengths are
    shuffled, by a hash of their ids: a mix of lengths packs well at once,
    which a stream ordered by length or source does not.
    """
    schema = [f.strip().split() for f in PIECES.split(",")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path(tokenizer, tokenizer_dir))
        end = end_id.to_bytes(4, "little")
        types = {"long": pa.int64(), "int": pa.int32()}
        arrow = pa.schema([(name, types[kind]) for name, kind in schema])
        for part in text_slices(batches):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(text_bytes(part))):
                ids += end
                rows += [(doc_id, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for k, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, max_open)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(length) for length in batch.column("length").to_pylist()]
            ids, offsets = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + i for i in ids], pa.int64()), pa.array(offsets, pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    space = Workspace(docs.sparkSession, "packing")
    pieces = space.save(docs.select("doc_id", "text").mapInArrow(encode, PIECES), "pieces")
    tasks = -(-pieces.count() // pieces_per_task) or 1
    mixed = F.xxhash64("doc_id", "piece", "ids_crc32")
    return (pieces.repartition(tasks, mixed).sortWithinPartitions(mixed, "doc_id", "piece", "start")
            .mapInArrow(pack, f"{PIECES}, sequence_id long, offset long"))
