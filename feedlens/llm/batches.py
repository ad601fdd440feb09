"""Helpers for functions that work on streams of Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: UTF-8 bytes of text that a task turns into Python objects at a time.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``max_bytes`` of ``column``; one row is never cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        bounds = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *bounds.tolist()], [*bounds.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8; a null text is empty."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from a partition that is sorted by ``key``.

    Yields a table and the row numbers at which its groups start, with the
    table's length as the last one. A group that runs over several batches is
    put together first, so callers bound the size of a group beforehand.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if waiting and keys[0] == keys[-1] == waiting[-1].column(key)[-1].as_py():
            waiting.append(batch)
            continue
        others = np.flatnonzero(keys != keys[-1])
        last = int(others[-1]) + 1 if len(others) else 0
        whole = [*waiting, batch.slice(0, last)]
        waiting = [batch.slice(last)]
        if sum(part.num_rows for part in whole):
            table = pa.Table.from_batches(whole)
            yield table, _starts(table, key)
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, _starts(table, key)


def _starts(table: pa.Table, key: str) -> np.ndarray:
    keys = table.column(key).to_numpy()
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
