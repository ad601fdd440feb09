"""How much memory tasks need for the words of their texts."""

from __future__ import annotations

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm import decontamination, similar
from feedlens.llm.hash_filter import BITS


class TaskFunction:
    """Stands in for a table and gives back the function that tasks would run over its batches."""

    def select(self, *columns):
        return self

    def mapInArrow(self, function, schema):
        return function


@pytest.mark.parametrize("operator", ["decontamination", "near-duplicates"])
def test_tasks_hold_the_words_of_few_texts_at_a_time(spark, monkeypatch, operator):
    context = mock.Mock(**{"get.return_value.partitionId.return_value": 0})
    monkeypatch.setattr(decontamination, "TaskContext", context)
    texts = [" ".join(f"w{word}" for word in range(start, start + 500)) for start in range(0, 600_000, 500)]
    ids = pa.array(range(len(texts)))
    batch = pa.RecordBatch.from_arrays([ids, ids, ids, pa.array(texts)], ["id", "doc_id", "text_hash", "text"])
    task = {"decontamination": lambda: decontamination._scan(TaskFunction(), 10, 5, [], np.zeros(BITS, bool)),
            "near-duplicates": lambda: similar._describe(TaskFunction(), 5, 4)}[operator]()
    tracemalloc.start()
    rows = sum(out.num_rows for out in task(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 50 << 20
