"""The external shuffle keeps every record once, in equal shards and a random order."""

from __future__ import annotations

from collections import Counter

import numpy as np

from feedlens.llm.external_shuffle import shuffle_into_shards
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_every_record_has_one_place(spark):
    texts = [*ODD_TEXTS, *["the same text"] * 700, *(prose(i, 20) for i in range(300))]
    docs = documents(spark, texts, extra=True)
    docs = docs.union(docs.limit(2))
    rows = shuffle_into_shards(docs, shards=7, bucket_bytes=4000).collect()
    assert Counter(tuple(r["record"]) for r in rows) == Counter(tuple(r) for r in docs.collect())
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_order_is_random_and_set_by_the_seed(spark):
    docs = documents(spark, [f"text {i}" for i in range(2000)])

    def order(df, seed):
        rows = shuffle_into_shards(df, shards=4, seed=seed, bucket_bytes=5000).collect()
        return [r["record"]["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]

    first = order(docs, 1)
    assert first == order(docs.repartition(13), 1) != order(docs, 2)
    assert abs(np.corrcoef(first, range(2000))[0, 1]) < 0.1
    assert abs(np.corrcoef(first[:-1], first[1:])[0, 1]) < 0.1


def test_fewer_rows_than_shards_and_none(spark):
    assert shuffle_into_shards(documents(spark, ["a", "b"]), shards=5).count() == 2
    assert shuffle_into_shards(documents(spark, [])).count() == 0
