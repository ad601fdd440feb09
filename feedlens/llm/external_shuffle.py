"""Random order for a corpus that fits no memory, in two passes, cut into equal shards.

The first pass scatters records over buckets by a seeded hash, so that each
bucket is a random sample that fits a task's memory. The second pass puts every
bucket in random order (Fisher-Yates) and writes it. The buckets in a row are a
random order of the whole corpus, which is cut into shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.workspace import Workspace


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 7, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Write all documents in random order into ``shards`` shards and read them back.

    Returns ``record`` (a struct of all columns of ``docs``), ``shard`` and
    ``slot`` (the place there, gapless from 0). Shards differ by one row at
    most. ``seed`` fixes the order, whatever the partitions of ``docs`` are.
    Null texts and repeated rows are kept like any other row; fewer rows than
    shards leave some shards empty. One number per bucket goes to the driver,
    so ``bucket_bytes`` should grow with the corpus (256 MB for 100 TB).
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    total = docs.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    mixed = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    scattered = docs.select(F.struct("*").alias("record"), mixed.alias("mixed"),
                            F.pmod(mixed, F.lit(buckets)).alias("bucket"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in scattered.groupBy("bucket").count().collect():
        counts[bucket] = n
    before, rows = np.cumsum(counts) - counts, int(counts.sum())

    def shuffled(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        number = key[0].as_py()
        fixed = np.argsort(bucket.column("mixed").to_numpy(), kind="stable")
        order = fixed[np.random.default_rng([seed, number]).permutation(len(fixed))]
        place = before[number] + np.arange(len(order))
        shard = place * shards // rows
        slot = place - -(-shard * rows // shards)
        return pa.table({"record": bucket.column("record").take(pa.array(order)),
                         "shard": pa.array(shard, pa.int32()), "slot": pa.array(slot, pa.int64())})

    schema = T.StructType([T.StructField("record", docs.schema), T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType())])
    written = scattered.groupBy("bucket").applyInArrow(shuffled, schema)
    return Workspace(docs.sparkSession, "shuffle").save(written, "shards", partition_by=("shard",))
