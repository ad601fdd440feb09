"""A bitmap of hashes, by which tasks tell rows that can't have a partner before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def hash_filter(rows: DataFrame, value: Column) -> np.ndarray:
    """Whether a hash ``value`` of ``rows`` is at each place of ``BITS``; a hash's place is its remainder.

    Its size is fixed, so with very many rows it lets more others through, but never stops one of its own.
    """
    place = value.bitwiseAND(F.lit(BITS - 1)) + 1  # bitmap functions count from 1
    bitmap = rows.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect()
    wanted = np.zeros(BITS, bool)
    for bucket, bits in bitmap:
        part = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool)
        wanted[(bucket - 1) * len(part):bucket * len(part)] = part[:BITS - (bucket - 1) * len(part)]
    return wanted
