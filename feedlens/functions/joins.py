"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, with one coalesced column per key.

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge equi-join.
    """
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    joined = lhs.join(rhs, cond, how)
    return joined.select(
        *[F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys],
        *[F.col(f"_l.{c}") for c in left.columns if c not in keys],
        *[F.col(f"_r.{c}") for c in right.columns if c not in keys],
    )
