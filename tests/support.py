"""Comparing a Spark result with rows from DuckDB as unordered multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Rows of ``df`` with timestamps rendered in UTC by Spark itself."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v if v is None else str(v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]]) -> None:
    got_cols, got_rows = got
    want_cols, want_rows = want
    assert got_cols == want_cols, f"columns differ: {got_cols} != {want_cols}"
    assert len(got_rows) == len(want_rows), f"row counts differ: {len(got_rows)} != {len(want_rows)}"
    got_sorted, want_sorted = sorted(got_rows, key=_key), sorted(want_rows, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        assert all(_same(a, b) for a, b in zip(g, w)), f"row differs:\n got  {g}\n want {w}"
