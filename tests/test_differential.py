"""Random inputs checked in plain Python and pandas: rolling quartiles, smoothing and age bands."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.functions import age_band
from feedlens.operators import anomaly
from tests.builders import rules

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

values = st.lists(
    st.one_of(st.none(), st.integers(min_value=0, max_value=50).map(float)), min_size=1, max_size=24
)


def _quartile(values, q):
    """The value at position q(n-1) of the sorted values, linearly between its neighbours."""
    ordered = sorted(values)
    below, part = divmod(q * (len(ordered) - 1), 1)
    return ordered[int(below)] + part * (ordered[min(int(below) + 1, len(ordered) - 1)] - ordered[int(below)])


def _expected_row(vals, i, a, n, centred):
    """Quartiles of the n values before row i, and the mean fences of the rows around or up to it."""
    def quartiles(row):
        if row < n or None in vals[row - n:row]:
            return None
        return _quartile(vals[row - n:row], 0.25), _quartile(vals[row - n:row], 0.75)

    last = i + (n + 1) // 2 - 1 if centred else i
    known = [q for row in range(max(i - n // 2, 0), min(last, len(vals) - 1) + 1) if (q := quartiles(row))]
    lows = [first - a * (third - first) for first, third in known]
    ups = [third + a * (third - first) for first, third in known]
    mean = lambda x: sum(x) / len(x) if x else None
    return *(quartiles(i) or (None, None)), mean(lows), mean(ups)


def _close(x, y):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return y is None or (isinstance(y, float) and math.isnan(y))
    return y is not None and not math.isnan(y) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, a=st.sampled_from([1.5, 3.8, 4.0, 6.5]), n=st.sampled_from([1, 2, 3, 4, 5]),
       centred=st.booleans())
def test_bands_match_their_definition(spark, vals, a, n, centred):
    series = spark.createDataFrame(
        [("m", BASE + dt.timedelta(minutes=15 * i), v) for i, v in enumerate(vals)],
        "metric string, bucket timestamp, value double",
    )
    got = anomaly.score_series(series, rules(spark, [("m", a, n)]), centred).orderBy("bucket").collect()
    for i, row in enumerate(got):
        for name, want in zip(("q25", "q75", "low", "up"), _expected_row(vals, i, a, n, centred)):
            assert _close(row[name], want), (i, name, row[name], want)


def test_age_bands_match_pandas_cut(spark):
    ages = list(range(-2, 104)) + [None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(age_band("age", unknown=None)).collect()]
    labels = ["<=18", "18-25", "25-35", "35-45", "45-55", "55+"]
    want = pd.cut(pd.Series(ages, dtype="float64"), bins=[0, 18, 25, 35, 45, 55, 100], labels=labels)
    assert got == [None if pd.isna(w) else str(w) for w in want]
