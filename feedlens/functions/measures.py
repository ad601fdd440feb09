"""Measures, ratios, rounding and attribute labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the slice table: right-closed intervals over (0, 100], as
# (label, lowest age, highest age). Ages outside 1..100 have no band.
AGE_BANDS = [
    ("<=18", 1, 18),
    ("18-25", 19, 25),
    ("25-35", 26, 35),
    ("35-45", 36, 45),
    ("45-55", 46, 55),
    ("55+", 56, 100),
]
UNKNOWN = "unknown"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_view(action: str | Column = "action") -> Column:
    """True for action exactly 'view'; case and spaces matter."""
    return _col(action) == F.lit("view")


def is_like(action: str | Column = "action") -> Column:
    """True for action exactly 'like'; case and spaces matter."""
    return _col(action) == F.lit("like")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_even(value: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, the way numpy rounds.

    ``rint(x * 10^d) / 10^d``: 0.125 gives 0.12 at two places, where Spark's
    ``round`` would give 0.13.
    """
    scale = float(10**digits)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)


def age_band(age: str | Column = "age", unknown: str | None = UNKNOWN) -> Column:
    """Band label of an age; ``unknown`` (or null) for null, <= 0 or > 100."""
    a = _col(age)
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = (a >= lo) & (a <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(unknown).cast("string"))


def gender_label(gender: str | Column = "gender", unknown: str = UNKNOWN) -> Column:
    """'male' for 1, 'female' for 0, ``unknown`` for null, other codes as digits."""
    g = _col(gender)
    return (
        F.when(g.isNull(), F.lit(unknown))
        .when(g == 1, F.lit("male"))
        .when(g == 0, F.lit("female"))
        .otherwise(g.cast("string"))
    )
