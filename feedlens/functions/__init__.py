"""Column-level helpers shared by the operators."""

from feedlens.functions.measures import (
    AGE_BANDS,
    age_band,
    gender_label,
    is_like,
    is_view,
    ratio,
    round_even,
)
from feedlens.functions.periods import (
    BUCKET_MICROS,
    DEFAULT_AS_OF,
    DEFAULT_START,
    SPAN_END,
    SPAN_START,
    Period,
    bucket_hm,
    bucket_start,
    day_bounds,
    floor_to_bucket,
    parse_date,
    parse_instant,
    report_day,
    time_in,
    utc_date,
    week_bounds,
)

__all__ = [
    "AGE_BANDS",
    "BUCKET_MICROS",
    "DEFAULT_AS_OF",
    "DEFAULT_START",
    "SPAN_END",
    "SPAN_START",
    "Period",
    "age_band",
    "bucket_hm",
    "bucket_start",
    "day_bounds",
    "floor_to_bucket",
    "gender_label",
    "is_like",
    "is_view",
    "parse_date",
    "parse_instant",
    "ratio",
    "report_day",
    "round_even",
    "time_in",
    "utc_date",
    "week_bounds",
]
