"""Report periods and time columns.

Every job takes an explicit ``as_of`` instant instead of reading the clock, so a
rerun for the same ``as_of`` computes the same result. All dates and 15-minute
buckets are UTC. The column helpers work on epoch microseconds, so they do not
depend on the session time zone, and range filters on the raw ``time`` column
stay simple comparisons that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Defaults of the daily and quarter-hourly jobs.
DEFAULT_AS_OF = "2025-03-30 12:00:00"
DEFAULT_START = "2025-03-03"
SPAN_START = "2025-03-03 00:00:00"
SPAN_END = "2025-03-31 00:00:00"

DAY_MICROS = 86_400_000_000
BUCKET_MICROS = 900_000_000
BUCKET = dt.timedelta(minutes=15)


def parse_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Return ``value`` as an aware UTC datetime. Naive values are read as UTC."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    parsed = dt.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def parse_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Return ``value`` as a date; datetimes give their UTC date."""
    if isinstance(value, dt.datetime):
        return parse_instant(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def report_day(as_of) -> dt.date:
    """Day D: the UTC date before the date of ``as_of``."""
    return parse_instant(as_of).date() - dt.timedelta(days=1)


def day_bounds(first: dt.date, last: dt.date | None = None) -> tuple[dt.datetime, dt.datetime]:
    """Half-open instant range covering the UTC dates ``first`` through ``last``."""
    last = first if last is None else last
    lo = dt.datetime(first.year, first.month, first.day, tzinfo=UTC)
    hi = dt.datetime(last.year, last.month, last.day, tzinfo=UTC) + dt.timedelta(days=1)
    return lo, hi


def week_bounds(as_of, days: int = 7) -> tuple[dt.date, dt.date]:
    """First and last date of the report week: D-(days-1) through D."""
    d = report_day(as_of)
    return d - dt.timedelta(days=days - 1), d


def floor_to_bucket(instant) -> dt.datetime:
    """``instant`` floored to its 15-minute bucket."""
    t = parse_instant(instant)
    return t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)


@dataclass(frozen=True)
class Period:
    """A half-open range of instants ``[start, end)``."""

    start: dt.datetime
    end: dt.datetime

    @classmethod
    def alert_range(cls, as_of) -> "Period":
        """00:00 of the day before ``as_of``'s date up to ``as_of`` floored to 15 minutes."""
        t = parse_instant(as_of)
        start = dt.datetime(t.year, t.month, t.day, tzinfo=UTC) - dt.timedelta(days=1)
        return cls(start, floor_to_bucket(t))

    @classmethod
    def between(cls, start, end) -> "Period":
        return cls(parse_instant(start), parse_instant(end))

    @property
    def n_buckets(self) -> int:
        span = (floor_to_bucket(self.end) - self.start) // BUCKET
        return max(int(span), 0)

    @property
    def last_bucket(self) -> dt.datetime:
        return floor_to_bucket(self.end) - BUCKET


def time_in(col: str | Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    """``lo <= col < hi`` on a timestamp column; pushed down to Parquet as a range filter."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(parse_instant(lo))) & (c < F.lit(parse_instant(hi)))


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(DAY_MICROS)).cast("int"))


def bucket_start(col: str | Column) -> Column:
    """Start of the 15-minute UTC bucket holding a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(BUCKET_MICROS)) * F.lit(BUCKET_MICROS))


def bucket_hm(col: str | Column) -> Column:
    """'HH:mm' of a timestamp in UTC."""
    c = F.col(col) if isinstance(col, str) else col
    minute_of_day = F.floor(F.pmod(F.unix_micros(c), F.lit(DAY_MICROS)) / F.lit(60_000_000))
    return F.format_string("%02d:%02d", F.floor(minute_of_day / 60), F.pmod(minute_of_day, F.lit(60)))


def bucket_label(col: str | Column) -> Column:
    """Start of a 15-minute bucket as 'yyyy-MM-ddTHH:mm:00' in UTC, one label per instant."""
    return F.concat(utc_date(col).cast("string"), F.lit("T"), bucket_hm(col), F.lit(":00"))
