"""First-seen dates, weekly cohorts and retention.

Active days are reduced to distinct (user, source, date) rows first; a user's
cohort date is then found over that user's few rows (a window partitioned by
user, or a join with the user's first date ever), and cells are counted per
(cohort, date, source). No step gathers more than one user's active days, and
the only wide steps are shuffles keyed by user or by cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import (
    DEFAULT_AS_OF,
    DEFAULT_START,
    day_bounds,
    parse_date,
    ratio,
    report_day,
    time_in,
    utc_date,
    week_bounds,
)
from feedlens.operators.segments import week_rows

BASES = ("window", "history")
FIRST_DATES = ["first_feed_date", "first_message_date"]


def user_first_seen(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per feed actor or message sender: first feed date, first message date, first of both."""
    first_feed = feed.groupBy("user_id").agg(F.min("time").alias("t_feed"))
    first_msg = messages.groupBy("user_id").agg(F.min("time").alias("t_msg"))
    joined = first_feed.join(first_msg, "user_id", "full")
    return joined.select(
        "user_id",
        utc_date("t_feed").alias("first_feed_date"),
        utc_date("t_msg").alias("first_message_date"),
        F.least(utc_date("t_feed"), utc_date("t_msg")).alias("first_date"),
    )


def earlier_first_dates(stored: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """What ``feed`` and ``messages`` add to stored first dates: users who are new to a service, or whose date moves back.

    ``stored`` has a row per user with ``first_feed_date`` and
    ``first_message_date``; rows of the same form come back, for those users only.
    """
    seen = user_first_seen(feed, messages)
    known = stored.select("user_id", *[F.col(c).alias(f"known_{c}") for c in FIRST_DATES])
    news = [F.when(F.col(f"known_{c}").isNull() | (F.col(c) < F.col(f"known_{c}")), F.col(c)).alias(c) for c in FIRST_DATES]
    return seen.join(known, "user_id", "left").select("user_id", *news).where(F.coalesce(*FIRST_DATES).isNotNull())


def cohort_activity(log: DataFrame, as_of=DEFAULT_AS_OF, basis: str = "window") -> DataFrame:
    """Users per (start_date, event_date, source) for the week's active days.

    ``basis="window"``: a user's start_date is their first active date within
    the week. ``basis="history"``: it is the date of their earliest row in the
    whole log, and users whose start_date falls outside the week are left out.
    """
    if basis not in BASES:
        raise ValueError(f"basis must be one of {BASES}, not {basis!r}")
    first, last = week_bounds(as_of)
    active = week_rows(log, as_of).select("user_id", "source", "event_date").distinct()
    if basis == "window":
        cells = active.withColumn("start_date", F.min("event_date").over(Window.partitionBy("user_id")))
    else:
        starts = (
            log.groupBy("user_id")
            .agg(F.min("time").alias("t0"))
            .select("user_id", utc_date("t0").alias("start_date"))
            .where(F.col("start_date").between(F.lit(first), F.lit(last)))
        )
        cells = active.join(starts, "user_id")
    return cells.groupBy("start_date", "event_date", "source").agg(F.count("*").alias("users"))


def retention_rates(cohorts: DataFrame) -> DataFrame:
    """Cohort cells with position, day offset, cohort size and retention, per source."""
    w = Window.partitionBy("source", "start_date").orderBy("event_date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return cohorts.select(
        "source",
        "start_date",
        "event_date",
        F.col("users").cast("bigint").alias("users"),
        (F.row_number().over(w) - 1).cast("int").alias("period"),
        F.datediff("event_date", "start_date").cast("int").alias("day_offset"),
        F.first("users").over(whole).cast("bigint").alias("cohort_size"),
    ).withColumn("retention", ratio("users", "cohort_size"))


def matrix_column(day: dt.date) -> str:
    """Column name of a date in the retention matrix, e.g. d_2025_03_23."""
    return day.strftime("d_%Y_%m_%d")


def retention_matrix(retention: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """One row per (source, start_date) and one retention column per date of the week."""
    first, last = week_bounds(as_of, days)
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    names = [matrix_column(d) for d in dates]
    labelled = retention.withColumn("cell", F.date_format("event_date", "'d_'yyyy_MM_dd"))
    return (
        labelled.groupBy("source", "start_date")
        .pivot("cell", names)
        .agg(F.first("retention"))
        .select("source", "start_date", *[F.col(n).cast("double") for n in names])
    )


def retention_full_span(feed: DataFrame, as_of=DEFAULT_AS_OF, start=DEFAULT_START) -> DataFrame:
    """Retention of every daily cohort from ``start`` through D, one row per day offset.

    A user's start_date is their first feed date in the range; every offset
    from 0 to D - start_date is present, with zeros where nobody returned.
    """
    first, last = parse_date(start), report_day(as_of)
    user_days = (
        feed.where(time_in("time", *day_bounds(first, last)))
        .select("user_id", utc_date("time").alias("event_date"))
        .distinct()
    )
    cells = user_days.withColumn(
        "start_date", F.min("event_date").over(Window.partitionBy("user_id"))
    ).groupBy("start_date", F.datediff("event_date", "start_date").alias("day_offset")).agg(
        F.count("*").alias("retained")
    )
    sizes = cells.where(F.col("day_offset") == 0).select(
        "start_date", F.col("retained").alias("cohort_size")
    )
    grid = sizes.select(
        "start_date",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last), F.col("start_date")))).alias("day_offset"),
    )
    out = grid.join(cells, ["start_date", "day_offset"], "left")
    return out.select(
        "start_date",
        F.col("day_offset").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
        ratio(F.coalesce("retained", F.lit(0)), "cohort_size").alias("retention"),
    )
