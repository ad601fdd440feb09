"""Feed headline numbers: daily active users, views, likes and click-through rate.

Distinct users per date are counted by Spark's distinct aggregation, which first
combines rows per (date, user) on the map side, so a single account making a
large share of all rows is reduced to one row per task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import (
    DEFAULT_AS_OF,
    DEFAULT_START,
    day_bounds,
    is_like,
    is_view,
    parse_date,
    ratio,
    report_day,
    round_even,
    time_in,
    utc_date,
    week_bounds,
)


def _daily_kpis(feed: DataFrame) -> DataFrame:
    return feed.groupBy(utc_date("time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
    )


def feed_daily_kpis(feed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Day D's DAU, views, likes and CTR (4 places); no row when D has no feed rows."""
    d = report_day(as_of)
    kpis = _daily_kpis(feed.where(time_in("time", *day_bounds(d))))
    return kpis.select(
        "event_date", "dau", "views", "likes", round_even(ratio("likes", "views"), 4).alias("ctr")
    )


def feed_weekly_trend(feed: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Feed KPIs for each date of D-6..D that has rows; CTR unrounded."""
    first, last = week_bounds(as_of, days)
    kpis = _daily_kpis(feed.where(time_in("time", *day_bounds(first, last))))
    return kpis.select("event_date", "dau", "views", "likes", ratio("likes", "views").alias("ctr"))


def feed_kpis_all_days(feed: DataFrame) -> DataFrame:
    """Feed KPIs for every UTC date of the log, stray clock dates included; CTR 4 places."""
    return _daily_kpis(feed).select(
        "event_date", "dau", "views", "likes", round_even(ratio("likes", "views"), 4).alias("ctr")
    )


def feed_digest(kpis: DataFrame) -> DataFrame:
    """The morning text stating a day's feed numbers, one row per KPI row."""
    ctr = F.col("ctr")
    ctr_text = F.when(ctr.isNotNull(), F.format_string("%.4f", ctr)).otherwise(F.lit("n/a"))
    text = F.format_string(
        "Feed summary for %s: DAU %d, views %d, likes %d, CTR %s",
        F.date_format("event_date", "yyyy-MM-dd"),
        F.col("dau"),
        F.col("views"),
        F.col("likes"),
        ctr_text,
    )
    return kpis.select("event_date", text.alias("text"))


def feed_weekly_active_users(
    feed: DataFrame, as_of=DEFAULT_AS_OF, start=DEFAULT_START, days: int = 7
) -> DataFrame:
    """For each date from start+6 through D: distinct feed users that day and over the 7 days ending it."""
    return weekly_active_users(feed, as_of, start, days)


def weekly_active_users(log: DataFrame, as_of=DEFAULT_AS_OF, start=DEFAULT_START, days: int = 7) -> DataFrame:
    """Daily and rolling ``days``-day distinct users of any log with ``user_id`` and ``time``.

    A user counts for a report date by their latest active date, which reaches up
    to the next one or for ``days`` dates. Active dates with the same reach are counted
    first, so only those few counts are spread over the report dates.
    """
    first_report = parse_date(start) + dt.timedelta(days=days - 1)
    last_report = report_day(as_of)
    scan_from = first_report - dt.timedelta(days=days - 1)
    user_days = (
        log.where(time_in("time", *day_bounds(scan_from, last_report)))
        .select("user_id", utc_date("time").alias("active_date"))
        .distinct()
    )
    next_date = F.lead("active_date").over(Window.partitionBy("user_id").orderBy("active_date"))
    reaching = user_days.select(
        "active_date", F.least(F.date_sub(next_date, 1), F.date_add("active_date", days - 1)).alias("reach")
    ).groupBy("active_date", "reach").agg(F.count("*").alias("n"))
    spread = reaching.select("active_date", "n", F.explode(F.sequence("active_date", "reach")).alias("event_date"))
    counts = spread.groupBy("event_date").agg(
        F.sum(F.when(F.col("active_date") == F.col("event_date"), F.col("n"))).alias("dau"),
        F.sum("n").alias("wau"),
    )
    grid = _date_grid(log, first_report, last_report)
    return (
        grid.join(counts, "event_date", "left")
        .select(
            "event_date",
            F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
            F.coalesce("wau", F.lit(0)).cast("bigint").alias("wau"),
        )
    )


def message_kpis_all_days(messages: DataFrame) -> DataFrame:
    """Messenger headline numbers for every UTC date of the log.

    message_dau: distinct senders; messages: rows; receivers: distinct non-null
    recipients; messages_per_user: messages / message_dau at 2 places.
    """
    daily = messages.groupBy(utc_date("time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("message_dau"),
        F.count("*").alias("messages"),
        F.count_distinct("receiver_id").alias("receivers"),
    )
    return daily.select(
        "event_date", "message_dau", "messages", "receivers",
        round_even(ratio("messages", "message_dau"), 2).alias("messages_per_user"),
    )


def _date_grid(like: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per date of ``first..last`` (a calendar of the report's own range)."""
    spark = like.sparkSession
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("event_date")
    )

