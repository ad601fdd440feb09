"""Weekly segments of the app report: feed, messenger and users of both, by day, OS and source.

Both logs are first reduced to one row per (segment, user) or per (user,
recipient) pair; only those reduced tables meet in joins. The ``literal=True``
variants reproduce the original report, which joined raw feed rows to raw
message rows of the same user and so multiplied each row by the user's row
count in the other log. Here that product is computed as a per-user weight
instead of materialising the pairs, which gives the same sums without the
many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import (
    DEFAULT_AS_OF,
    day_bounds,
    is_like,
    is_view,
    ratio,
    round_even,
    time_in,
    utc_date,
    week_bounds,
)
from feedlens.functions.joins import null_safe_join

SEGMENT = ["event_date", "os", "source"]
#: Parts that the recipients of every sender are dealt over in joins.
RECIPIENT_PARTS = 8


def week_rows(log: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Rows dated D-(days-1)..D with their UTC ``event_date``."""
    first, last = week_bounds(as_of, days)
    return log.where(time_in("time", *day_bounds(first, last))).withColumn(
        "event_date", utc_date("time")
    )


def _feed_user_segments(feed_week: DataFrame) -> DataFrame:
    """One row per (event_date, os, source, user) with the user's views, likes and rows."""
    return feed_week.groupBy(*SEGMENT, "user_id").agg(
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
        F.count("*").alias("events"),
    )


def _message_pairs(msg_week: DataFrame) -> DataFrame:
    """One row per (sender, recipient) of the week with the number of messages."""
    return msg_week.groupBy("user_id", "receiver_id").agg(F.count("*").alias("n"))


def with_recipients(users: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join rows per ``user_id`` with the non-null recipients of that user's messages.

    One sender may hold a large share of all pairs. The recipients are therefore
    dealt over parts by their ids and ``users``, the small side, meets each part.
    """
    parts = F.lit(RECIPIENT_PARTS)
    dealt = pairs.where(F.col("receiver_id").isNotNull()).select(
        "user_id", "receiver_id", F.pmod(F.hash("receiver_id"), parts).alias("part")
    )
    copies = users.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return copies.join(dealt, ["user_id", "part"]).drop("part")


def _weighted_totals(rows: DataFrame, weight: str | None) -> list:
    w = F.lit(1) if weight is None else F.col(weight)
    return [
        F.sum(F.col("views") * w).cast("bigint").alias("views"),
        F.sum(F.col("likes") * w).cast("bigint").alias("likes"),
        F.sum(F.col("events") * w).cast("bigint").alias("events"),
    ]


def feed_segments(feed: DataFrame, messages: DataFrame | None = None, as_of=DEFAULT_AS_OF,
                  literal: bool = False) -> DataFrame:
    """Feed activity of the week per (event_date, os, source): dau, views, likes, events.

    With ``literal=True`` views, likes and events are weighted by w(u), the
    user's message rows of the week (1 when none), as the original report's
    join produced them; ``messages`` is then required.
    """
    fw = week_rows(feed, as_of)
    if not literal:
        return fw.groupBy(*SEGMENT).agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_like()).alias("likes"),
            F.count("*").alias("events"),
        )
    if messages is None:
        raise ValueError("literal feed segments need the message log")
    sent = week_rows(messages, as_of).groupBy("user_id").agg(F.count("*").alias("w"))
    weighted = _feed_user_segments(fw).join(sent, "user_id", "left").withColumn(
        "w", F.coalesce("w", F.lit(1))
    )
    return weighted.groupBy(*SEGMENT).agg(
        F.count("*").alias("dau"), *_weighted_totals(weighted, "w")
    ).select(*SEGMENT, "dau", "views", "likes", "events")


def message_segments(messages: DataFrame, feed: DataFrame | None = None, as_of=DEFAULT_AS_OF,
                     literal: bool = False) -> DataFrame:
    """Messenger activity of the week per sender (event_date, os, source): dau, receivers, events.

    With ``literal=True`` events are weighted by f(u), the sender's feed rows of
    the week (1 when none); dau and receivers stay distinct counts.
    """
    mw = week_rows(messages, as_of)
    if not literal:
        return mw.groupBy(*SEGMENT).agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_distinct("receiver_id").alias("receivers"),
            F.count("*").alias("events"),
        )
    if feed is None:
        raise ValueError("literal message segments need the feed log")
    pairs = mw.groupBy(*SEGMENT, "user_id", "receiver_id").agg(F.count("*").alias("n"))
    feed_rows = week_rows(feed, as_of).groupBy("user_id").agg(F.count("*").alias("f"))
    weighted = pairs.join(feed_rows, "user_id", "left").withColumn("f", F.coalesce("f", F.lit(1)))
    return weighted.groupBy(*SEGMENT).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.sum(F.col("n") * F.col("f")).cast("bigint").alias("events"),
    )


def both_services_segments(feed: DataFrame, messages: DataFrame, as_of=DEFAULT_AS_OF,
                           literal: bool = False) -> DataFrame:
    """Feed activity of the week's users who also sent a message that week.

    Per feed (event_date, os, source): dau and senders (the same distinct
    users), views, likes and events of their feed rows, and receivers, the
    distinct recipients of all their messages of the week. With
    ``literal=True`` views, likes and events count (feed row, message row)
    pairs of the user, i.e. are weighted by the user's messages of the week.
    """
    fw, mw = week_rows(feed, as_of), week_rows(messages, as_of)
    pairs = _message_pairs(mw)
    senders = pairs.groupBy("user_id").agg(F.sum("n").alias("m"))
    both = _feed_user_segments(fw).join(senders, "user_id")
    totals = both.groupBy(*SEGMENT).agg(
        F.count("*").alias("dau"), *_weighted_totals(both, "m" if literal else None)
    )
    recipients = (
        with_recipients(both.select(*SEGMENT, "user_id"), pairs)
        .groupBy(*SEGMENT)
        .agg(F.count_distinct("receiver_id").alias("receivers"))
    )
    out = null_safe_join(totals, recipients, SEGMENT, "left")
    return out.select(
        *SEGMENT,
        "dau",
        "views",
        "likes",
        F.col("dau").alias("senders"),
        F.coalesce("receivers", F.lit(0)).cast("bigint").alias("receivers"),
        "events",
    )


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _summary_ratios(df: DataFrame) -> DataFrame:
    filled = df.select(
        "event_date",
        *[_zero(c) for c in ["feed_dau", "views", "likes", "feed_events", "message_dau", "messages",
                         "receivers", "both_dau", "both_views", "both_likes", "both_events",
                         "both_receivers"]],
    )
    return filled.select(
        "event_date",
        "feed_dau",
        "views",
        "likes",
        "feed_events",
        round_even(ratio("likes", "views"), 4).alias("ctr"),
        round_even(ratio("feed_events", "feed_dau"), 2).alias("events_per_user"),
        "message_dau",
        "messages",
        "receivers",
        round_even(ratio("messages", "message_dau"), 2).alias("messages_per_user"),
        round_even(ratio("receivers", "message_dau"), 2).alias("receivers_per_user"),
        "both_dau",
        "both_views",
        "both_likes",
        "both_events",
        "both_receivers",
    )


def app_daily_summary(feed: DataFrame, messages: DataFrame, as_of=DEFAULT_AS_OF,
                      literal: bool = False) -> DataFrame:
    """One row per date of the week with feed, messenger and both-services measures.

    Distinct counts are taken per date from the logs. With ``literal=True`` the
    measures are sums of the literal weekly segments instead, as the original
    report added them up (a user in two segments counts twice).
    """
    if literal:
        return _app_daily_summary_literal(feed, messages, as_of)
    fw, mw = week_rows(feed, as_of), week_rows(messages, as_of)
    user_day = fw.groupBy("event_date", "user_id").agg(
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
        F.count("*").alias("events"),
    )
    feed_day = user_day.groupBy("event_date").agg(
        F.count("*").alias("feed_dau"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("events").alias("feed_events"),
    )
    msg_day = mw.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("message_dau"),
        F.count("*").alias("messages"),
        F.count_distinct("receiver_id").alias("receivers"),
    )
    pairs = _message_pairs(mw)
    both_user_day = user_day.join(pairs.select("user_id").distinct(), "user_id", "left_semi")
    both_day = both_user_day.groupBy("event_date").agg(
        F.count("*").alias("both_dau"),
        F.sum("views").alias("both_views"),
        F.sum("likes").alias("both_likes"),
        F.sum("events").alias("both_events"),
    )
    both_recv = (
        with_recipients(both_user_day.select("event_date", "user_id"), pairs)
        .groupBy("event_date")
        .agg(F.count_distinct("receiver_id").alias("both_receivers"))
    )
    joined = (
        feed_day.join(msg_day, "event_date", "full")
        .join(both_day, "event_date", "left")
        .join(both_recv, "event_date", "left")
    )
    return _summary_ratios(joined)


def _app_daily_summary_literal(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    fs = feed_segments(feed, messages, as_of, literal=True).groupBy("event_date").agg(
        F.sum("dau").alias("feed_dau"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("events").alias("feed_events"),
    )
    ms = message_segments(messages, feed, as_of, literal=True).groupBy("event_date").agg(
        F.sum("dau").alias("message_dau"),
        F.sum("events").alias("messages"),
        F.sum("receivers").alias("receivers"),
    )
    bs = both_services_segments(feed, messages, as_of, literal=True).groupBy("event_date").agg(
        F.sum("dau").alias("both_dau"),
        F.sum("views").alias("both_views"),
        F.sum("likes").alias("both_likes"),
        F.sum("events").alias("both_events"),
        F.sum("receivers").alias("both_receivers"),
    )
    return _summary_ratios(fs.join(ms, "event_date", "full").join(bs, "event_date", "full"))


def os_breakdown(segments: DataFrame) -> DataFrame:
    """Per (event_date, os): summed segment measures, share of the date's events and CTR."""
    per_os = segments.groupBy("event_date", "os").agg(
        F.sum("dau").cast("bigint").alias("dau"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("views").cast("bigint").alias("views"),
        F.sum("likes").cast("bigint").alias("likes"),
    )
    # One total per date (at most the dates of the report), joined back to its OS rows;
    # a date can hold many malformed OS values, so no window gathers them in one task.
    totals = segments.groupBy("event_date").agg(F.sum("events").cast("bigint").alias("total_events"))
    return per_os.join(totals, "event_date").select(
        "event_date",
        "os",
        "dau",
        "events",
        "views",
        "likes",
        "total_events",
        round_even(ratio("events", "total_events"), 2).alias("events_pct"),
        round_even(ratio("likes", "views"), 4).alias("ctr"),
    )


OS_COLUMNS = ["Android", "iOS"]


def os_pivot(breakdown: DataFrame, measure: str, os_values: list[str] = OS_COLUMNS) -> DataFrame:
    """One row per date, one column per listed OS value holding ``measure``."""
    if measure not in ("events_pct", "dau", "ctr", "events", "views", "likes"):
        raise ValueError(f"cannot pivot on {measure!r}")
    return (
        breakdown.groupBy("event_date")
        .pivot("os", os_values)
        .agg(F.first(measure))
        .select("event_date", *os_values)
    )
