"""Per-user daily activity and its gender, age and OS slices (the daily ETL).

The plan is aggregate-first: each log is reduced to one row per user (or per
user and attribute combination) before the two sides are joined on the user,
so joins see at most one row per user and side, however many rows a hot
account or a popular recipient has. The three slices are computed in one
aggregation over the profile rows, each row feeding all three dimensions.

``literal=True`` variants reproduce what the original daily job's code computes
(distinct sender-receiver pairs, swapped sent/received names, a five-key outer
match filled with zeros) for comparison with tables it already filled.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import (
    AGE_BANDS,
    DEFAULT_AS_OF,
    age_band,
    day_bounds,
    gender_label,
    is_like,
    is_view,
    report_day,
    time_in,
    utc_date,
)
from feedlens.sources.logs import COUNTERS

ATTRIBUTES = ["os", "gender", "age"]
MESSAGE_COUNTERS = ["messages_received", "messages_sent", "users_received", "users_sent"]
DIMENSIONS = ["gender", "age", "os"]
SLICE_COLUMNS = ["event_date", "dimension", "dimension_value"] + COUNTERS


def _dated_rows(log: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows dated ``first``..``last`` with their UTC ``event_date``."""
    return log.where(time_in("time", *day_bounds(first, last))).withColumn(
        "event_date", utc_date("time")
    )


def _latest_value(attr: str) -> Column:
    """The attribute on the latest row where it is non-null; ties go to the greatest value.

    A maximum of structs needs sorted input, so callers first reduce the log to
    one row per attribute combination with its latest ``time``.
    """
    return F.max(F.when(F.col(attr).isNotNull(), F.struct(F.col("time"), F.col(attr).alias("v"))))[
        "v"
    ].alias(attr)


def user_feed_activity(feed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Views and likes on day D per (user_id, os, gender, age), nulls grouped as values."""
    d = report_day(as_of)
    agg = _dated_rows(feed, d, d).groupBy("event_date", "user_id", *ATTRIBUTES).agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")
    )
    return agg.select("event_date", "user_id", "os", "gender", "age", "views", "likes")


def _received_counters(messages: DataFrame) -> DataFrame:
    """Per date and recipient: messages received and distinct senders."""
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy("event_date", F.col("receiver_id").alias("user_id"))
        .agg(
            F.count("*").alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )


def user_message_activity(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Day D per user: messages and distinct contacts, sent and received.

    One row per sender or non-null recipient. Attributes come from the user's
    latest sent row with a non-null value; users who only received have none.
    """
    d = report_day(as_of)
    rows = _dated_rows(messages, d, d)
    combinations = rows.groupBy("event_date", "user_id", "receiver_id", *ATTRIBUTES).agg(
        F.count("*").alias("n"), F.max("time").alias("time")
    )
    sent = combinations.groupBy("event_date", "user_id").agg(
        F.sum("n").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
        *[_latest_value(a) for a in ATTRIBUTES],
    )
    joined = sent.join(_received_counters(rows), ["event_date", "user_id"], "full")
    return joined.select(
        "event_date",
        "user_id",
        *ATTRIBUTES,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["messages_sent", "users_sent"]],
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ["messages_received", "users_received"]
        ],
    )


def user_message_activity_literal(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Day D message counters as the original job computes them.

    Rows are first reduced to distinct (user_id, receiver_id, os, gender, age)
    groups. For a sender u, ``messages_received`` counts u's groups with a recipient and
    ``users_received`` u's distinct recipients (names swapped against their
    meaning); ``messages_sent`` counts groups with receiver u and ``users_sent``
    their distinct senders. One row per attribute combination u sent with;
    users who only received get none.
    """
    d = report_day(as_of)
    groups = _dated_rows(messages, d, d).select("user_id", "receiver_id", *ATTRIBUTES).distinct()
    by_sender = groups.groupBy("user_id").agg(
        F.count("receiver_id").alias("messages_received"),
        F.count_distinct("receiver_id").alias("users_received"),
    )
    by_receiver = (
        groups.where(F.col("receiver_id").isNotNull())
        .groupBy(F.col("receiver_id").alias("user_id"))
        .agg(F.count("*").alias("messages_sent"), F.count_distinct("user_id").alias("users_sent"))
    )
    combos = groups.select("user_id", *ATTRIBUTES).distinct()
    counters = by_sender.join(by_receiver, "user_id", "left")
    return combos.join(counters, "user_id").select(
        F.lit(d).alias("event_date"),
        "user_id",
        *ATTRIBUTES,
        F.col("messages_received").cast("bigint"),
        F.coalesce("messages_sent", F.lit(0)).cast("bigint").alias("messages_sent"),
        F.col("users_received").cast("bigint"),
        F.coalesce("users_sent", F.lit(0)).cast("bigint").alias("users_sent"),
    )


def user_daily_profile(feed: DataFrame, messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per user active on D: latest attributes, age band and six counters."""
    d = report_day(as_of)
    return user_daily_profiles(feed, messages, d, d)


def user_daily_profiles(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per (date, user) active on each date of ``first``..``last``.

    Feed rows and sent messages are unioned and reduced to one row per (date,
    user, recipient, attributes), then to one per (date, user) with its views,
    likes, messages and distinct recipients sent and latest attributes; the
    received side is aggregated per (date, recipient); the two per-user tables
    are joined on (date, user).
    """
    feed_rows = _dated_rows(feed, first, last)
    msg_rows = _dated_rows(messages, first, last)
    acts = feed_rows.select(
        "event_date",
        "user_id",
        "time",
        *ATTRIBUTES,
        F.when(is_view(), 1).otherwise(0).alias("is_view"),
        F.when(is_like(), 1).otherwise(0).alias("is_like"),
        F.lit(0).alias("is_message"),
        F.lit(None).cast("bigint").alias("receiver_id"),
    ).unionByName(
        msg_rows.select(
            "event_date",
            "user_id",
            "time",
            *ATTRIBUTES,
            F.lit(0).alias("is_view"),
            F.lit(0).alias("is_like"),
            F.lit(1).alias("is_message"),
            "receiver_id",
        )
    )
    counters = ["is_view", "is_like", "is_message"]
    combinations = acts.groupBy("event_date", "user_id", "receiver_id", *ATTRIBUTES).agg(
        *[F.sum(c).alias(c) for c in counters], F.max("time").alias("time")
    )
    own = combinations.groupBy("event_date", "user_id").agg(
        F.sum("is_view").alias("views"),
        F.sum("is_like").alias("likes"),
        F.sum("is_message").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
        *[_latest_value(a) for a in ATTRIBUTES],
    )
    joined = own.join(_received_counters(msg_rows), ["event_date", "user_id"], "full")
    return joined.select(
        "event_date",
        "user_id",
        "os",
        "gender",
        age_band("age").alias("age_group"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTERS],
    )


def user_daily_profile_literal(feed: DataFrame, messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Day D profile as the original job builds it.

    Outer match of :func:`user_feed_activity` and
    :func:`user_message_activity_literal` on (user_id, event_date, gender, os,
    age) with null matching null, then every null set to 0 (os becomes '0');
    ages outside 1..100 get no band.
    """
    keys = ["user_id", "event_date", "gender", "os", "age"]
    fa = user_feed_activity(feed, as_of).alias("f")
    ma = user_message_activity_literal(messages, as_of).alias("m")
    cond = reduce(lambda a, b: a & b, [F.col(f"f.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys])
    joined = fa.join(ma, cond, "full")
    key = {k: F.coalesce(F.col(f"f.{k}"), F.col(f"m.{k}")) for k in keys}
    age = F.coalesce(key["age"], F.lit(0))
    return joined.select(
        key["event_date"].alias("event_date"),
        key["user_id"].alias("user_id"),
        F.coalesce(key["os"], F.lit("0")).alias("os"),
        F.coalesce(key["gender"], F.lit(0)).alias("gender"),
        age_band(age, unknown=None).alias("age_group"),
        F.coalesce(F.col("f.views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.col("f.likes"), F.lit(0)).cast("bigint").alias("likes"),
        *[F.coalesce(F.col(f"m.{c}"), F.lit(0)).cast("bigint").alias(c) for c in MESSAGE_COUNTERS],
    )


def _slice_values(profile: DataFrame, unknown: str | None) -> DataFrame:
    """Each profile row once per dimension: (event_date, dimension, dimension_value, counters)."""
    gender = gender_label("gender") if unknown else gender_label("gender", unknown="0")
    os_value = F.coalesce(F.col("os"), F.lit(unknown)) if unknown else F.col("os")
    pairs = F.array(
        F.struct(F.lit("gender").alias("dimension"), gender.alias("dimension_value")),
        F.struct(F.lit("age").alias("dimension"), F.col("age_group").alias("dimension_value")),
        F.struct(F.lit("os").alias("dimension"), os_value.alias("dimension_value")),
    )
    return profile.select("event_date", F.inline(pairs), *COUNTERS)


def _zero_age_rows(profile: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The six age bands with zero counters for each date, so empty bands still give a row."""
    labels = F.array(*[F.lit(label) for label, _, _ in AGE_BANDS])
    spark = profile.sparkSession
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("event_date"),
        F.lit("age").alias("dimension"),
        F.explode(labels).alias("dimension_value"),
    ).select("event_date", "dimension", "dimension_value",
             *[F.lit(0).cast("bigint").alias(c) for c in COUNTERS])


def _sum_slices(values: DataFrame) -> DataFrame:
    return values.groupBy("event_date", "dimension", "dimension_value").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS]
    )


def daily_slices(profile: DataFrame, as_of=DEFAULT_AS_OF, literal: bool = False) -> DataFrame:
    """Slices of day D; see :func:`slices_for_dates`."""
    d = report_day(as_of)
    return slices_for_dates(profile, d, d, literal)


def slices_for_dates(profile: DataFrame, first: dt.date, last: dt.date, literal: bool = False) -> DataFrame:
    """Gender, age and OS slices of every date of first..last in one long table.

    One aggregation serves all three dimensions. The six age bands are always
    present. By default null or invalid values form an 'unknown' row; with
    ``literal=True`` (input from :func:`user_daily_profile_literal`) rows with
    no age band drop out of the age dimension and values are kept as stored.
    """
    values = _slice_values(profile, unknown=None if literal else "unknown")
    if literal:
        values = values.where(F.col("dimension_value").isNotNull() | (F.col("dimension") != "age"))
    values = values.unionByName(_zero_age_rows(profile, first, last))
    return _sum_slices(values).select(*SLICE_COLUMNS)


def dimension_slice(profile: DataFrame, dimension: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One dimension ('gender', 'age' or 'os') of :func:`daily_slices`."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {DIMENSIONS}")
    d = report_day(as_of)
    values = _slice_values(profile, unknown="unknown").where(F.col("dimension") == dimension)
    if dimension == "age":
        values = values.unionByName(_zero_age_rows(profile, d, d))
    return _sum_slices(values).select(*SLICE_COLUMNS)


def slice_totals_check(slices: DataFrame) -> DataFrame:
    """Per dimension, the six counter sums and whether they equal the gender dimension's."""
    sums = slices.groupBy("dimension").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])
    # At most three rows (one per dimension) reach this window.
    whole = Window.partitionBy()
    gender_sums = [
        F.max(F.when(F.col("dimension") == "gender", F.col(c))).over(whole) for c in COUNTERS
    ]
    same = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(g) for c, g in zip(COUNTERS, gender_sums)],
    )
    return sums.select("dimension", *COUNTERS, same.alias("matches_gender"))


def latest_loads(loads: DataFrame) -> DataFrame:
    """For each date and dimension the rows of the latest load that has any, each once.

    Loads are ordered by ``loaded_at``, then ``load_id``. A later load replaces an
    earlier one as a whole, even if its counters are lower or values are missing.
    """
    order = F.struct("loaded_at", "load_id")
    latest = loads.groupBy("event_date", "dimension").agg(F.max(order).alias("latest"))
    chosen = latest.select("event_date", "dimension", "latest.loaded_at", "latest.load_id")
    return loads.join(chosen, ["event_date", "dimension", "loaded_at", "load_id"], "left_semi").distinct()
