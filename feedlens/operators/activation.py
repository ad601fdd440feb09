"""What new users come to do in their first week: view, then like, then write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_START, SPAN_END, day_bounds, is_like, is_view, parse_date, report_day, time_in, utc_date

#: Parts that every user's rows are dealt over in joins, as one account may hold many of all rows.
PARTS = 8


def _first_since(users: DataFrame, rows: DataFrame, since: str, name: str) -> DataFrame:
    """Per user the earliest ``time`` in ``rows`` from ``since`` up to ``until``; users without one are left out."""
    dealt = rows.select("user_id", "time", F.pmod(F.hash("time"), F.lit(PARTS)).alias("part"))
    copies = users.where(F.col(since).isNotNull()).select(
        "user_id", since, "until", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    met = copies.join(dealt, ["user_id", "part"]).where(F.col("time").between(F.col(since), F.col("until")))
    return met.groupBy("user_id").agg(F.min("time").alias(name))


def activation_funnel(feed: DataFrame, messages: DataFrame, start=DEFAULT_START, as_of=SPAN_END,
                      within: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per joining date and traffic source: users who joined, and how far they came ``within`` that time.

    A user joins with their earliest row from ``start`` on, whatever it is, and
    has the source of that row. Each step counts only at or after the one before: a view, a
    like, a sent message. Users whose time isn't over by the end of day D are left out.
    """
    first, last = parse_date(start), report_day(as_of)
    in_span = time_in("time", *day_bounds(first, last))
    feed, messages = feed.where(in_span), messages.where(in_span)
    rows = feed.select("user_id", "time", "source", F.when(is_view(), F.col("time")).alias("view")).unionByName(
        messages.select("user_id", "time", "source"), allowMissingColumns=True)
    # Of the rows at the earliest time, the greatest source; null is the least of all.
    joining = F.max(F.struct((-F.unix_micros("time")).alias("back"), "source"))
    users = rows.groupBy("user_id").agg(F.min("time").alias("joined"), joining.alias("joining"), F.min("view").alias("view"))
    until = F.col("joined") + F.lit(within)
    users = users.where(utc_date("joined") <= F.lit(last - within)).select(
        "user_id", utc_date("joined").alias("start_date"), "joining.source", until.alias("until"),
        F.when(F.col("view") <= until, F.col("view")).alias("view"))
    liked = users.join(_first_since(users, feed.where(is_like()), "view", "like"), "user_id", "left")
    wrote = liked.join(_first_since(liked, messages, "like", "message"), "user_id", "left")
    return wrote.groupBy("start_date", "source").agg(
        F.count("*").alias("joined"), F.count("view").alias("viewed"), F.count("like").alias("liked"), F.count("message").alias("messaged"))
