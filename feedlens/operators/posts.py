"""Posts ranked by the number of people they reached."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, day_bounds, is_like, is_view, ratio, round_even, time_in, week_bounds
from feedlens.session import shared_dir


def _ranks(posts: DataFrame, users: str, rank: str) -> DataFrame:
    """For each number of users that a post reached: 1 plus the number of posts with more.

    The window runs over distinct numbers of users, not over posts. Since those numbers add up
    to no more than the log's rows, there are at most as many as the square
    root of twice that.
    """
    sizes = posts.where(F.col(users) > 0).groupBy(users).agg(F.count("*").alias("posts"))
    more = F.sum("posts").over(Window.orderBy(F.desc(users)).rowsBetween(Window.unboundedPreceding, -1))
    return sizes.select(users, (F.coalesce(more, F.lit(0)) + 1).alias(rank))


def post_week_ranking(feed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every post with a row in the week ending on day D: its reach, counters, rank and rank of the week before.

    Both weeks are read in one scan. A post's rows are first reduced to one per user, so
    a hot post is spread over its users. The counts per post are kept in a checkpoint, because
    the ranks need them again.
    """
    first, last = week_bounds(as_of)
    this_week = time_in("time", *day_bounds(first, last))
    rows = feed.where(time_in("time", *day_bounds(first - dt.timedelta(days=7), last)))
    readers = rows.groupBy("post_id", "user_id").agg(
        F.max(this_week.cast("int")).alias("now"), F.max((~this_week).cast("int")).alias("before"),
        F.count_if(this_week & is_view()).alias("views"), F.count_if(this_week & is_like()).alias("likes"))
    posts = readers.groupBy("post_id").agg(
        F.sum("now").alias("users"), F.sum("before").alias("users_before"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    shared_dir(feed.sparkSession)
    posts = posts.checkpoint()
    ranked = posts.where("users > 0").join(_ranks(posts, "users", "rank"), "users").join(
        _ranks(posts, "users_before", "previous_rank"), "users_before", "left")
    return ranked.select("post_id", "users", "views", "likes", round_even(ratio("likes", "views"), 4).alias("ctr"), "rank", "previous_rank")
