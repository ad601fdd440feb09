"""Visits to the app: a user's feed actions and sent messages without a long pause between them.

Rows of one user within the same slot of time, as long as the longest pause
allowed, always belong to one session. The logs are therefore reduced to one row per
user and slot first, with most of the work done before the shuffle, and
sessions are built from those. A user has at most one row per slot of the log's
span, however many events the account makes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import is_like, is_view

COUNTS = ["views", "likes", "messages", "events"]


def app_sessions(feed: DataFrame, messages: DataFrame, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per session of a user; an event more than ``pause`` after the one before starts a new session.

    Every feed row counts as an event, whatever its action, and every message
    for its sender. Repeated rows and rows with wrong clocks count like any other.
    """
    length = pause // dt.timedelta(microseconds=1)
    events = feed.select("user_id", "time", is_view().alias("view"), is_like().alias("like"), F.lit(False).alias("message")).unionByName(
        messages.select("user_id", "time", F.lit(False).alias("view"), F.lit(False).alias("like"), F.lit(True).alias("message")))
    slots = events.groupBy("user_id", F.expr(f"unix_micros(time) - pmod(unix_micros(time), {length})").alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        F.count_if("view").alias("views"), F.count_if("like").alias("likes"), F.count_if("message").alias("messages"),
        F.count("*").alias("events"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = slots.withColumn("starts", F.when(waited <= length, 0).otherwise(1)).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), *[F.sum(c).alias(c) for c in COUNTS],
    ).drop("session")
