"""Weekly growth of a service: users who are new, stayed, came back or were lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_START, SPAN_END, day_bounds, parse_date, report_day, time_in, utc_date

SERVICES = ["feed", "messenger", "app"]
FLOWS = ["active", "new_users", "retained", "resurrected", "churned"]
#: Weeks whose activity one long holds, a bit each.
WEEKS = 62


def growth_accounting(feed: DataFrame, messages: DataFrame, start=DEFAULT_START, as_of=SPAN_END) -> DataFrame:
    """Per whole week from ``start`` through day D and per service: active users and where they came from.

    A user's active weeks are bits, so one aggregation with a row per user holds the
    whole history, and each flow is a test of a week's bit, the bit before it
    and the first week. ``app`` is activity in either service. A week without users has zeros.
    """
    first = parse_date(start)
    weeks = max((report_day(as_of) - first).days + 1, 0) // 7
    blocks = max(-(-weeks // WEEKS), 1)
    lo, hi = day_bounds(first, first + dt.timedelta(days=7 * weeks - 1))

    def rows(log: DataFrame, service: str) -> DataFrame:
        week = F.floor(F.datediff(utc_date("time"), F.lit(first)) / 7).cast("int")
        return log.where(time_in("time", lo, hi)).select("user_id", week.alias("week"), F.lit(service).alias("service"))

    def block(service: str, k: int) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("week", F.lit(WEEKS)))
        inside = (F.col("service") == service) & (F.floor(F.col("week") / WEEKS) == k)
        return F.coalesce(F.bit_or(F.when(inside, bit)), F.lit(0)).cast("long")

    users = rows(feed, "feed").unionByName(rows(messages, "messenger")).groupBy("user_id").agg(
        *[F.array(*[block(s, k) for k in range(blocks)]).alias(s) for s in SERVICES[:2]],
        *[F.min(F.when(F.col("service") == s, F.col("week"))).alias(f"first_{s}") for s in SERVICES[:2]])
    either = F.zip_with("feed", "messenger", lambda a, b: a.bitwiseOR(b))
    by_service = users.select(F.inline(F.array(
        F.struct(F.lit("feed").alias("service"), F.col("feed").alias("bits"), F.col("first_feed").alias("first")),
        F.struct(F.lit("messenger").alias("service"), F.col("messenger").alias("bits"), F.col("first_messenger").alias("first")),
        F.struct(F.lit("app").alias("service"), either.alias("bits"), F.least("first_feed", "first_messenger").alias("first")))))

    def active_in(week: Column) -> Column:
        bits = F.get("bits", F.floor(week / WEEKS).cast("int"))
        return F.getbit(bits, F.pmod(week, F.lit(WEEKS)).cast("int")) == 1

    week = F.col("week")
    now, before = active_in(week), (week > 0) & active_in(F.greatest(week - 1, F.lit(0)))
    returned = now & (F.col("first") < week)
    since_first = F.explode(F.sequence("first", F.lit(max(weeks - 1, 0)))).alias("week")
    counted = by_service.where("first IS NOT NULL").select("service", "first", "bits", since_first).groupBy("week", "service").agg(
        F.count_if(now).alias("active"),
        F.count_if(F.col("first") == week).alias("new_users"),
        F.count_if(returned & before).alias("retained"),
        F.count_if(returned & ~before).alias("resurrected"),
        F.count_if(~now & before).alias("churned"))
    grid = feed.sparkSession.range(0, weeks, 1, 1).select(
        F.col("id").cast("int").alias("week"), F.explode(F.array(*map(F.lit, SERVICES))).alias("service"))
    return grid.join(counted, ["week", "service"], "left").select(
        F.date_add(F.lit(first), F.col("week") * 7).alias("week_start"), "service", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in FLOWS])
