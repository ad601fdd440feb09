"""How many different people used a service in any period, from one small sketch per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_START, SPAN_END, day_bounds, parse_date, report_day, time_in, utc_date

#: Each sketch has 2^14 registers, at most 16 KiB; its standard error is below 1%.
REGISTERS = 14


def daily_reach(feed: DataFrame, messages: DataFrame, start=DEFAULT_START, as_of=SPAN_END) -> DataFrame:
    """Per service and date with activity a sketch of its users, of a size that doesn't grow with their number."""
    in_span = time_in("time", *day_bounds(parse_date(start), report_day(as_of)))
    rows = feed.where(in_span).select(F.lit("feed").alias("service"), "user_id", utc_date("time").alias("event_date")).unionByName(
        messages.where(in_span).select(F.lit("messenger").alias("service"), "user_id", utc_date("time").alias("event_date")))
    return rows.groupBy("service", "event_date").agg(F.hll_sketch_agg("user_id", REGISTERS).alias("users"))


def reach_of_periods(stored: DataFrame, start=DEFAULT_START, as_of=SPAN_END) -> DataFrame:
    """Different users of each service, and of the whole app, in every period from ``start`` through day D.

    ``stored`` are the sketches of :func:`daily_reach`. For each first date
    they are merged date by date, which answers all its last dates in one pass.
    """
    first, last = F.lit(parse_date(start)), F.lit(report_day(as_of))
    services = F.explode(F.array(*map(F.lit, ("feed", "messenger", "app")))).alias("service")
    grid = stored.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("event_date")).select("event_date", services)
    either = stored.select(F.explode(F.array("service", F.lit("app"))).alias("service"), "event_date", "users")
    merged = either.groupBy("service", "event_date").agg(F.hll_union_agg("users").alias("users"))
    days = grid.join(merged, ["service", "event_date"], "left").select(
        "service", F.explode(F.sequence(first, "event_date")).alias("first_date"), F.col("event_date").alias("last_date"), "users")
    so_far = Window.partitionBy("service", "first_date").orderBy("last_date")
    return days.select("service", "first_date", "last_date", F.coalesce(
        F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)), F.lit(0)).cast("long").alias("users"))
