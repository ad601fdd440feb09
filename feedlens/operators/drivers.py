"""Which user groups drove a change in the app's main numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, age_band, day_bounds, gender_label, is_like, is_view, ratio, report_day, time_in
from feedlens.functions.measures import UNKNOWN

METRICS = ["views", "likes", "messages"]


def kpi_change_drivers(feed: DataFrame, messages: DataFrame, as_of=DEFAULT_AS_OF, days_before: int = 7) -> DataFrame:
    """Views, likes and messages of day D against ``days_before`` earlier, per value of six attributes.

    ``contribution`` is a group's change as a share of the metric's total on the
    earlier day. Each log is scanned once, for both days; a row counts towards
    all six attributes before anything is shuffled.
    """
    day = report_day(as_of)
    now, before = (time_in("time", *day_bounds(d)) for d in (day, day - dt.timedelta(days=days_before)))
    values = {name: F.coalesce(name, F.lit(UNKNOWN)) for name in ("os", "source", "country", "city")}
    values |= {"gender": gender_label("gender"), "age": age_band("age")}
    groups = F.array(*[F.struct(F.lit(k).alias("dimension"), v.alias("dimension_value")) for k, v in values.items()])

    def counted(log: DataFrame, **metrics) -> DataFrame:
        rows = log.where(now | before).select(now.alias("now"), *[m.alias(name) for name, m in metrics.items()], F.inline(groups))
        sums = rows.groupBy("dimension", "dimension_value").agg(F.array(*[
            F.struct(F.lit(name).alias("metric"), F.count_if(~F.col("now") & F.col(name)).alias("before"), F.count_if(F.col("now") & F.col(name)).alias("now"))
            for name in metrics]).alias("counts"))
        return sums.select("dimension", "dimension_value", F.inline("counts"))

    both = counted(feed, views=is_view(), likes=is_like()).unionByName(counted(messages, messages=F.lit(True)))
    total = F.sum("before").over(Window.partitionBy("metric", "dimension"))
    change = F.col("now") - F.col("before")
    return both.where("before + now > 0").withColumn("total", total).select(
        "metric", "dimension", "dimension_value", "before", "now", change.alias("change"), ratio(change, "total").alias("contribution"))
