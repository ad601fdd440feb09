"""A dated history of what was known of every user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import SPAN_END, SPAN_START, time_in, utc_date

ATTRIBUTES = ["gender", "age", "country", "city", "os", "source"]


def user_profile_history(feed: DataFrame, messages: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Per user and attribute one row for each period in which the logs gave one value.

    A period begins with the first row of its value and ends where the next one
    begins. Nulls say nothing. Of different values at the same time the greatest counts.

    Changes are found within each user's days first. Only those and the day's
    first values meet in the user's whole history, however many rows the account has.
    """
    columns = ["user_id", "time", *ATTRIBUTES]
    rows = feed.select(*columns).unionByName(messages.select(*columns)).where(time_in("time", start, end))
    # Repeated times are few, so all rows move once, to where both steps within a day need them.
    daily = rows.withColumn("day", utc_date("time")).repartition("user_id", "day").groupBy("user_id", "day", "time").agg(
        *[F.max(a).alias(a) for a in ATTRIBUTES])
    before = Window.partitionBy("user_id", "day").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select("*", *[F.last(a, ignorenulls=True).over(before).alias(f"{a}_before") for a in ATTRIBUTES])
    changed = [F.struct(F.lit(a).alias("attribute"),
                        F.when(~F.col(a).eqNullSafe(F.col(f"{a}_before")), F.col(a)).cast("string").alias("value")) for a in ATTRIBUTES]
    values = known.select("user_id", "time", F.inline(F.array(*changed))).where("value IS NOT NULL")
    in_order = Window.partitionBy("user_id", "attribute").orderBy("time")
    periods = values.withColumn("last", F.lag("value").over(in_order)).where(~F.col("value").eqNullSafe(F.col("last")))
    return periods.select("user_id", "attribute", "value", F.col("time").alias("valid_from"),
                          F.lead("time").over(in_order).alias("valid_to"))
