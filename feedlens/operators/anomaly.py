"""Quarter-hourly app metrics and the rolling interquartile-range detector.

Metrics are aggregated per 15-minute bucket straight from the logs, with the
time range pushed into the scan. The detector needs, for every bucket, the
quartiles of the previous n buckets and a mean over nearby fences, where n and
the fence multiplier a come per metric from the rules table. Spark's window
frames need constant bounds, so instead each row is sent to the positions
whose frame holds it (``explode(sequence(...))``) and aggregated there, keyed
by (metric, position); each row also reaches its own position carrying its
own columns, so no join back is needed. This works for any n per metric,
collects nothing to the driver, and costs O(rows * n).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import (
    BUCKET_MICROS,
    Period,
    bucket_hm,
    bucket_start,
    floor_to_bucket,
    is_like,
    is_view,
    ratio,
    round_even,
    time_in,
    utc_date,
)

METRICS = ["users_action", "views", "likes", "ctr", "users_mess", "messages"]
BUCKET_COLUMNS = ["bucket", "date", "hm", *METRICS]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def bucket_grid(spark, period: Period) -> DataFrame:
    """Every 15-minute bucket up to the last full one of ``period``, also the one it starts within."""
    first, last = (_micros(t) // BUCKET_MICROS for t in (period.start, period.end))
    return spark.range(first, max(first, last), 1, 1).select(
        F.timestamp_micros(F.col("id") * F.lit(BUCKET_MICROS)).alias("bucket")
    )


def _distinct_users(approx: bool, rsd: float) -> Column:
    if approx:
        return F.approx_count_distinct("user_id", rsd)
    return F.count_distinct("user_id")


def feed_bucket_counts(feed: DataFrame, period: Period, approx: bool = False,
                       rsd: float = 0.01) -> DataFrame:
    return (
        feed.where(time_in("time", period.start, period.end))
        .groupBy(bucket_start("time").alias("bucket"))
        .agg(
            _distinct_users(approx, rsd).alias("users_action"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_like()).alias("likes"),
        )
    )


def message_bucket_counts(messages: DataFrame, period: Period, approx: bool = False,
                          rsd: float = 0.01) -> DataFrame:
    return (
        messages.where(time_in("time", period.start, period.end))
        .groupBy(bucket_start("time").alias("bucket"))
        .agg(_distinct_users(approx, rsd).alias("users_mess"), F.count("*").alias("messages"))
    )


def with_bucket_labels(df: DataFrame) -> DataFrame:
    """Add date, hm and ctr (2 places) to per-bucket counts and order the columns."""
    return df.select(
        "bucket",
        utc_date("bucket").alias("date"),
        bucket_hm("bucket").alias("hm"),
        F.col("users_action").cast("bigint"),
        F.col("views").cast("bigint"),
        F.col("likes").cast("bigint"),
        round_even(ratio("likes", "views"), 2).alias("ctr"),
        F.col("users_mess").cast("bigint"),
        F.col("messages").cast("bigint"),
    )


def bucket_metrics(feed: DataFrame, messages: DataFrame, period: Period, literal: bool = False,
                   approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """The six metrics per 15-minute bucket of ``period``.

    By default every bucket of the range is present and empty ones hold zeros,
    so an outage of either service shows up. ``literal=True`` keeps only buckets
    with rows in both logs, as the original job's inner join did. ``approx``
    counts distinct users with HyperLogLog++ at relative error ``rsd``.
    """
    fc = feed_bucket_counts(feed, period, approx, rsd)
    mc = message_bucket_counts(messages, period, approx, rsd)
    if literal:
        return with_bucket_labels(fc.join(mc, "bucket"))
    grid = bucket_grid(feed.sparkSession, period)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ["users_action", "views", "likes", "users_mess", "messages"]]
    filled = grid.join(fc, "bucket", "left").join(mc, "bucket", "left").select("bucket", *counts)
    return with_bucket_labels(filled)


def metric_series(buckets: DataFrame, metrics: list[str] = METRICS, segment: Sequence[str] = ()) -> DataFrame:
    """Long form (metric, bucket, value) of per-bucket metrics, also of segments; a null value stays null."""
    wide = buckets.select(*segment, "bucket", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot([*segment, "bucket"], metrics, "metric", "value").select("metric", *segment, "bucket", "value")


def _with_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach a and n per metric (null when the metric has no rule)."""
    rules = rules.select(
        "metric", F.col("fence_multiplier").alias("a"), F.col("window_rows").alias("n")
    )
    return series.join(rules, "metric", "left")


def _checked_metric() -> Column:
    """The metric column, failing the query for a row whose metric has no usable rule.

    It is part of every output row, so no optimisation can skip the check for
    a row that is returned.
    """
    return (
        F.when(F.col("n").isNull(), F.raise_error(F.concat(F.lit("no alert rule for metric "), F.col("metric"))))
        .when(F.col("n") < 1, F.raise_error(F.lit("window_rows must be at least 1")))
        .otherwise(F.col("metric"))
        .alias("metric")
    )


def score_series(series: DataFrame, rules: DataFrame, centred: bool, segment: Sequence[str] = ()) -> DataFrame:
    """Quartiles of the previous n rows, raw IQR fences and their smoothed means.

    For row i of a metric (ordered by bucket), q25 and q75 are the linearly
    interpolated quartiles of rows i-n..i-1, null unless all n exist and are
    non-null. Fences are q75 + a*iqr and q25 - a*iqr; ``up`` and ``low`` are the
    means of the non-null fences over rows i-floor(n/2)..i+ceil(n/2)-1
    (``centred``) or i-floor(n/2)..i (trailing), null if none. With ``segment``
    columns each of their combinations has a series of its own for every metric.
    """
    pos = Window.partitionBy("metric", *segment).orderBy("bucket")
    base = _with_rules(series.withColumn("idx", F.row_number().over(pos)), rules)
    # Row j lies in the look-back of rows j+1..j+n: its value is sent there. It is
    # also sent to itself (offset 0) carrying its own columns, so one aggregation
    # per position yields both the row and its quartiles, with no join back.
    own = F.struct("bucket", "value", "a", "n")
    # A metric without a rule keeps its own row (n taken as 0), so the check fails it.
    n0 = F.coalesce(F.col("n"), F.lit(0))
    forward = base.select(
        "metric",
        *segment,
        F.explode(F.sequence(F.col("idx"), F.col("idx") + F.greatest(n0, F.lit(0)))).alias("k"),
        "idx",
        own.alias("own"),
        "value",
    ).withColumn("is_self", F.col("k") == F.col("idx"))
    prior = F.when(~F.col("is_self"), F.col("value"))
    quartiles = forward.groupBy("metric", *segment, F.col("k").alias("idx")).agg(
        F.max(F.when(F.col("is_self"), F.col("own"))).alias("own"),
        F.count(prior).alias("cnt"),
        F.percentile(prior, 0.25).alias("p25"),
        F.percentile(prior, 0.75).alias("p75"),
    ).where(F.col("own").isNotNull())
    full = F.col("cnt") == F.col("own.n")
    fenced = quartiles.select(
        "metric", *segment, "idx",
        F.col("own.bucket").alias("bucket"), F.col("own.value").alias("value"),
        F.col("own.a").alias("a"), F.col("own.n").alias("n"),
        F.when(full, F.col("p25")).alias("q25"), F.when(full, F.col("p75")).alias("q75"),
    )
    fenced = (
        fenced.withColumn("iqr", F.col("q75") - F.col("q25"))
        .withColumn("up_raw", F.col("q75") + F.col("a") * F.col("iqr"))
        .withColumn("low_raw", F.col("q25") - F.col("a") * F.col("iqr"))
    )
    # Each row's fences are sent to every row whose smoothing frame holds it;
    # again the row also reaches itself with its own columns.
    n1 = F.greatest(F.coalesce(F.col("n"), F.lit(1)), F.lit(1))
    half_down = F.floor(n1 / 2).cast("int")
    half_up = F.ceil(n1 / 2).cast("int")
    first_target = F.col("idx") - half_up + 1 if centred else F.col("idx")
    keep = F.struct("bucket", "value", "a", "n", "q25", "q75", "iqr", "up_raw", "low_raw")
    spread = fenced.select(
        "metric",
        *segment,
        F.col("idx").alias("src_idx"),
        F.explode(F.sequence(first_target, F.col("idx") + half_down)).alias("k"),
        keep.alias("own"),
        "up_raw",
        "low_raw",
    )
    smoothed = spread.groupBy("metric", *segment, F.col("k").alias("idx")).agg(
        F.max(F.when(F.col("k") == F.col("src_idx"), F.col("own"))).alias("own"),
        F.avg("up_raw").alias("up"),
        F.avg("low_raw").alias("low"),
    ).where(F.col("own").isNotNull())
    scored = smoothed.select(
        "metric", *segment, "idx", *[F.col(f"own.{c}").alias(c) for c in
                           ["bucket", "value", "a", "n", "q25", "q75", "iqr", "up_raw", "low_raw"]],
        "up", "low",
    )
    return scored.select(_checked_metric(), *[c for c in scored.columns if c != "metric"])


def iqr_bands(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Quartiles, IQR and the centred smoothed band drawn in alert charts."""
    scored = score_series(series, rules, centred=True)
    return scored.select("metric", "bucket", "value", "q25", "q75", "iqr", "low", "up")


def alert_flag(value: Column, low: Column, up: Column) -> Column:
    """1 when value lies strictly outside a non-null band (rounded to 9 places), else 0."""
    lo, hi = F.round(low, 9), F.round(up, 9)
    out = value.isNotNull() & low.isNotNull() & up.isNotNull() & ((value < lo) | (value > hi))
    return F.when(out, F.lit(1)).otherwise(F.lit(0)).cast("int")


def anomaly_flags(series: DataFrame, rules: DataFrame, segment: Sequence[str] = ()) -> DataFrame:
    """Per metric and bucket: the trailing band and whether the value falls outside it.

    The trailing frame gives every bucket the verdict it would get when checked
    as the latest bucket, so a backtest and the live check agree.
    """
    scored = score_series(series, rules, centred=False, segment=segment)
    return scored.select(
        "metric", *segment, "bucket", "value", "low", "up",
        alert_flag(F.col("value"), F.col("low"), F.col("up")).alias("is_alert"),
    )


def latest_flags(flags: DataFrame, period: Period) -> DataFrame:
    """The rows of the last bucket of ``period``: the live quarter-hourly verdict."""
    return flags.where(F.col("bucket") == F.lit(period.last_bucket))


def with_deviation(flags: DataFrame, segment: Sequence[str] = ()) -> DataFrame:
    """Add |1 - value / previous value| per metric; null without a non-zero previous value."""
    prev = F.lag("value").over(Window.partitionBy("metric", *segment).orderBy("bucket"))
    dev = F.when(prev.isNotNull() & (prev != 0), F.abs(F.lit(1.0) - F.col("value") / prev))
    return flags.withColumn("deviation", dev)


def two_decimals(x: Column) -> Column:
    """``x`` as text with two decimals, ties rounded to even as Python's formatting does.

    Java's ``%.2f`` rounds ties up (40.625 gives 40.63); rounding first makes the
    formatter only print digits that are already final.
    """
    return F.format_string("%.2f", round_even(x, 2))


def alert_text(metric: Column, value: Column, deviation: Column) -> Column:
    """The alert message: metric, current value and change from the previous bucket."""
    pct = F.when(deviation.isNotNull(), two_decimals(deviation * 100)).otherwise(F.lit("n/a"))
    return F.format_string(
        "Metric %s:\ncurrent value - %s\ndeviation from previous value - %s%%",
        metric,
        two_decimals(value),
        pct,
    )


def alert_messages(flags: DataFrame) -> DataFrame:
    """Flagged rows with deviation and message text, any bucket."""
    return (
        with_deviation(flags)
        .where(F.col("is_alert") == 1)
        .select(
            "metric",
            "bucket",
            "value",
            "deviation",
            alert_text(F.col("metric"), F.col("value"), F.col("deviation")).alias("text"),
        )
    )


def alert_backtest(feed: DataFrame, messages: DataFrame, rules: DataFrame, period: Period) -> DataFrame:
    """Every alert the quarter-hourly detector would have raised over ``period``."""
    flags = anomaly_flags(metric_series(bucket_metrics(feed, messages, period)), rules)
    return (
        with_deviation(flags)
        .where(F.col("is_alert") == 1)
        .select("metric", "bucket", "value", "low", "up", "deviation")
    )


SEGMENT = ["os", "source"]


def segment_bucket_alerts(feed: DataFrame, messages: DataFrame, rules: DataFrame, period: Period) -> DataFrame:
    """Alerts of the detector run on each operating system and traffic source by itself.

    A segment is a pair found in either log within ``period``, null being a value
    of its own. Every segment has all buckets of the period, zeros where nothing happened.
    Users are counted once per bucket and segment before anything is joined, and both logs are
    counted together, so null values need no matching.
    """
    def rows(log: DataFrame, service: str, view: Column, like: Column) -> DataFrame:
        return log.where(time_in("time", period.start, period.end)).select(
            *SEGMENT, bucket_start("time").alias("bucket"), "user_id", F.lit(service).alias("service"), view.alias("view"), like.alias("like"))

    no = F.lit(False)
    both = rows(feed, "feed", is_view(), is_like()).unionByName(rows(messages, "messenger", no, no))
    users = both.groupBy(*SEGMENT, "bucket", "service", "user_id").agg(
        F.count("*").alias("rows"), F.count_if("view").alias("views"), F.count_if("like").alias("likes"))
    in_feed, sent = F.col("service") == "feed", F.col("service") == "messenger"
    counts = users.groupBy(*SEGMENT, "bucket").agg(
        F.count_if(in_feed).alias("users_action"), F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.count_if(sent).alias("users_mess"), F.sum(F.when(sent, F.col("rows")).otherwise(0)).alias("messages"))
    names = ["users_action", "views", "likes", "users_mess", "messages"]
    first, last = F.lit(floor_to_bucket(period.start)), F.lit(period.last_bucket)
    per_segment = counts.groupBy(*SEGMENT).agg(F.map_from_entries(F.collect_list(F.struct("bucket", F.struct(*names)))).alias("found"))
    filled = per_segment.select(
        *SEGMENT, "found", F.explode(F.sequence(first, last, F.expr("INTERVAL 15 MINUTES"))).alias("bucket")).select(
        *SEGMENT, "bucket", *[F.coalesce(F.try_element_at("found", F.col("bucket"))[c], F.lit(0)).alias(c) for c in names])
    series = metric_series(filled.withColumn("ctr", round_even(ratio("likes", "views"), 2)), segment=SEGMENT)
    flags = with_deviation(anomaly_flags(series, rules, SEGMENT), SEGMENT)
    return flags.where("is_alert = 1").select("metric", *SEGMENT, "bucket", "value", "low", "up", "deviation")


def alert_rule_tuning(series: DataFrame, windows: Sequence[int] = range(3, 9),
                      multipliers: Sequence[float] = tuple(k / 2 for k in range(3, 17))) -> DataFrame:
    """How many buckets of ``series`` each setting of the detector scores and flags, per metric.

    The trailing band is linear in the fence multiplier: its mean quartiles and
    mean interquartile range are computed once per window, and every multiplier
    follows from them. A series is as long as the period has buckets.
    """
    in_order = Window.partitionBy("metric").orderBy("bucket")

    def bands(n: int) -> Column:
        look_back = in_order.rowsBetween(-n, -1)
        full = F.count("value").over(look_back) == n
        return F.struct(F.lit(n).alias("window_rows"), *[
            F.when(full, F.percentile("value", q).over(look_back)).alias(name) for name, q in (("q25", 0.25), ("q75", 0.75))])

    quartiles = series.select("metric", "bucket", "value", *[bands(n).alias(f"w{n}") for n in windows])

    def smoothed(n: int) -> Column:
        frame = in_order.rowsBetween(-(n // 2), 0)
        low, high = F.col(f"w{n}.q25"), F.col(f"w{n}.q75")
        return F.struct(F.lit(n).cast("int").alias("window_rows"), F.avg(low).over(frame).alias("q25"), F.avg(high).over(frame).alias("q75"),
                        F.avg(high - low).over(frame).alias("iqr"))

    means = quartiles.select("metric", "value", F.array(*[smoothed(n) for n in windows]).alias("means"))
    scored = means.select("metric", "value", F.inline("means"))
    tried = scored.select("*", F.explode(F.array(*[F.lit(float(a)) for a in multipliers])).alias("fence_multiplier"))
    margin = F.col("fence_multiplier") * F.col("iqr")
    flag = alert_flag(F.col("value"), F.col("q25") - margin, F.col("q75") + margin)
    return tried.groupBy("metric", "window_rows", "fence_multiplier").agg(
        F.count_if(F.col("value").isNotNull() & F.col("iqr").isNotNull()).alias("scored"), F.sum(flag.cast("long")).alias("alerts"))
