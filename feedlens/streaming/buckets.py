"""15-minute app metrics kept up to date from the two logs read as streams, and alerts on them.

Exact distinct users per bucket cannot be kept by a streaming aggregation, and
late rows of any delay must still count, so the stream keeps compact facts
instead: one row per (bucket, log, user) with its row, view and like counts.
Every micro-batch adds its facts in a folder of its own and never changes those
of another batch. It then recomputes the buckets it touched from all facts up
to it and stores them, again in its own folder; readers take each bucket from
the latest batch that has it. Structured Streaming only ever replays the last
uncommitted batch, which then writes its own folders anew, so a stop at any
point neither loses nor repeats a row. Rows outside the span are dropped before
anything is stored and hold nothing back.

With rules attached, alerts on the zero-filled series go to the outbox, each
once. A delivered alert can't be taken back, so it is held until no row can
change it any more: by default until the input is read to its end, or, for a
stream that never ends, until both logs are further than rows arrive late.
Alerts already in the outbox under another batch are skipped, and the batch's own partition is
rewritten on replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import (
    SPAN_END,
    SPAN_START,
    bucket_start,
    is_like,
    is_view,
    parse_instant,
    ratio,
    round_even,
    time_in,
    utc_date,
)
from feedlens.functions.periods import bucket_label, floor_to_bucket
from feedlens.operators import anomaly
from feedlens.session import list_subdirs, path_exists, settings
from feedlens.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA, read_alert_rules, stream_log
from feedlens.sources.tables import read_outbox, write_outbox

FACTS_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.TimestampType()),
        T.StructField("src", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.TimestampType()),
        T.StructField("users_action", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("users_mess", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
METRIC_COUNTS = ["users_action", "views", "likes", "users_mess", "messages"]
STREAM_COLUMNS = ["bucket", "users_action", "views", "likes", "ctr", "users_mess", "messages"]
ALERT_CHANNEL = "alert_stream"
#: How long after their time rows still arrive.
LATENESS = dt.timedelta(days=2)
#: Shuffled bytes that a task of a batch takes. Rows here shrink to about ten bytes, so this is almost a million rows.
TASK_BYTES = 8 << 20


def tagged_rows(feed: DataFrame, messages: DataFrame, span_start=SPAN_START, span_end=SPAN_END) -> DataFrame:
    """Both logs as one stream of (src, user_id, time, is_view, is_like), inside the span."""
    lo, hi = parse_instant(span_start), parse_instant(span_end)
    f = feed.where(time_in("time", lo, hi)).select(
        F.lit("feed").alias("src"),
        "user_id",
        "time",
        F.when(is_view(), 1).otherwise(0).cast("long").alias("is_view"),
        F.when(is_like(), 1).otherwise(0).cast("long").alias("is_like"),
    )
    m = messages.where(time_in("time", lo, hi)).select(
        F.lit("msg").alias("src"),
        "user_id",
        "time",
        F.lit(0).cast("long").alias("is_view"),
        F.lit(0).cast("long").alias("is_like"),
    )
    return f.unionByName(m)


def facts_of(rows: DataFrame) -> DataFrame:
    """The facts of tagged rows.

    Rows are dealt out by bucket and user before they are grouped. Few users have many rows in a bucket, so
    grouping them where they are read would hold most rows of a file in memory.
    """
    dealt = rows.select(bucket_start("time").alias("bucket"), "src", "user_id", "is_view", "is_like").repartitionByRange(
        "bucket", "src", "user_id")
    return dealt.groupBy(utc_date("bucket").alias("date"), "bucket", "src", "user_id").agg(
        F.count("*").alias("rows"),
        F.sum("is_view").alias("views"),
        F.sum("is_like").alias("likes"),
    )


def metrics_from_facts(facts: DataFrame) -> DataFrame:
    """Per bucket: the metric counts from stored facts."""
    feed, msg = F.col("src") == "feed", F.col("src") == "msg"
    users = facts.repartition("bucket", "src", "user_id").groupBy("bucket", "src", "user_id").agg(
        *[F.sum(c).alias(c) for c in ("rows", "views", "likes")])
    return users.groupBy("bucket").agg(
        F.count_if(feed & F.col("user_id").isNotNull()).alias("users_action"),
        F.coalesce(F.sum(F.when(feed, F.col("views"))), F.lit(0)).alias("views"),
        F.coalesce(F.sum(F.when(feed, F.col("likes"))), F.lit(0)).alias("likes"),
        F.count_if(msg & F.col("user_id").isNotNull()).alias("users_mess"),
        F.coalesce(F.sum(F.when(msg, F.col("rows"))), F.lit(0)).alias("messages"),
    )


class BucketSink:
    """``foreachBatch`` target that maintains the facts and metrics tables under ``state_dir``.

    ``lateness`` is how late rows may arrive; batches send no alerts without it.
    ``outage_after`` sets how far one log may fall behind the other before its
    missing rows count as an outage and raise alerts; by default they do so only
    once the input is drained.
    """

    def __init__(self, state_dir: str, span_start=SPAN_START, rules_path: str | None = None,
                 outbox: str | None = None, outage_after: dt.timedelta | None = None, lateness: dt.timedelta | None = None):
        self.state_dir = state_dir.rstrip("/")
        self.span_start = parse_instant(span_start)
        self.rules_path = rules_path
        self.outbox = outbox
        self.outage_after = outage_after
        self.lateness = lateness

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with settings(batch.sparkSession, adaptive_advisoryPartitionSizeInBytes=TASK_BYTES):
            self._take(batch, int(batch_id))

    def _take(self, batch: DataFrame, n: int) -> None:
        spark = batch.sparkSession
        self._write(facts_of(batch), "facts", n, "date")
        facts = spark.read.schema(FACTS_SCHEMA).parquet(f"{self.state_dir}/facts").where(F.col("batch") <= n)
        touched = facts.where(F.col("batch") == n).select("date", "bucket").distinct()
        days = [row["date"] for row in touched.select("date").distinct().collect()]  # at most those of the span
        of_days = facts.where(F.col("date").isin(days))
        self._write(metrics_from_facts(of_days.join(F.broadcast(touched), ["date", "bucket"], "left_semi")), "metrics", n)
        if self.rules_path and self.outbox and self.lateness is not None:
            self.send_alerts(spark, f"batch-{n:010d}", closed_only=True)

    def _write(self, df: DataFrame, table: str, n: int, *partition_by: str) -> None:
        """Make ``df`` all that batch ``n`` holds in a table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(f"{self.state_dir}/{table}/batch={n}")

    def send_alerts(self, spark: SparkSession, run_key: str, closed_only: bool) -> None:
        """Send alerts not yet in the outbox; ``closed_only`` skips buckets that later rows may change."""
        if not path_exists(spark, f"{self.state_dir}/metrics"):
            return
        alerts = series_alerts(spark, self.state_dir, self.span_start, self.rules_path)
        if closed_only:
            alerts = alerts.join(closed_until(spark, self.state_dir, self.outage_after, self.lateness), F.col("bucket") < F.col("open"))
        keyed = alerts.select(_alert_key().alias("key"), "text")
        sent = read_outbox(spark, self.outbox, ALERT_CHANNEL).where(F.col("run_key") != run_key)
        write_outbox(keyed.join(sent.select("key"), "key", "left_anti"), self.outbox, ALERT_CHANNEL, run_key)


    def send_remaining(self, spark: SparkSession) -> None:
        """Send what is left once the input is read to its end, under the number of the last batch."""
        batches = [int(name.partition("=")[2]) for name in list_subdirs(spark, f"{self.state_dir}/metrics") if name.startswith("batch=")]
        if batches:
            self.send_alerts(spark, f"drained-{max(batches):010d}", closed_only=False)


def closed_until(spark: SparkSession, state_dir: str, outage_after: dt.timedelta | None = None,
                 lateness: dt.timedelta | None = None) -> DataFrame:
    """One row: the first bucket (``open``) that may still change, null when a log has no rows yet."""
    def latest(column: str) -> Column:
        return F.max(F.when(F.col(column) > 0, F.col("bucket")))

    ends = read_stream_metrics(spark, state_dir).agg(
        latest("users_action").alias("feed"), latest("messages").alias("msg"))
    both = F.when(F.col("feed").isNotNull() & F.col("msg").isNotNull(), F.least("feed", "msg"))
    passed = both if outage_after is None else F.greatest(both, F.greatest("feed", "msg") - F.lit(outage_after))
    return ends.select((passed - F.lit(lateness or dt.timedelta(0))).alias("open"))


def read_delivered_alerts(spark: SparkSession, outbox: str) -> DataFrame:
    """The outbox as the stream wrote it: metric, bucket, text and the number of the batch that delivered the alert."""
    key = F.split("key", "@")
    return read_outbox(spark, outbox, ALERT_CHANNEL).select(
        key[0].alias("metric"), F.concat(key[1], F.lit("Z")).cast("timestamp").alias("bucket"), "text",
        F.regexp_extract("run_key", r"(\d+)$", 1).cast("long").alias("first_batch"))


def _alert_key():
    return F.concat_ws("@", F.col("metric"), bucket_label("bucket"))


def read_stream_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    """The metrics table maintained by the stream: one row per bucket holding a row."""
    stored = spark.read.schema(METRICS_SCHEMA).parquet(f"{state_dir.rstrip('/')}/metrics")
    latest = stored.groupBy("bucket").agg(F.max(F.struct("batch", *METRIC_COUNTS)).alias("m"))
    return latest.select("bucket", "m.*").select(
        "bucket", "users_action", "views", "likes",
        round_even(ratio("likes", "views"), 2).alias("ctr"),
        "users_mess", "messages",
    )


def series_from_metrics(spark: SparkSession, state_dir: str, span_start) -> DataFrame:
    """The zero-filled bucket grid from ``span_start`` to the latest stored bucket, in long form."""
    stored = read_stream_metrics(spark, state_dir)
    grid = stored.agg(F.max("bucket").alias("last")).select(
        F.explode(
            F.sequence(F.lit(floor_to_bucket(span_start)), F.col("last"), F.expr("INTERVAL 15 MINUTES"))
        ).alias("bucket")
    )
    filled = grid.join(stored.select("bucket", *METRIC_COUNTS), "bucket", "left").select(
        "bucket", *[F.coalesce(c, F.lit(0)).alias(c) for c in METRIC_COUNTS]
    )
    return anomaly.metric_series(anomaly.with_bucket_labels(filled))


def series_alerts(spark: SparkSession, state_dir: str, span_start, rules_path: str) -> DataFrame:
    """Alert rows (metric, bucket, value, deviation, text) over the stored series."""
    series = series_from_metrics(spark, state_dir, span_start)
    return anomaly.alert_messages(anomaly.anomaly_flags(series, read_alert_rules(spark, rules_path)))


def read_stream_alerts(spark: SparkSession, state_dir: str, span_start, rules_path: str) -> DataFrame:
    return series_alerts(spark, state_dir, parse_instant(span_start), rules_path)


def start_bucket_stream(
    spark: SparkSession,
    feed_location: str,
    message_location: str,
    state_dir: str,
    span_start=SPAN_START,
    span_end=SPAN_END,
    feed_glob: str | None = None,
    message_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    rules_path: str | None = None,
    outbox: str | None = None,
    trigger: dict | None = None,
    outage_after: dt.timedelta | None = None,
    lateness: dt.timedelta | None = LATENESS,
):
    """Start the bucket stream; returns the ``StreamingQuery``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "1 minute"}``; the default processes what is available
    and stops. ``outage_after`` and ``lateness``: see :class:`BucketSink`; set both for a stream that
    never drains its input.
    """
    feed = stream_log(spark, feed_location, FEED_SCHEMA, feed_glob, max_files_per_trigger)
    messages = stream_log(spark, message_location, MESSAGE_SCHEMA, message_glob, max_files_per_trigger)
    sink = BucketSink(state_dir, span_start, rules_path, outbox, outage_after, lateness)
    writer = (
        tagged_rows(feed, messages, span_start, span_end)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def run_bucket_stream(
    spark: SparkSession,
    feed_location: str,
    message_location: str,
    state_dir: str,
    span_start=SPAN_START,
    span_end=SPAN_END,
    feed_glob: str | None = None,
    message_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    rules_path: str | None = None,
    outbox: str | None = None,
    lateness: dt.timedelta | None = None,
) -> None:
    """Run the bucket stream until all available input is processed.

    With an outbox, alerts are sent once the input is drained, whatever the order in which
    its rows came. With ``lateness`` those of older buckets go out before.
    """
    query = start_bucket_stream(
        spark, feed_location, message_location, state_dir, span_start, span_end,
        feed_glob, message_glob, max_files_per_trigger, rules_path, outbox, lateness=lateness,
    )
    query.awaitTermination()
    if rules_path and outbox:
        BucketSink(state_dir, span_start, rules_path, outbox).send_remaining(spark)
