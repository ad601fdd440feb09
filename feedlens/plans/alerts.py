"""Quarter-hourly metrics and alert jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, SPAN_END, SPAN_START, Period, floor_to_bucket
from feedlens.functions.periods import bucket_label
from feedlens.operators import anomaly
from feedlens.plans import inputs
from feedlens.plans.concurrency import run_concurrently
from feedlens.sources.tables import read_chart, run_key_of, write_chart, write_outbox


def _buckets(spark, data_dir, as_of, literal=False, approx=False) -> DataFrame:
    feed, messages = inputs.logs(spark, data_dir)
    return anomaly.bucket_metrics(feed, messages, Period.alert_range(as_of), literal, approx)


def bucket_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The six metrics for every 15-minute bucket of the alert range, zeros for empty ones."""
    return _buckets(spark, data_dir, as_of)


def bucket_metrics_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The six metrics for buckets with rows in both logs, as the original job."""
    return _buckets(spark, data_dir, as_of, literal=True)


def bucket_metrics_approx(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The bucket metrics with HyperLogLog++ distinct user counts."""
    return _buckets(spark, data_dir, as_of, approx=True)


def metric_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The bucket metrics in long form (metric, bucket, value)."""
    return anomaly.metric_series(_buckets(spark, data_dir, as_of))


def _series(spark, data_dir, as_of):
    return anomaly.metric_series(_buckets(spark, data_dir, as_of))


def iqr_bands(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quartiles and the centred IQR band per metric and bucket."""
    return anomaly.iqr_bands(_series(spark, data_dir, as_of), inputs.alert_rules(spark, data_dir))


def anomaly_flags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The trailing band and out-of-band flag per metric and bucket."""
    return anomaly.anomaly_flags(_series(spark, data_dir, as_of), inputs.alert_rules(spark, data_dir))


def anomaly_flags_latest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The verdict for the last closed bucket of each metric."""
    return anomaly.latest_flags(anomaly_flags(spark, data_dir, as_of), Period.alert_range(as_of))


def alert_messages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every flagged (metric, bucket) of the range with deviation and message text."""
    return anomaly.alert_messages(anomaly_flags(spark, data_dir, as_of))


def alert_key(metric="metric", bucket="bucket"):
    """Outbox key of an alert: metric and bucket start, e.g. 'views@2025-03-30T11:45:00'."""
    return F.concat_ws("@", F.col(metric), bucket_label(bucket))


def alert_check_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    warehouse: str | None = None) -> DataFrame:
    """The quarter-hourly check: alerts for the last closed bucket go to the outbox.

    The bucket series is stored first (one scan of the logs); bands for the
    chart and the verdicts are computed from the stored series. Everything is
    keyed by the run's ``as_of``, so a rerun adds no duplicate alert. Returns
    the alerts sent.
    """
    wh = inputs.warehouse_of(spark, data_dir, warehouse)
    run, charts = run_key_of(as_of), f"{wh}/charts"
    period = Period.alert_range(as_of)
    rules = inputs.alert_rules(spark, data_dir)
    schema = write_chart(_buckets(spark, data_dir, as_of), charts, "alert_buckets", run)
    stored = read_chart(spark, charts, "alert_buckets", run, schema).drop("run_key")
    series = anomaly.metric_series(stored)
    latest = anomaly.alert_messages(anomaly.anomaly_flags(series, rules)).where(
        F.col("bucket") == F.lit(period.last_bucket)
    )

    def send():
        schema = write_chart(latest, charts, "alerts_sent", run)
        sent = read_chart(spark, charts, "alerts_sent", run, schema).drop("run_key")
        write_outbox(sent.select(alert_key().alias("key"), "text"), f"{wh}/outbox", "alerts", run)
        return sent

    sent, _ = run_concurrently(send, lambda: write_chart(anomaly.iqr_bands(series, rules), charts, "alert_bands", run))
    return sent.select("metric", "bucket", "value", "deviation", "text")


def alert_backtest(spark: SparkSession, data_dir: str, start=SPAN_START, as_of=SPAN_END) -> DataFrame:
    """Every alert the detector would have raised from ``start`` to ``as_of``."""
    feed, messages = inputs.logs(spark, data_dir)
    period = Period.between(start, floor_to_bucket(as_of))
    return anomaly.alert_backtest(feed, messages, inputs.alert_rules(spark, data_dir), period)


def segment_bucket_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alerts for each operating system and traffic source, which app-wide totals can hide."""
    return anomaly.segment_bucket_alerts(*inputs.logs(spark, data_dir), inputs.alert_rules(spark, data_dir), Period.alert_range(as_of))


def alert_rule_tuning(spark: SparkSession, data_dir: str, start=SPAN_START, as_of=SPAN_END) -> DataFrame:
    """Alerts that each window and fence multiplier would have raised from ``start`` to ``as_of``."""
    feed, messages = inputs.logs(spark, data_dir)
    buckets = anomaly.bucket_metrics(feed, messages, Period.between(start, floor_to_bucket(as_of)))
    return anomaly.alert_rule_tuning(anomaly.metric_series(buckets))
