"""Streaming jobs over the logs of a folder, run until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions import SPAN_END, SPAN_START
from feedlens.plans import inputs
from feedlens.session import is_file
from feedlens.sources import table_path
from feedlens.sources.tables import run_key_of
from feedlens.streaming import buckets, ingest


def _stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file name filter) to stream table ``name`` of ``data_dir`` from."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        return data_dir, f"{name}.parquet"
    return path, None


def _state_dir(spark: SparkSession, data_dir: str, warehouse: str | None, stream: str, span_start, span_end) -> str:
    """Folder for the state of a stream; each span has its own."""
    span = f"{run_key_of(span_start)}_{run_key_of(span_end)}"
    return f"{inputs.warehouse_of(spark, data_dir, warehouse)}/streams/{stream}/{span}"


def _run_buckets(spark, data_dir, state, span_start, span_end, max_files_per_trigger, with_alerts):
    feed_loc, feed_glob = _stream_location(spark, data_dir, inputs.FEED)
    msg_loc, msg_glob = _stream_location(spark, data_dir, inputs.MESSAGES)
    extra = {}
    if with_alerts:
        extra = {"rules_path": table_path(data_dir, inputs.ALERT_RULES), "outbox": f"{state}/outbox"}
    buckets.run_bucket_stream(
        spark, feed_loc, msg_loc, state,
        span_start=span_start, span_end=span_end, feed_glob=feed_glob, message_glob=msg_glob,
        max_files_per_trigger=max_files_per_trigger, **extra,
    )


def bucket_metrics_stream(spark: SparkSession, data_dir: str, span_start=SPAN_START, span_end=SPAN_END,
                          warehouse: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Six metrics per 15-minute bucket, maintained from both logs read as streams."""
    state = _state_dir(spark, data_dir, warehouse, "bucket_metrics", span_start, span_end)
    _run_buckets(spark, data_dir, state, span_start, span_end, max_files_per_trigger, with_alerts=False)
    return buckets.read_stream_metrics(spark, state)


def alert_stream(spark: SparkSession, data_dir: str, span_start=SPAN_START, span_end=SPAN_END,
                 warehouse: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts per metric and bucket scored on the streamed series; each sent to the outbox once."""
    state = _state_dir(spark, data_dir, warehouse, "alerts", span_start, span_end)
    _run_buckets(spark, data_dir, state, span_start, span_end, max_files_per_trigger, with_alerts=True)
    return buckets.read_stream_alerts(spark, state, span_start, table_path(data_dir, inputs.ALERT_RULES))


def alert_stream_outbox(spark: SparkSession, data_dir: str, span_start=SPAN_START, span_end=SPAN_END,
                        warehouse: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The alerts that the stream delivered, each with the batch that sent it."""
    state = _state_dir(spark, data_dir, warehouse, "alert_deliveries", span_start, span_end)
    _run_buckets(spark, data_dir, state, span_start, span_end, max_files_per_trigger, with_alerts=True)
    return buckets.read_delivered_alerts(spark, f"{state}/outbox")


def log_ingest_stream(spark: SparkSession, data_dir: str, span_start=SPAN_START, span_end=SPAN_END,
                      warehouse: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Good feed rows landed from a stream, partitioned by date, exactly once."""
    out = _state_dir(spark, data_dir, warehouse, "feed_ingest", span_start, span_end)
    loc, glob = _stream_location(spark, data_dir, inputs.FEED)
    ingest.run_feed_ingest(spark, loc, out, span_start, span_end, glob, max_files_per_trigger)
    return ingest.read_landed(spark, out)
