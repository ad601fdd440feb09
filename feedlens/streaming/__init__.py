"""Structured Streaming jobs over the two logs."""

from feedlens.streaming.buckets import (
    BucketSink,
    read_stream_alerts,
    read_stream_metrics,
    run_bucket_stream,
    start_bucket_stream,
)
from feedlens.streaming.ingest import read_landed, run_feed_ingest, start_feed_ingest

__all__ = [
    "BucketSink",
    "read_landed",
    "read_stream_alerts",
    "read_stream_metrics",
    "run_bucket_stream",
    "run_feed_ingest",
    "start_bucket_stream",
    "start_feed_ingest",
]
