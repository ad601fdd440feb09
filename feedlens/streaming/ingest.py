"""Landing the feed log from a stream: validate each row, keep good rows exactly once.

Two file-sink queries read the same source: good rows go to a table
partitioned by ``event_date``, rows breaking a rule go to a quarantine table
partitioned by the rule. Spark's file sink commits each micro-batch through a
metadata log next to the data, so together with each query's checkpoint a
restart neither loses nor repeats rows. No watermark is used, so rows with
wrong clocks are set aside without holding anything back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import SPAN_END, SPAN_START, utc_date
from feedlens.operators.quality import feed_failures
from feedlens.sources.logs import FEED_SCHEMA, check_schema, stream_log

LANDED_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def start_feed_ingest(
    spark: SparkSession,
    location: str,
    out_dir: str,
    span_start=SPAN_START,
    span_end=SPAN_END,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> list:
    """Start the landing and quarantine queries of a feed log folder; returns both queries.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "1 minute"}``; the default processes what is available
    and stops.
    """
    probe = spark.read.option("pathGlobFilter", file_glob).parquet(location) if file_glob else spark.read.parquet(location)
    check_schema(probe, FEED_SCHEMA, "feed_actions")
    out_dir = out_dir.rstrip("/")
    when = trigger or {"availableNow": True}
    stream = stream_log(spark, location, FEED_SCHEMA, file_glob, max_files_per_trigger)
    tagged = stream.withColumn("_failed", feed_failures(stream, span_start, span_end))
    good = tagged.where(F.size("_failed") == 0).select(*FEED_COLUMNS, utc_date("time").alias("event_date"))
    bad = tagged.where(F.size("_failed") > 0).select(*FEED_COLUMNS, F.explode("_failed").alias("rule"))
    return [
        good.writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoints/landed")
        .partitionBy("event_date")
        .trigger(**when)
        .start(f"{out_dir}/landed"),
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoints/quarantine")
        .partitionBy("rule")
        .trigger(**when)
        .start(f"{out_dir}/quarantine"),
    ]


def run_feed_ingest(
    spark: SparkSession,
    location: str,
    out_dir: str,
    span_start=SPAN_START,
    span_end=SPAN_END,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Land the good rows of a feed log folder; runs until the available input is processed."""
    queries = start_feed_ingest(spark, location, out_dir, span_start, span_end, file_glob, max_files_per_trigger)
    for q in queries:
        q.awaitTermination()


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed feed rows (only files the sink committed)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{out_dir.rstrip('/')}/landed").select(
        *FEED_COLUMNS, "event_date"
    )
