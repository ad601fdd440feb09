"""Path-based tables written by the jobs: the slice table, the outbox and chart tables.

All of them are Parquet folders partitioned by a key the job owns (a date, a
channel and run, a chart and run). Writes use dynamic partition overwrite, so a
rerun replaces exactly the partitions it wrote before and leaves all others
alone; this makes every job safe to retry after a failure. A run's messages and
charts replace those of an earlier run for the same key even if there are none now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import new_staging_dir, path_exists, remove_staging_dir
from feedlens.sources.logs import COUNTERS, SLICE_SCHEMA

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("run_key", T.StringType()),
    ]
)

SLICE_COLUMNS = [f.name for f in SLICE_SCHEMA.fields]
LOADED_SLICE_SCHEMA = T.StructType([*SLICE_SCHEMA.fields, T.StructField("load_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())])


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _replace_partition(df: DataFrame, path: str, **keys: str) -> None:
    """Make ``df`` the whole content of one partition, also when it has no rows."""
    folder = "/".join([path, *(f"{name}={value}" for name, value in keys.items())])
    df.drop(*keys).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def as_slice_rows(df: DataFrame) -> DataFrame:
    """Slice rows in the stored layout: counters as doubles."""
    return df.select(
        F.col("event_date").cast("date"),
        F.col("dimension").cast("string"),
        F.col("dimension_value").cast("string"),
        *[F.col(c).cast("double").alias(c) for c in COUNTERS],
    )


def create_slice_table(spark: SparkSession, path: str) -> None:
    """Create an empty slice table partitioned by ``event_date`` if absent."""
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], SLICE_SCHEMA)
        empty.write.mode("overwrite").partitionBy("event_date").parquet(path)


def read_slice_table(spark: SparkSession, path: str) -> DataFrame:
    """The slice table as stored, columns in their declared order."""
    return spark.read.schema(SLICE_SCHEMA).parquet(path).select(*SLICE_COLUMNS)


def write_slice_days(df: DataFrame, path: str) -> None:
    """Replace the partitions of the dates in ``df``; other dates are kept."""
    _overwrite_partitions(as_slice_rows(df), path, ["event_date"])


def write_slice_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the whole slice table, whatever it held before."""
    rows = as_slice_rows(df).write.mode("overwrite").option("partitionOverwriteMode", "static")
    rows.partitionBy("event_date").parquet(path)


def write_loaded_slices(df: DataFrame, path: str) -> None:
    """Make slice rows with the load that each comes from the whole table at ``path``."""
    rows = df.select(*LOADED_SLICE_SCHEMA.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "static")
    rows.partitionBy("event_date").parquet(path)


def read_loaded_slices(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`write_loaded_slices` wrote."""
    return spark.read.schema(LOADED_SLICE_SCHEMA).parquet(path).select(*LOADED_SLICE_SCHEMA.fieldNames())


def append_slice_rows(df: DataFrame, path: str) -> None:
    """Add rows to the slice table without replacing anything."""
    as_slice_rows(df).write.mode("append").partitionBy("event_date").parquet(path)


def replace_slice_days(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write rows derived from the table itself back over their own partitions.

    The rows are staged first, because Spark cannot overwrite a folder that the
    same plan reads from. If writing them back fails, the staged copy stays, and the
    error names it: :func:`write_slice_days` can restore the dates from there.
    """
    staging = new_staging_dir(spark, path + "_work")
    as_slice_rows(rows).write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(SLICE_SCHEMA).parquet(staging).select(*SLICE_COLUMNS)
    try:
        write_slice_days(staged, path)
    except Exception as error:
        raise RuntimeError(f"{path} is incomplete; all rows of the dates concerned are kept in {staging}") from error
    remove_staging_dir(spark, staging)


def write_derived(df: DataFrame, path: str) -> DataFrame:
    """Make ``df``, which must not be read from there, the whole table at ``path`` and return it as stored."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FIRST_SEEN_SCHEMA = "user_id long, first_feed_date date, first_message_date date"


def read_first_seen(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of first dates: one row per user with the earliest date of each service and of both."""
    if path_exists(spark, path):
        stored = spark.read.schema(FIRST_SEEN_SCHEMA).parquet(path)
    else:
        stored = spark.createDataFrame([], FIRST_SEEN_SCHEMA)
    dates = stored.groupBy("user_id").agg(*[F.min(c).alias(c) for c in ("first_feed_date", "first_message_date")])
    return dates.withColumn("first_date", F.least("first_feed_date", "first_message_date"))


def add_first_seen(rows: DataFrame, path: str) -> None:
    """Add earlier first dates to the table.

    Readers take the earliest date of each user, so rows are only ever added:
    what a stopped update has left is true already, and repeating it changes nothing.
    """
    rows.select("user_id", "first_feed_date", "first_message_date").write.mode("append").parquet(path)


def write_outbox(rows: DataFrame, path: str, channel: str, run_key: str) -> None:
    """Store messages ``(key, text)`` for ``channel``; a rerun of ``run_key`` replaces them."""
    out = rows.select(
        F.col("key").cast("string"),
        F.col("text").cast("string"),
        F.lit(channel).alias("channel"),
        F.lit(run_key).alias("run_key"),
    )
    _replace_partition(out, path, channel=channel, run_key=run_key)


def read_outbox(spark: SparkSession, path: str, channel: str | None = None) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    df = spark.read.schema(OUTBOX_SCHEMA).parquet(path)
    return df if channel is None else df.where(F.col("channel") == channel)


def write_chart(df: DataFrame, charts_dir: str, chart: str, run_key: str) -> T.StructType:
    """Store the data behind one chart; a rerun of ``run_key`` replaces it.

    Returns the stored schema, for reading the chart back even when it is empty.
    """
    out = df.withColumn("run_key", F.lit(run_key))
    _replace_partition(out, f"{charts_dir}/{chart}", run_key=run_key)
    return out.schema


def read_chart(spark: SparkSession, charts_dir: str, chart: str, run_key: str | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """A stored chart table; with ``schema`` an absent or empty chart reads as no rows."""
    path = f"{charts_dir}/{chart}"
    if schema is not None:
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        df = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    else:
        df = spark.read.parquet(path)
    return df if run_key is None else df.where(F.col("run_key") == run_key)


def run_key_of(as_of: dt.datetime | dt.date | str) -> str:
    """Partition value naming one run, e.g. '2025-03-30T12-00-00'."""
    from feedlens.functions.periods import parse_instant

    return parse_instant(as_of).strftime("%Y-%m-%dT%H-%M-%S")
