"""Schemas and readers of the feed log, the message log and the config tables.

Every reader checks the stored schema against the declared one before any
query runs: a missing column or a type that cannot be read as the declared one
raises :class:`SchemaError`. Safe widenings (int to bigint, float to double) are
cast; extra columns are dropped, so column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

COUNTERS = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]

SLICE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in COUNTERS]
)

ALERT_RULES_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("fence_multiplier", T.DoubleType()),
        T.StructField("window_rows", T.IntegerType()),
    ]
)

# Stored type -> declared types it may be cast to without loss.
_WIDENINGS = {
    T.ByteType(): {T.ShortType(), T.IntegerType(), T.LongType(), T.DoubleType()},
    T.ShortType(): {T.IntegerType(), T.LongType(), T.DoubleType()},
    T.IntegerType(): {T.LongType(), T.DoubleType()},
    T.LongType(): {T.DoubleType()},
    T.FloatType(): {T.DoubleType()},
}


class SchemaError(ValueError):
    """A table does not match its declared schema."""


def check_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``, failing on a missing column or unreadable type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name!r}")
            continue
        have = stored[field.name]
        if have == field.dataType:
            cols.append(F.col(field.name))
        elif field.dataType in _WIDENINGS.get(have, set()):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            problems.append(
                f"column {field.name!r} is {have.simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    return check_schema(spark.read.parquet(path), schema, name)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed log: one row per view or like."""
    return read_table(spark, path, FEED_SCHEMA, "feed_actions")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The message log: one row per message sent."""
    return read_table(spark, path, MESSAGE_SCHEMA, "message_actions")


def read_slice_history(spark: SparkSession, path: str) -> DataFrame:
    """A slice table as stored."""
    return read_table(spark, path, SLICE_SCHEMA, "slice_history")


def read_alert_rules(spark: SparkSession, path: str) -> DataFrame:
    """Detector settings, one row per metric."""
    return read_table(spark, path, ALERT_RULES_SCHEMA, "alert_rules")


def stream_log(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A log folder read as a stream of new Parquet files.

    ``location`` is a folder; ``file_glob`` picks the log's files inside it when
    the folder holds other tables too. The schema is fixed up front, as
    streaming sources require, and files are checked against it as read.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(location)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the tables of a folder as temporary views named after them, checked on read.

    After this, ad-hoc Spark SQL can name ``feed_actions``, ``message_actions``,
    ``slice_history`` and ``alert_rules`` directly. Returns the view names.
    """
    readers = {
        "feed_actions": read_feed,
        "message_actions": read_messages,
        "slice_history": read_slice_history,
        "alert_rules": read_alert_rules,
    }
    for name, reader in readers.items():
        reader(spark, table_path(data_dir, name)).createOrReplaceTempView(name)
    return list(readers)


def sql_over_logs(spark: SparkSession, data_dir: str, text: str, args: dict | None = None) -> DataFrame:
    """Run Spark SQL ``text`` (with named ``args`` such as ``:day``) over the tables of a folder."""
    register_views(spark, data_dir)
    return spark.sql(text, args=args or {})
