"""Logs stored by date, and the removal of accounts from them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import utc_date
from feedlens.session import path_exists, settings
from feedlens.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA

#: Dates that a task writes side by side; only rows of further ones are sorted by date.
OPEN_DATES = 40
SCHEMAS = {"feed_actions": FEED_SCHEMA, "message_actions": MESSAGE_SCHEMA}


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ever finished."""
    return path_exists(spark, f"{path}/_SUCCESS")


def _write(rows: DataFrame, path: str, overwrite: str) -> None:
    with settings(rows.sparkSession, maxConcurrentOutputFileWriters=OPEN_DATES):
        rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("event_date").parquet(path)


def store_log(log: DataFrame, path: str) -> None:
    """Make ``log`` the whole stored log at ``path``, partitioned by the UTC date of ``time``."""
    _write(log.withColumn("event_date", utc_date("time")).hint("rebalance", F.col("event_date")), path, "static")


def read_log(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored log with its ``event_date``; ``name`` says which of the two it is."""
    return spark.read.schema(T.StructType([*SCHEMAS[name].fields, T.StructField("event_date", T.DateType())])).parquet(path)


def replace_dates(rows: DataFrame, path: str, emptied: list) -> None:
    """Write ``rows`` over their dates in the stored log, and nothing over the ``emptied`` dates."""
    _write(rows, path, "dynamic")
    for date in emptied:
        rows.drop("event_date").where(F.lit(False)).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{path}/event_date={date}")


def erase_accounts(spark: SparkSession, stored: dict[str, str], user_ids: Iterable[int], work: str) -> DataFrame:
    """Remove all rows of ``user_ids`` from stored logs and clear them as recipients; report each date's numbers.

    ``stored`` maps the logs' names to their folders. Only dates that hold one of
    the accounts are rewritten. Their remaining rows are written to ``work`` in
    full before the first stored date changes, so after a stop at any point the
    same call finishes the erasure and no other row is lost. What was counted
    first is kept there too: calling again changes nothing and gives the same report.
    Rows that reach a log after the erasure need a request with a ``work`` folder of its own.
    """
    ids = sorted(set(user_ids))
    request = f"{work}/{hashlib.sha1(repr(ids).encode()).hexdigest()[:12]}"

    def erased(column: str) -> Column:
        return F.coalesce(F.col(column).isin(ids), F.lit(False))

    def counted(name: str) -> DataFrame:
        log = read_log(spark, stored[name], name)
        cleared = ~erased("user_id") & erased("receiver_id") if "receiver_id" in log.columns else F.lit(False)
        return log.groupBy(F.lit(name).alias("table_name"), "event_date").agg(
            F.count("*").alias("rows_before"), F.count_if(erased("user_id")).alias("rows_removed"),
            F.count_if(cleared).alias("receivers_cleared"))

    if not is_complete(spark, f"{request}/counts"):
        both = [counted(name) for name in stored]
        both[0].unionByName(both[1]).write.mode("overwrite").parquet(f"{request}/counts")
    counts = spark.read.parquet(f"{request}/counts")

    for name, path in stored.items():
        kept, done = f"{request}/{name}_kept", f"{request}/{name}_done"
        if is_complete(spark, done):
            continue
        held = counts.where((F.col("table_name") == name) & (F.col("rows_removed") + F.col("receivers_cleared") > 0)).collect()
        if held:
            if not is_complete(spark, kept):
                log = read_log(spark, path, name)
                rows = log.where(F.col("event_date").isin([r["event_date"] for r in held]) & ~erased("user_id"))
                if "receiver_id" in log.columns:
                    rows = rows.withColumn("receiver_id", F.when(~erased("receiver_id"), F.col("receiver_id")))
                _write(rows, kept, "static")  # read by date, so there is nothing to deal out again
            replace_dates(read_log(spark, kept, name), path, [r["event_date"] for r in held if r["rows_before"] == r["rows_removed"]])
        spark.range(0).write.mode("overwrite").parquet(done)
        if held:  # the copy has served its purpose
            _write(read_log(spark, path, name).where(F.lit(False)), kept, "static")

    after = [read_log(spark, path, name).groupBy(F.lit(name).alias("table_name"), "event_date").agg(F.count("*").alias("rows_after"))
             for name, path in stored.items()]
    return counts.join(after[0].unionByName(after[1]), ["table_name", "event_date"], "left").select(
        *counts.columns, F.coalesce("rows_after", F.lit(0)).alias("rows_after"))
