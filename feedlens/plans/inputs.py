"""Loading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import work_dir
from feedlens.sources import (
    read_alert_rules,
    read_feed,
    read_messages,
    read_slice_history,
    read_table,
    table_path,
)
from feedlens.sources.tables import LOADED_SLICE_SCHEMA

FEED = "feed_actions"
MESSAGES = "message_actions"
SLICE_HISTORY = "slice_history"
ALERT_RULES = "alert_rules"
SLICE_LOADS = "slice_loads"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, FEED))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, MESSAGES))


def logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return feed(spark, data_dir), messages(spark, data_dir)


def slice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_slice_history(spark, table_path(data_dir, SLICE_HISTORY))


def slice_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, SLICE_LOADS), LOADED_SLICE_SCHEMA, SLICE_LOADS)


def alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_alert_rules(spark, table_path(data_dir, ALERT_RULES))


def warehouse_of(spark: SparkSession, data_dir: str, warehouse: str | None) -> str:
    return warehouse.rstrip("/") if warehouse else work_dir(spark, data_dir)
