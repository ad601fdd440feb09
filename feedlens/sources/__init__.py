"""Readers of the event logs and the path-based tables the jobs write."""

from feedlens.sources.logs import (
    ALERT_RULES_SCHEMA,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    SLICE_SCHEMA,
    SchemaError,
    check_schema,
    read_alert_rules,
    read_feed,
    read_messages,
    read_slice_history,
    read_table,
    register_views,
    sql_over_logs,
    stream_log,
    table_path,
)

__all__ = [
    "ALERT_RULES_SCHEMA",
    "FEED_SCHEMA",
    "MESSAGE_SCHEMA",
    "SLICE_SCHEMA",
    "SchemaError",
    "check_schema",
    "read_alert_rules",
    "read_feed",
    "read_messages",
    "read_slice_history",
    "read_table",
    "register_views",
    "sql_over_logs",
    "stream_log",
    "table_path",
]
