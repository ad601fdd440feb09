"""Small input tables built inside the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from feedlens.sources.logs import ALERT_RULES_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc


def at(day: str, hh: int = 10, mm: int = 0, ss: int = 0) -> dt.datetime:
    y, m, d = (int(x) for x in day.split("-"))
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def feed_rows(spark, rows):
    """rows: dicts with user_id, action, time and optional attributes."""
    full = [
        (
            r["user_id"], r.get("post_id", 1), r.get("action", "view"), r["time"], r.get("gender", 1),
            r.get("age", 30), r.get("country", "Xland"), r.get("city", "Ycity"), r.get("os", "Android"),
            r.get("source", "ads"),
        )
        for r in rows
    ]
    return spark.createDataFrame(full, FEED_SCHEMA)


def message_rows(spark, rows):
    """rows: dicts with user_id, receiver_id, time and optional attributes."""
    full = [
        (
            r["user_id"], r.get("receiver_id"), r["time"], r.get("gender", 1), r.get("age", 30),
            r.get("country", "Xland"), r.get("city", "Ycity"), r.get("os", "Android"), r.get("source", "ads"),
        )
        for r in rows
    ]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def rules(spark, items=None):
    items = items or [
        ("users_action", 4.0, 5), ("views", 3.8, 5), ("likes", 3.8, 5),
        ("ctr", 6.5, 3), ("users_mess", 4.0, 4), ("messages", 3.8, 5),
    ]
    return spark.createDataFrame(items, ALERT_RULES_SCHEMA)


def write_tables(folder, feed=None, messages=None, slice_history=None, alert_rules=None) -> str:
    """Store the given tables as Parquet files named like the input tables."""
    for name, df in (
        ("feed_actions", feed), ("message_actions", messages),
        ("slice_history", slice_history), ("alert_rules", alert_rules),
    ):
        if df is not None:
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
