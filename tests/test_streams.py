"""Streams: restarts and replayed batches neither lose nor repeat rows."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from feedlens.operators import anomaly_sql
from feedlens.sources import read_alert_rules, read_feed, read_messages, table_path
from feedlens.sources.tables import read_outbox
from feedlens.streaming import buckets, ingest
from tests.conftest import data_dir
from tests.support import assert_same_rows, duck_rows, spark_rows

SRC = "odd"


def _land_half(spark, folder, part: int):
    """Append one half of both logs (split by user) as new files, like a late delivery."""
    src = data_dir(SRC)
    for name, reader in (("feed_actions", read_feed), ("message_actions", read_messages)):
        rows = reader(spark, table_path(src, name)).where(F.abs(F.hash("user_id")) % 2 == part)
        rows.repartition(3).write.mode("append").parquet(f"{folder}/{name}")


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("feed_actions", "message_actions"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    con.sql(f"CREATE VIEW alert_rules AS SELECT * FROM read_parquet('{table_path(data_dir(SRC), 'alert_rules')}')")
    return con


def _replay_last_batch(state):
    """Forget that the last batch was committed, so the next start runs it again."""
    commits = f"{state}/checkpoint/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(f"{commits}/{last}")
    checksum = f"{commits}/.{last}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)


def _run(spark, folder, state, with_alerts):
    extra = {}
    if with_alerts:
        extra = {"rules_path": table_path(data_dir(SRC), "alert_rules"), "outbox": f"{state}/outbox"}
    buckets.run_bucket_stream(
        spark, f"{folder}/feed_actions", f"{folder}/message_actions", state,
        max_files_per_trigger=2, **extra,
    )


@pytest.mark.parametrize("with_alerts", [False, True])
def test_bucket_stream_restart_and_replay(spark, tmp_path, with_alerts):
    folder, state = str(tmp_path / "logs"), str(tmp_path / "state")
    _land_half(spark, folder, 0)
    _run(spark, folder, state, with_alerts)
    _land_half(spark, folder, 1)
    _run(spark, folder, state, with_alerts)
    _replay_last_batch(state)
    _run(spark, folder, state, with_alerts)
    got = spark_rows(buckets.read_stream_metrics(spark, state))
    assert_same_rows(got, duck_rows(_duck(folder), anomaly_sql.BUCKET_METRICS_STREAM_SQL))
    if with_alerts:
        rules = table_path(data_dir(SRC), "alert_rules")
        alerts = buckets.read_stream_alerts(spark, state, "2025-03-03 00:00:00", rules)
        assert_same_rows(spark_rows(alerts), duck_rows(_duck(folder), anomaly_sql.ALERT_STREAM_SQL))
        box = read_outbox(spark, f"{state}/outbox", buckets.ALERT_CHANNEL).collect()
        keys = [r["key"] for r in box]
        assert len(keys) == len(set(keys))
        assert read_alert_rules(spark, rules).count() == 6


def test_metrics_survive_a_stop_within_a_batch(spark, tmp_path):
    folder, state = str(tmp_path / "logs"), str(tmp_path / "state")
    _land_half(spark, folder, 0)
    _run(spark, folder, state, False)
    before = spark_rows(buckets.read_stream_metrics(spark, state))
    _replay_last_batch(state)
    last = max((f for f in os.listdir(f"{state}/facts") if f.startswith("batch=")), key=lambda f: int(f[6:]))
    for table in ("facts", "metrics"):
        os.rename(f"{state}/{table}/{last}", tmp_path / table)
    _run(spark, folder, state, False)
    assert_same_rows(spark_rows(buckets.read_stream_metrics(spark, state)), before)


def test_alerts_wait_for_the_log_that_is_behind(spark, tmp_path):
    folder, state = str(tmp_path / "logs"), str(tmp_path / "state")
    src = data_dir(SRC)
    for name, reader, days in (("feed_actions", read_feed, [7, 21, 40]), ("message_actions", read_messages, [3, 5, 14, 40])):
        rows, first = reader(spark, table_path(src, name)), 0
        for last in days:
            day = F.datediff("time", F.lit("2025-03-03"))
            rows.where((day >= first) & (day < last)).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
            first = last
    rules = table_path(src, "alert_rules")
    buckets.run_bucket_stream(spark, f"{folder}/feed_actions", f"{folder}/message_actions", state,
                              max_files_per_trigger=1, rules_path=rules, outbox=f"{state}/outbox", lateness=buckets.LATENESS)
    found = buckets.read_stream_alerts(spark, state, "2025-03-03 00:00:00", rules)
    sent = read_outbox(spark, f"{state}/outbox", buckets.ALERT_CHANNEL)
    keys = sorted(r["key"] for r in sent.collect())
    assert keys and keys == sorted(r[0] for r in found.select(buckets._alert_key()).collect())
    assert sent.where("run_key LIKE 'batch%'").count() > 0


def test_outbox_holds_the_final_alerts_after_a_stop_and_late_rows(spark, tmp_path, monkeypatch):
    folder, state = str(tmp_path / "logs"), str(tmp_path / "state")
    for part in (1, 0):  # each part spans all days, so most rows of the second come late
        _land_half(spark, folder, part)
    rules, work = table_path(data_dir(SRC), "alert_rules"), buckets.BucketSink.__call__

    def stop_in_second_batch(sink, batch, number):
        work(sink, batch, number)
        if number == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(buckets.BucketSink, "__call__", stop_in_second_batch)
    with pytest.raises(Exception, match="stopped"):
        _run(spark, folder, state, True)
    assert read_outbox(spark, f"{state}/outbox").count() == 0
    monkeypatch.undo()
    for _ in range(2):
        _run(spark, folder, state, True)
        sent = buckets.read_delivered_alerts(spark, f"{state}/outbox")
        assert sent.where("first_batch IS NULL").count() == 0
        final = buckets.read_stream_alerts(spark, state, "2025-03-03 00:00:00", rules)
        columns = ["metric", "bucket", "text"]
        assert_same_rows(spark_rows(sent.select(*columns)), spark_rows(final.select(*columns)))
        assert_same_rows(spark_rows(final), duck_rows(_duck(folder), anomaly_sql.ALERT_STREAM_SQL))


def test_ingest_restart_is_exactly_once(spark, tmp_path):
    folder, out = str(tmp_path / "logs"), str(tmp_path / "out")
    _land_half(spark, folder, 0)
    ingest.run_feed_ingest(spark, f"{folder}/feed_actions", out, max_files_per_trigger=1)
    _land_half(spark, folder, 1)
    ingest.run_feed_ingest(spark, f"{folder}/feed_actions", out, max_files_per_trigger=1)
    ingest.run_feed_ingest(spark, f"{folder}/feed_actions", out, max_files_per_trigger=1)
    got = spark_rows(ingest.read_landed(spark, out))
    assert_same_rows(got, duck_rows(_duck(folder), anomaly_sql.LOG_INGEST_STREAM_SQL))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.where(F.col("rule").isin("action_invalid", "time_outside_span")).count() > 0


def test_batch_outside_span_changes_nothing(spark, tmp_path):
    folder, state = str(tmp_path / "logs"), str(tmp_path / "state")
    _land_half(spark, folder, 0)
    _run(spark, folder, state, False)
    before = spark_rows(buckets.read_stream_metrics(spark, state))
    # Rows with a wrong client clock only: made up for the test, all outside the span.
    stray = read_feed(spark, table_path(data_dir(SRC), "feed_actions")).limit(5).withColumn(
        "time", F.to_timestamp(F.lit("1970-01-01 00:00:00"))
    )
    stray.write.mode("append").parquet(f"{folder}/feed_actions")
    _run(spark, folder, state, False)
    assert_same_rows(spark_rows(buckets.read_stream_metrics(spark, state)), before)


def test_ingest_with_processing_time_trigger(spark, tmp_path):
    folder, out = str(tmp_path / "logs"), str(tmp_path / "out")
    _land_half(spark, folder, 0)
    queries = ingest.start_feed_ingest(
        spark, f"{folder}/feed_actions", out, trigger={"processingTime": "1 second"}
    )
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    got = spark_rows(ingest.read_landed(spark, out))
    assert_same_rows(got, duck_rows(_duck(folder), anomaly_sql.LOG_INGEST_STREAM_SQL))


def test_bucket_stream_with_processing_time_trigger(spark, tmp_path):
    folder, state = str(tmp_path / "logs"), str(tmp_path / "state")
    _land_half(spark, folder, 0)
    _land_half(spark, folder, 1)
    query = buckets.start_bucket_stream(
        spark, f"{folder}/feed_actions", f"{folder}/message_actions", state,
        trigger={"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark_rows(buckets.read_stream_metrics(spark, state))
    assert_same_rows(got, duck_rows(_duck(folder), anomaly_sql.BUCKET_METRICS_STREAM_SQL))
