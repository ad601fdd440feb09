"""Jobs with sinks: reruns, restarts and merges leave the tables as one clean run would."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens.plans import alerts, daily, reports
from feedlens.session import list_subdirs
from feedlens.sources import tables
from feedlens.sources.tables import read_outbox, read_slice_table
from tests.conftest import data_dir
from tests.support import assert_same_rows, spark_rows

SRC = "sf0.001"


def test_daily_load_twice_is_unchanged(spark, tmp_path):
    src, wh = data_dir(SRC), str(tmp_path)
    first = spark_rows(daily.daily_activity_etl(spark, src, warehouse=wh))
    second = spark_rows(daily.daily_activity_etl(spark, src, warehouse=wh))
    assert_same_rows(first, second)
    whole = read_slice_table(spark, f"{wh}/slice_table")
    assert whole.count() == len(first[1])
    assert list_subdirs(spark, f"{wh}/slice_table") == ["event_date=2025-03-29"]


def test_daily_load_keeps_other_days(spark, tmp_path):
    src, wh = data_dir(SRC), str(tmp_path)
    daily.daily_activity_etl(spark, src, as_of="2025-03-29 08:00:00", warehouse=wh)
    daily.daily_activity_etl(spark, src, warehouse=wh)
    dates = {r[0] for r in read_slice_table(spark, f"{wh}/slice_table").select("event_date").distinct().collect()}
    assert dates == {dt.date(2025, 3, 28), dt.date(2025, 3, 29)}


def test_backfill_resumes_without_gaps_or_repeats(spark, tmp_path):
    src, wh = data_dir(SRC), str(tmp_path)
    # A first run that stopped after the first days of the span.
    daily.activity_backfill(spark, src, as_of="2025-03-10 00:00:00", warehouse=wh)
    table = f"{wh}/activity_backfill"
    before = {n: None for n in list_subdirs(spark, table)}
    assert len(before) == 7
    resumed = daily.activity_backfill(spark, src, warehouse=wh, days_per_job=5)
    clean = daily.activity_backfill(spark, src, warehouse=str(tmp_path / "clean"))
    assert_same_rows(spark_rows(resumed), spark_rows(clean))
    assert len(list_subdirs(spark, table)) == 27
    per_key = resumed.groupBy("event_date", "dimension", "dimension_value").count()
    assert per_key.where(F.col("count") > 1).count() == 0


def test_backfill_day_equals_daily_job(spark, tmp_path):
    src = data_dir(SRC)
    day = daily.daily_activity_etl(spark, src, as_of="2025-03-20 06:00:00", warehouse=str(tmp_path / "a"))
    filled = daily.activity_backfill(spark, src, warehouse=str(tmp_path / "b")).where(
        F.col("event_date") == dt.date(2025, 3, 19)
    )
    assert_same_rows(spark_rows(filled), spark_rows(day))


def test_upsert_twice_equals_once(spark, tmp_path):
    src, wh = data_dir(SRC), str(tmp_path)
    once = spark_rows(daily.slice_table_upsert(spark, src, warehouse=wh))
    twice = spark_rows(daily.slice_table_upsert(spark, src, warehouse=wh))
    assert_same_rows(once, twice)


def test_repair_is_idempotent(spark, tmp_path):
    src, wh = data_dir("odd"), str(tmp_path)
    once = spark_rows(daily.slice_history_repair(spark, src, warehouse=wh))
    twice = spark_rows(daily.slice_history_repair(spark, src, warehouse=wh))
    assert_same_rows(once, twice)
    assert len(set(once[1])) == len(once[1])


def test_feed_report_rerun_replaces_its_rows(spark, tmp_path):
    src, wh = data_dir(SRC), str(tmp_path)
    reports.feed_report_job(spark, src, warehouse=wh)
    reports.feed_report_job(spark, src, warehouse=wh)
    box = read_outbox(spark, f"{wh}/outbox", "feed_report").collect()
    assert len(box) == 1
    assert box[0]["key"] == "2025-03-29"
    assert box[0]["text"].startswith("Feed summary for 2025-03-29: DAU ")


def test_alert_check_rerun_adds_no_duplicates(spark, tmp_path):
    src, wh = data_dir("sf0.01"), str(tmp_path)
    as_of = "2025-03-30 09:20:00"
    first = alerts.alert_check_job(spark, src, as_of=as_of, warehouse=wh).collect()
    alerts.alert_check_job(spark, src, as_of=as_of, warehouse=wh)
    box = read_outbox(spark, f"{wh}/outbox", "alerts").collect()
    assert len(box) == len(first)
    assert len({r["key"] for r in box}) == len(box)


def test_app_report_writes_charts_and_text(spark, tmp_path):
    src, wh = data_dir(SRC), str(tmp_path)
    summary = reports.app_report_job(spark, src, warehouse=wh)
    assert summary.count() == 7
    charts = set(list_subdirs(spark, f"{wh}/charts"))
    assert {"os_breakdown", "os_pivot_dau", "os_pivot_ctr", "os_pivot_events_pct",
            "retention_matrix_feed", "retention_matrix_messages", "app_daily_summary"} <= charts
    box = read_outbox(spark, f"{wh}/outbox", "app_report").collect()
    assert len(box) == 1 and box[0]["text"].count("\n") == 7


def test_validation_quarantines_unusable_feed_rows(spark, tmp_path):
    src, wh = data_dir("odd"), str(tmp_path)
    counts = {(r["table_name"], r["rule"]): r["rows"] for r in daily.log_validation(spark, src, warehouse=wh).collect()}
    bad = spark.read.parquet(f"{wh}/quarantine/feed_actions")
    by_rule = {r["rule"]: r["count"] for r in bad.groupBy("rule").count().collect()}
    assert by_rule.get("action_invalid", 0) == counts[("feed_actions", "action_invalid")]
    assert by_rule.get("time_outside_span", 0) == counts[("feed_actions", "time_outside_span")]


def test_append_mode_repeats_rows(spark, tmp_path):
    src, wh = data_dir(SRC), str(tmp_path)
    once = daily.daily_activity_etl(spark, src, warehouse=wh, mode="append").count()
    twice = daily.daily_activity_etl(spark, src, warehouse=wh, mode="append").count()
    assert twice == 2 * once


def test_sql_over_logs(spark):
    from feedlens.sources import sql_over_logs

    text = (
        "SELECT count(DISTINCT user_id) AS dau FROM feed_actions "
        "WHERE time >= to_timestamp(:lo) AND time < to_timestamp(:hi)"
    )
    got = sql_over_logs(spark, data_dir(SRC), text, {"lo": "2025-03-29 00:00:00", "hi": "2025-03-30 00:00:00"})
    assert got.collect()[0]["dau"] == reports.feed_daily_kpis(spark, data_dir(SRC)).collect()[0]["dau"]


def test_an_empty_result_replaces_the_last_one(spark, tmp_path):
    outbox, charts = str(tmp_path / "outbox"), str(tmp_path / "charts")
    rows = spark.createDataFrame([("k", "made-up text")], "key string, text string")
    for part in (rows, rows.limit(0)):
        tables.write_outbox(part, outbox, "alerts", "run-1")
        tables.write_outbox(rows, outbox, "alerts", "run-2")
        schema = tables.write_chart(part, charts, "one", "run-1")
    assert [r["run_key"] for r in tables.read_outbox(spark, outbox).collect()] == ["run-2"]
    assert tables.read_chart(spark, charts, "one", "run-1", schema).count() == 0


def test_merge_does_not_depend_on_earlier_runs(spark, tmp_path):
    used, fresh = str(tmp_path / "used"), str(tmp_path / "fresh")
    folder = data_dir("sf0.001")
    daily.slice_table_upsert(spark, folder, as_of="2025-03-20 12:00:00", warehouse=used).count()
    again = daily.slice_table_upsert(spark, folder, warehouse=used)
    assert_same_rows(spark_rows(again), spark_rows(daily.slice_table_upsert(spark, folder, warehouse=fresh)))
