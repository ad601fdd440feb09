"""Every query against its DuckDB restatement, on the regular and the odd test tables."""

from __future__ import annotations

import os

import pytest

from feedlens.operators import activity_sql, anomaly_sql, kpis_sql, retention_sql, segments_sql, usage_sql
from feedlens.plans import alerts, daily, privacy, reports, streams, usage
from tests.conftest import data_dir, duck_over
from tests.support import assert_same_rows, duck_rows, spark_rows

# name -> (job, SQL, whether the job writes tables and takes a warehouse)
CASES = {
    "user_feed_activity": (daily.user_feed_activity, activity_sql.USER_FEED_ACTIVITY_SQL, False),
    "user_message_activity": (daily.user_message_activity, activity_sql.USER_MESSAGE_ACTIVITY_SQL, False),
    "user_message_activity_literal": (
        daily.user_message_activity_literal, activity_sql.USER_MESSAGE_ACTIVITY_LITERAL_SQL, False),
    "user_daily_profile": (daily.user_daily_profile, activity_sql.USER_DAILY_PROFILE_SQL, False),
    "user_daily_profile_literal": (
        daily.user_daily_profile_literal, activity_sql.USER_DAILY_PROFILE_LITERAL_SQL, False),
    "slice_gender": (daily.slice_gender, activity_sql.SLICE_GENDER_SQL, False),
    "slice_age": (daily.slice_age, activity_sql.SLICE_AGE_SQL, False),
    "slice_os": (daily.slice_os, activity_sql.SLICE_OS_SQL, False),
    "daily_slices": (daily.daily_slices, activity_sql.DAILY_SLICES_SQL, False),
    "daily_slices_literal": (daily.daily_slices_literal, activity_sql.DAILY_SLICES_LITERAL_SQL, False),
    "slice_totals_check": (daily.slice_totals_check, activity_sql.SLICE_TOTALS_CHECK_SQL, False),
    "daily_activity_etl": (daily.daily_activity_etl, activity_sql.DAILY_ACTIVITY_ETL_SQL, True),
    "activity_backfill": (daily.activity_backfill, activity_sql.ACTIVITY_BACKFILL_SQL, True),
    "slice_table_upsert": (daily.slice_table_upsert, activity_sql.SLICE_TABLE_UPSERT_SQL, True),
    "slice_history_repair": (daily.slice_history_repair, activity_sql.SLICE_HISTORY_REPAIR_SQL, True),
    "log_validation": (daily.log_validation, activity_sql.LOG_VALIDATION_SQL, True),
    "feed_daily_kpis": (reports.feed_daily_kpis, kpis_sql.FEED_DAILY_KPIS_SQL, False),
    "feed_weekly_trend": (reports.feed_weekly_trend, kpis_sql.FEED_WEEKLY_TREND_SQL, False),
    "feed_digest": (reports.feed_digest, kpis_sql.FEED_DIGEST_SQL, False),
    "feed_report_job": (reports.feed_report_job, kpis_sql.FEED_REPORT_JOB_SQL, True),
    "feed_kpis_all_days": (reports.feed_kpis_all_days, kpis_sql.FEED_KPIS_ALL_DAYS_SQL, False),
    "feed_weekly_active_users": (reports.feed_weekly_active_users, kpis_sql.FEED_WEEKLY_ACTIVE_USERS_SQL, False),
    "message_kpis_all_days": (reports.message_kpis_all_days, kpis_sql.MESSAGE_KPIS_ALL_DAYS_SQL, False),
    "message_weekly_active_users": (
        reports.message_weekly_active_users, kpis_sql.MESSAGE_WEEKLY_ACTIVE_USERS_SQL, False),
    "retention_matrix_feed_history": (
        reports.retention_matrix_feed_history, retention_sql.RETENTION_MATRIX_FEED_HISTORY_SQL, False),
    "feed_segments": (reports.feed_segments, segments_sql.FEED_SEGMENTS_SQL, False),
    "feed_segments_literal": (reports.feed_segments_literal, segments_sql.FEED_SEGMENTS_LITERAL_SQL, False),
    "message_segments": (reports.message_segments, segments_sql.MESSAGE_SEGMENTS_SQL, False),
    "message_segments_literal": (
        reports.message_segments_literal, segments_sql.MESSAGE_SEGMENTS_LITERAL_SQL, False),
    "both_services_segments": (reports.both_services_segments, segments_sql.BOTH_SERVICES_SEGMENTS_SQL, False),
    "both_services_segments_literal": (
        reports.both_services_segments_literal, segments_sql.BOTH_SERVICES_SEGMENTS_LITERAL_SQL, False),
    "app_daily_summary": (reports.app_daily_summary, segments_sql.APP_DAILY_SUMMARY_SQL, False),
    "app_daily_summary_literal": (
        reports.app_daily_summary_literal, segments_sql.APP_DAILY_SUMMARY_LITERAL_SQL, False),
    "os_breakdown": (reports.os_breakdown, segments_sql.OS_BREAKDOWN_SQL, False),
    "os_breakdown_literal": (reports.os_breakdown_literal, segments_sql.OS_BREAKDOWN_LITERAL_SQL, False),
    "os_pivot_events_pct": (reports.os_pivot_events_pct, segments_sql.OS_PIVOT_EVENTS_PCT_SQL, False),
    "os_pivot_dau": (reports.os_pivot_dau, segments_sql.OS_PIVOT_DAU_SQL, False),
    "os_pivot_ctr": (reports.os_pivot_ctr, segments_sql.OS_PIVOT_CTR_SQL, False),
    "app_report_job": (reports.app_report_job, segments_sql.APP_REPORT_JOB_SQL, True),
    "user_first_seen": (reports.user_first_seen, retention_sql.USER_FIRST_SEEN_SQL, False),
    "cohorts_feed": (reports.cohorts_feed, retention_sql.COHORTS_FEED_SQL, False),
    "cohorts_messages": (reports.cohorts_messages, retention_sql.COHORTS_MESSAGES_SQL, False),
    "cohorts_feed_history": (reports.cohorts_feed_history, retention_sql.COHORTS_FEED_HISTORY_SQL, False),
    "cohorts_messages_history": (
        reports.cohorts_messages_history, retention_sql.COHORTS_MESSAGES_HISTORY_SQL, False),
    "retention_feed": (reports.retention_feed, retention_sql.RETENTION_FEED_SQL, False),
    "retention_messages": (reports.retention_messages, retention_sql.RETENTION_MESSAGES_SQL, False),
    "retention_feed_history": (reports.retention_feed_history, retention_sql.RETENTION_FEED_HISTORY_SQL, False),
    "retention_messages_history": (
        reports.retention_messages_history, retention_sql.RETENTION_MESSAGES_HISTORY_SQL, False),
    "retention_matrix_feed": (reports.retention_matrix_feed, retention_sql.RETENTION_MATRIX_FEED_SQL, False),
    "retention_matrix_messages": (
        reports.retention_matrix_messages, retention_sql.RETENTION_MATRIX_MESSAGES_SQL, False),
    "retention_full_span": (reports.retention_full_span, retention_sql.RETENTION_FULL_SPAN_SQL, False),
    "bucket_metrics": (alerts.bucket_metrics, anomaly_sql.BUCKET_METRICS_SQL, False),
    "bucket_metrics_literal": (alerts.bucket_metrics_literal, anomaly_sql.BUCKET_METRICS_LITERAL_SQL, False),
    "metric_series": (alerts.metric_series, anomaly_sql.METRIC_SERIES_SQL, False),
    "iqr_bands": (alerts.iqr_bands, anomaly_sql.IQR_BANDS_SQL, False),
    "anomaly_flags": (alerts.anomaly_flags, anomaly_sql.ANOMALY_FLAGS_SQL, False),
    "anomaly_flags_latest": (alerts.anomaly_flags_latest, anomaly_sql.ANOMALY_FLAGS_LATEST_SQL, False),
    "alert_messages": (alerts.alert_messages, anomaly_sql.ALERT_MESSAGES_SQL, False),
    "alert_check_job": (alerts.alert_check_job, anomaly_sql.ALERT_CHECK_JOB_SQL, True),
    "alert_backtest": (alerts.alert_backtest, anomaly_sql.ALERT_BACKTEST_SQL, False),
    "bucket_metrics_stream": (streams.bucket_metrics_stream, anomaly_sql.BUCKET_METRICS_STREAM_SQL, True),
    "alert_stream": (streams.alert_stream, anomaly_sql.ALERT_STREAM_SQL, True),
    "alert_rule_tuning": (alerts.alert_rule_tuning, anomaly_sql.ALERT_RULE_TUNING_SQL, False),
    "segment_bucket_alerts": (alerts.segment_bucket_alerts, anomaly_sql.SEGMENT_BUCKET_ALERTS_SQL, False),
    "slice_table_from_loads": (daily.slice_table_from_loads, activity_sql.SLICE_TABLE_FROM_LOADS_SQL, True),
    "user_first_seen_incremental": (reports.user_first_seen_incremental, retention_sql.USER_FIRST_SEEN_SQL, True),
    "app_sessions": (usage.app_sessions, usage_sql.APP_SESSIONS_SQL, False),
    "growth_accounting": (usage.growth_accounting, usage_sql.GROWTH_ACCOUNTING_SQL, False),
    "post_week_ranking": (usage.post_week_ranking, usage_sql.POST_WEEK_RANKING_SQL, False),
    "user_erasure_job": (privacy.user_erasure_job, activity_sql.USER_ERASURE_SQL, True),
    "activation_funnel": (usage.activation_funnel, usage_sql.ACTIVATION_FUNNEL_SQL, False),
    "user_profile_history": (usage.user_profile_history, usage_sql.USER_PROFILE_HISTORY_SQL, True),
    "kpi_change_drivers": (usage.kpi_change_drivers, usage_sql.KPI_CHANGE_DRIVERS_SQL, False),
    "log_ingest_stream": (streams.log_ingest_stream, anomaly_sql.LOG_INGEST_STREAM_SQL, True),
}

FOLDERS = tuple(os.environ.get("FEEDLENS_TEST_FOLDERS", "sf0.01,odd").split(","))


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, tmp_path, folder, name):
    job, sql, writes = CASES[name]
    src = data_dir(folder)
    df = job(spark, src, warehouse=str(tmp_path)) if writes else job(spark, src)
    assert_same_rows(spark_rows(df), duck_rows(duck_over(src), sql))


def test_reach_is_close_to_the_exact_number(spark, tmp_path, folder):
    src = data_dir(folder)
    names, got = spark_rows(usage.reach_any_period(spark, src, warehouse=str(tmp_path)))
    columns, exact = duck_rows(duck_over(src), usage_sql.REACH_ANY_PERIOD_SQL)
    exact = {row[:3]: row[3] for row in exact}
    assert names == columns and len(got) == len(exact) == 1218
    assert all(abs(users - exact[*period]) <= max(0.05 * exact[*period], min(exact[*period], 1)) for *period, users in got)
