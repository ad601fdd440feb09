"""Plan shape: time filters reach the Parquet scan, no Python UDF runs, no cartesian product."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.operators import quality, segments
from feedlens.plans import alerts, daily, reports
from feedlens.session import settings
from feedlens.sources import read_feed, read_messages, table_path
from feedlens.streaming import buckets
from tests.conftest import data_dir

CHECKED = {
    "feed_daily_kpis": reports.feed_daily_kpis,
    "feed_weekly_trend": reports.feed_weekly_trend,
    "user_daily_profile": daily.user_daily_profile,
    "daily_slices": daily.daily_slices,
    "daily_slices_literal": daily.daily_slices_literal,
    "feed_segments_literal": reports.feed_segments_literal,
    "both_services_segments": reports.both_services_segments,
    "app_daily_summary": reports.app_daily_summary,
    "cohorts_feed": reports.cohorts_feed,
    "bucket_metrics": alerts.bucket_metrics,
    "anomaly_flags": alerts.anomaly_flags,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_time_filter_is_pushed_and_no_python(spark, name):
    plan = _plan(CHECKED[name](spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_used_columns(spark):
    plan = _plan(reports.feed_daily_kpis(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp>" in plan


def test_approximate_users_within_tolerance(spark):
    src = data_dir("sf0.01")
    exact = {r["bucket"]: r for r in alerts.bucket_metrics(spark, src).collect()}
    approx = alerts.bucket_metrics_approx(spark, src).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["bucket"]]
        for col in ("views", "likes", "messages", "ctr"):
            assert r[col] == e[col]
        for col in ("users_action", "users_mess"):
            if e[col] == 0:
                assert r[col] == 0
            else:
                assert abs(r[col] - e[col]) <= 0.05 * e[col]


def test_results_do_not_depend_on_session_time_zone(spark):
    from feedlens.operators import anomaly_sql, kpis_sql
    from tests.conftest import duck_over
    from tests.support import assert_same_rows

    src = data_dir("sf0.01")
    con = duck_over(src)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for df, sql in (
            (reports.feed_daily_kpis(spark, src), kpis_sql.FEED_DAILY_KPIS_SQL),
            (alerts.bucket_metrics(spark, src).drop("bucket"), anomaly_sql.BUCKET_METRICS_SQL),
        ):
            cols = df.columns
            want = (cols, [tuple(r) for r in con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()])
            assert_same_rows((cols, [tuple(r) for r in df.collect()]), want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_recipients_of_one_hot_sender_meet_in_several_tasks(spark):
    pairs = spark.range(4000).selectExpr("1L AS user_id", "id AS receiver_id")
    users = spark.createDataFrame([(1, "iOS"), (2, "iOS")], "user_id long, os string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        joined = segments.with_recipients(users.hint("merge"), pairs)
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(merging, before)
    assert sum(row["count"] for row in tasks) == 4000
    assert len(tasks) > 2


def test_latest_attributes_are_taken_from_reduced_rows(spark):
    src = data_dir("sf0.001")
    for query in (daily.user_daily_profile, daily.user_message_activity):
        plan = _plan(query(spark, src))
        assert "SortAggregate" in plan
        below = plan[plan.rindex("SortAggregate"):]
        assert "HashAggregate(keys=[event_date" in below


def _groups_as_read(df) -> bool:
    """Whether rows are grouped in the tasks that read them, before any shuffle."""
    plan = _plan(df)
    return plan.rfind("HashAggregate") > plan.rfind("Exchange")


def test_validation_deals_rows_out_before_grouping(spark):
    log = read_feed(spark, table_path(data_dir("odd"), "feed_actions"))
    assert not _groups_as_read(quality.rule_counts(log, "feed_actions"))


def test_stream_deals_rows_out_before_taking_facts(spark):
    logs = [reader(spark, table_path(data_dir("odd"), name)) for reader, name in ((read_feed, "feed_actions"), (read_messages, "message_actions"))]
    assert not _groups_as_read(buckets.facts_of(buckets.tagged_rows(*logs)))


def test_stream_deals_facts_out_before_counting_users(spark):
    facts = spark.range(3).selectExpr("timestamp_seconds(id) AS bucket", "'feed' AS src", "id AS user_id", "id AS rows", "id AS views", "id AS likes")
    plan = _plan(buckets.metrics_from_facts(facts))
    assert "Expand" not in plan and not _groups_as_read(buckets.metrics_from_facts(facts))


def test_stream_batches_run_in_tasks_of_bounded_size(spark, monkeypatch):
    key, seen = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    before = spark.conf.get(key)
    monkeypatch.setattr(buckets.BucketSink, "_take", lambda self, batch, n: seen.append(spark.conf.get(key)))
    buckets.BucketSink("unused")(spark.range(1), 0)
    assert seen == [str(buckets.TASK_BYTES)] and spark.conf.get(key) == before


def test_settings_are_put_back_after_an_error(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    with pytest.raises(ConnectionError), settings(spark, maxConcurrentOutputFileWriters=7):
        assert spark.conf.get(key) == "7"
        raise ConnectionError
    assert spark.conf.get(key, None) == before
