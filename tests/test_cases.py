"""Hand-worked cases with known answers, on tables built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions import Period
from feedlens.operators import activity, anomaly, retention, segments
from tests.builders import at, feed_rows, message_rows, rules

D = "2025-03-29"


def _by_user(df, cols):
    return {r["user_id"]: tuple(r[c] for c in cols) for r in df.collect()}


MSG_COLS = ["messages_sent", "users_sent", "messages_received", "users_received"]


@pytest.fixture
def message_case(spark):
    rows = [{"user_id": 1, "receiver_id": 2, "time": at(D, 9, i)} for i in range(3)]
    rows += [{"user_id": 1, "receiver_id": 3, "time": at(D, 9, 5)}, {"user_id": 2, "receiver_id": 1, "time": at(D, 9, 6)}]
    return message_rows(spark, rows)


def test_message_counters_default(message_case):
    got = _by_user(activity.user_message_activity(message_case), MSG_COLS)
    assert got == {1: (4, 2, 1, 1), 2: (1, 1, 3, 1), 3: (0, 0, 1, 1)}


def test_message_counters_literal(message_case):
    got = _by_user(activity.user_message_activity_literal(message_case), MSG_COLS)
    assert got == {1: (1, 1, 2, 2), 2: (1, 1, 1, 1)}


def test_groups_without_a_recipient_are_not_counted(spark):
    rows = [{"user_id": 5, "receiver_id": None, "time": at(D)}, {"user_id": 6, "receiver_id": 5, "time": at(D)}, {"user_id": 6, "time": at(D)}]
    got = _by_user(activity.user_message_activity_literal(message_rows(spark, rows)), MSG_COLS)
    assert got == {5: (1, 1, 0, 0), 6: (0, 0, 1, 1)}


def test_self_and_null_receiver(spark):
    rows = [
        {"user_id": 5, "receiver_id": 5, "time": at(D)},
        {"user_id": 5, "receiver_id": None, "time": at(D, 11)},
    ]
    got = _by_user(activity.user_message_activity(message_rows(spark, rows)), MSG_COLS)
    assert got == {5: (2, 1, 1, 1)}


def test_join_fan_out(spark):
    day = "2025-03-25"
    feed = feed_rows(spark, [
        {"user_id": 1, "action": "view", "time": at(day, 8)},
        {"user_id": 1, "action": "view", "time": at(day, 9)},
        {"user_id": 1, "action": "like", "time": at(day, 10)},
        {"user_id": 4, "action": "view", "time": at(day, 11)},
    ])
    msgs = message_rows(spark, [{"user_id": 1, "receiver_id": 9, "time": at(day, h)} for h in range(4)])
    cols = ["dau", "views", "likes", "events"]
    plain = segments.feed_segments(feed).collect()
    literal = segments.feed_segments(feed, msgs, literal=True).collect()
    assert [tuple(r[c] for c in cols) for r in plain] == [(2, 3, 1, 4)]
    assert [tuple(r[c] for c in cols) for r in literal] == [(2, 9, 4, 13)]


AGES = {1: "<=18", 18: "<=18", 19: "18-25", 25: "18-25", 26: "25-35", 55: "45-55", 56: "55+", 100: "55+"}


@pytest.mark.parametrize("literal", [False, True])
def test_age_bands(spark, literal):
    ages = list(AGES) + [None, 0, 101]
    feed = feed_rows(spark, [{"user_id": 100 + i, "age": a, "time": at(D)} for i, a in enumerate(ages)])
    msgs = message_rows(spark, [{"user_id": 1, "receiver_id": 2, "time": at("2025-03-01")}])
    if literal:
        profile = activity.user_daily_profile_literal(feed, msgs)
    else:
        profile = activity.user_daily_profile(feed, msgs)
    got = {r["user_id"]: r["age_group"] for r in profile.collect()}
    for i, a in enumerate(ages):
        want = AGES.get(a, None if literal else "unknown")
        assert got[100 + i] == want, (a, got[100 + i])


def test_empty_age_bands_are_zero_rows(spark):
    feed = feed_rows(spark, [{"user_id": 1, "age": 30, "time": at(D)}])
    msgs = message_rows(spark, [{"user_id": 2, "receiver_id": 3, "time": at("2025-03-01")}])
    rows = activity.dimension_slice(activity.user_daily_profile(feed, msgs), "age").collect()
    assert {r["dimension_value"]: r["views"] for r in rows} == {
        "<=18": 0, "18-25": 0, "25-35": 1, "35-45": 0, "45-55": 0, "55+": 0
    }


def _retention_case(spark):
    return feed_rows(spark, [
        {"user_id": 1, "time": at("2025-03-23")},
        {"user_id": 2, "time": at("2025-03-23")},
        {"user_id": 1, "time": at("2025-03-25")},
        {"user_id": 3, "time": at("2025-03-10")},
        {"user_id": 3, "time": at("2025-03-23")},
    ])


@pytest.mark.parametrize("basis,size,rate", [("window", 3, 1 / 3), ("history", 2, 1 / 2)])
def test_retention_bases(spark, basis, size, rate):
    rates = retention.retention_rates(retention.cohort_activity(_retention_case(spark), basis=basis))
    row = rates.where(F.col("event_date") == dt.date(2025, 3, 25)).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["cohort_size"], r["period"], r["day_offset"]) == (size, 1, 2)
    assert r["retention"] == pytest.approx(rate)


SERIES = [10, 12, 11, 13, 12, 11, 12, 13, 12]


@pytest.mark.parametrize("x,alert", [(40.0, 1), (8.0, 1), (15.0, 0), (13.0, 0), (None, 0)])
def test_trailing_band(spark, x, alert):
    base = at("2025-01-01", 0)
    vals = SERIES + [x]
    series = spark.createDataFrame(
        [("m", base + dt.timedelta(minutes=15 * i), None if v is None else float(v)) for i, v in enumerate(vals)],
        "metric string, bucket timestamp, value double",
    )
    flags = anomaly.anomaly_flags(series, rules(spark, [("m", 4.0, 5)])).orderBy("bucket").collect()
    assert all(r["low"] is None for r in flags[:5])
    last = flags[-1]
    assert (last["low"], last["up"], last["is_alert"]) == (9.0, 15.0, alert)
    if x == 40.0:
        text = anomaly.alert_messages(anomaly.anomaly_flags(series, rules(spark, [("m", 4.0, 5)]))).collect()
        assert text[0]["deviation"] == pytest.approx(abs(1 - 40 / 12), rel=1e-12)
        assert text[0]["text"].endswith("deviation from previous value - 233.33%")


def test_unsmoothed_fences(spark):
    base = at("2025-01-01", 0)
    series = spark.createDataFrame(
        [("m", base + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(SERIES + [12])],
        "metric string, bucket timestamp, value double",
    )
    scored = anomaly.score_series(series, rules(spark, [("m", 4.0, 5)]), centred=False).orderBy("bucket")
    raw = [(r["up_raw"], r["low_raw"]) for r in scored.collect()][5:]
    assert raw == [(16.0, 7.0), (16.0, 7.0), (16.0, 7.0), (17.0, 8.0), (12.0, 12.0)]


def test_unknown_metric_fails(spark):
    series = spark.createDataFrame([("nope", at(D), 1.0)], "metric string, bucket timestamp, value double")
    with pytest.raises(Exception, match="no alert rule"):
        anomaly.anomaly_flags(series, rules(spark)).collect()


def test_alert_range_edges(spark):
    as_of = "2025-03-30 12:00:00"
    feed = feed_rows(spark, [
        {"user_id": 1, "action": "view", "time": at("2025-03-30", 12, 0, 0)},
        {"user_id": 2, "action": "view", "time": at("2025-03-29", 0, 0, 0)},
        {"user_id": 3, "action": "like", "time": at("2025-03-29", 1, 0, 0)},
    ])
    msgs = message_rows(spark, [{"user_id": 1, "receiver_id": 2, "time": at("2025-03-29", 0, 5)}])
    period = Period.alert_range(as_of)
    assert period.n_buckets == 144
    full = {r["hm"] + r["date"].isoformat(): r for r in anomaly.bucket_metrics(feed, msgs, period).collect()}
    assert len(full) == 144
    first = full["00:002025-03-29"]
    assert (first["views"], first["users_mess"], first["ctr"]) == (1, 1, 0.0)
    assert full["01:002025-03-29"]["ctr"] is None
    assert full["01:002025-03-29"]["likes"] == 1
    literal = anomaly.bucket_metrics(feed, msgs, period, literal=True).collect()
    assert [r["hm"] for r in literal] == ["00:00"]


def test_ctr_rounds_half_to_even(spark):
    feed = feed_rows(spark, [{"user_id": 1, "action": "view", "time": at(D, 10, i)} for i in range(8)]
                     + [{"user_id": 1, "action": "like", "time": at(D, 10, 9)}])
    msgs = message_rows(spark, [{"user_id": 1, "receiver_id": 2, "time": at(D, 10, 1)}])
    period = Period.between("2025-03-29 10:00:00", "2025-03-29 10:15:00")
    row = anomaly.bucket_metrics(feed, msgs, period).collect()[0]
    assert row["ctr"] == 0.12


def test_malformed_actions_count_in_neither(spark):
    feed = feed_rows(spark, [
        {"user_id": 1, "action": a, "time": at(D)} for a in ["view", "View", "LIKE", "like ", "share", "", None]
    ])
    row = activity.user_feed_activity(feed).collect()
    assert [(r["views"], r["likes"]) for r in row] == [(1, 0)]
