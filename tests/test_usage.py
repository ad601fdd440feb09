"""Worked examples of sessions, first weeks, attribute histories, reach, growth, post ranks, change drivers, slice loads and first dates (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import activation, activity, anomaly, drivers, growth, posts, profiles, reach, sessions
from feedlens.plans.reports import update_first_seen
from feedlens.sources.tables import LOADED_SLICE_SCHEMA, read_first_seen
from tests.builders import at, feed_rows, message_rows


def test_sessions_end_after_more_than_thirty_minutes(spark):
    start = at("2025-03-10", 23, 50, 1)
    pause, tick = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    times = [start, start + pause, start + 2 * pause, start + 3 * pause + tick]
    feed = feed_rows(spark, [{"user_id": 1, "action": a, "time": t} for a, t in zip(["view", "like", "share", "view"], times)])
    sent = message_rows(spark, [{"user_id": 1, "receiver_id": 2, "time": start + pause}, {"user_id": 3, "time": start}])
    got = {tuple(r) for r in sessions.app_sessions(feed, sent).withColumns(
        {c: F.unix_micros(c) for c in ("session_start", "session_end")}).collect()}
    micros = [(t - anomaly.EPOCH) // tick for t in times]
    assert got == {(1, micros[0], micros[2], 1, 1, 1, 4), (1, micros[3], micros[3], 1, 0, 0, 1), (3, micros[0], micros[0], 0, 0, 1, 1)}


def test_growth_over_more_weeks_than_a_long_has_bits(spark):
    first = dt.date(2024, 1, 1)
    active = {1: [0, 1, 3, 62, 63, 64], 2: [1, 61, 62], 3: [64]}
    times = [(u, at(str(first + dt.timedelta(days=7 * w + u)), 5)) for u, weeks in active.items() for w in weeks]
    feed = feed_rows(spark, [{"user_id": u, "time": t} for u, t in times] + [{"user_id": 9, "time": at("2023-12-31")}])
    df = growth.growth_accounting(feed, message_rows(spark, [{"user_id": 3, "time": at("2024-01-02")}]), first, first + dt.timedelta(days=7 * 65 + 3))
    got = {((r["week_start"] - first).days // 7, r["service"]): tuple(r[c] for c in growth.FLOWS) for r in df.collect()}
    assert len(got) == 65 * 3
    expected = {0: (1, 1, 0, 0, 0), 1: (2, 1, 1, 0, 0), 2: (0, 0, 0, 0, 2), 3: (1, 0, 0, 1, 0), 4: (0, 0, 0, 0, 1),
                61: (1, 0, 0, 1, 0), 62: (2, 0, 1, 1, 0), 63: (1, 0, 1, 0, 1), 64: (2, 1, 1, 0, 0)}
    assert {w: got[w, "feed"] for w in expected} == expected
    assert got[0, "app"] == (2, 2, 0, 0, 0) and got[64, "app"] == (2, 0, 1, 1, 0) and got[1, "messenger"] == (0, 0, 0, 0, 1)


def test_post_ranks_share_places(spark):
    rows = [(1, "2025-03-29", [1, 2, 2]), (2, "2025-03-23", [1, 2]), (3, "2025-03-25", [5]), (3, "2025-03-22", [5]), (4, "2025-03-16", [1, 2]), (5, "2025-03-30", [1])]
    feed = feed_rows(spark, [{"post_id": p, "user_id": u, "time": at(day)} for p, day, users in rows for u in users])
    got = {r["post_id"]: (r["users"], r["views"], r["rank"], r["previous_rank"]) for r in posts.post_week_ranking(feed).collect()}
    assert got == {1: (2, 3, 1, None), 2: (2, 2, 1, None), 3: (1, 1, 3, 2)}


def test_drivers_add_up(spark):
    feed = feed_rows(spark, [{"user_id": 1, "time": at("2025-03-22"), "os": None}, {"user_id": 1, "time": at("2025-03-29"), "age": 0}] +
                     [{"user_id": 2, "time": at("2025-03-29"), "action": "like"}])
    got = {(r["metric"], r["dimension"], r["dimension_value"]): (r["before"], r["now"], r["change"], r["contribution"])
           for r in drivers.kpi_change_drivers(feed, message_rows(spark, [])).collect()}
    assert got["views", "os", "unknown"] == (1, 0, -1, -1.0) and got["views", "os", "Android"] == (0, 1, 1, 1.0)
    assert got["views", "age", "unknown"] == (0, 1, 1, 1.0) and got["likes", "gender", "male"] == (0, 1, 1, None)
    assert len(got) == 6 + 2 + 6 + 0


def test_latest_load_of_each_dimension(spark):
    day, early, late = dt.date(2025, 2, 1), at("2025-02-02", 1), at("2025-02-02", 9)
    def row(dimension, value, views, load, when):
        return day, dimension, value, float(views), 0.0, 0.0, 0.0, 0.0, 0.0, load, when
    rows = [row("age", "55+", 9, 7, early), row("os", "iOS", 5, 7, early), row("os", "Android", 5, 7, early),
            row("os", "iOS", 3, 8, late), row("os", "iOS", 4, 9, late), row("os", "iOS", 4, 9, late)]
    got = activity.latest_loads(spark.createDataFrame(rows, LOADED_SLICE_SCHEMA)).collect()
    assert sorted((r["dimension"], r["views"], r["load_id"]) for r in got) == [("age", 9.0, 7), ("os", 4.0, 9)]


def test_first_dates_take_days_in_any_order(spark, tmp_path):
    path = str(tmp_path / "first")
    days = [("2025-03-05", [1, 2]), ("2025-03-07", [2, 3]), ("2025-03-05", [1, 2]), ("2025-03-04", [3]), ("2025-03-05", [4, 2])]
    for day, users in days:
        feed = feed_rows(spark, [{"user_id": u, "time": at(day)} for u in users])
        update_first_seen(read_first_seen(spark, path), feed, message_rows(spark, [{"user_id": 2, "time": at(day)}]), path)
    got = {r["user_id"]: tuple(d and d.day for d in r[1:]) for r in read_first_seen(spark, path).collect()}
    assert got == {1: (5, None, 5), 2: (5, 4, 4), 3: (4, None, 4), 4: (5, None, 5)}


def test_first_week_ends_after_168_hours(spark):
    day, week, tick = at("2025-03-05"), dt.timedelta(hours=168), dt.timedelta(microseconds=1)
    feed = [(1, "view", day, "ads"), (1, "view", day, None), (1, "like", day + week, "organic"),  # the limit counts
            (2, "like", day, None), (2, "view", day + tick, "ads"),  # liked only before the first view
            (3, "share", day, "ads"), (3, "view", day + week + tick, "ads"),  # viewed too late
            (4, "view", at("2025-03-24"), "ads"), (5, "View", day, "ads"), (5, "view", at("2025-03-02"), "ads")]
    sent = [(1, day + week), (2, day + week), (6, at("2025-03-23", 23))]
    df = activation.activation_funnel(
        feed_rows(spark, [{"user_id": u, "action": a, "time": t, "source": s} for u, a, t, s in feed * 2]),
        message_rows(spark, [{"user_id": u, "time": t, "source": "organic"} for u, t in sent]))
    assert {(r[0].day, *r[1:]) for r in df.collect()} == {(5, "ads", 3, 1, 1, 1), (5, None, 1, 1, 0, 0), (23, "organic", 1, 0, 0, 0)}


def test_attribute_periods_cross_midnight_and_return(spark):
    times = [at("2025-03-05", 23), at("2025-03-06", 1), at("2025-03-06", 2), at("2025-03-08"), at("2025-03-09")]
    ages = [(0, 9), (0, 10), (1, 10), (2, None), (3, 9), (4, 10)]  # of 9 and 10 at one time the number 10 counts
    feed = feed_rows(spark, [{"user_id": 1, "time": times[i], "age": age, "city": None} for i, age in ages] +
                     [{"user_id": 1, "time": at("2025-03-31", 0), "age": 50}, {"user_id": 1, "time": at("2025-03-02"), "age": 51}])
    got = profiles.user_profile_history(feed, message_rows(spark, [])).withColumns(
        {c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect()
    micros = [(t - anomaly.EPOCH) // dt.timedelta(microseconds=1) for t in times]
    assert sorted(tuple(r)[2:] for r in got if r["attribute"] == "age") == sorted(
        [("10", micros[0], micros[3]), ("9", micros[3], micros[4]), ("10", micros[4], None)], key=str)
    assert sorted(r["attribute"] for r in got if r["attribute"] != "age") == ["country", "gender", "os", "source"]


def test_reach_counts_people_once(spark):
    feed = feed_rows(spark, [{"user_id": u, "time": at(day)} for u, day in [(1, "2025-03-03"), (1, "2025-03-05"), (2, "2025-03-05")]])
    sent = message_rows(spark, [{"user_id": u, "time": at("2025-03-05")} for u in (2, 3)])
    rows = reach.reach_of_periods(reach.daily_reach(feed, sent, as_of="2025-03-06"), as_of="2025-03-06").collect()
    got = {(r["service"], r["first_date"].day, r["last_date"].day): r["users"] for r in rows}
    assert len(got) == 6 * 3
    assert [got["feed", a, b] for a, b in ((3, 3), (4, 4), (3, 5), (4, 5))] == [1, 0, 2, 2]
    assert got["app", 3, 5] == 3 and got["messenger", 3, 4] == 0 and got["messenger", 5, 5] == 2
