"""Erasing accounts from stored logs (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedlens.sources import erasure
from tests.builders import at, feed_rows, message_rows

DAYS = ["2025-03-05", "2025-03-06", "2025-03-07", "1970-01-01"]


@pytest.fixture
def stored(spark, tmp_path):
    feed = [(1, 0), (2, 0), (2, 0), (1, 1), (3, 2), (1, 3), (2, 3)]
    sent = [(2, 1, 0), (2, None, 0), (1, 2, 0), (3, 2, 1), (1, 1, 2)]
    paths = {name: str(tmp_path / name) for name in erasure.SCHEMAS}
    erasure.store_log(feed_rows(spark, [{"user_id": u, "time": at(DAYS[d])} for u, d in feed]), paths["feed_actions"])
    erasure.store_log(message_rows(spark, [{"user_id": u, "receiver_id": r, "time": at(DAYS[d])} for u, r, d in sent]), paths["message_actions"])
    return paths


def files_of(path: str, day: str) -> set[tuple[str, int]]:
    return {(f.name, f.stat().st_mtime_ns) for f in Path(path, f"event_date={day}").glob("*.parquet")}


def check(spark, stored, report) -> None:
    got = {(r["table_name"][:4], DAYS.index(str(r["event_date"]))): tuple(r)[2:] for r in report.collect()}
    assert got == {("feed", 0): (3, 1, 0, 2), ("feed", 1): (1, 1, 0, 0), ("feed", 2): (1, 0, 0, 1), ("feed", 3): (2, 1, 0, 1),
                   ("mess", 0): (3, 1, 1, 2), ("mess", 1): (1, 0, 0, 1), ("mess", 2): (1, 1, 0, 0)}
    feed, sent = (erasure.read_log(spark, path, name) for name, path in stored.items())
    assert sorted((r["user_id"], DAYS.index(str(r["event_date"]))) for r in feed.collect()) == [(2, 0), (2, 0), (2, 3), (3, 2)]
    assert sorted((r["user_id"], r["receiver_id"] or 0) for r in sent.collect()) == [(2, 0), (2, 0), (3, 2)]


def test_erases_only_the_account(spark, stored, tmp_path):
    before = files_of(stored["feed_actions"], DAYS[2]), files_of(stored["message_actions"], DAYS[1])
    for _ in range(2):  # calling again gives the same report
        check(spark, stored, erasure.erase_accounts(spark, stored, [1, 99, 1], str(tmp_path / "work")))
    assert before == (files_of(stored["feed_actions"], DAYS[2]), files_of(stored["message_actions"], DAYS[1]))
    everywhere = spark.read.option("recursiveFileLookup", True).schema("user_id long, receiver_id long").parquet(str(tmp_path / "*_actions"), str(tmp_path / "work" / "*" / "*_kept"))
    assert everywhere.where("user_id = 1 OR receiver_id = 1").count() == 0


@pytest.mark.parametrize("log", list(erasure.SCHEMAS))
def test_a_stop_while_rewriting_loses_nothing(spark, stored, tmp_path, monkeypatch, log):
    replace = erasure.replace_dates

    def stop(rows, path, emptied):
        if not path.endswith(log):
            return replace(rows, path, emptied)
        replace(rows.where(F.lit(False)), path, [dt.date(2025, 3, 5)])  # the old rows of a date are gone, its new ones not there yet
        raise ConnectionError

    monkeypatch.setattr(erasure, "replace_dates", stop)
    with pytest.raises(ConnectionError):
        erasure.erase_accounts(spark, stored, [1], str(tmp_path / "work"))
    monkeypatch.undo()
    check(spark, stored, erasure.erase_accounts(spark, stored, [1], str(tmp_path / "work")))


def test_stored_rows_are_not_dealt_out_again(spark, stored, tmp_path, monkeypatch):
    write, plans = erasure._write, []

    def noted(rows, path, overwrite):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, path, overwrite)

    monkeypatch.setattr(erasure, "_write", noted)
    check(spark, stored, erasure.erase_accounts(spark, stored, [1], str(tmp_path / "work")))
    assert len(plans) == 6 and not any("Exchange" in plan for plan in plans)
