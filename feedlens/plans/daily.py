"""Daily activity jobs: per-user counters, slices and the date-partitioned slice table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, DEFAULT_START, parse_date, report_day
from feedlens.operators import activity, quality
from feedlens.plans import inputs
from feedlens.session import path_exists
from feedlens.sources.tables import (
    append_slice_rows,
    create_slice_table,
    read_loaded_slices,
    read_slice_table,
    replace_slice_days,
    write_loaded_slices,
    write_slice_days,
    write_slice_table,
)


def user_feed_activity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Views and likes on D per user and attribute combination."""
    return activity.user_feed_activity(inputs.feed(spark, data_dir), as_of)


def user_message_activity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Messages and distinct contacts sent and received on D, per user."""
    return activity.user_message_activity(inputs.messages(spark, data_dir), as_of)


def user_message_activity_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """D's message counters as the original job computes them."""
    return activity.user_message_activity_literal(inputs.messages(spark, data_dir), as_of)


def user_daily_profile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per user active on D with attributes, age band and six counters."""
    return activity.user_daily_profile(*inputs.logs(spark, data_dir), as_of)


def user_daily_profile_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """D's user profile as the original job's five-key outer match builds it."""
    return activity.user_daily_profile_literal(*inputs.logs(spark, data_dir), as_of)


def _profile(spark, data_dir, as_of):
    return activity.user_daily_profile(*inputs.logs(spark, data_dir), as_of)


def slice_gender(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """D's counters summed by gender."""
    return activity.dimension_slice(_profile(spark, data_dir, as_of), "gender", as_of)


def slice_age(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """D's counters summed by age band, empty bands as zero rows."""
    return activity.dimension_slice(_profile(spark, data_dir, as_of), "age", as_of)


def slice_os(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """D's counters summed by operating system."""
    return activity.dimension_slice(_profile(spark, data_dir, as_of), "os", as_of)


def daily_slices(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All three slices of D in one long table."""
    return activity.daily_slices(_profile(spark, data_dir, as_of), as_of)


def daily_slices_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """D's slices exactly as the original job computes them."""
    profile = activity.user_daily_profile_literal(*inputs.logs(spark, data_dir), as_of)
    return activity.daily_slices(profile, as_of, literal=True)


def slice_totals_check(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether D's gender, age and OS slices add up to the same totals."""
    return activity.slice_totals_check(daily_slices(spark, data_dir, as_of))


def daily_activity_etl(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       warehouse: str | None = None, mode: str = "overwrite") -> DataFrame:
    """The daily job: D's slices written over D's partition of the slice table.

    Both logs are checked against their schemas on read; the table is created
    if absent; only D's partition is replaced, so a rerun for the same
    ``as_of`` leaves the table unchanged. ``mode="append"`` adds the rows
    instead, as a plain appending load would (a rerun then repeats them).
    Returns D's rows as read back.
    """
    table = f"{inputs.warehouse_of(spark, data_dir, warehouse)}/slice_table"
    d = report_day(as_of)
    run_slice_days(spark, data_dir, table, d, d, mode)
    return read_slice_table(spark, table).where(F.col("event_date") == F.lit(d))


def run_slice_days(spark: SparkSession, data_dir: str, table: str, first: dt.date, last: dt.date,
                   mode: str = "overwrite") -> None:
    """Compute the slices of ``first``..``last`` in one job and write their partitions.

    ``mode`` is "overwrite" (replace those dates' partitions) or "append". The
    partitioned write creates the table when it is absent.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    feed, messages = inputs.logs(spark, data_dir)
    profile = activity.user_daily_profiles(feed, messages, first, last)
    slices = activity.slices_for_dates(profile, first, last)
    if mode == "append":
        append_slice_rows(slices, table)
    else:
        write_slice_days(slices, table)


def finished_dates(spark: SparkSession, table: str) -> set[dt.date]:
    """Dates that :func:`mark_finished` noted for a slice table.

    A partition's presence says too little: on storage that renames by copying,
    a stop can leave half of it.
    """
    if not path_exists(spark, f"{table}_finished"):
        return set()
    noted = spark.read.schema("event_date date").parquet(f"{table}_finished")
    return {row["event_date"] for row in noted.distinct().collect()}


def mark_finished(spark: SparkSession, table: str, first: dt.date, last: dt.date) -> None:
    """Note that the partitions of ``first``..``last`` are complete."""
    dates = spark.range(0, 1, 1, 1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("event_date"))
    dates.write.mode("append").parquet(f"{table}_finished")


def _runs(dates: list[dt.date], max_days: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive runs of ``dates``, each at most ``max_days`` long."""
    runs: list[tuple[dt.date, dt.date]] = []
    for d in sorted(dates):
        if runs and (d - runs[-1][1]).days == 1 and (d - runs[-1][0]).days < max_days:
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def activity_backfill(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start=DEFAULT_START,
                      warehouse: str | None = None, days_per_job: int = 7) -> DataFrame:
    """Run the daily slice job for every date from ``start`` through D, resumably.

    Dates noted as finished are skipped; the others are computed
    in runs of up to ``days_per_job`` consecutive dates, each run one Spark job
    that scans only its own dates and commits one partition per date. A stop
    loses at most the run in flight, which the next start redoes; no finished
    date is written again.
    """
    table = f"{inputs.warehouse_of(spark, data_dir, warehouse)}/activity_backfill"
    first, last = parse_date(start), report_day(as_of)
    done = finished_dates(spark, table)
    todo = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for lo, hi in _runs([d for d in todo if d not in done], days_per_job):
        run_slice_days(spark, data_dir, table, lo, hi)
        mark_finished(spark, table, lo, hi)
    create_slice_table(spark, table)
    return read_slice_table(spark, table).where(
        F.col("event_date").between(F.lit(first), F.lit(last))
    )


def upsert_slices(spark: SparkSession, table: str, new_rows: DataFrame) -> None:
    """Merge slice rows into a slice table keyed by (event_date, dimension, dimension_value).

    Stored rows sharing a key with a new row are dropped, however many copies
    there were; all other stored rows are kept as they are, repeats included.
    Only the partitions of the new rows' dates are rewritten.
    """
    keys = ["event_date", "dimension", "dimension_value"]
    new_dates = new_rows.select("event_date").distinct()
    stored = read_slice_table(spark, table).join(new_dates, "event_date", "left_semi")
    kept = stored.join(new_rows.select(*keys), keys, "left_anti")
    replace_slice_days(spark, kept.unionByName(new_rows.select(*stored.columns)), table)


def slice_table_upsert(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       warehouse: str | None = None) -> DataFrame:
    """Merge D's slices into a copy of ``slice_history``, taken anew in every run; returns the whole table.

    D's slices are stored before the merge, which reads them more than once.
    """
    table = f"{inputs.warehouse_of(spark, data_dir, warehouse)}/slice_table_merged"
    write_slice_table(inputs.slice_history(spark, data_dir), table)
    write_slice_table(activity.daily_slices(_profile(spark, data_dir, as_of), as_of), f"{table}_day")
    upsert_slices(spark, table, read_slice_table(spark, f"{table}_day"))
    return read_slice_table(spark, table)


def repair_slice_table(spark: SparkSession, table: str) -> None:
    """Rewrite a slice table in place with each distinct stored row once."""
    replace_slice_days(spark, read_slice_table(spark, table).distinct(), table)


def slice_history_repair(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Remove repeated loads from (a stored copy of) ``slice_history``; returns the table."""
    table = f"{inputs.warehouse_of(spark, data_dir, warehouse)}/slice_history_repaired"
    write_slice_table(inputs.slice_history(spark, data_dir), table)
    repair_slice_table(spark, table)
    return read_slice_table(spark, table)


def log_validation(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Offending rows per rule for both logs; unusable feed rows go to a quarantine table."""
    feed, messages = inputs.logs(spark, data_dir)
    _, bad = quality.split_feed(feed)
    quarantine = f"{inputs.warehouse_of(spark, data_dir, warehouse)}/quarantine/feed_actions"
    bad.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("rule").parquet(quarantine)
    return quality.log_validation(feed, messages)


def slice_table_from_loads(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the slice table from a record of repeated and broken-off loads; every slice shows its latest load."""
    table = f"{inputs.warehouse_of(spark, data_dir, warehouse)}/slice_table_rebuilt"
    write_loaded_slices(activity.latest_loads(inputs.slice_loads(spark, data_dir)), table)
    return read_loaded_slices(spark, table)
