"""Feed report and app report: KPIs, weekly segments, OS mix and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import DEFAULT_AS_OF, DEFAULT_START, utc_date, week_bounds
from feedlens.operators import kpis, retention, segments
from feedlens.plans import inputs
from feedlens.plans.concurrency import run_concurrently
from feedlens.session import new_staging_dir, remove_staging_dir
from feedlens.sources.tables import add_first_seen, read_chart, read_first_seen, run_key_of, write_chart, write_outbox

# --- feed report -----------------------------------------------------------


def feed_daily_kpis(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """D's DAU, views, likes and CTR."""
    return kpis.feed_daily_kpis(inputs.feed(spark, data_dir), as_of)


def feed_weekly_trend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed KPIs for each of the seven days ending D."""
    return kpis.feed_weekly_trend(inputs.feed(spark, data_dir), as_of)


def feed_digest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The morning text stating D's feed numbers."""
    return kpis.feed_digest(kpis.feed_daily_kpis(inputs.feed(spark, data_dir), as_of))


def feed_kpis_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed KPIs for every date of the log."""
    return kpis.feed_kpis_all_days(inputs.feed(spark, data_dir))


def feed_weekly_active_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             start=DEFAULT_START) -> DataFrame:
    """Daily and 7-day distinct feed users for each date from start+6 through D."""
    return kpis.feed_weekly_active_users(inputs.feed(spark, data_dir), as_of, start)


def message_kpis_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messenger senders, messages and receivers for every date of the log."""
    return kpis.message_kpis_all_days(inputs.messages(spark, data_dir))


def message_weekly_active_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                start=DEFAULT_START) -> DataFrame:
    """Daily and 7-day distinct message senders for each date from start+6 through D."""
    return kpis.weekly_active_users(inputs.messages(spark, data_dir), as_of, start)


def feed_report_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    warehouse: str | None = None) -> DataFrame:
    """Daily feed report: D's digest to the outbox and the 7-day trend as a chart table.

    Both outputs are keyed by the run's ``as_of``, so a rerun replaces them.
    Returns the trend rows as stored.
    """
    wh = inputs.warehouse_of(spark, data_dir, warehouse)
    run = run_key_of(as_of)
    feed = inputs.feed(spark, data_dir)
    digest = kpis.feed_digest(kpis.feed_daily_kpis(feed, as_of))
    write_outbox(
        digest.select(F.date_format("event_date", "yyyy-MM-dd").alias("key"), "text"),
        f"{wh}/outbox",
        "feed_report",
        run,
    )
    schema = write_chart(kpis.feed_weekly_trend(feed, as_of), f"{wh}/charts", "feed_weekly_trend", run)
    return read_chart(spark, f"{wh}/charts", "feed_weekly_trend", run, schema).select(
        "event_date", "dau", "views", "likes", "ctr"
    )


# --- weekly segments -------------------------------------------------------


def feed_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed activity of the week by day, OS and source."""
    return segments.feed_segments(inputs.feed(spark, data_dir), as_of=as_of)


def feed_segments_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly feed segments with rows weighted by the user's messages, as the original report."""
    feed, messages = inputs.logs(spark, data_dir)
    return segments.feed_segments(feed, messages, as_of, literal=True)


def message_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Messenger activity of the week by day, OS and source of the sender."""
    return segments.message_segments(inputs.messages(spark, data_dir), as_of=as_of)


def message_segments_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly message segments with rows weighted by the sender's feed rows."""
    feed, messages = inputs.logs(spark, data_dir)
    return segments.message_segments(messages, feed, as_of, literal=True)


def both_services_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed activity of the week's users who also sent a message that week."""
    return segments.both_services_segments(*inputs.logs(spark, data_dir), as_of)


def both_services_segments_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Both-services segments counted over (feed row, message row) pairs."""
    return segments.both_services_segments(*inputs.logs(spark, data_dir), as_of, literal=True)


def app_daily_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per date of the week with feed, messenger and combined measures."""
    return segments.app_daily_summary(*inputs.logs(spark, data_dir), as_of)


def app_daily_summary_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily app summary as sums of the literal weekly segments."""
    return segments.app_daily_summary(*inputs.logs(spark, data_dir), as_of, literal=True)


def os_breakdown(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed activity of the week by day and OS with event share and CTR."""
    return segments.os_breakdown(feed_segments(spark, data_dir, as_of))


def os_breakdown_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The OS breakdown from the literal feed segments."""
    return segments.os_breakdown(feed_segments_literal(spark, data_dir, as_of))


def os_pivot_events_pct(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """events_pct per day with Android and iOS side by side."""
    return segments.os_pivot(os_breakdown(spark, data_dir, as_of), "events_pct")


def os_pivot_dau(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """dau per day with Android and iOS side by side."""
    return segments.os_pivot(os_breakdown(spark, data_dir, as_of), "dau")


def os_pivot_ctr(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ctr per day with Android and iOS side by side."""
    return segments.os_pivot(os_breakdown(spark, data_dir, as_of), "ctr")


# --- cohorts and retention -------------------------------------------------


def user_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First feed date, first message date and the first of both, per user."""
    return retention.user_first_seen(*inputs.logs(spark, data_dir))


def update_first_seen(table: DataFrame, feed: DataFrame, messages: DataFrame, path: str) -> None:
    """Take the first dates in ``feed`` and ``messages``, rows of any days, into the ``table`` stored at ``path``."""
    add_first_seen(retention.earlier_first_dates(table, feed, messages), path)


def user_first_seen_incremental(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The stored table of first dates after taking in every date of both logs, one at a time.

    An update reads only its own date's rows: the logs are laid out by date first, in one pass, so
    that no update has to look for its rows in the whole logs. Dates may come in any order and more than once.
    """
    path = f"{inputs.warehouse_of(spark, data_dir, warehouse)}/user_first_seen"
    staging = new_staging_dir(spark, path + "_work")
    by_date = []
    for number, log in enumerate(inputs.logs(spark, data_dir)):
        rows = log.select("user_id", "time", utc_date("time").alias("event_date"))
        rows.write.partitionBy("event_date").parquet(f"{staging}/{number}")
        by_date.append(spark.read.schema(rows.schema).parquet(f"{staging}/{number}"))
    feed, messages = by_date
    dates = feed.select("event_date").union(messages.select("event_date")).distinct()
    for (day,) in sorted(dates.collect()):
        of_day = F.col("event_date") == F.lit(day)
        update_first_seen(read_first_seen(spark, path), feed.where(of_day), messages.where(of_day), path)
    remove_staging_dir(spark, staging)
    return read_first_seen(spark, path)


def cohorts_feed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly cohort counts of feed users by first active date in the week."""
    return retention.cohort_activity(inputs.feed(spark, data_dir), as_of, "window")


def cohorts_messages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly cohort counts of message senders by first active date in the week."""
    return retention.cohort_activity(inputs.messages(spark, data_dir), as_of, "window")


def cohorts_feed_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly cohort counts of feed users by first date ever."""
    return retention.cohort_activity(inputs.feed(spark, data_dir), as_of, "history")


def cohorts_messages_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly cohort counts of message senders by first date ever."""
    return retention.cohort_activity(inputs.messages(spark, data_dir), as_of, "history")


def retention_feed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention of each weekly cohort of feed users per source."""
    return retention.retention_rates(cohorts_feed(spark, data_dir, as_of))


def retention_messages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention of each weekly cohort of message senders per source."""
    return retention.retention_rates(cohorts_messages(spark, data_dir, as_of))


def retention_feed_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention of feed cohorts by first date ever."""
    return retention.retention_rates(cohorts_feed_history(spark, data_dir, as_of))


def retention_messages_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention of message-sender cohorts by first date ever."""
    return retention.retention_rates(cohorts_messages_history(spark, data_dir, as_of))


def retention_matrix_feed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort-by-date retention matrix of feed users per source."""
    return retention.retention_matrix(retention_feed(spark, data_dir, as_of), as_of)


def retention_matrix_messages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort-by-date retention matrix of message senders per source."""
    return retention.retention_matrix(retention_messages(spark, data_dir, as_of), as_of)


def retention_matrix_feed_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort-by-date retention matrix of feed users, cohorts by first date ever."""
    return retention.retention_matrix(retention_feed_history(spark, data_dir, as_of), as_of)


def retention_full_span(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        start=DEFAULT_START) -> DataFrame:
    """Day-by-day retention of every daily feed cohort from start through D."""
    return retention.retention_full_span(inputs.feed(spark, data_dir), as_of, start)


# --- app report job --------------------------------------------------------

SUMMARY_LINE = (
    "%s: feed DAU %d, views %d, likes %d, CTR %s; messenger DAU %d, messages %d, "
    "receivers %d; both services DAU %d"
)


def app_report_text(summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One outbox row: a greeting line and one summary line per date of the week."""
    first, last = week_bounds(as_of)
    ctr = F.when(F.col("ctr").isNotNull(), F.format_string("%.4f", "ctr")).otherwise(F.lit("n/a"))
    line = F.format_string(
        SUMMARY_LINE,
        F.date_format("event_date", "yyyy-MM-dd"),
        F.col("feed_dau"),
        F.col("views"),
        F.col("likes"),
        ctr,
        F.col("message_dau"),
        F.col("messages"),
        F.col("receivers"),
        F.col("both_dau"),
    )
    greeting = f"Good morning! App report for {first.isoformat()} to {last.isoformat()}."
    # At most seven lines (one per date of the week) are gathered here.
    lines = summary.agg(F.sort_array(F.collect_list(line)).alias("lines"))
    return lines.select(
        F.lit(run_key_of(as_of)).alias("key"),
        F.concat_ws("\n", F.lit(greeting), F.array_join("lines", "\n")).alias("text"),
    )


def app_report_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   warehouse: str | None = None) -> DataFrame:
    """Weekly app report: summary, OS mix and retention as chart tables, text to the outbox.

    All outputs are keyed by the run's ``as_of``; a rerun replaces its own rows.
    Returns the summary rows as stored.
    """
    wh = inputs.warehouse_of(spark, data_dir, warehouse)
    run, charts = run_key_of(as_of), f"{wh}/charts"
    feed, messages = inputs.logs(spark, data_dir)

    def summary_and_text():
        schema = write_chart(segments.app_daily_summary(feed, messages, as_of), charts, "app_daily_summary", run)
        stored = read_chart(spark, charts, "app_daily_summary", run, schema).drop("run_key")
        write_outbox(app_report_text(stored, as_of), f"{wh}/outbox", "app_report", run)
        return stored

    def os_mix():
        breakdown = segments.os_breakdown(segments.feed_segments(feed, as_of=as_of))
        schema = write_chart(breakdown, charts, "os_breakdown", run)
        stored = read_chart(spark, charts, "os_breakdown", run, schema).drop("run_key")
        run_concurrently(*[
            (lambda m=m: write_chart(segments.os_pivot(stored, m), charts, f"os_pivot_{m}", run))
            for m in ("events_pct", "dau", "ctr")
        ])

    def matrix(name, log):
        rates = retention.retention_rates(retention.cohort_activity(log, as_of, "window"))
        write_chart(retention.retention_matrix(rates, as_of), charts, f"retention_matrix_{name}", run)

    summary, _, _, _ = run_concurrently(
        summary_and_text,
        os_mix,
        lambda: matrix("feed", feed),
        lambda: matrix("messages", messages),
    )
    return summary

