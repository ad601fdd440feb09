"""How people use the app: visits, first weeks, growth, reach, attributes over time and what moved the numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions import DEFAULT_AS_OF, DEFAULT_START, SPAN_END, SPAN_START
from feedlens.operators import activation, drivers, growth, posts, profiles, reach, sessions
from feedlens.plans import inputs
from feedlens.sources.tables import write_derived


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user: feed actions and sent messages with pauses of at most 30 minutes."""
    return sessions.app_sessions(*inputs.logs(spark, data_dir))


def growth_accounting(spark: SparkSession, data_dir: str, start=DEFAULT_START, as_of=SPAN_END) -> DataFrame:
    """Per week and service: active users, new, retained, returned and lost ones."""
    return growth.growth_accounting(*inputs.logs(spark, data_dir), start, as_of)


def post_week_ranking(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The week's posts ranked by the people they reached, with their rank a week before."""
    return posts.post_week_ranking(inputs.feed(spark, data_dir), as_of)


def kpi_change_drivers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which user groups moved views, likes and messages against the same weekday a week before."""
    return drivers.kpi_change_drivers(*inputs.logs(spark, data_dir), as_of)


def activation_funnel(spark: SparkSession, data_dir: str, start=DEFAULT_START, as_of=SPAN_END) -> DataFrame:
    """Per joining date and source: new users who came to view, like and write within a week."""
    return activation.activation_funnel(*inputs.logs(spark, data_dir), start, as_of)


def user_profile_history(spark: SparkSession, data_dir: str, start=SPAN_START, end=SPAN_END, warehouse: str | None = None) -> DataFrame:
    """The stored history of every user's attributes, written anew by each run."""
    history = profiles.user_profile_history(*inputs.logs(spark, data_dir), start, end)
    return write_derived(history, f"{inputs.warehouse_of(spark, data_dir, warehouse)}/user_profile_history")


def reach_any_period(spark: SparkSession, data_dir: str, start=DEFAULT_START, as_of=SPAN_END, warehouse: str | None = None) -> DataFrame:
    """Different users of feed, messenger and app in every period, from the stored sketches of each date alone."""
    daily = reach.daily_reach(*inputs.logs(spark, data_dir), start, as_of)
    stored = write_derived(daily, f"{inputs.warehouse_of(spark, data_dir, warehouse)}/daily_reach")
    return reach.reach_of_periods(stored, start, as_of)
