"""Data-quality rules for the two logs: counts per rule and a quarantine of unusable feed rows.

Rules are plain column predicates evaluated in one pass. Exact repeats need the
rows grouped by all columns once; each group then contributes its size to every
rule it breaks (rules depend only on the row's values), so the whole check is
one shuffle and one global aggregation per table. The rows are dealt out before
they are grouped: few repeat, so grouping them where they are read would only
hold all rows of a file in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import SPAN_END, SPAN_START, parse_instant

TABLES = ("feed_actions", "message_actions")


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def row_rules(table: str, span_start=SPAN_START, span_end=SPAN_END) -> dict[str, Column]:
    """Rule name -> predicate that is true for rows breaking the rule ('repeat' aside)."""
    lo, hi = parse_instant(span_start), parse_instant(span_end)
    age, gender, src = F.col("age"), F.col("gender"), F.col("source")
    rules = {
        "time_outside_span": _flag((F.col("time") < F.lit(lo)) | (F.col("time") >= F.lit(hi))),
        "age_invalid": _flag(age.isNull() | (age <= 0) | (age > 100)),
        "gender_invalid": _flag(gender.isNull() | ~gender.isin(0, 1)),
        "os_missing": _flag(F.col("os").isNull()),
        "source_invalid": _flag(src.isNull() | ~src.isin("ads", "organic")),
    }
    if table == "feed_actions":
        action = F.col("action")
        rules["action_invalid"] = _flag(action.isNull() | ~action.isin("view", "like"))
    elif table == "message_actions":
        rules["receiver_missing"] = _flag(F.col("receiver_id").isNull())
        rules["self_message"] = _flag(F.col("receiver_id") == F.col("user_id"))
    else:
        raise ValueError(f"unknown table {table!r}; expected one of {TABLES}")
    return rules


def rule_counts(log: DataFrame, table: str, span_start=SPAN_START, span_end=SPAN_END) -> DataFrame:
    """One row per rule of ``table``: (table_name, rule, rows), zero counts included."""
    rules = row_rules(table, span_start, span_end)
    groups = log.repartition("user_id", "time").groupBy(*log.columns).agg(F.count("*").alias("_n"))
    flagged = groups.select("_n", *[cond.alias(name) for name, cond in rules.items()])
    totals = flagged.agg(
        (F.sum("_n") - F.count("*")).alias("repeat"),
        *[F.sum(F.when(F.col(name), F.col("_n")).otherwise(0)).alias(name) for name in rules],
    )
    names = ["repeat", *rules]
    long = totals.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    return long.unpivot([], names, "rule", "rows").select(
        F.lit(table).alias("table_name"), "rule", "rows"
    )


def log_validation(feed: DataFrame, messages: DataFrame, span_start=SPAN_START,
                   span_end=SPAN_END) -> DataFrame:
    """Offending rows per (table_name, rule) for both logs."""
    return rule_counts(feed, "feed_actions", span_start, span_end).unionByName(
        rule_counts(messages, "message_actions", span_start, span_end)
    )


QUARANTINE_RULES = ("action_invalid", "time_outside_span")


def feed_failures(feed: DataFrame, span_start=SPAN_START, span_end=SPAN_END) -> Column:
    """Array of the quarantine rules a feed row breaks (empty for a good row)."""
    rules = row_rules("feed_actions", span_start, span_end)
    return F.filter(
        F.array(*[F.when(rules[r], F.lit(r)) for r in QUARANTINE_RULES]), lambda x: x.isNotNull()
    )


def split_feed(feed: DataFrame, span_start=SPAN_START, span_end=SPAN_END) -> tuple[DataFrame, DataFrame]:
    """Good feed rows and quarantined rows (one row per broken rule, in column ``rule``)."""
    tagged = feed.withColumn("_failed", feed_failures(feed, span_start, span_end))
    good = tagged.where(F.size("_failed") == 0).drop("_failed")
    bad = tagged.where(F.size("_failed") > 0).select(*feed.columns, F.explode("_failed").alias("rule"))
    return good, bad
