"""SQL building blocks for the DuckDB statements that restate the operators at their defaults.

The statements run over views named after the input tables. They compute each
result the direct way (row-level joins, correlated subqueries, window
functions), independently of how the Spark operators are planned, and serve
as the tests' second opinion. Defaults: as_of 2025-03-30 12:00:00 UTC, so D is
2025-03-29, the week 2025-03-23..2025-03-29 and the alert range 2025-03-29
00:00 to 2025-03-30 12:00.
"""

from __future__ import annotations

D = "DATE '2025-03-29'"
WEEK_START = "DATE '2025-03-23'"

# UTC timestamp and date of every row, as plain (zone-free) values.
FEED = (
    "SELECT *, timezone('UTC', time) AS ts, CAST(timezone('UTC', time) AS DATE) AS d "
    "FROM feed_actions"
)
MESSAGES = (
    "SELECT *, timezone('UTC', time) AS ts, CAST(timezone('UTC', time) AS DATE) AS d "
    "FROM message_actions"
)


def ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF({den}, 0))"


def round_even(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def age_band(col: str, other: str = "'unknown'") -> str:
    return (
        f"CASE WHEN {col} BETWEEN 1 AND 18 THEN '<=18' WHEN {col} BETWEEN 19 AND 25 THEN '18-25' "
        f"WHEN {col} BETWEEN 26 AND 35 THEN '25-35' WHEN {col} BETWEEN 36 AND 45 THEN '35-45' "
        f"WHEN {col} BETWEEN 46 AND 55 THEN '45-55' WHEN {col} BETWEEN 56 AND 100 THEN '55+' "
        f"ELSE {other} END"
    )


COUNTERS = "views, likes, messages_received, messages_sent, users_received, users_sent"


def sum_counters(prefix: str = "") -> str:
    return ", ".join(
        f"CAST(SUM({prefix}{c}) AS BIGINT) AS {c}"
        for c in ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
    )
