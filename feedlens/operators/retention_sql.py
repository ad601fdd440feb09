"""DuckDB statements restating the cohort and retention operators at their defaults."""

from __future__ import annotations

from feedlens.operators.sql_fragments import D, FEED, MESSAGES, WEEK_START

USER_FIRST_SEEN_SQL = f"""
WITH ff AS (SELECT user_id, MIN(d) AS first_feed_date FROM ({FEED}) GROUP BY user_id),
fm AS (SELECT user_id, MIN(d) AS first_message_date FROM ({MESSAGES}) GROUP BY user_id)
SELECT COALESCE(ff.user_id, fm.user_id) AS user_id, first_feed_date, first_message_date,
       CASE WHEN first_feed_date IS NULL THEN first_message_date
            WHEN first_message_date IS NULL THEN first_feed_date
            ELSE LEAST(first_feed_date, first_message_date) END AS first_date
FROM ff FULL OUTER JOIN fm ON ff.user_id = fm.user_id
"""


def _cohorts(log: str, basis: str) -> str:
    if basis == "window":
        starts = f"SELECT user_id, MIN(d) AS start_date FROM wk GROUP BY user_id"
    else:
        starts = (
            f"SELECT user_id, MIN(d) AS start_date FROM ({log}) GROUP BY user_id "
            f"HAVING MIN(d) BETWEEN {WEEK_START} AND {D}"
        )
    return f"""
wk AS (SELECT * FROM ({log}) WHERE d BETWEEN {WEEK_START} AND {D}),
active AS (SELECT DISTINCT user_id, source, d AS event_date FROM wk),
starts AS ({starts}),
cohorts AS (SELECT s.start_date, a.event_date, a.source, CAST(COUNT(*) AS BIGINT) AS users
            FROM active a JOIN starts s ON s.user_id = a.user_id
            GROUP BY s.start_date, a.event_date, a.source)"""


_RETENTION = """
retention AS (
  SELECT source, start_date, event_date, users,
         CAST(ROW_NUMBER() OVER (PARTITION BY source, start_date ORDER BY event_date) - 1 AS INTEGER) AS period,
         CAST(event_date - start_date AS INTEGER) AS day_offset,
         CAST(FIRST(users) OVER (PARTITION BY source, start_date ORDER BY event_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS BIGINT) AS cohort_size
  FROM cohorts)"""

COHORTS_FEED_SQL = f"WITH {_cohorts(FEED, 'window')} SELECT * FROM cohorts"
COHORTS_MESSAGES_SQL = f"WITH {_cohorts(MESSAGES, 'window')} SELECT * FROM cohorts"
COHORTS_FEED_HISTORY_SQL = f"WITH {_cohorts(FEED, 'history')} SELECT * FROM cohorts"
COHORTS_MESSAGES_HISTORY_SQL = f"WITH {_cohorts(MESSAGES, 'history')} SELECT * FROM cohorts"


def _retention(log: str, basis: str) -> str:
    return f"""
WITH {_cohorts(log, basis)}, {_RETENTION}
SELECT *, CAST(users AS DOUBLE) / cohort_size AS retention FROM retention
"""


RETENTION_FEED_SQL = _retention(FEED, "window")
RETENTION_MESSAGES_SQL = _retention(MESSAGES, "window")
RETENTION_FEED_HISTORY_SQL = _retention(FEED, "history")
RETENTION_MESSAGES_HISTORY_SQL = _retention(MESSAGES, "history")

_DAYS = ["2025_03_23", "2025_03_24", "2025_03_25", "2025_03_26", "2025_03_27", "2025_03_28", "2025_03_29"]


def _matrix(log: str, basis: str = "window") -> str:
    cols = ", ".join(
        f"MAX(CAST(users AS DOUBLE) / cohort_size) FILTER (WHERE event_date = DATE '{d.replace('_', '-')}') "
        f"AS d_{d}"
        for d in _DAYS
    )
    return f"""
WITH {_cohorts(log, basis)}, {_RETENTION}
SELECT source, start_date, {cols} FROM retention GROUP BY source, start_date
"""


RETENTION_MATRIX_FEED_SQL = _matrix(FEED)
RETENTION_MATRIX_MESSAGES_SQL = _matrix(MESSAGES)
RETENTION_MATRIX_FEED_HISTORY_SQL = _matrix(FEED, "history")

RETENTION_FULL_SPAN_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, d FROM ({FEED}) WHERE d BETWEEN DATE '2025-03-03' AND {D}),
starts AS (SELECT user_id, MIN(d) AS start_date FROM ud GROUP BY user_id),
sizes AS (SELECT start_date, COUNT(*) AS cohort_size FROM starts GROUP BY start_date),
grid AS (SELECT start_date, cohort_size, CAST(k AS INTEGER) AS day_offset
         FROM sizes, range(0, ({D} - start_date) + 1) t(k)),
kept AS (SELECT s.start_date, CAST(ud.d - s.start_date AS INTEGER) AS day_offset, COUNT(*) AS retained
         FROM ud JOIN starts s USING (user_id) GROUP BY 1, 2)
SELECT g.start_date, g.day_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(k.retained, 0) AS BIGINT) AS retained,
       CAST(COALESCE(k.retained, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN kept k USING (start_date, day_offset)
"""
