"""DuckDB statements restating the feed KPI operators at their defaults."""

from __future__ import annotations

from feedlens.operators.sql_fragments import D, FEED, MESSAGES, WEEK_START, ratio, round_even

_DAILY = f"""
SELECT d AS event_date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM ({FEED}) f"""

FEED_DAILY_KPIS_SQL = f"""
SELECT event_date, dau, views, likes, {round_even(ratio("likes", "views"), 4)} AS ctr
FROM ({_DAILY} WHERE d = {D} GROUP BY d)
"""

FEED_WEEKLY_TREND_SQL = f"""
SELECT event_date, dau, views, likes, {ratio("likes", "views")} AS ctr
FROM ({_DAILY} WHERE d BETWEEN {WEEK_START} AND {D} GROUP BY d)
"""

FEED_REPORT_JOB_SQL = FEED_WEEKLY_TREND_SQL

FEED_KPIS_ALL_DAYS_SQL = f"""
SELECT event_date, dau, views, likes, {round_even(ratio("likes", "views"), 4)} AS ctr
FROM ({_DAILY} GROUP BY d)
"""

FEED_DIGEST_SQL = f"""
SELECT event_date,
       printf('Feed summary for %s: DAU %d, views %d, likes %d, CTR %s',
              strftime(event_date, '%Y-%m-%d'), dau, views, likes,
              CASE WHEN ctr IS NULL THEN 'n/a' ELSE printf('%.4f', ctr) END) AS text
FROM ({FEED_DAILY_KPIS_SQL})
"""

def _weekly_active_users(log: str) -> str:
    return f"""
WITH ud AS (SELECT DISTINCT user_id, d FROM ({log}) WHERE d BETWEEN DATE '2025-03-03' AND {D}),
cal AS (SELECT CAST(range AS DATE) AS event_date
        FROM range(DATE '2025-03-09', DATE '2025-03-30', INTERVAL 1 DAY))
SELECT event_date,
       CAST((SELECT COUNT(DISTINCT user_id) FROM ud WHERE ud.d = cal.event_date) AS BIGINT) AS dau,
       CAST((SELECT COUNT(DISTINCT user_id) FROM ud
             WHERE ud.d BETWEEN cal.event_date - 6 AND cal.event_date) AS BIGINT) AS wau
FROM cal
"""


FEED_WEEKLY_ACTIVE_USERS_SQL = _weekly_active_users(FEED)
MESSAGE_WEEKLY_ACTIVE_USERS_SQL = _weekly_active_users(MESSAGES)

MESSAGE_KPIS_ALL_DAYS_SQL = f"""
SELECT d AS event_date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS message_dau,
       CAST(COUNT(*) AS BIGINT) AS messages, CAST(COUNT(DISTINCT receiver_id) AS BIGINT) AS receivers,
       {round_even(ratio("COUNT(*)", "COUNT(DISTINCT user_id)"), 2)} AS messages_per_user
FROM ({MESSAGES}) m GROUP BY d
"""
