"""DuckDB statements restating the weekly segment operators at their defaults.

The literal statements use the original report's row-level joins, so they
check the per-user weights of the Spark operators independently.
"""

from __future__ import annotations

from feedlens.operators.sql_fragments import D, FEED, MESSAGES, WEEK_START, ratio, round_even

_WEEK = f"""
fw AS (SELECT * FROM ({FEED}) WHERE d BETWEEN {WEEK_START} AND {D}),
mw AS (SELECT * FROM ({MESSAGES}) WHERE d BETWEEN {WEEK_START} AND {D})"""

_FEED_SEGMENTS = """
feed_seg AS (
  SELECT d AS event_date, os, source, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(COUNT(*) AS BIGINT) AS events
  FROM fw GROUP BY d, os, source)"""

# Feed rows left-joined to the user's message rows of the week, as the original report.
_FEED_SEGMENTS_LITERAL = """
feed_x AS (SELECT f.d, f.os, f.source, f.user_id, f.action FROM fw f LEFT JOIN mw m ON m.user_id = f.user_id),
feed_seg_lit AS (
  SELECT d AS event_date, os, source, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(COUNT(*) AS BIGINT) AS events
  FROM feed_x GROUP BY d, os, source)"""

_MESSAGE_SEGMENTS = """
msg_seg AS (
  SELECT d AS event_date, os, source, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(COUNT(DISTINCT receiver_id) AS BIGINT) AS receivers, CAST(COUNT(*) AS BIGINT) AS events
  FROM mw GROUP BY d, os, source)"""

# Message rows right-joined to the sender's feed rows of the week.
_MESSAGE_SEGMENTS_LITERAL = """
msg_x AS (SELECT m.d, m.os, m.source, m.user_id, m.receiver_id FROM fw f RIGHT JOIN mw m ON m.user_id = f.user_id),
msg_seg_lit AS (
  SELECT d AS event_date, os, source, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(COUNT(DISTINCT receiver_id) AS BIGINT) AS receivers, CAST(COUNT(*) AS BIGINT) AS events
  FROM msg_x GROUP BY d, os, source)"""

_BOTH = """
senders AS (SELECT DISTINCT user_id FROM mw),
both_seg AS (
  SELECT f.d AS event_date, f.os, f.source, CAST(COUNT(DISTINCT f.user_id) AS BIGINT) AS dau,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(COUNT(DISTINCT f.user_id) AS BIGINT) AS senders,
         CAST((SELECT COUNT(DISTINCT m.receiver_id) FROM mw m
               WHERE m.user_id IN (SELECT f2.user_id FROM fw f2 WHERE f2.d = f.d
                                   AND f2.os IS NOT DISTINCT FROM f.os
                                   AND f2.source IS NOT DISTINCT FROM f.source)) AS BIGINT) AS receivers,
         CAST(COUNT(*) AS BIGINT) AS events
  FROM fw f WHERE f.user_id IN (SELECT user_id FROM senders) GROUP BY f.d, f.os, f.source)"""

# Every (feed row, message row) pair of the same user.
_BOTH_LITERAL = """
pairs AS (SELECT f.d, f.os, f.source, f.user_id, f.action, m.user_id AS sender, m.receiver_id
          FROM fw f JOIN mw m ON m.user_id = f.user_id),
both_seg_lit AS (
  SELECT d AS event_date, os, source, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(COUNT(DISTINCT sender) AS BIGINT) AS senders,
         CAST(COUNT(DISTINCT receiver_id) AS BIGINT) AS receivers,
         CAST(COUNT(*) AS BIGINT) AS events
  FROM pairs GROUP BY d, os, source)"""

FEED_SEGMENTS_SQL = f"WITH {_WEEK}, {_FEED_SEGMENTS} SELECT * FROM feed_seg"
FEED_SEGMENTS_LITERAL_SQL = f"WITH {_WEEK}, {_FEED_SEGMENTS_LITERAL} SELECT * FROM feed_seg_lit"
MESSAGE_SEGMENTS_SQL = f"WITH {_WEEK}, {_MESSAGE_SEGMENTS} SELECT * FROM msg_seg"
MESSAGE_SEGMENTS_LITERAL_SQL = f"WITH {_WEEK}, {_MESSAGE_SEGMENTS_LITERAL} SELECT * FROM msg_seg_lit"
BOTH_SERVICES_SEGMENTS_SQL = f"""
WITH {_WEEK}, {_BOTH}
SELECT event_date, os, source, dau, views, likes, senders, receivers, events FROM both_seg
"""
BOTH_SERVICES_SEGMENTS_LITERAL_SQL = f"""
WITH {_WEEK}, {_BOTH_LITERAL}
SELECT event_date, os, source, dau, views, likes, senders, receivers, events FROM both_seg_lit
"""


def _summary(feed_part: str, msg_part: str, both_part: str) -> str:
    return f"""
dates AS (SELECT event_date FROM fd UNION SELECT event_date FROM md),
joined AS (
  SELECT dates.event_date,
         COALESCE(fd.feed_dau, 0) AS feed_dau, COALESCE(fd.views, 0) AS views,
         COALESCE(fd.likes, 0) AS likes, COALESCE(fd.feed_events, 0) AS feed_events,
         COALESCE(md.message_dau, 0) AS message_dau, COALESCE(md.messages, 0) AS messages,
         COALESCE(md.receivers, 0) AS receivers,
         COALESCE(bd.both_dau, 0) AS both_dau, COALESCE(bd.both_views, 0) AS both_views,
         COALESCE(bd.both_likes, 0) AS both_likes, COALESCE(bd.both_events, 0) AS both_events,
         COALESCE(bd.both_receivers, 0) AS both_receivers
  FROM dates LEFT JOIN fd USING (event_date) LEFT JOIN md USING (event_date)
  LEFT JOIN bd USING (event_date))
SELECT event_date,
       CAST(feed_dau AS BIGINT) AS feed_dau, CAST(views AS BIGINT) AS views,
       CAST(likes AS BIGINT) AS likes, CAST(feed_events AS BIGINT) AS feed_events,
       {round_even(ratio("likes", "views"), 4)} AS ctr,
       {round_even(ratio("feed_events", "feed_dau"), 2)} AS events_per_user,
       CAST(message_dau AS BIGINT) AS message_dau, CAST(messages AS BIGINT) AS messages,
       CAST(receivers AS BIGINT) AS receivers,
       {round_even(ratio("messages", "message_dau"), 2)} AS messages_per_user,
       {round_even(ratio("receivers", "message_dau"), 2)} AS receivers_per_user,
       CAST(both_dau AS BIGINT) AS both_dau, CAST(both_views AS BIGINT) AS both_views,
       CAST(both_likes AS BIGINT) AS both_likes, CAST(both_events AS BIGINT) AS both_events,
       CAST(both_receivers AS BIGINT) AS both_receivers
FROM joined"""


APP_DAILY_SUMMARY_SQL = f"""
WITH {_WEEK},
fd AS (SELECT d AS event_date, COUNT(DISTINCT user_id) AS feed_dau,
              COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(*) FILTER (WHERE action = 'like') AS likes, COUNT(*) AS feed_events
       FROM fw GROUP BY d),
md AS (SELECT d AS event_date, COUNT(DISTINCT user_id) AS message_dau, COUNT(*) AS messages,
              COUNT(DISTINCT receiver_id) AS receivers FROM mw GROUP BY d),
bf AS (SELECT * FROM fw WHERE user_id IN (SELECT user_id FROM mw)),
bd AS (SELECT d AS event_date, COUNT(DISTINCT user_id) AS both_dau,
              COUNT(*) FILTER (WHERE action = 'view') AS both_views,
              COUNT(*) FILTER (WHERE action = 'like') AS both_likes, COUNT(*) AS both_events,
              (SELECT COUNT(DISTINCT m.receiver_id) FROM mw m
               WHERE m.user_id IN (SELECT b2.user_id FROM bf b2 WHERE b2.d = bf.d)) AS both_receivers
       FROM bf GROUP BY d),
{_summary("", "", "")}
"""

APP_REPORT_JOB_SQL = APP_DAILY_SUMMARY_SQL

APP_DAILY_SUMMARY_LITERAL_SQL = f"""
WITH {_WEEK}, {_FEED_SEGMENTS_LITERAL}, {_MESSAGE_SEGMENTS_LITERAL}, {_BOTH_LITERAL},
fd AS (SELECT event_date, SUM(dau) AS feed_dau, SUM(views) AS views, SUM(likes) AS likes,
              SUM(events) AS feed_events FROM feed_seg_lit GROUP BY event_date),
md AS (SELECT event_date, SUM(dau) AS message_dau, SUM(events) AS messages, SUM(receivers) AS receivers
       FROM msg_seg_lit GROUP BY event_date),
bd AS (SELECT event_date, SUM(dau) AS both_dau, SUM(views) AS both_views, SUM(likes) AS both_likes,
              SUM(events) AS both_events, SUM(receivers) AS both_receivers
       FROM both_seg_lit GROUP BY event_date),
{_summary("", "", "")}
"""


def _os_breakdown(segments_cte: str) -> str:
    return f"""
per_os AS (SELECT event_date, os, SUM(dau) AS dau, SUM(events) AS events, SUM(views) AS views,
                  SUM(likes) AS likes FROM {segments_cte} GROUP BY event_date, os),
breakdown AS (
  SELECT event_date, os, CAST(dau AS BIGINT) AS dau, CAST(events AS BIGINT) AS events,
         CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
         CAST(SUM(events) OVER (PARTITION BY event_date) AS BIGINT) AS total_events,
         {round_even(ratio("events", "SUM(events) OVER (PARTITION BY event_date)"), 2)} AS events_pct,
         {round_even(ratio("likes", "views"), 4)} AS ctr
  FROM per_os)"""


OS_BREAKDOWN_SQL = f"WITH {_WEEK}, {_FEED_SEGMENTS}, {_os_breakdown('feed_seg')} SELECT * FROM breakdown"
OS_BREAKDOWN_LITERAL_SQL = (
    f"WITH {_WEEK}, {_FEED_SEGMENTS_LITERAL}, {_os_breakdown('feed_seg_lit')} SELECT * FROM breakdown"
)


def _os_pivot(measure: str) -> str:
    return f"""
WITH {_WEEK}, {_FEED_SEGMENTS}, {_os_breakdown('feed_seg')}
SELECT event_date,
       MAX({measure}) FILTER (WHERE os = 'Android') AS "Android",
       MAX({measure}) FILTER (WHERE os = 'iOS') AS "iOS"
FROM breakdown GROUP BY event_date
"""


OS_PIVOT_EVENTS_PCT_SQL = _os_pivot("events_pct")
OS_PIVOT_DAU_SQL = _os_pivot("dau")
OS_PIVOT_CTR_SQL = _os_pivot("ctr")
