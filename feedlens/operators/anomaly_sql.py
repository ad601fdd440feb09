"""DuckDB statements restating the quarter-hourly metrics and detector at their defaults.

Rolling frames are written as range self-joins over row positions, with n and a
taken per metric from ``alert_rules``.
"""

from __future__ import annotations

from feedlens.operators.sql_fragments import FEED, MESSAGES, ratio, round_even

ALERT_START = "TIMESTAMP '2025-03-29 00:00:00'"
ALERT_END = "TIMESTAMP '2025-03-30 12:00:00'"
LAST_BUCKET = "TIMESTAMP '2025-03-30 11:45:00'"
SPAN_START = "TIMESTAMP '2025-03-03 00:00:00'"
SPAN_END = "TIMESTAMP '2025-03-31 00:00:00'"


def _bucket_counts(lo: str, hi: str) -> str:
    return f"""
fb AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, COUNT(DISTINCT user_id) AS users_action,
              COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(*) FILTER (WHERE action = 'like') AS likes
       FROM ({FEED}) WHERE ts >= {lo} AND ts < {hi} GROUP BY 1),
mb AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, COUNT(DISTINCT user_id) AS users_mess,
              COUNT(*) AS messages
       FROM ({MESSAGES}) WHERE ts >= {lo} AND ts < {hi} GROUP BY 1)"""


_LABELS = f"""
SELECT bucket, CAST(bucket AS DATE) AS date, strftime(bucket, '%H:%M') AS hm,
       CAST(users_action AS BIGINT) AS users_action, CAST(views AS BIGINT) AS views,
       CAST(likes AS BIGINT) AS likes, {round_even(ratio("likes", "views"), 2)} AS ctr,
       CAST(users_mess AS BIGINT) AS users_mess, CAST(messages AS BIGINT) AS messages"""


def _grid_metrics(lo: str, hi: str, grid_end: str | None = None) -> str:
    """CTEs ending in ``bm``: the zero-filled metrics of every bucket of lo..hi."""
    end = grid_end or hi
    return f"""
{_bucket_counts(lo, hi)},
grid AS (SELECT range AS bucket FROM range({lo}, {end}, INTERVAL 15 MINUTE)),
bm AS ({_LABELS} FROM (
  SELECT g.bucket, COALESCE(fb.users_action, 0) AS users_action, COALESCE(fb.views, 0) AS views,
         COALESCE(fb.likes, 0) AS likes, COALESCE(mb.users_mess, 0) AS users_mess,
         COALESCE(mb.messages, 0) AS messages
  FROM grid g LEFT JOIN fb USING (bucket) LEFT JOIN mb USING (bucket)))"""


BUCKET_METRICS_SQL = f"WITH {_grid_metrics(ALERT_START, ALERT_END)} SELECT * FROM bm"

BUCKET_METRICS_LITERAL_SQL = f"""
WITH {_bucket_counts(ALERT_START, ALERT_END)}
{_LABELS} FROM fb JOIN mb USING (bucket)
"""

_SERIES = """
series AS (
  SELECT metric, bucket, value FROM (
    SELECT bucket, CAST(users_action AS DOUBLE) AS users_action, CAST(views AS DOUBLE) AS views,
           CAST(likes AS DOUBLE) AS likes, ctr, CAST(users_mess AS DOUBLE) AS users_mess,
           CAST(messages AS DOUBLE) AS messages FROM bm)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (users_action, views, likes, ctr, users_mess, messages)))"""

METRIC_SERIES_SQL = f"WITH {_grid_metrics(ALERT_START, ALERT_END)}, {_SERIES} SELECT * FROM series"


def _bands(centred: bool) -> str:
    """CTEs over ``series`` ending in ``scored`` with q25, q75, iqr, low, up per row."""
    upper = "t.i + (CAST(CEIL(t.n / 2.0) AS INTEGER) - 1)" if centred else "t.i"
    return f"""
pos AS (SELECT s.metric, s.bucket, s.value, r.fence_multiplier AS a, r.window_rows AS n,
               ROW_NUMBER() OVER (PARTITION BY s.metric ORDER BY s.bucket) AS i
        FROM series s JOIN alert_rules r USING (metric)),
q AS (SELECT p.metric, p.i, COUNT(h.value) AS cnt, quantile_cont(h.value, 0.25) AS p25,
             quantile_cont(h.value, 0.75) AS p75
      FROM pos p LEFT JOIN pos h ON h.metric = p.metric AND h.i BETWEEN p.i - p.n AND p.i - 1
      GROUP BY p.metric, p.i),
fences AS (
  SELECT p.*, CASE WHEN q.cnt = p.n THEN q.p25 END AS q25, CASE WHEN q.cnt = p.n THEN q.p75 END AS q75
  FROM pos p JOIN q USING (metric, i)),
raw AS (SELECT *, q75 - q25 AS iqr, q75 + a * (q75 - q25) AS up_raw, q25 - a * (q75 - q25) AS low_raw
        FROM fences),
scored AS (
  SELECT t.metric, t.bucket, t.value, t.q25, t.q75, t.iqr, AVG(s.low_raw) AS low, AVG(s.up_raw) AS up
  FROM raw t LEFT JOIN raw s ON s.metric = t.metric AND s.i BETWEEN t.i - (t.n // 2) AND {upper}
  GROUP BY t.metric, t.bucket, t.value, t.q25, t.q75, t.iqr)"""


_FLAGS = """
flags AS (
  SELECT metric, bucket, value, low, up,
         CAST(CASE WHEN value IS NOT NULL AND low IS NOT NULL AND up IS NOT NULL
                    AND (value < ROUND(low, 9) OR value > ROUND(up, 9)) THEN 1 ELSE 0 END AS INTEGER) AS is_alert,
         LAG(value) OVER (PARTITION BY metric ORDER BY bucket) AS prev
  FROM scored),
alerts AS (
  SELECT metric, bucket, value, low, up,
         CASE WHEN prev IS NOT NULL AND prev <> 0 THEN ABS(1 - value / prev) END AS deviation
  FROM flags WHERE is_alert = 1)"""

_TEXT = """
SELECT metric, bucket, value, deviation,
       printf('Metric %s:' || chr(10) || 'current value - %s' || chr(10) || 'deviation from previous value - %s%%',
              metric, printf('%.2f', value),
              CASE WHEN deviation IS NULL THEN 'n/a' ELSE printf('%.2f', deviation * 100) END) AS text
FROM alerts"""

_ALERT_RANGE = f"{_grid_metrics(ALERT_START, ALERT_END)}, {_SERIES}"

IQR_BANDS_SQL = f"""
WITH {_ALERT_RANGE}, {_bands(True)}
SELECT metric, bucket, value, q25, q75, iqr, low, up FROM scored
"""

ANOMALY_FLAGS_SQL = f"""
WITH {_ALERT_RANGE}, {_bands(False)}, {_FLAGS}
SELECT metric, bucket, value, low, up, is_alert FROM flags
"""

ANOMALY_FLAGS_LATEST_SQL = f"""
WITH {_ALERT_RANGE}, {_bands(False)}, {_FLAGS}
SELECT metric, bucket, value, low, up, is_alert FROM flags WHERE bucket = {LAST_BUCKET}
"""

ALERT_MESSAGES_SQL = f"WITH {_ALERT_RANGE}, {_bands(False)}, {_FLAGS} {_TEXT}"

ALERT_CHECK_JOB_SQL = f"""
WITH {_ALERT_RANGE}, {_bands(False)}, {_FLAGS}
SELECT * FROM ({_TEXT}) WHERE bucket = {LAST_BUCKET}
"""

ALERT_BACKTEST_SQL = f"""
WITH {_grid_metrics(SPAN_START, SPAN_END)}, {_SERIES}, {_bands(False)}, {_FLAGS}
SELECT metric, bucket, value, low, up, deviation FROM alerts
"""

BUCKET_METRICS_STREAM_SQL = f"""
WITH {_bucket_counts(SPAN_START, SPAN_END)}
SELECT bucket, CAST(COALESCE(users_action, 0) AS BIGINT) AS users_action,
       CAST(COALESCE(views, 0) AS BIGINT) AS views, CAST(COALESCE(likes, 0) AS BIGINT) AS likes,
       {round_even(ratio("COALESCE(likes, 0)", "COALESCE(views, 0)"), 2)} AS ctr,
       CAST(COALESCE(users_mess, 0) AS BIGINT) AS users_mess,
       CAST(COALESCE(messages, 0) AS BIGINT) AS messages
FROM fb FULL OUTER JOIN mb USING (bucket)
"""

_STREAM_END = f"""(SELECT MAX(bucket) + INTERVAL 15 MINUTE FROM (
  SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS bucket FROM ({FEED}) WHERE ts >= {SPAN_START} AND ts < {SPAN_END}
  UNION ALL
  SELECT time_bucket(INTERVAL 15 MINUTE, ts) FROM ({MESSAGES}) WHERE ts >= {SPAN_START} AND ts < {SPAN_END}))"""

ALERT_STREAM_SQL = f"""
WITH {_grid_metrics(SPAN_START, SPAN_END, _STREAM_END)}, {_SERIES}, {_bands(False)}, {_FLAGS} {_TEXT}
"""

LOG_INGEST_STREAM_SQL = f"""
SELECT user_id, post_id, action, time, gender, age, country, city, os, source,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM feed_actions
WHERE action IN ('view', 'like')
  AND time >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND time < TIMESTAMPTZ '2025-03-31 00:00:00+00'
"""

ALERT_RULE_TUNING_SQL = f"""
WITH {_grid_metrics(SPAN_START, SPAN_END)}, {_SERIES.replace("series AS", "plain AS")},
series AS (SELECT p.metric || '@' || n || '@' || (a / 2.0)::DOUBLE AS metric, bucket, value FROM plain p, range(3, 9) w(n), range(3, 17) f(a)),
rules AS (SELECT DISTINCT metric, split_part(metric, '@', 3)::DOUBLE AS fence_multiplier, split_part(metric, '@', 2)::INTEGER AS window_rows
          FROM series), {_bands(False).replace("JOIN alert_rules r", "JOIN rules r")}, {_FLAGS}
SELECT split_part(metric, '@', 1) AS metric, split_part(metric, '@', 2)::INTEGER AS window_rows, split_part(metric, '@', 3)::DOUBLE AS fence_multiplier,
       COUNT(*) FILTER (WHERE value IS NOT NULL AND low IS NOT NULL AND up IS NOT NULL) AS scored, CAST(SUM(is_alert) AS BIGINT) AS alerts
FROM flags GROUP BY ALL
"""

_SEGMENT_ROWS = f"""
acts AS (
  SELECT struct_pack(os := os, source := source) AS seg, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, user_id, action FROM ({FEED})
  WHERE ts >= {ALERT_START} AND ts < {ALERT_END}
  UNION ALL SELECT struct_pack(os := os, source := source), time_bucket(INTERVAL 15 MINUTE, ts), user_id, 'message sent' FROM ({MESSAGES})
  WHERE ts >= {ALERT_START} AND ts < {ALERT_END}),
segs AS (SELECT seg, ROW_NUMBER() OVER () AS sid FROM (SELECT DISTINCT seg FROM acts)),
grid AS (SELECT sid, range AS bucket FROM segs, range({ALERT_START}, {ALERT_END}, INTERVAL 15 MINUTE)),
counted AS (
  SELECT sid, bucket, COUNT(DISTINCT user_id) FILTER (WHERE action IS DISTINCT FROM 'message sent') AS users_action,
         COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes,
         COUNT(DISTINCT user_id) FILTER (WHERE action = 'message sent') AS users_mess, COUNT(*) FILTER (WHERE action = 'message sent') AS messages
  FROM acts JOIN segs ON acts.seg IS NOT DISTINCT FROM segs.seg GROUP BY ALL),
wide AS (
  SELECT sid, bucket, COALESCE(users_action, 0)::DOUBLE AS users_action, COALESCE(views, 0)::DOUBLE AS views, COALESCE(likes, 0)::DOUBLE AS likes,
         {round_even(ratio("likes", "views"), 2)} AS ctr, COALESCE(users_mess, 0)::DOUBLE AS users_mess, COALESCE(messages, 0)::DOUBLE AS messages
  FROM grid LEFT JOIN counted USING (sid, bucket)),
plain AS (SELECT sid, metric, bucket, value FROM wide
          UNPIVOT INCLUDE NULLS (value FOR metric IN (users_action, views, likes, ctr, users_mess, messages))),
series AS (SELECT metric || '@' || sid AS metric, bucket, value FROM plain)"""

SEGMENT_BUCKET_ALERTS_SQL = f"""
WITH {_SEGMENT_ROWS},
rules AS (SELECT metric || '@' || sid AS metric, fence_multiplier, window_rows FROM alert_rules, segs),
{_bands(False).replace("JOIN alert_rules r", "JOIN rules r")}, {_FLAGS}
SELECT split_part(metric, '@', 1) AS metric, seg.os AS os, seg.source AS source, bucket, value, low, up, deviation
FROM alerts JOIN segs ON sid = split_part(metric, '@', 2)::BIGINT
"""
