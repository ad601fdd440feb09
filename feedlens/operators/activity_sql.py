"""DuckDB statements restating the daily activity operators at their defaults."""

from __future__ import annotations

from feedlens.operators.sql_fragments import D, FEED, MESSAGES, age_band, sum_counters

_DAY = f"""
f AS (SELECT * FROM ({FEED}) WHERE d = {D}),
m AS (SELECT * FROM ({MESSAGES}) WHERE d = {D})"""


def _latest(attr: str, rows: str) -> str:
    """Per user: the attribute on the latest row where it is non-null, ties to the greatest."""
    return f"""
pick_{attr} AS (
  SELECT user_id AS u, MAX({attr}) AS {attr} FROM (
    SELECT user_id, {attr}, ts, MAX(ts) OVER (PARTITION BY user_id) AS mt
    FROM {rows} WHERE {attr} IS NOT NULL) WHERE ts = mt GROUP BY user_id)"""


USER_FEED_ACTIVITY_SQL = f"""
WITH {_DAY}
SELECT {D} AS event_date, user_id, os, gender, age,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM f GROUP BY user_id, os, gender, age
"""

_MESSAGE_COUNTERS = """
sent AS (SELECT user_id AS u, COUNT(*) AS ms, COUNT(DISTINCT receiver_id) AS us FROM m GROUP BY user_id),
recv AS (SELECT receiver_id AS u, COUNT(*) AS mr, COUNT(DISTINCT user_id) AS ur
         FROM m WHERE receiver_id IS NOT NULL GROUP BY receiver_id)"""

USER_MESSAGE_ACTIVITY_SQL = f"""
WITH {_DAY},
users AS (SELECT user_id AS u FROM m UNION SELECT receiver_id FROM m WHERE receiver_id IS NOT NULL),
{_MESSAGE_COUNTERS},
{_latest("os", "m")}, {_latest("gender", "m")}, {_latest("age", "m")}
SELECT {D} AS event_date, users.u AS user_id, pick_os.os, pick_gender.gender, pick_age.age,
       CAST(COALESCE(sent.ms, 0) AS BIGINT) AS messages_sent,
       CAST(COALESCE(sent.us, 0) AS BIGINT) AS users_sent,
       CAST(COALESCE(recv.mr, 0) AS BIGINT) AS messages_received,
       CAST(COALESCE(recv.ur, 0) AS BIGINT) AS users_received
FROM users
LEFT JOIN sent ON sent.u = users.u LEFT JOIN recv ON recv.u = users.u
LEFT JOIN pick_os ON pick_os.u = users.u LEFT JOIN pick_gender ON pick_gender.u = users.u
LEFT JOIN pick_age ON pick_age.u = users.u
"""

_LITERAL_MESSAGES = f"""
{_DAY},
g AS (SELECT DISTINCT user_id, receiver_id, os, gender, age FROM m),
by_sender AS (SELECT user_id AS u, COUNT(receiver_id) AS mr, COUNT(DISTINCT receiver_id) AS ur FROM g GROUP BY user_id),
by_receiver AS (SELECT receiver_id AS u, COUNT(*) AS ms, COUNT(DISTINCT user_id) AS us
                FROM g WHERE receiver_id IS NOT NULL GROUP BY receiver_id),
combos AS (SELECT DISTINCT user_id, os, gender, age FROM g),
uml AS (
  SELECT {D} AS event_date, c.user_id, c.os, c.gender, c.age,
         CAST(s.mr AS BIGINT) AS messages_received, CAST(COALESCE(r.ms, 0) AS BIGINT) AS messages_sent,
         CAST(s.ur AS BIGINT) AS users_received, CAST(COALESCE(r.us, 0) AS BIGINT) AS users_sent
  FROM combos c JOIN by_sender s ON s.u = c.user_id LEFT JOIN by_receiver r ON r.u = c.user_id)"""

USER_MESSAGE_ACTIVITY_LITERAL_SQL = f"""
WITH {_LITERAL_MESSAGES}
SELECT * FROM uml
"""

def _latest_daily(attr: str, rows: str) -> str:
    """Per (date, user): the attribute on the latest row where it is non-null, ties to the greatest."""
    return f"""
pick_{attr} AS (
  SELECT d, user_id AS u, MAX({attr}) AS {attr} FROM (
    SELECT d, user_id, {attr}, ts, MAX(ts) OVER (PARTITION BY d, user_id) AS mt
    FROM {rows} WHERE {attr} IS NOT NULL) WHERE ts = mt GROUP BY d, user_id)"""


def _profile(lo: str, hi: str) -> str:
    """CTEs ending in ``profile``: one row per (event_date, user) active on a date of lo..hi."""
    return f"""
f AS (SELECT * FROM ({FEED}) WHERE d BETWEEN {lo} AND {hi}),
m AS (SELECT * FROM ({MESSAGES}) WHERE d BETWEEN {lo} AND {hi}),
users AS (SELECT d, user_id AS u FROM f UNION SELECT d, user_id FROM m
          UNION SELECT d, receiver_id FROM m WHERE receiver_id IS NOT NULL),
acts AS (SELECT d, user_id, ts, os, gender, age FROM f
         UNION ALL SELECT d, user_id, ts, os, gender, age FROM m),
fv AS (SELECT d, user_id AS u, COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(*) FILTER (WHERE action = 'like') AS likes FROM f GROUP BY d, user_id),
sent AS (SELECT d, user_id AS u, COUNT(*) AS ms, COUNT(DISTINCT receiver_id) AS us FROM m GROUP BY d, user_id),
recv AS (SELECT d, receiver_id AS u, COUNT(*) AS mr, COUNT(DISTINCT user_id) AS ur
         FROM m WHERE receiver_id IS NOT NULL GROUP BY d, receiver_id),
{_latest_daily("os", "acts")}, {_latest_daily("gender", "acts")}, {_latest_daily("age", "acts")},
profile AS (
  SELECT users.d AS event_date, users.u AS user_id, pick_os.os, pick_gender.gender,
         {age_band("pick_age.age")} AS age_group,
         CAST(COALESCE(fv.views, 0) AS BIGINT) AS views, CAST(COALESCE(fv.likes, 0) AS BIGINT) AS likes,
         CAST(COALESCE(recv.mr, 0) AS BIGINT) AS messages_received,
         CAST(COALESCE(sent.ms, 0) AS BIGINT) AS messages_sent,
         CAST(COALESCE(recv.ur, 0) AS BIGINT) AS users_received,
         CAST(COALESCE(sent.us, 0) AS BIGINT) AS users_sent
  FROM users
  LEFT JOIN fv USING (d, u) LEFT JOIN sent USING (d, u) LEFT JOIN recv USING (d, u)
  LEFT JOIN pick_os USING (d, u) LEFT JOIN pick_gender USING (d, u) LEFT JOIN pick_age USING (d, u))"""


_PROFILE = _profile(D, D)

USER_DAILY_PROFILE_SQL = f"""
WITH {_PROFILE}
SELECT * FROM profile
"""

_PROFILE_LITERAL = f"""
{_LITERAL_MESSAGES},
ufa AS (SELECT {D} AS event_date, user_id, os, gender, age,
               COUNT(*) FILTER (WHERE action = 'view') AS views,
               COUNT(*) FILTER (WHERE action = 'like') AS likes
        FROM f GROUP BY user_id, os, gender, age),
profile AS (
  SELECT COALESCE(a.event_date, b.event_date) AS event_date,
         COALESCE(a.user_id, b.user_id) AS user_id,
         COALESCE(a.os, b.os, '0') AS os,
         COALESCE(a.gender, b.gender, 0) AS gender,
         {age_band("COALESCE(a.age, b.age, 0)", "NULL")} AS age_group,
         CAST(COALESCE(a.views, 0) AS BIGINT) AS views, CAST(COALESCE(a.likes, 0) AS BIGINT) AS likes,
         COALESCE(b.messages_received, 0) AS messages_received,
         COALESCE(b.messages_sent, 0) AS messages_sent,
         COALESCE(b.users_received, 0) AS users_received,
         COALESCE(b.users_sent, 0) AS users_sent
  FROM ufa a FULL OUTER JOIN uml b
    ON a.user_id = b.user_id AND a.event_date = b.event_date
   AND a.gender IS NOT DISTINCT FROM b.gender AND a.os IS NOT DISTINCT FROM b.os
   AND a.age IS NOT DISTINCT FROM b.age)"""

USER_DAILY_PROFILE_LITERAL_SQL = f"""
WITH {_PROFILE_LITERAL}
SELECT * FROM profile
"""

_GENDER_VALUE = (
    "CASE WHEN gender IS NULL THEN 'unknown' WHEN gender = 1 THEN 'male' "
    "WHEN gender = 0 THEN 'female' ELSE CAST(gender AS VARCHAR) END"
)
_BANDS = "SELECT UNNEST(['<=18', '18-25', '25-35', '35-45', '45-55', '55+']) AS dimension_value"

def _slices(lo: str, hi: str) -> str:
    """CTEs over ``profile`` ending in ``slices``: the three slices of every date of lo..hi."""
    return f"""
dates AS (SELECT CAST(range AS DATE) AS event_date FROM range({lo}, {hi} + 1, INTERVAL 1 DAY)),
slice_gender AS (
  SELECT event_date, 'gender' AS dimension, {_GENDER_VALUE} AS dimension_value, {sum_counters()}
  FROM profile GROUP BY event_date, 3),
age_rows AS (
  SELECT event_date, age_group AS dimension_value, views, likes, messages_received, messages_sent,
         users_received, users_sent FROM profile
  UNION ALL SELECT event_date, dimension_value, 0, 0, 0, 0, 0, 0 FROM dates, ({_BANDS})),
slice_age AS (
  SELECT event_date, 'age' AS dimension, dimension_value, {sum_counters()}
  FROM age_rows GROUP BY event_date, dimension_value),
slice_os AS (
  SELECT event_date, 'os' AS dimension, COALESCE(os, 'unknown') AS dimension_value, {sum_counters()}
  FROM profile GROUP BY event_date, 3),
slices AS (SELECT * FROM slice_gender UNION ALL SELECT * FROM slice_age UNION ALL SELECT * FROM slice_os)"""


_SLICES = _slices(D, D)

_AS_DOUBLES = """
SELECT event_date, dimension, dimension_value,
       CAST(views AS DOUBLE) AS views, CAST(likes AS DOUBLE) AS likes,
       CAST(messages_received AS DOUBLE) AS messages_received,
       CAST(messages_sent AS DOUBLE) AS messages_sent,
       CAST(users_received AS DOUBLE) AS users_received, CAST(users_sent AS DOUBLE) AS users_sent
FROM slices"""

SLICE_GENDER_SQL = f"WITH {_PROFILE}, {_SLICES} SELECT * FROM slice_gender"
SLICE_AGE_SQL = f"WITH {_PROFILE}, {_SLICES} SELECT * FROM slice_age"
SLICE_OS_SQL = f"WITH {_PROFILE}, {_SLICES} SELECT * FROM slice_os"
DAILY_SLICES_SQL = f"WITH {_PROFILE}, {_SLICES} SELECT * FROM slices"

DAILY_ACTIVITY_ETL_SQL = f"WITH {_PROFILE}, {_SLICES} {_AS_DOUBLES}"

_START = "DATE '2025-03-03'"
ACTIVITY_BACKFILL_SQL = f"WITH {_profile(_START, D)}, {_slices(_START, D)} {_AS_DOUBLES}"

DAILY_SLICES_LITERAL_SQL = f"""
WITH {_PROFILE_LITERAL},
g_rows AS (
  SELECT CASE WHEN gender = 1 THEN 'male' WHEN gender = 0 THEN 'female' ELSE CAST(gender AS VARCHAR) END
           AS dimension_value, * FROM profile),
a_rows AS (
  SELECT age_group AS dimension_value, views, likes, messages_received, messages_sent,
         users_received, users_sent FROM profile WHERE age_group IS NOT NULL
  UNION ALL SELECT dimension_value, 0, 0, 0, 0, 0, 0 FROM ({_BANDS}))
SELECT {D} AS event_date, 'gender' AS dimension, dimension_value, {sum_counters()} FROM g_rows GROUP BY 3
UNION ALL
SELECT {D}, 'age', dimension_value, {sum_counters()} FROM a_rows GROUP BY 3
UNION ALL
SELECT {D}, 'os', os, {sum_counters()} FROM profile GROUP BY 3
"""

SLICE_TOTALS_CHECK_SQL = f"""
WITH {_PROFILE}, {_SLICES},
sums AS (SELECT dimension, {sum_counters()} FROM slices GROUP BY dimension)
SELECT s.dimension, s.views, s.likes, s.messages_received, s.messages_sent, s.users_received, s.users_sent,
       (s.views = g.views AND s.likes = g.likes AND s.messages_received = g.messages_received
        AND s.messages_sent = g.messages_sent AND s.users_received = g.users_received
        AND s.users_sent = g.users_sent) AS matches_gender
FROM sums s, (SELECT * FROM sums WHERE dimension = 'gender') g
"""

SLICE_HISTORY_REPAIR_SQL = "SELECT DISTINCT * FROM slice_history"

SLICE_TABLE_UPSERT_SQL = f"""
WITH {_PROFILE}, {_SLICES},
fresh AS ({_AS_DOUBLES})
SELECT * FROM slice_history h
WHERE NOT EXISTS (SELECT 1 FROM fresh n WHERE n.event_date = h.event_date
                  AND n.dimension = h.dimension AND n.dimension_value = h.dimension_value)
UNION ALL SELECT * FROM fresh
"""

LOG_VALIDATION_SQL = """
WITH span AS (SELECT TIMESTAMPTZ '2025-03-03 00:00:00+00' AS lo, TIMESTAMPTZ '2025-03-31 00:00:00+00' AS hi),
fr AS (
  SELECT 'feed_actions' AS table_name, rule, CAST(n AS BIGINT) AS rows FROM (
    SELECT
      COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS repeat,
      COUNT(*) FILTER (WHERE time < (SELECT lo FROM span) OR time >= (SELECT hi FROM span)) AS time_outside_span,
      COUNT(*) FILTER (WHERE age IS NULL OR age <= 0 OR age > 100) AS age_invalid,
      COUNT(*) FILTER (WHERE gender IS NULL OR gender NOT IN (0, 1)) AS gender_invalid,
      COUNT(*) FILTER (WHERE os IS NULL) AS os_missing,
      COUNT(*) FILTER (WHERE source IS NULL OR source NOT IN ('ads', 'organic')) AS source_invalid,
      COUNT(*) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')) AS action_invalid
    FROM feed_actions) UNPIVOT (n FOR rule IN (repeat, time_outside_span, age_invalid, gender_invalid,
                                               os_missing, source_invalid, action_invalid))),
mr AS (
  SELECT 'message_actions' AS table_name, rule, CAST(n AS BIGINT) AS rows FROM (
    SELECT
      COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM message_actions)) AS repeat,
      COUNT(*) FILTER (WHERE time < (SELECT lo FROM span) OR time >= (SELECT hi FROM span)) AS time_outside_span,
      COUNT(*) FILTER (WHERE age IS NULL OR age <= 0 OR age > 100) AS age_invalid,
      COUNT(*) FILTER (WHERE gender IS NULL OR gender NOT IN (0, 1)) AS gender_invalid,
      COUNT(*) FILTER (WHERE os IS NULL) AS os_missing,
      COUNT(*) FILTER (WHERE source IS NULL OR source NOT IN ('ads', 'organic')) AS source_invalid,
      COUNT(*) FILTER (WHERE receiver_id IS NULL) AS receiver_missing,
      COUNT(*) FILTER (WHERE receiver_id = user_id) AS self_message
    FROM message_actions) UNPIVOT (n FOR rule IN (repeat, time_outside_span, age_invalid, gender_invalid,
                                                  os_missing, source_invalid, receiver_missing, self_message)))
SELECT * FROM fr UNION ALL SELECT * FROM mr
"""

SLICE_TABLE_FROM_LOADS_SQL = """
SELECT DISTINCT event_date, dimension, dimension_value, views, likes, messages_received, messages_sent, users_received, users_sent, load_id,
       timezone('UTC', loaded_at) AS loaded_at
FROM slice_loads s
WHERE NOT EXISTS (FROM slice_loads l WHERE l.event_date = s.event_date AND l.dimension = s.dimension
                  AND (l.loaded_at > s.loaded_at OR l.loaded_at = s.loaded_at AND l.load_id > s.load_id))
"""

USER_ERASURE_SQL = f"""
WITH counted AS (
  SELECT 'feed_actions' AS table_name, d AS event_date, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE user_id IN (1000042, 1000007)) AS rows_removed,
         0 AS receivers_cleared FROM ({FEED}) GROUP BY d
  UNION ALL SELECT 'message_actions', d, COUNT(*), COUNT(*) FILTER (WHERE user_id IN (1000042, 1000007)),
         COUNT(*) FILTER (WHERE receiver_id IN (1000042, 1000007) AND user_id NOT IN (1000042, 1000007)) FROM ({MESSAGES}) GROUP BY d)
SELECT *, rows_before - rows_removed AS rows_after FROM counted
"""
