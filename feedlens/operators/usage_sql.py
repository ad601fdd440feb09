"""DuckDB statements restating sessions, first weeks, growth, reach, attribute histories, post ranks and change drivers at their defaults."""

from __future__ import annotations

from feedlens.operators.sql_fragments import D, FEED, MESSAGES, WEEK_START, age_band, ratio, round_even

APP_SESSIONS_SQL = f"""
WITH events AS (
  SELECT user_id, ts, action = 'view' AS v, action = 'like' AS l, false AS m FROM ({FEED})
  UNION ALL SELECT user_id, ts, false, false, true FROM ({MESSAGES})),
marked AS (SELECT *, COALESCE(ts - LAG(ts) OVER w <= INTERVAL 30 MINUTE, false) AS same FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, COUNT(*) FILTER (WHERE NOT same) OVER (PARTITION BY user_id ORDER BY ts) AS s FROM marked)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) FILTER (WHERE v) AS views, COUNT(*) FILTER (WHERE l) AS likes,
       COUNT(*) FILTER (WHERE m) AS messages, COUNT(*) AS events
FROM numbered GROUP BY user_id, s
"""

GROWTH_ACCOUNTING_SQL = f"""
WITH acts AS (SELECT 'feed' AS service, user_id, d FROM ({FEED}) UNION ALL SELECT 'messenger', user_id, d FROM ({MESSAGES})),
weekly AS (SELECT DISTINCT service, user_id, (d - DATE '2025-03-03') // 7 AS w
           FROM (SELECT * FROM acts UNION ALL SELECT 'app', user_id, d FROM acts) WHERE d BETWEEN DATE '2025-03-03' AND DATE '2025-03-30'),
grid AS (SELECT w, service FROM range(4) t(w), (VALUES ('feed'), ('messenger'), ('app')) s(service)),
came AS (SELECT a.service, a.w, COUNT(*) AS active,
                COUNT(*) FILTER (WHERE NOT EXISTS (FROM weekly b WHERE b.service = a.service AND b.user_id = a.user_id AND b.w < a.w)) AS new_users,
                COUNT(*) FILTER (WHERE EXISTS (FROM weekly b WHERE b.service = a.service AND b.user_id = a.user_id AND b.w = a.w - 1)) AS retained
         FROM weekly a GROUP BY ALL),
lost AS (SELECT a.service, a.w + 1 AS w, COUNT(*) AS churned FROM weekly a
         WHERE NOT EXISTS (FROM weekly b WHERE b.service = a.service AND b.user_id = a.user_id AND b.w = a.w + 1) GROUP BY ALL)
SELECT DATE '2025-03-03' + CAST(7 * w AS INTEGER) AS week_start, service, COALESCE(active, 0) AS active, COALESCE(new_users, 0) AS new_users,
       COALESCE(retained, 0) AS retained, COALESCE(active - new_users - retained, 0) AS resurrected, COALESCE(churned, 0) AS churned
FROM grid LEFT JOIN came USING (w, service) LEFT JOIN lost USING (w, service)
"""

POST_WEEK_RANKING_SQL = f"""
WITH counted AS (
  SELECT post_id, d >= {WEEK_START} AS this_week, COUNT(DISTINCT user_id) AS users, COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM ({FEED}) WHERE d BETWEEN {WEEK_START} - 7 AND {D} GROUP BY ALL),
ranked AS (SELECT *, RANK() OVER (PARTITION BY this_week ORDER BY users DESC) AS rank FROM counted)
SELECT a.post_id, a.users, a.views, a.likes, {round_even(ratio("a.likes", "a.views"), 4)} AS ctr, a.rank, b.rank AS previous_rank
FROM ranked a LEFT JOIN ranked b ON b.post_id = a.post_id AND NOT b.this_week WHERE a.this_week
"""

_GENDER = "CASE WHEN gender IS NULL THEN 'unknown' WHEN gender = 1 THEN 'male' WHEN gender = 0 THEN 'female' ELSE CAST(gender AS VARCHAR) END"

KPI_CHANGE_DRIVERS_SQL = f"""
WITH acts AS (
  SELECT CASE action WHEN 'view' THEN 'views' ELSE 'likes' END AS metric, d, os, source, country, city, gender, age FROM ({FEED})
  WHERE action IN ('view', 'like')
  UNION ALL SELECT 'messages', d, os, source, country, city, gender, age FROM ({MESSAGES})),
days AS (SELECT * FROM acts WHERE d IN ({D}, {D} - 7)),
split AS (
  {" UNION ALL ".join(f"SELECT metric, d, '{k}' AS dimension, {v} AS dimension_value FROM days" for k, v in {
      **{c: f"COALESCE({c}, 'unknown')" for c in ("os", "source", "country", "city")}, "gender": _GENDER, "age": age_band("age")}.items())}),
counted AS (SELECT metric, dimension, dimension_value, COUNT(*) FILTER (WHERE d < {D}) AS before, COUNT(*) FILTER (WHERE d = {D}) AS now
            FROM split GROUP BY ALL)
SELECT *, now - before AS change,
       (now - before) / NULLIF((SELECT COUNT(*) FROM days t WHERE t.metric = c.metric AND t.d < {D}), 0)::DOUBLE AS contribution
FROM counted c
"""

ACTIVATION_FUNNEL_SQL = f"""
WITH acts AS (SELECT * FROM (SELECT user_id, ts, d, source, action, false AS m FROM ({FEED}) UNION ALL SELECT user_id, ts, d, source, NULL, true FROM ({MESSAGES}))
              WHERE d BETWEEN DATE '2025-03-03' AND DATE '2025-03-30'),
came AS (SELECT user_id, MIN(ts) AS t FROM acts GROUP BY user_id),
users AS (SELECT user_id, t, MAX(source) AS source FROM acts JOIN came USING (user_id) WHERE ts = t GROUP BY ALL HAVING CAST(t AS DATE) <= DATE '2025-03-23'),
week AS (SELECT a.* FROM acts a JOIN users USING (user_id) WHERE ts <= t + INTERVAL 168 HOUR),
v AS (SELECT user_id, MIN(ts) AS v FROM week WHERE action = 'view' GROUP BY user_id),
l AS (SELECT user_id, MIN(ts) AS l FROM week JOIN v USING (user_id) WHERE action = 'like' AND ts >= v GROUP BY user_id),
m AS (SELECT user_id, MIN(ts) AS m FROM (SELECT user_id, ts FROM week WHERE m) JOIN l USING (user_id) WHERE ts >= l GROUP BY user_id)
SELECT CAST(t AS DATE) AS start_date, source, COUNT(*) AS joined, COUNT(v) AS viewed, COUNT(l) AS liked, COUNT(m) AS messaged
FROM users LEFT JOIN v USING (user_id) LEFT JOIN l USING (user_id) LEFT JOIN m USING (user_id) GROUP BY ALL
"""

USER_PROFILE_HISTORY_SQL = f"""
WITH acts AS (SELECT user_id, ts, d, gender, age, country, city, os, source FROM ({FEED})
              UNION ALL SELECT user_id, ts, d, gender, age, country, city, os, source FROM ({MESSAGES})),
said AS ({" UNION ALL ".join(
    f"SELECT user_id, '{a}' AS attribute, ts, CAST(MAX({a}) AS VARCHAR) AS value FROM acts "
    f"WHERE d BETWEEN DATE '2025-03-03' AND DATE '2025-03-30' AND {a} IS NOT NULL GROUP BY user_id, ts"
    for a in ("gender", "age", "country", "city", "os", "source"))}),
marked AS (SELECT *, LAG(value) OVER (PARTITION BY user_id, attribute ORDER BY ts) IS DISTINCT FROM value AS starts FROM said)
SELECT user_id, attribute, value, ts AS valid_from, LEAD(ts) OVER (PARTITION BY user_id, attribute ORDER BY ts) AS valid_to FROM marked WHERE starts
"""

#: Exact numbers, which the sketches approach.
REACH_ANY_PERIOD_SQL = f"""
WITH acts AS (SELECT 'feed' AS service, user_id, d FROM ({FEED}) UNION ALL SELECT 'messenger', user_id, d FROM ({MESSAGES})),
days AS (SELECT DISTINCT service, user_id, d FROM (SELECT * FROM acts UNION ALL SELECT 'app', user_id, d FROM acts)),
dates AS (SELECT DATE '2025-03-03' + CAST(i AS INTEGER) AS d FROM range(28) t(i)),
periods AS (SELECT service, a.d AS first_date, b.d AS last_date FROM dates a JOIN dates b ON a.d <= b.d, (VALUES ('feed'), ('messenger'), ('app')) s(service))
SELECT p.service, first_date, last_date, COUNT(DISTINCT user_id) AS users
FROM periods p LEFT JOIN days ON days.service = p.service AND d BETWEEN first_date AND last_date GROUP BY ALL
"""
