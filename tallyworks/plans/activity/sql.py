"""DuckDB reference queries for the activity results, used to verify the Spark code independently.

User counts are exact here. The sketch estimates match them for up to 16,384 users per group.
"""

_UNEXPIRED_FILTER = "event_time > TIMESTAMP '2025-10-01 03:00:00'"
_METRICS = "count(DISTINCT user_id) AS unique_users, sum(points_spent)::bigint AS total_spent, count(*) AS total_actions"
_RETENTION = """
    count(DISTINCT user_id) AS total_users_day_0,
    count(DISTINCT user_id) FILTER (event_time::date - day_0 BETWEEN 1 AND 7) AS returned_in_7_days,
    round_even(10000 * returned_in_7_days / total_users_day_0, 0) / 100 AS retention_7d_percent"""

FIRST_SEEN = """
SELECT user_id, min(event_time) AS first_event_time, min(event_time)::date AS day_0 FROM user_events GROUP BY user_id
"""

EVENTS_WITH_COHORT = """
SELECT user_id, event_type, points_spent, event_time, min(event_time) OVER (PARTITION BY user_id)::date AS day_0,
       event_time::date AS event_date, (event_date - day_0)::int AS day_offset
FROM user_events
"""

RETENTION = f"SELECT day_0, {_RETENTION} FROM ({EVENTS_WITH_COHORT}) GROUP BY day_0 ORDER BY day_0"

RETENTION_AFTER_EXPIRY = f"""
SELECT day_0, {_RETENTION}, count(DISTINCT user_id) FILTER (seen_before) AS users_seen_before
FROM (SELECT *, min(event_time) OVER (PARTITION BY user_id)::date AS day_0,
             user_id IN (SELECT user_id FROM user_events WHERE NOT {_UNEXPIRED_FILTER}) AS seen_before
      FROM user_events WHERE {_UNEXPIRED_FILTER})
GROUP BY day_0
"""

RETENTION_CURVE = f"""
SELECT day_0, n::int AS day_offset, count(DISTINCT user_id) AS cohort_users,
       count(DISTINCT user_id) FILTER (e.day_offset = n) AS active_users,
       count(DISTINCT user_id) FILTER (e.day_offset BETWEEN 1 AND n) AS returned_so_far
FROM (SELECT *, unnest(range(1, 8)) AS n FROM ({EVENTS_WITH_COHORT})) e GROUP BY day_0, n
"""

DATED_EVENTS = (
    "SELECT * EXCLUDE (insert_batch), event_time::date AS event_date FROM user_events"
)

UNEXPIRED_EVENTS = f"FROM user_events WHERE {_UNEXPIRED_FILTER}"

DAILY_METRICS = f"SELECT event_time::date AS event_date, event_type, {_METRICS} FROM user_events GROUP BY ALL"

UNEXPIRED_DAILY_METRICS = f"FROM ({DAILY_METRICS}) WHERE event_date >= DATE '2025-05-05' ORDER BY event_date, event_type"

RECONCILED_METRICS = f"""
SELECT *, 0::bigint AS users_error, 0::bigint AS spent_error, 0::bigint AS actions_error, true AS agrees
FROM ({DAILY_METRICS})
"""

METRICS_PER_BATCH = f"""
SELECT insert_batch, event_time::date AS event_date, event_type, {_METRICS} FROM user_events GROUP BY ALL
"""

COMPACTED_METRICS = f"""
SELECT event_time::date AS event_date, event_type, {_METRICS}, count(DISTINCT insert_batch) AS states_merged
FROM user_events WHERE event_time >= DATE '2025-05-05' GROUP BY ALL
"""

MONTHLY_METRICS = f"""
SELECT month_start, event_type, {_METRICS}
FROM (SELECT *, date_trunc('month', event_time)::date AS month_start FROM user_events)
GROUP BY GROUPING SETS ((month_start, event_type), (month_start))
"""

ROLLING_METRICS = """
SELECT day AS event_date,
       count(DISTINCT user_id) FILTER (event_time::date = day) AS users_1d,
       count(DISTINCT user_id) FILTER (event_time::date > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       count(*) FILTER (event_time::date > day - 7) AS actions_7d
FROM (SELECT DISTINCT event_time::date AS day FROM user_events)
JOIN user_events ON event_time::date BETWEEN day - 29 AND day
GROUP BY day
"""

WEEKLY_RETENTION = """
WITH visits AS (SELECT DISTINCT date_trunc('week', event_time)::date AS week_start, user_id FROM user_events)
SELECT v.week_start, count(*) AS active_users,
       (SELECT count(*) FROM visits p WHERE p.week_start = v.week_start - 7) AS previous_week_users,
       count(b.user_id) AS retained_users
FROM visits v LEFT JOIN visits b ON b.user_id = v.user_id AND b.week_start = v.week_start - 7
GROUP BY v.week_start
"""

SESSIONS = """
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS total_actions, sum(points_spent)::bigint AS total_spent
FROM (SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
      FROM (SELECT *, event_time - INTERVAL 30 MINUTE > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                      AS after_pause
            FROM user_events))
GROUP BY user_id, session_no
"""
