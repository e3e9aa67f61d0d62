"""DuckDB reference queries for the replication results, used as an independent check of the Spark code."""

_DECODED = """
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text, if(json_valid(text), text, 'null') AS body FROM login_topic
), judged AS (
    SELECT *, body ->> 'user' AS username, body ->> 'event' AS event_type,
           try_cast(body ->> 'timestamp' AS double) AS seconds,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
                WHEN text IS NULL THEN 'not_utf8'
                WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
                WHEN json_type(body, 'user') IS DISTINCT FROM 'VARCHAR' THEN 'bad_user'
                WHEN json_type(body, 'event') IS DISTINCT FROM 'VARCHAR' THEN 'bad_event'
                WHEN coalesce(json_type(body, 'timestamp'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR seconds < 0 OR seconds >= 4294967296 THEN 'bad_timestamp' END AS reason
    FROM texts
), valid AS (
    SELECT *, make_timestamp(floor(seconds)::bigint * 1000000) AS event_time FROM judged WHERE reason IS NULL
), first_copies AS (
    FROM valid
    QUALIFY msg_key IS NULL
         OR row_number() OVER (PARTITION BY msg_key ORDER BY appended_at, msg_partition, msg_offset) = 1
)"""

VALID_MESSAGES = f"{_DECODED} FROM valid"

LOADED_MESSAGES = f"{_DECODED} SELECT msg_partition, msg_offset, username, event_type, event_time FROM valid"

DEDUPLICATED_MESSAGES = (
    f"{_DECODED} SELECT msg_key, username, event_type, event_time FROM first_copies"
)

DEAD_LETTERS = f"""{_DECODED}
SELECT msg_partition, msg_offset, msg_key, reason, octet_length(msg_value) AS value_bytes
FROM judged WHERE reason IS NOT NULL
"""

CONFLICTING_DUPLICATES = f"""{_DECODED}
SELECT msg_key, count(*) AS copies, count(DISTINCT (username, event_type, seconds)) AS different_values,
       min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at
FROM valid WHERE msg_key IS NOT NULL GROUP BY msg_key HAVING different_values > 1
"""

DAILY_LOGINS = f"""{_DECODED}
SELECT event_time::date AS event_date, event_type, count(DISTINCT username) AS unique_users, count(*) AS total_actions
FROM first_copies GROUP BY ALL
"""

REPLICATED_LOGINS = """
SELECT id AS source_id, username, event_type, date_trunc('second', event_time) AS event_time
FROM user_logins
WHERE NOT sent_to_kafka AND username IS NOT NULL AND event_type IS NOT NULL
  AND epoch(event_time) >= 0 AND epoch(event_time) < 4294967296
"""

STRANDED_LOGINS = f"""{_DECODED}
SELECT id AS msg_key, username, event_type, if(in_range, date_trunc('second', l.event_time), NULL) AS event_time,
       CASE WHEN username IS NULL THEN 'bad_user' WHEN event_type IS NULL THEN 'bad_event'
            WHEN in_range IS NOT TRUE THEN 'bad_timestamp' END AS reason
FROM (SELECT *, epoch(event_time) >= 0 AND epoch(event_time) < 4294967296 AS in_range FROM user_logins) l
WHERE sent_to_kafka IS NOT FALSE AND NOT EXISTS (FROM valid WHERE valid.msg_key = id)
"""

MARKED_OUTBOX = """
SELECT id, username, event_type, event_time, published OR flag AS sent_to_kafka,
       published AND flag IS NOT TRUE AS newly_marked
FROM (SELECT *, sent_to_kafka AS flag, EXISTS (FROM login_topic WHERE msg_key = id) AS published FROM user_logins)
"""

DELIVERY_STATUS = """
SELECT coalesce(id, msg_key) AS source_id, coalesce(n, 0) AS message_count, sent_to_kafka,
       CASE WHEN id IS NULL THEN 'orphan' WHEN n > 1 THEN 'duplicated'
            WHEN n = 1 AND sent_to_kafka THEN 'delivered' WHEN n = 1 THEN 'unflagged'
            WHEN sent_to_kafka THEN 'lost' WHEN NOT sent_to_kafka THEN 'pending' ELSE 'stuck' END AS status
FROM user_logins
FULL JOIN (SELECT msg_key, count(*) AS n FROM login_topic WHERE msg_key IS NOT NULL GROUP BY 1) ON id = msg_key
"""
