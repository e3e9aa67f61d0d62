"""DuckDB reference queries for the archive results, used to verify the Spark code independently."""

_DOCUMENT_COLUMNS = ["doc_id", "event_type", "event_time", "user_info", "payload"]
_NOW = "TIMESTAMP '2024-02-04 12:00:00'"


def _dormant_filter(as_of: str) -> str:
    return f"user_info.registration_date < {as_of} - INTERVAL 30 DAY AND event_time < {as_of} - INTERVAL 14 DAY"


def _candidates_query(as_of: str) -> str:
    return f"""
    SELECT ({as_of})::date AS run_date, user_id, struct_pack({", ".join(_DOCUMENT_COLUMNS)}) AS candidate
    FROM user_documents WHERE user_id IS NOT NULL AND {_dormant_filter(as_of)}
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY user_id)"""


_ARCHIVED = f"(SELECT user_id, struct_pack({', '.join(_DOCUMENT_COLUMNS)}) AS archived FROM archived_users)"
_COMPARED = f"""(
    SELECT *, CASE WHEN archived IS NULL THEN 'inserted'
                   WHEN candidate IS NOT NULL AND candidate IS DISTINCT FROM archived THEN 'replaced'
                   ELSE 'kept' END AS action
    FROM ({_candidates_query(_NOW)}) FULL JOIN {_ARCHIVED} USING (user_id)
)"""

DORMANT_DOCUMENTS = f"FROM user_documents WHERE {_dormant_filter(_NOW)}"

NEW_ARCHIVE = f"SELECT user_id, unnest(coalesce(candidate, archived)) FROM {_COMPARED}"

NEW_ARCHIVE_WITH_ACTIONS = (
    f"SELECT user_id, unnest(coalesce(candidate, archived)), action FROM {_COMPARED}"
)

NEW_USERS = (
    f"SELECT user_id, unnest(candidate) FROM {_COMPARED} WHERE action = 'inserted'"
)

CHANGED_USERS = f"""
SELECT user_id, archived.doc_id AS archived_doc_id, candidate.doc_id AS candidate_doc_id,
       {" || ".join(f"if(candidate.{c} IS DISTINCT FROM archived.{c}, ['{c}'], [])" for c in _DOCUMENT_COLUMNS)} AS changed_fields
FROM {_COMPARED} WHERE action = 'replaced'
"""

DAILY_REPORT = f"""
SELECT '2024-02-04' AS date, count(*) AS archived_users_count,
       coalesce(list(user_id ORDER BY user_id), []) AS archived_user_ids
FROM {_COMPARED} WHERE action <> 'kept' HAVING EXISTS (FROM user_documents)
"""

WEEK_OF_CHANGES = f"""
SELECT run_date, user_id, if(held IS NULL, 'inserted', 'replaced') AS action, candidate.doc_id AS doc_id
FROM (SELECT *, coalesce(lag(candidate) OVER (PARTITION BY user_id ORDER BY run_date), archived) AS held
      FROM ({" UNION ALL ".join(_candidates_query(f"{_NOW} - INTERVAL {offset} DAY") for offset in range(7))})
      LEFT JOIN {_ARCHIVED} USING (user_id))
WHERE held IS DISTINCT FROM candidate
"""

INACTIVE_USERS = f"""
SELECT user_id, doc_id, event_time AS last_event_time, user_info.registration_date AS registration_date,
       ((epoch_us({_NOW}) - epoch_us(event_time)) // 86400000000)::int AS idle_days
FROM (FROM user_documents WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, doc_id DESC) = 1)
WHERE {_dormant_filter(_NOW)}
"""

RETURNED_USERS = f"""
SELECT user_id, a.event_time AS archived_event_time, min(d.event_time) AS first_recent_time,
       max(d.event_time) AS last_recent_time, count(*) AS recent_documents
FROM archived_users a JOIN user_documents d USING (user_id)
WHERE d.event_time BETWEEN {_NOW} - INTERVAL 14 DAY AND {_NOW}
GROUP BY ALL
"""
