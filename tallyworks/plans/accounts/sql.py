"""DuckDB reference SQL for the account queries, used to validate the Spark results independently."""

_FIELDS = ["name", "email", "role"]
_VALID_LOG = """(
    FROM users_audit
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND field_changed IN ('name', 'email', 'role')
)"""
_FIELD_WINDOW = (
    "WINDOW field AS (PARTITION BY user_id, field_changed ORDER BY changed_at, id)"
)


def _with_log_ids(changes_sql: str) -> str:
    return f"""
    SELECT (SELECT coalesce(max(id), 0) FROM users_audit) + row_number() OVER (
               ORDER BY changed_at, update_id, user_id, list_position({_FIELDS}, field_changed)) AS id,
           user_id, changed_at, changed_by, field_changed, old_value, new_value
    FROM ({changes_sql})"""


def _after_last_assignment(field: str) -> str:
    return f"""
    coalesce((SELECT [new_{field}] FROM user_updates WHERE user_id = a.id AND list_contains(set_fields, '{field}')
              ORDER BY executed_at DESC, update_id DESC LIMIT 1), [a.{field}])[1] AS {field}"""


def _before_first_change(field: str) -> str:
    return f"""
    coalesce((SELECT [old_value] FROM users_audit l
              WHERE user_id = a.id AND field_changed = '{field}' AND changed_at > TIMESTAMP '2025-10-01'
              ORDER BY changed_at, l.id LIMIT 1), [a.{field}])[1] AS {field}"""


UPDATED_ACCOUNTS = f"""
SELECT id, {", ".join(map(_after_last_assignment, _FIELDS))},
       coalesce((SELECT max(executed_at) FROM user_updates WHERE user_id = a.id), a.updated_at) AS updated_at
FROM app_users a
"""

NET_CHANGES = f"WITH updated AS ({UPDATED_ACCOUNTS})" + " UNION ALL ".join(
    f"""
    SELECT id AS user_id, '{field}' AS field_changed, a.{field} AS old_value, u.{field} AS new_value
    FROM app_users a JOIN updated u USING (id) WHERE a.{field} IS DISTINCT FROM u.{field}"""
    for field in _FIELDS
)

FIELD_CHANGES = " UNION ALL ".join(f"""
    SELECT update_id, user_id, executed_at AS changed_at, executed_by AS changed_by, '{field}' AS field_changed,
           lag(new_{field}, 1, a.{field}) OVER (PARTITION BY user_id ORDER BY executed_at, update_id) AS old_value,
           new_{field} AS new_value
    FROM (SELECT DISTINCT * FROM user_updates) JOIN app_users a ON a.id = user_id
    WHERE list_contains(set_fields, '{field}')
    QUALIFY old_value IS DISTINCT FROM new_value""" for field in _FIELDS)

NEW_LOG_ROWS = _with_log_ids(FIELD_CHANGES)

# Every successive state of each account, computed by applying one statement at a time.
_STATES = f"""
WITH RECURSIVE statements AS (
    SELECT *, row_number() OVER (ORDER BY executed_at, update_id) AS turn FROM name_updates
), states AS (
    SELECT id, 0::bigint AS turn, 0::bigint AS hits, name, email, role FROM app_users
    UNION ALL
    SELECT id, s.turn, hits + 1,
           {", ".join(f"if(list_contains(set_fields, '{f}'), new_{f}, {f})" for f in _FIELDS)}
    FROM states JOIN statements s ON match_name = name AND s.turn > states.turn
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY s.turn) = 1
)"""

RENAMED_ACCOUNTS = f"""{_STATES}
SELECT id, states.name, states.email, states.role, coalesce(executed_at, updated_at) AS updated_at,
       hits AS statements_applied
FROM states JOIN app_users USING (id) LEFT JOIN statements USING (turn)
QUALIFY hits = max(hits) OVER (PARTITION BY id)
"""

_CHANGES_BY_NAME = _STATES + " UNION ALL ".join(f"""
    SELECT update_id, id AS user_id, executed_at AS changed_at, executed_by AS changed_by,
           '{field}' AS field_changed, lag({field}) OVER (PARTITION BY id ORDER BY hits) AS old_value,
           {field} AS new_value
    FROM states LEFT JOIN statements USING (turn)
    QUALIFY hits > 0 AND old_value IS DISTINCT FROM new_value""" for field in _FIELDS)

PREVIOUS_DAY_LOG = f"""
FROM (FROM users_audit UNION ALL BY NAME {_with_log_ids(_CHANGES_BY_NAME)}) WHERE changed_at::date = DATE '2025-10-30'
"""

_CLEANUP_CHANGES = """
SELECT 0 AS update_id, TIMESTAMP '2025-10-31 03:00:00' AS changed_at, 'cleanup' AS changed_by, *
FROM (SELECT id AS user_id, 'name' AS field_changed, name AS old_value, trim(name, ' ') AS new_value
      FROM app_users WHERE name <> trim(name, ' ')
      UNION ALL SELECT id, 'email', email, NULL FROM app_users WHERE email = '')
"""

LOG_AFTER_CLEANUP = (
    f"FROM users_audit UNION ALL BY NAME {_with_log_ids(_CLEANUP_CHANGES)}"
)

DAILY_EXPORTS = """
SELECT strftime(changed_at::date + 1, 'users_audit_export_%Y%m%d_0300') AS export_name, *
FROM users_audit WHERE changed_at < DATE '2025-10-31'
"""

ACCOUNTS_AS_OF = (
    f"SELECT id, {', '.join(map(_before_first_change, _FIELDS))} FROM app_users a"
)

FIELD_HISTORY = f"""
WITH entries AS (
    SELECT *, row_number() OVER field AS n, lead(changed_at) OVER field AS next_at FROM {_VALID_LOG} {_FIELD_WINDOW}
)
SELECT user_id, field_changed, n AS version_no, new_value AS field_value, changed_at AS valid_from, next_at AS valid_to
FROM entries
UNION ALL
SELECT user_id, field_changed, 0, old_value, NULL, changed_at FROM entries WHERE n = 1
"""

CHAIN_BREAKS = f"""
WITH entries AS (
    SELECT *, row_number() OVER field AS n, lag(new_value) OVER field AS left_value, lead(id) OVER field AS next_id
    FROM {_VALID_LOG} {_FIELD_WINDOW}
)
SELECT id AS audit_id, 'gap' AS problem, user_id, field_changed, left_value AS expected_value, old_value AS found_value
FROM entries WHERE n > 1 AND left_value IS DISTINCT FROM old_value
UNION ALL
SELECT e.id, if(a.id IS NULL, 'no_account', 'drift'), user_id, field_changed, new_value,
       CASE field_changed WHEN 'name' THEN name WHEN 'email' THEN email ELSE role END AS held
FROM entries e LEFT JOIN app_users a ON a.id = user_id
WHERE next_id IS NULL AND (a.id IS NULL OR held IS DISTINCT FROM new_value)
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE held AS (
    SELECT DISTINCT * FROM (
        SELECT id, email AS address FROM app_users
        UNION ALL
        SELECT user_id, unnest([old_value, new_value]) FROM users_audit
        WHERE field_changed = 'email' AND user_id IN (SELECT id FROM app_users))
    WHERE address <> ''
), reached AS (
    SELECT id AS origin, id FROM app_users
    UNION
    SELECT origin, there.id FROM reached JOIN held here USING (id) JOIN held there USING (address)
    WHERE there.id > origin
)
SELECT id AS user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id
"""
