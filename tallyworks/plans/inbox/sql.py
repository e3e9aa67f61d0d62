"""DuckDB reference queries for the inbox results, used as an independent check of the Spark code.

The Spark code parses records and fields with regular expressions. These queries split each file on
quotes instead, treating commas and line endings as delimiters only in unquoted segments.
"""

_FILE_NAME_PATTERN = r"sales_202\d-\d\d-\d\d_\d\d:\d\d:\d\d\.csv"

CSV_CELLS = f"""
WITH files AS (
    SELECT *, regexp_replace(try(decode(content)), '^' || chr(65279), '') AS text,
           regexp_full_match(file_path, 'data/{_FILE_NAME_PATTERN}') AS in_inbox,
           regexp_full_match(file_path, 'data/archive/{_FILE_NAME_PATTERN}') AS in_archive,
           string_split(file_path, '/')[-1][:-5] AS stem, stem || '_filter.csv' AS output_name
    FROM landing_files
), marked AS (
    SELECT file_path, array_to_string(list_transform(string_split(text, '"'), lambda part, n:
               if(n % 2 = 1, replace(regexp_replace(part, '\r?\n', chr(30), 'g'), ',', chr(31)), part)), '"') AS text
    FROM files
), lines AS (
    SELECT file_path, string_split(unnest(found), chr(31)) AS fields, generate_subscripts(found, 1) AS line
    FROM (SELECT file_path, list_filter(string_split(text, chr(30)), lambda r: r <> '') AS found FROM marked)
), cells AS (
    SELECT file_path, line, position, if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS value
    FROM (SELECT file_path, line, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM lines)
), rows AS (
    SELECT file_path, line, list(value ORDER BY position) AS fields FROM cells GROUP BY ALL
)"""

ORDER_RECORDS = f"""{CSV_CELLS}, judged AS (
    SELECT files.*, fields AS header_names,
           CASE WHEN text IS NULL THEN 'bad_encoding' WHEN fields IS NULL THEN 'empty'
                WHEN NOT list_contains(fields, 'product') THEN 'missing_product' END AS reason
    FROM files LEFT JOIN (FROM rows WHERE line = 1) USING (file_path)
), records AS (
    SELECT file_path, in_inbox, output_name,
           nullif(fields[list_position(header_names, 'order_id')], '') AS order_id,
           nullif(fields[list_position(header_names, 'product')], '') AS product,
           nullif(fields[list_position(header_names, 'amount')], '') AS amount,
           nullif(fields[list_position(header_names, 'date')], '') AS order_date,
           product IN ('laptop', 'telephone') AS wanted
    FROM judged JOIN rows USING (file_path) WHERE line > 1 AND reason IS NULL
), counted AS (
    SELECT *, if(reason IS NULL, coalesce(n, 0), NULL) AS rows_read,
           if(reason IS NULL, coalesce(k, 0), NULL) AS rows_kept
    FROM judged
    LEFT JOIN (SELECT file_path, count(*) AS n, count(*) FILTER (wanted) AS k FROM records GROUP BY 1) USING (file_path)
)"""

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_TYPED = rf"""(
    SELECT file_path, if(regexp_full_match(order_id, '[+-]?\d+'), try_cast(order_id AS bigint), NULL) AS order_id,
           product,
           if(regexp_full_match(amount, '{DECIMAL_PATTERN}'), try_cast(amount AS double), NULL) AS amount,
           if(regexp_full_match(order_date, '\d{{4}}-\d\d-\d\d'), try_cast(order_date AS date), NULL) AS order_date
    FROM records WHERE in_inbox
)"""

MATCHING_FILES = f"""{CSV_CELLS}
SELECT file_path, stem, output_name, octet_length(content) AS size_bytes, modified_at FROM files WHERE in_inbox
"""

HEADER_CHECKS = f"""{ORDER_RECORDS}
SELECT file_path, reason IS NULL AS accepted, reason, header_names FROM judged WHERE in_inbox
"""

INFERRED_SCHEMAS = rf"""{CSV_CELLS}
SELECT file_path, position::int AS column_no, h.value AS column_name,
       CASE WHEN count(c.value) = 0 THEN 'none'
            WHEN bool_and(regexp_full_match(c.value, '[+-]?\d+') AND try_cast(c.value AS bigint) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(c.value, '{DECIMAL_PATTERN}')) THEN 'double'
            WHEN bool_and(lower(c.value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(c.value) AS value_count
FROM (FROM cells WHERE line = 1) h JOIN files USING (file_path)
LEFT JOIN (FROM cells WHERE line > 1 AND value <> '') c USING (file_path, position)
WHERE in_inbox GROUP BY ALL
"""

TYPED_ORDERS = f"{ORDER_RECORDS} FROM {_TYPED}"

PRODUCT_REVENUE = f"""{ORDER_RECORDS}
SELECT order_date, product, count(*) AS order_count, sum(amount) AS total_amount
FROM {_TYPED} WHERE product IN ('laptop', 'telephone') GROUP BY ALL
"""

INGEST_OUTCOMES = f"""{ORDER_RECORDS}
SELECT file_path, if(reason IS NULL, 'published', 'rejected') AS status, reason, rows_read, rows_kept
FROM counted WHERE in_inbox
"""

OUTPUTS_IN_BUCKET = f"""{CSV_CELLS}
SELECT file_path, output_name AS object_key, count(version_id) > 0 AS key_exists, max(last_modified) AS last_modified
FROM files LEFT JOIN object_versions v ON v.object_key = output_name WHERE in_archive GROUP BY ALL
"""

REPUBLISHED_OUTPUTS = f"""{ORDER_RECORDS}
SELECT output_name AS object_key, if(reason IS NULL, 'republished', 'rejected') AS status,
       rows_read, rows_kept AS rows_published
FROM counted WHERE in_archive AND output_name NOT IN (SELECT v.object_key FROM object_versions v)
"""

DUPLICATE_FILES = f"""{ORDER_RECORDS}
SELECT file_path, first(file_path) OVER (PARTITION BY content ORDER BY modified_at, file_path) AS first_path,
       count(*) OVER (PARTITION BY content) AS copies, sha256(content) AS content_sha256
FROM counted WHERE (in_inbox OR in_archive) AND rows_read > 0
QUALIFY file_path <> first_path
"""

BUCKET_AFTER_UPLOAD = """
SELECT object_key, last(octet_length(content) ORDER BY v.last_modified, version_id NULLS LAST) AS size_bytes,
       max(v.last_modified) AS last_modified, count(*) AS version_count,
       sum(octet_length(content))::bigint AS stored_bytes
FROM (FROM object_versions
      UNION ALL SELECT NULL, file_path, TIMESTAMP '2025-10-31 03:00:00', content FROM landing_files) v
GROUP BY object_key
"""
