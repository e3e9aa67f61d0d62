"""DuckDB reference queries for the bucket results, used to verify the Spark code independently."""

_LATEST_FIRST_WINDOW = (
    "OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC)"
)
_RANKED = f"""(
    SELECT *, row_number() {_LATEST_FIRST_WINDOW} AS place, first(content) {_LATEST_FIRST_WINDOW} AS current_content,
           octet_length(content) AS size_bytes, sha256(content) AS content_sha256
    FROM object_versions
)"""
_METADATA_COLUMNS = "object_key, version_id, last_modified, size_bytes, content_sha256"

LATEST_TWO_VERSIONS = f"""
SELECT object_key, count(*) AS version_count,
       any_value(version_id) FILTER (place = 1) AS current_version_id,
       any_value(content_sha256) FILTER (place = 1) AS current_sha256,
       any_value(version_id) FILTER (place = 2) AS previous_version_id,
       any_value(content_sha256) FILTER (place = 2) AS previous_sha256
FROM {_RANKED} GROUP BY object_key
"""

UNEXPIRED_VERSIONS = f"SELECT {_METADATA_COLUMNS} FROM {_RANKED} WHERE last_modified > TIMESTAMP '2025-10-28 03:00:00'"

INVENTORY = f"""
SELECT object_key, arg_min(r.size_bytes, place) AS size_bytes, max(last_modified) AS last_modified,
       count(*) AS version_count, sum(r.size_bytes)::bigint AS stored_bytes
FROM {_RANKED} r GROUP BY object_key
"""

PUBLISHED_SALES = f"""
SELECT {_METADATA_COLUMNS} FROM {_RANKED} WHERE place = 1 AND regexp_full_match(object_key, 'sales_[^/]*_filter[.]csv')
"""

VERSION_HISTORY = f"""
SELECT object_key, version_id, last_modified, place AS version_rank, place = 1 AS is_latest, size_bytes FROM {_RANKED}
"""

PREVIOUS_VERSIONS = f"SELECT object_key, version_id, last_modified, content FROM {_RANKED} WHERE place = 2"

RESTORED_VERSIONS = f"""
SELECT {_METADATA_COLUMNS}, content <> current_content AS changed_since
FROM {_RANKED} WHERE last_modified <= TIMESTAMP '2025-10-28 03:00:00'
QUALIFY row_number() {_LATEST_FIRST_WINDOW} = 1
"""

PREVIOUS_VERSION_FILES = rf"""
WITH named AS (
    SELECT *, regexp_replace(object_key, '(\.[^./]*)?$', '_previous\1') AS path FROM {_RANKED} WHERE place = 2
)
SELECT object_key, version_id,
       if(regexp_matches(path, '(^|/)\.?\.?/|\x00') OR EXISTS (FROM named o WHERE starts_with(o.path, n.path || '/'))
          OR list_max(list_transform(string_split(path, '/'), lambda name: strlen(name))) > 255,
          concat_ws('-', 'version', version_id, sha256(object_key)), path) AS file_path,
       size_bytes, content_sha256
FROM named n
"""
