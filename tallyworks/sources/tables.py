"""Schemas and readers for the input tables. Each table is a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DOCUMENT_FIELDS_DDL = (
    "event_type string, event_time timestamp_ntz, "
    "user_info struct<email: string, registration_date: timestamp_ntz>, payload string"
)
_STATEMENT_FIELDS_DDL = (
    "executed_at timestamp_ntz, executed_by string, set_fields array<string>, "
    "new_name string, new_email string, new_role string"
)

SCHEMAS = {
    "retail_sales": (
        "transaction_id string, customer_id string, category string, item string, price_per_unit double, "
        "quantity double, total_spent double, payment_method string, location string, "
        "transaction_date date, discount_applied boolean"
    ),
    "user_events": (
        "user_id bigint, event_type string, points_spent bigint, event_time timestamp_ntz, insert_batch bigint"
    ),
    "app_users": "id bigint, name string, email string, role string, updated_at timestamp_ntz",
    "user_updates": f"update_id bigint, user_id bigint, {_STATEMENT_FIELDS_DDL}",
    "name_updates": f"update_id bigint, match_name string, {_STATEMENT_FIELDS_DDL}",
    "users_audit": (
        "id bigint, user_id bigint, changed_at timestamp_ntz, changed_by string, "
        "field_changed string, old_value string, new_value string"
    ),
    "user_documents": f"doc_id bigint, user_id bigint, {_DOCUMENT_FIELDS_DDL}",
    "archived_users": f"user_id bigint, doc_id bigint, {_DOCUMENT_FIELDS_DDL}",
    "user_logins": "id bigint, username string, event_type string, event_time timestamp_ntz, sent_to_kafka boolean",
    "login_topic": (
        "msg_partition bigint, msg_offset bigint, msg_key bigint, msg_value binary, appended_at timestamp_ntz"
    ),
    "landing_files": "file_path string, modified_at timestamp_ntz, content binary",
    "object_versions": "version_id bigint, object_key string, last_modified timestamp_ntz, content binary",
}

# Default values for columns that were added later and are missing from a table's older files.
_ADDED_COLUMN_DEFAULTS = {"user_logins": {"sent_to_kafka": "false"}}

# By default, a file stream reads the entire backlog in one micro-batch and skips files that are
# a week older than the latest one.
FILE_STREAM_OPTIONS = {"maxFilesPerTrigger": "20000", "maxFileAge": "36500d"}


def get_read_schema(table: str) -> StructType | str:
    """Return the table's read schema, with defaults for columns missing from older files. Stored nulls are kept."""
    if table not in _ADDED_COLUMN_DEFAULTS:
        return SCHEMAS[table]
    schema = StructType.fromDDL(SCHEMAS[table])
    for column, default in _ADDED_COLUMN_DEFAULTS[table].items():
        schema[column].metadata = {"EXISTS_DEFAULT": default}
    return schema


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(get_read_schema(table)).parquet(
        f"{folder}/{table}.parquet"
    )


def stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the table's files as a stream, oldest first."""
    # The file source rejects a path to a single file but accepts a glob that matches it.
    reader = spark.readStream.schema(get_read_schema(table)).options(
        **FILE_STREAM_OPTIONS
    )
    return reader.parquet(f"{folder}/{{{table}.parquet}}")
