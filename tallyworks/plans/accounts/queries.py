"""Predefined queries on ``app_users``, ``user_updates``, ``name_updates`` and ``users_audit`` in ``folder``.

Queries that write data use a new path in the shared folder unless ``output`` is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, trim

from tallyworks.operators.changes import diff_snapshots
from tallyworks.plans.accounts import history, job, renames, updates
from tallyworks.sources.csv_files import read_exports
from tallyworks.sources.scratch import new_scratch_path, scratch_scope
from tallyworks.sources.store import open_store, replace
from tallyworks.sources.tables import SCHEMAS, read_table
from tallyworks.streaming.accounts import CHANGES, start_auditing
from tallyworks.streaming.batches import replay

NOW = datetime(2025, 10, 31, 3)
START_OF_MONTH = datetime(2025, 10, 1)


def _read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_users")


def _read_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users_audit")


def audit_daily_export(
    spark: SparkSession, folder: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Run the nightly job on the name-based statements and read back its export of yesterday's log."""
    store = open_store(spark, output, "accounts")
    export_dir = f"{store.root}/exports"
    job.import_tables(
        store, _read_accounts(spark, folder), _read_audit_log(spark, folder)
    )
    name = job.run_audit_job(
        store, read_table(spark, folder, "name_updates"), export_dir, as_of
    )
    return read_exports(spark, export_dir, [name], SCHEMAS["users_audit"]).drop(
        "export_name"
    )


def users_apply_updates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the id-based statements, then store and return the updated accounts."""
    store = open_store(spark, output, "accounts")
    updated = updates.apply_updates(
        _read_accounts(spark, folder), read_table(spark, folder, "user_updates")
    )
    store.commit(replace(job.ACCOUNTS, updated))
    return store.read(job.ACCOUNTS)


def audit_field_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the id-based statements and return the rows they append to the audit log."""
    store = open_store(spark, output, "accounts")
    audit_log = _read_audit_log(spark, folder)
    job.import_tables(store, _read_accounts(spark, folder), audit_log)
    job.run_id_statements(store, read_table(spark, folder, "user_updates"))
    previous_max_id = audit_log.agg(F.max("id")).first()[0]
    return job.read_log(store).filter(col("id") > (previous_max_id or 0))


def users_update_by_name(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the name-based statements and store each account with its count of applied statements."""
    store = open_store(spark, output, "accounts")
    with scratch_scope(spark):
        chains = renames.resolve_statement_chains(
            read_table(spark, folder, "name_updates")
        )
        store.commit(
            replace(
                "renamed_accounts",
                renames.apply_chains(_read_accounts(spark, folder), chains),
            )
        )
    return store.read("renamed_accounts")


def users_update_where(
    spark: SparkSession, folder: str, as_of: datetime = NOW, actor: str = "cleanup"
) -> DataFrame:
    """Trim names and set empty emails to null in one audited update, then return the full log."""
    assignments = {"name": trim("name"), "email": nullif("email", lit(""))}
    needs_cleanup = (col("name") != trim("name")) | (col("email") == "")
    store = open_store(spark, None, "accounts")
    job.import_tables(
        store, _read_accounts(spark, folder), _read_audit_log(spark, folder)
    )
    job.run_update(store, needs_cleanup, assignments, as_of, actor)
    return job.read_log(store)


def stream_audit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the id-based statements as a stream and return the resulting change log."""
    store = open_store(spark, None, "audit-stream")
    for statements in replay(read_table(spark, folder, "user_updates"), "executed_at"):
        start_auditing(
            statements, _read_accounts(spark, folder), store
        ).awaitTermination()
    return store.read(CHANGES)


def users_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net change that the pending id-based statements would make to each field."""
    before = _read_accounts(spark, folder)
    after = updates.apply_updates(before, read_table(spark, folder, "user_updates"))
    return diff_snapshots(before, after, "id", updates.FIELDS).withColumnRenamed(
        "id", "user_id"
    )


def audit_export_backfill(
    spark: SparkSession, folder: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Backfill the daily exports for all past days in the log and read them back."""
    export_dir = output or new_scratch_path(spark, "exports")
    names = job.backfill_exports(_read_audit_log(spark, folder), export_dir, as_of)
    return read_exports(spark, export_dir, names, SCHEMAS["users_audit"])


def users_as_of(
    spark: SparkSession, folder: str, as_of: datetime = START_OF_MONTH
) -> DataFrame:
    """Return a point-in-time snapshot of each account's name, email and role."""
    return history.get_accounts_as_of(
        _read_accounts(spark, folder), _read_audit_log(spark, folder), as_of
    )


def audit_field_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value history of each account field, with validity intervals."""
    return history.build_field_history(_read_audit_log(spark, folder))


def audit_chain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps between consecutive logged values, and final values that don't match the account."""
    return history.find_chain_breaks(
        _read_accounts(spark, folder), _read_audit_log(spark, folder)
    )


def accounts_linked_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into connected components by shared current or past email addresses."""
    return history.find_linked_accounts(
        _read_accounts(spark, folder), _read_audit_log(spark, folder)
    )
