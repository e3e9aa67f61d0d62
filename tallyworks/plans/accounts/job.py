"""The account store: the ``accounts``, their ``audit_log``, and the log's daily CSV exports.

Every update writes the accounts, the log and the applied statement ids in one atomic commit, so
readers never see a change without its log rows, and reruns are idempotent.

The log is partitioned by day and its maximum id is stored separately, so the nightly job reads only
yesterday's partition regardless of the log's size.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    current_user,
    date_add,
    date_format,
    lit,
)

from tallyworks.functions.dates import at, naive_utc, utc_now
from tallyworks.operators.changes import diff_snapshots
from tallyworks.operators.columns import update_where, with_defaults
from tallyworks.operators.joins import drop_existing_keys
from tallyworks.operators.lifecycle import cluster_by_time
from tallyworks.operators.ordering import assign_serial_ids
from tallyworks.plans.accounts.renames import (
    apply_chains,
    resolve_statement_chains,
    get_chain_changes,
)
from tallyworks.plans.accounts.updates import FIELDS, apply_updates, field_changes
from tallyworks.sources.csv_files import write_export, write_exports
from tallyworks.sources.scratch import materialize, scratch_scope
from tallyworks.sources.store import DayFilter, TableStore, TableWrite, append, replace
from tallyworks.sources.tables import SCHEMAS

ACCOUNTS = "accounts"
LOG = "audit_log"
LAST_LOG_ID = "last_log_id"
APPLIED_BY_ID = "applied_id_statements"
APPLIED_BY_NAME = "applied_name_statements"
LOG_COLUMNS = [
    "id",
    "user_id",
    "changed_at",
    "changed_by",
    "field_changed",
    "old_value",
    "new_value",
]

# Export names include the run time to the minute. The nightly run starts at 03:00.
EXPORT_PREFIX = "users_audit_export_"
NIGHTLY_RUN_TIME = time(3, 0)


def create_tables(store: TableStore) -> None:
    """Create the store's tables if they don't exist."""
    store.create(ACCOUNTS, SCHEMAS["app_users"])
    store.create(LOG, f"{SCHEMAS['users_audit']}, changed_on date", "changed_on")
    store.create(LAST_LOG_ID, "id bigint")


def read_log(store: TableStore, day_filter: DayFilter | None = None) -> DataFrame:
    """Read the audit log, optionally pruning its date partitions with ``day_filter``."""
    return store.read(LOG, days=day_filter).select(*LOG_COLUMNS)


def import_tables(
    store: TableStore, accounts: DataFrame, audit_log: DataFrame | None = None
) -> None:
    """Initialize a store from existing accounts and their audit log. Repeated imports are no-ops."""
    writes = [replace(ACCOUNTS, accounts)]
    if audit_log is not None:
        writes.append(
            replace(
                LOG,
                cluster_by_time(audit_log, "changed_on", "changed_at", "id"),
                "changed_on",
            )
        )
        writes.append(replace(LAST_LOG_ID, audit_log.agg(F.max("id").alias("id"))))
    store.commit(*writes, step="import")
    create_tables(store)


def register_accounts(
    store: TableStore, new_accounts: DataFrame, order_by: Sequence[str], as_of: datetime
) -> None:
    """Append new accounts with sequential ids in ``order_by`` order, starting after the current maximum id.

    Columns missing from ``new_accounts`` get the table's defaults: the run time for ``updated_at``, otherwise null.
    """
    create_tables(store)
    accounts = store.read(ACCOUNTS)
    with_ids = assign_serial_ids(new_accounts, order_by, after=accounts)
    store.commit(
        append(
            ACCOUNTS,
            with_defaults(with_ids, accounts.schema, {"updated_at": at(as_of)}),
        )
    )


def _build_log_writes(store: TableStore, changes: DataFrame) -> list[TableWrite]:
    """Build the writes that append ``changes`` to the log, with ids ordered by statement, account and field."""
    last_id = store.read(LAST_LOG_ID)
    sortable = materialize(
        changes.withColumn(
            "field_no", array_position(lit(FIELDS), col("field_changed"))
        )
    )
    with_ids = assign_serial_ids(
        sortable, ["changed_at", "update_id", "user_id", "field_no"], after=last_id
    )
    log_rows = with_ids.select(
        *LOG_COLUMNS, col("changed_at").cast("date").alias("changed_on")
    )
    new_last_id = last_id.union(sortable.agg(count("*"))).agg(F.sum("id").alias("id"))
    return [
        append(LOG, log_rows.hint("rebalance", "changed_on"), "changed_on"),
        replace(LAST_LOG_ID, new_last_id),
    ]


def get_pending_statements(
    store: TableStore, applied_table: str, statements: DataFrame
) -> DataFrame:
    """Return the deduplicated statements whose ids are not yet in ``applied_table``."""
    store.create(applied_table, "update_id bigint")
    return materialize(
        drop_existing_keys(
            statements.distinct(), store.read(applied_table), "update_id"
        )
    )


def run_id_statements(store: TableStore, statements: DataFrame) -> None:
    """Apply and log the pending statements that match accounts by id."""
    with scratch_scope(store.spark):
        accounts = store.read(ACCOUNTS)
        pending = get_pending_statements(store, APPLIED_BY_ID, statements)
        if not pending.isEmpty():
            store.commit(
                replace(ACCOUNTS, apply_updates(accounts, pending)),
                *_build_log_writes(store, field_changes(accounts, pending)),
                append(APPLIED_BY_ID, pending.select("update_id")),
            )


def run_name_statements(store: TableStore, statements: DataFrame) -> None:
    """Apply and log the pending statements that match accounts by name."""
    with scratch_scope(store.spark):
        accounts = store.read(ACCOUNTS)
        pending = get_pending_statements(store, APPLIED_BY_NAME, statements)
        if not pending.isEmpty():
            chains = resolve_statement_chains(pending)
            store.commit(
                replace(
                    ACCOUNTS, apply_chains(accounts, chains).drop("statements_applied")
                ),
                *_build_log_writes(store, get_chain_changes(accounts, chains)),
                append(APPLIED_BY_NAME, pending.select("update_id")),
            )


def run_update(
    store: TableStore,
    condition: Column,
    assignments: Mapping[str, Column],
    as_of: datetime | None = None,
    actor: str | None = None,
) -> None:
    """Apply and log one conditional update. ``as_of`` defaults to now and ``actor`` to the session user."""
    if not set(assignments) <= set(FIELDS):
        raise ValueError(f"only {FIELDS} can be assigned")
    accounts = store.read(ACCOUNTS)
    run_ts = at(as_of or utc_now())
    matched = accounts.filter(condition)
    changes = diff_snapshots(
        matched, matched.withColumns(dict(assignments)), "id", FIELDS
    ).withColumnRenamed("id", "user_id")
    metadata = {
        "update_id": lit(0),
        "changed_at": run_ts,
        "changed_by": lit(actor) if actor else current_user(),
    }
    with scratch_scope(store.spark):
        updated = update_where(
            accounts, condition, {**assignments, "updated_at": run_ts}
        )
        store.commit(
            replace(ACCOUNTS, updated),
            *_build_log_writes(store, changes.withColumns(metadata)),
        )


def export_previous_day(store: TableStore, export_dir: str, as_of: datetime) -> str:
    """Export the log rows for the calendar day before ``as_of`` and return the export name."""
    run_time = naive_utc(as_of)
    name = f"{EXPORT_PREFIX}{run_time:%Y%m%d_%H%M}"
    yesterday = run_time.date() - timedelta(days=1)
    write_export(read_log(store, lambda day: day == yesterday), export_dir, name)
    return name


def backfill_exports(
    audit_log: DataFrame, export_dir: str, as_of: datetime
) -> list[str]:
    """Backfill the exports for all nightly runs through the ``as_of`` date in a single pass."""
    past_rows = audit_log.filter(
        col("changed_at") < at(datetime.combine(naive_utc(as_of).date(), time.min))
    )
    run_day = date_format(date_add(col("changed_at").cast("date"), 1), "yyyyMMdd")
    name = concat(lit(EXPORT_PREFIX), run_day, lit(f"_{NIGHTLY_RUN_TIME:%H%M}"))
    return write_exports(
        past_rows.select(*LOG_COLUMNS, name.alias("export_name")),
        export_dir,
        "export_name",
    )


def run_audit_job(
    store: TableStore, statements: DataFrame, export_dir: str, as_of: datetime
) -> str:
    """Run the nightly job: apply the pending name-based statements, then export yesterday's log."""
    run_name_statements(store, statements)
    return export_previous_day(store, export_dir, as_of)
