"""Stream account updates into a field-level change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.joins import filter_to_batch_keys
from tallyworks.operators.ordering import last_per_key
from tallyworks.plans.accounts.job import APPLIED_BY_ID, get_pending_statements
from tallyworks.plans.accounts.updates import apply_updates, field_changes
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore, TableWrite, append
from tallyworks.streaming.batches import commit_batches

CHANGES = "field_changes"
REVISIONS = "account_revisions"
_CHANGE_SCHEMA = (
    "update_id bigint, user_id bigint, changed_at timestamp_ntz, changed_by string, "
    "field_changed string, old_value string, new_value string"
)


def start_auditing(
    statements: DataFrame,
    accounts: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a stream of update-by-id statements and append the resulting changes to ``field_changes``.

    Statements must arrive in order, though any may be redelivered at any time. ``accounts`` is the
    initial snapshot and is read on the first start only. Each micro-batch appends a new revision of the
    affected accounts instead of rewriting them; ``read_current_accounts`` returns the latest revisions.
    """

    def build_revision_append(df: DataFrame) -> TableWrite:
        return append(
            REVISIONS, df.withColumn("revision", lit(store.version()).cast("long"))
        )

    def audit_batch(batch_df: DataFrame) -> list[TableWrite]:
        pending_statements = get_pending_statements(store, APPLIED_BY_ID, batch_df)
        affected_ids = pending_statements.select(col("user_id").alias("id")).distinct()
        previous_accounts = materialize(
            _newest(filter_to_batch_keys(store.read(REVISIONS), affected_ids, "id"))
        )
        return [
            append(CHANGES, field_changes(previous_accounts, pending_statements)),
            build_revision_append(apply_updates(previous_accounts, pending_statements)),
            append(APPLIED_BY_ID, pending_statements.select("update_id")),
        ]

    store.commit(build_revision_append(accounts), step="starting accounts")
    store.create(CHANGES, _CHANGE_SCHEMA)
    return commit_batches(
        statements,
        store,
        "auditing",
        audit_batch,
        every=every,
        revised={REVISIONS: "id"},
    )


def read_current_accounts(store: TableStore) -> DataFrame:
    """Return the latest revision of each account."""
    return _newest(store.read(REVISIONS))


def _newest(revisions: DataFrame) -> DataFrame:
    return last_per_key(revisions, ["id"], ["revision"]).drop("revision")
