"""Account history reconstruction and integrity checks based on the audit log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tallyworks.functions.dates import at
from tallyworks.functions.text import differs
from tallyworks.operators.components import find_connected_components
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import last_per_key, with_window_columns
from tallyworks.plans.accounts.updates import FIELDS, assigned_fields, wrap_assignment
from tallyworks.sources.scratch import materialize

ACCOUNT_FIELD_KEYS = ["user_id", "field_changed"]
LOG_ORDER = ["changed_at", "id"]


def filter_valid_entries(audit_log: DataFrame) -> DataFrame:
    """Return the log entries for audited fields that have a non-null ``user_id`` and ``changed_at``."""
    return audit_log.filter(
        isnotnull("user_id")
        & isnotnull("changed_at")
        & col("field_changed").isin(FIELDS)
    )


def get_accounts_as_of(
    accounts: DataFrame, audit_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each audited field at ``as_of``: the old value of its next change, or the current value if there is none."""

    def get_earliest_old_value(field: str) -> Column:
        sort_key = when(col("field_changed") == field, struct(*LOG_ORDER))
        return min_by(wrap_assignment(col("old_value")), sort_key).alias(f"set_{field}")

    later_changes_df = filter_valid_entries(audit_log).filter(
        col("changed_at") > at(as_of)
    )
    rollback_df = (
        later_changes_df.groupBy("user_id")
        .agg(*map(get_earliest_old_value, FIELDS))
        .withColumnRenamed("user_id", "id")
    )
    return accounts.join(rollback_df, "id", "left").select("id", *assigned_fields())


def build_field_history(audit_log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each field. Version 0 is the value before the first logged change."""
    entries_df = with_window_columns(
        filter_valid_entries(audit_log),
        ACCOUNT_FIELD_KEYS,
        LOG_ORDER,
        total_before={"earlier": lit(1)},
        following={"next_at": col("changed_at")},
    )

    def build_version(
        version_no: Column, value_column: str, valid_from: Column, valid_to_column: str
    ) -> Column:
        return struct(
            version_no.alias("version_no"),
            col(value_column).alias("field_value"),
            valid_from.alias("valid_from"),
            col(valid_to_column).alias("valid_to"),
        )

    initial_version = build_version(
        col("earlier"), "old_value", lit(None).cast("timestamp_ntz"), "changed_at"
    )
    new_version = build_version(
        col("earlier") + 1, "new_value", col("changed_at"), "next_at"
    )
    versions = when(col("earlier") == 0, array(initial_version, new_version)).otherwise(
        array(new_version)
    )
    return entries_df.select(*ACCOUNT_FIELD_KEYS, inline(versions))


def find_chain_breaks(accounts: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Find inconsistencies that indicate missing log entries. A complete log of existing accounts has none.

    A ``gap`` is a change whose old value differs from the previous change's new value. A field's latest change
    is flagged as ``drift`` if the account's current value differs, or ``no_account`` if the account is missing.
    """

    def build_issue_columns(
        issue_type: Column, expected: Column, actual: Column
    ) -> list[Column | str]:
        value_columns = [expected.alias("expected_value"), actual.alias("found_value")]
        return [
            col("id").alias("audit_id"),
            issue_type.alias("problem"),
            *ACCOUNT_FIELD_KEYS,
            *value_columns,
        ]

    entries_df = filter_valid_entries(audit_log)
    lagged_df = with_window_columns(
        entries_df,
        ACCOUNT_FIELD_KEYS,
        LOG_ORDER,
        previous={"left": wrap_assignment(col("new_value"))},
    )
    gap_checks_df = lagged_df.filter(isnotnull("left")).select(
        *build_issue_columns(lit("gap"), col("left.value"), col("old_value"))
    )

    current_df = accounts.select(
        col("id").alias("user_id"), struct(*FIELDS).alias("account")
    )
    current_value = coalesce(
        *[when(col("field_changed") == f, col("account")[f]) for f in FIELDS]
    )
    drift_checks_df = (
        last_per_key(
            entries_df.select(*ACCOUNT_FIELD_KEYS, *LOG_ORDER, "new_value"),
            ACCOUNT_FIELD_KEYS,
            LOG_ORDER,
        )
        .join(current_df, "user_id", "left")
        .select(
            *build_issue_columns(
                when(isnull("account"), "no_account").otherwise("drift"),
                col("new_value"),
                current_value,
            )
        )
    )
    is_mismatch = differs(col("expected_value"), col("found_value"))
    return gap_checks_df.union(drift_checks_df).filter(
        is_mismatch | (col("problem") == "no_account")
    )


def find_linked_accounts(accounts: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Group accounts that are connected through shared current or historical email addresses.

    Each account is linked only to the minimum user id for an address rather than pairwise, so
    an address shared by a million accounts produces only a million edges.
    """
    current_emails_df = accounts.select(
        col("id").alias("user_id"), col("email").alias("address")
    )
    email_changes_df = audit_log.filter(col("field_changed") == "email")
    logged_emails_df = email_changes_df.select(
        "user_id", explode(array("old_value", "new_value"))
    )
    user_ids_df = current_emails_df.select("user_id")
    all_emails_df = current_emails_df.union(
        lookup_join(logged_emails_df, user_ids_df, ["user_id"], "left_semi")
    ).filter(col("address") != "")
    id_ranges_df = all_emails_df.groupBy("address").agg(
        F.min("user_id").alias("lowest"), F.max("user_id").alias("highest")
    )
    shared_emails_df = materialize(
        id_ranges_df.filter(col("lowest") < col("highest")).drop("highest")
    )
    components_df = find_connected_components(
        lookup_join(all_emails_df, shared_emails_df, ["address"], "inner"),
        "user_id",
        "lowest",
    )

    members_df = user_ids_df.join(
        components_df.withColumnRenamed("node", "user_id"), "user_id", "left"
    )
    members_df = members_df.select(
        "user_id", coalesce("root", "user_id").alias("group_id")
    )
    non_root_counts_df = components_df.groupBy(col("root").alias("group_id")).count()
    group_size = coalesce("count", lit(0)) + 1
    return lookup_join(members_df, non_root_counts_df, ["group_id"]).select(
        "user_id", "group_id", group_size.alias("group_size")
    )
