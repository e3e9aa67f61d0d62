"""Update statements that match accounts by id.

A statement assigns the fields listed in ``set_fields``, including nulls, and always sets
``updated_at``. Statements are ordered by ``executed_at``, then ``update_id``. Duplicate statements
are applied once, and statements for unknown accounts are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from tallyworks.functions.text import differs
from tallyworks.operators.columns import unpivot_metrics
from tallyworks.operators.ordering import with_window_columns

# The audited fields, in the order in which one statement's changes are logged.
FIELDS = ["name", "email", "role"]
STATEMENT_ORDER = ["executed_at", "update_id"]


def wrap_assignment(value: Column) -> Column:
    """Wrap a value in a struct to distinguish "set to null" from "not set"."""
    return struct(value.alias("value"))


def with_assignments(statements: DataFrame) -> DataFrame:
    """Replace ``set_fields`` and the ``new_*`` columns with one ``set_*`` assignment struct per field."""
    set_cols = {
        f"set_{f}": when(
            array_contains("set_fields", f), wrap_assignment(col(f"new_{f}"))
        )
        for f in FIELDS
    }
    return statements.withColumns(set_cols).drop(
        "set_fields", *[f"new_{f}" for f in FIELDS]
    )


def assigned_fields() -> list[Column]:
    """Return the account's field columns with the ``set_*`` assignments applied."""
    return [
        when(isnull(f"set_{f}"), col(f)).otherwise(col(f"set_{f}.value")).alias(f)
        for f in FIELDS
    ]


def apply_updates(accounts: DataFrame, statements: DataFrame) -> DataFrame:
    """Apply all statements to the accounts. Only each field's latest assignment is shuffled."""
    sort_key = struct(*STATEMENT_ORDER)
    latest = [
        max_by(f"set_{f}", when(isnotnull(f"set_{f}"), sort_key)).alias(f"set_{f}")
        for f in FIELDS
    ]
    by_account = with_assignments(statements).groupBy(col("user_id").alias("id"))
    updated = accounts.join(
        by_account.agg(*latest, F.max("executed_at").alias("last_at")), "id", "left"
    )
    return updated.select(
        "id", *assigned_fields(), coalesce("last_at", "updated_at").alias("updated_at")
    )


def get_assignment_changes(
    assignments: DataFrame, key: str, **lag_cols: Column
) -> DataFrame:
    """Return one row per statement and field whose assignment differs from the previous one for the key.

    ``before`` is the previous assignment, or null if there is none, and ``after`` is the new one.
    Each column in ``lag_cols`` holds its last non-null value from the preceding rows.
    """
    before_cols = {f"before_{f}": col(f"set_{f}") for f in FIELDS}
    transitions = {
        f: {"before": col(f"before_{f}"), "after": col(f"set_{f}")} for f in FIELDS
    }
    windowed = with_window_columns(
        assignments, [key], STATEMENT_ORDER, previous=before_cols | lag_cols
    )
    rows = windowed.select(
        key,
        *STATEMENT_ORDER,
        "executed_by",
        *lag_cols,
        unpivot_metrics("field_changed", transitions),
    )
    return rows.filter(isnotnull("after") & differs(col("before"), col("after")))


def change_columns() -> list[Column]:
    """Return the columns that map a ``get_assignment_changes`` row to an audit log entry."""
    return [
        col("update_id"),
        col("user_id"),
        col("executed_at").alias("changed_at"),
        col("executed_by").alias("changed_by"),
        col("field_changed"),
        col("before.value").alias("old_value"),
        col("after.value").alias("new_value"),
    ]


def field_changes(accounts: DataFrame, statements: DataFrame) -> DataFrame:
    """Return one row per statement and changed field, including changes that are later reverted.

    Each account is seeded as a statement with a null timestamp that sets every field. It sorts first,
    so it supplies the old values for the first real statement. A duplicate statement sorts next to
    its original and is a no-op.
    """
    seed_rows = accounts.select(
        col("id").alias("user_id"),
        *[wrap_assignment(col(f)).alias(f"set_{f}") for f in FIELDS],
    )
    timeline = with_assignments(statements).unionByName(
        seed_rows, allowMissingColumns=True
    )
    changes = get_assignment_changes(
        timeline, "user_id", known_account=when(isnull("update_id"), True)
    )
    return changes.filter("known_account").select(*change_columns())
