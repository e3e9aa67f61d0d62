"""Streaming daily rollup and retention jobs. Neither uses a watermark, so late events are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.text import differs
from tallyworks.operators.cohorts import (
    cohort_counts,
    merge_first_week_activity,
    opening_days,
    retention_report,
)
from tallyworks.operators.joins import filter_to_batch_keys
from tallyworks.operators.ordering import last_per_key
from tallyworks.plans.activity.job import build_states_append, create_states
from tallyworks.plans.activity.rollup import daily_states
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore, TableWrite, append, replace
from tallyworks.streaming.batches import commit_batches


def start_rollup(
    events: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's mergeable aggregate states to the store."""
    create_states(store)
    projected_df = events.select("user_id", "event_type", "points_spent", "event_time")
    return commit_batches(
        projected_df,
        store,
        "rollup",
        lambda batch_df: [build_states_append(daily_states(batch_df))],
        every=every,
    )


def start_retention(
    events: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the ``retention`` table.

    A row is appended to ``opening_days`` only when a user's first-week activity changes, which most
    events don't cause. The report is updated for those users only: each is subtracted from their
    previous cohort and added to their current one.
    """
    store.create(
        "opening_days", "user_id bigint, day_0 date, active bigint, revision bigint"
    )
    store.create(
        "retention",
        "day_0 date, total_users_day_0 bigint, returned_in_7_days bigint, retention_7d_percent double",
    )

    def update_retention(batch_df: DataFrame) -> list[TableWrite]:
        batch_activity = materialize(opening_days(batch_df, "user_id", "event_time"))
        changed_users = materialize(
            _find_changed_users(batch_activity, store.read("opening_days"))
        )
        retracted_counts = cohort_counts(changed_users.select("before.*").dropna())
        updated_counts = (
            cohort_counts(changed_users)
            .union(retracted_counts.select("day_0", -col("members"), -col("returned")))
            .union(store.read("retention").drop("retention_7d_percent"))
            .groupBy("day_0")
            .agg(F.sum("members").alias("members"), F.sum("returned").alias("returned"))
        )
        revision = lit(store.version()).cast("long")
        return [
            append(
                "opening_days",
                changed_users.drop("before").withColumn("revision", revision),
            ),
            replace(
                "retention", retention_report(updated_counts.filter(col("members") > 0))
            ),
        ]

    projected_df = events.select("user_id", "event_time")
    return commit_batches(
        projected_df,
        store,
        "retention",
        update_retention,
        every=every,
        revised={"opening_days": "user_id"},
    )


def _find_changed_users(
    batch_activity: DataFrame, activity_history: DataFrame
) -> DataFrame:
    """Return the users whose first-week activity changes in this batch, with the previous value in ``before``."""
    activity_struct = struct("day_0", "active")
    previous_activity = last_per_key(
        filter_to_batch_keys(activity_history, batch_activity, "user_id"),
        ["user_id"],
        ["revision"],
    )
    joined_df = batch_activity.join(
        previous_activity.select("user_id", activity_struct.alias("before")),
        "user_id",
        "left",
    )
    merged_df = joined_df.withColumn(
        "now", merge_first_week_activity(activity_struct, col("before"))
    )
    return merged_df.filter(differs(col("before"), col("now"))).select(
        "user_id", "now.*", "before"
    )
