"""Mergeable daily aggregates.

Distinct user counts are not additive across inserts or days, so each stored aggregate state holds
a theta sketch of its users alongside its sum and count. Any set of states can be merged into one,
which lets a report span weeks or months long after the raw events have expired.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

DAY_AND_TYPE = ["event_date", "event_type"]
STATE_SCHEMA = "event_date date, event_type string, users binary, total_spent bigint, total_actions bigint, states_merged bigint"

# A sketch retains 2**14 hashes: it is exact up to that many users and within about 0.8% above that.
# Its size is bounded at a few hundred kilobytes regardless of cardinality.
SKETCH_SIZE_LOG2 = 14


def daily_states(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate events into one state per day, event type and combination of ``extra_keys``."""
    return events.groupBy(
        *extra_keys, col("event_time").cast("date").alias("event_date"), "event_type"
    ).agg(
        theta_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("users"),
        F.sum("points_spent").alias("total_spent"),
        count("*").alias("total_actions"),
        lit(1).cast("long").alias("states_merged"),
    )


def _merge_aggregations() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("total_spent", "total_actions", "states_merged")
    ]
    return [theta_union_agg("users", SKETCH_SIZE_LOG2).alias("users"), *sums]


def merge_states(
    states: DataFrame, keys: Sequence[str] = tuple(DAY_AND_TYPE)
) -> DataFrame:
    """Merge states by ``keys``. A user who appears in several of the merged states is counted once."""
    return states.groupBy(*keys).agg(*_merge_aggregations())


def metric_columns() -> list[Column]:
    """Return the column expressions that convert a state into report metrics."""
    return [
        theta_sketch_estimate("users").alias("unique_users"),
        col("total_spent"),
        col("total_actions"),
    ]


def build_daily_report(states: DataFrame) -> DataFrame:
    """Merge states and report unique users, points spent and actions per day and event type."""
    return (
        merge_states(states)
        .select(*DAY_AND_TYPE, *metric_columns())
        .orderBy(*DAY_AND_TYPE)
    )


def build_monthly_report(states: DataFrame) -> DataFrame:
    """Report metrics per month and event type, plus a monthly total row with a null event type."""
    keys = ["month_start", "event_type"]
    by_type = merge_states(
        states.withColumn("month_start", trunc("event_date", "month")), keys
    )
    return (
        by_type.groupingSets([keys, keys[:1]], *keys)
        .agg(*_merge_aggregations())
        .select(*keys, *metric_columns())
    )


def build_rolling_report(
    states: DataFrame, periods: Sequence[int] = (1, 7, 30), action_period: int = 7
) -> DataFrame:
    """Report distinct users and actions over the trailing periods ending on each day with events.

    Each daily state is exploded to the dates whose trailing periods include it, then grouped by
    date. This avoids a sliding window, which would move all dates into a single partition.
    """
    age = col("age")
    day_offsets = explode(sequence(lit(0), lit(max(*periods, action_period) - 1)))
    exploded = merge_states(states, ["event_date"]).withColumn("age", day_offsets)
    sketches = {
        days: theta_union_agg(when(age < days, col("users")), SKETCH_SIZE_LOG2)
        for days in periods
    }
    totals = exploded.groupBy(date_add("event_date", age).alias("event_date")).agg(
        *[
            theta_sketch_estimate(sketch).alias(f"users_{days}d")
            for days, sketch in sketches.items()
        ],
        F.sum(when(age < action_period, col("total_actions"))).alias(
            f"actions_{action_period}d"
        ),
        bool_or(age == 0).alias("has_events"),
    )
    return totals.filter("has_events").drop("has_events")


def compute_weekly_retention(states: DataFrame) -> DataFrame:
    """For each week with events, count active users and those retained from the previous week.

    Sketches support intersection as well as union, so unlike cohort retention this still works after
    the raw events expire. Weeks start on Monday. The intersection error is relative to the total
    weekly user count, so the estimate is imprecise for a very small overlap between very large sets.
    """
    weeks = merge_states(
        states.withColumn("week_start", trunc("event_date", "week")), ["week_start"]
    )
    lagged = weeks.select(
        date_add("week_start", 7).alias("week_start"),
        col("users").alias("earlier_users"),
    )
    overlap = theta_intersection("users", "earlier_users")
    return weeks.join(lagged, "week_start", "left").select(
        "week_start",
        theta_sketch_estimate("users").alias("active_users"),
        coalesce(theta_sketch_estimate("earlier_users"), lit(0)).alias(
            "previous_week_users"
        ),
        coalesce(theta_sketch_estimate(overlap), lit(0)).alias("retained_users"),
    )


def reconcile_with_events(
    states: DataFrame, events: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare stored states with metrics recomputed from raw ``events``, per day and event type.

    ``agrees`` is true if the totals match and the user count is within the relative ``tolerance``. A
    mismatch suggests a missing or duplicate incremental load. Both inputs must cover the same dates.
    """
    metrics = ["unique_users", "total_spent", "total_actions"]
    stored = merge_states(states).select(
        *DAY_AND_TYPE, struct(*metric_columns()).alias("stored")
    )
    joined = (
        build_exact_daily_report(events)
        .join(stored, DAY_AND_TYPE, "full")
        .fillna(0, metrics)
    )
    users_diff, spent_diff, actions_diff = (
        coalesce(col("stored")[c], lit(0)) - col(c) for c in metrics
    )
    return joined.select(
        *DAY_AND_TYPE,
        *metrics,
        users_diff.alias("users_error"),
        spent_diff.alias("spent_error"),
        actions_diff.alias("actions_error"),
        (
            (F.abs(users_diff) <= tolerance * col("unique_users"))
            & (spent_diff == 0)
            & (actions_diff == 0)
        ).alias("agrees"),
    )


def build_exact_daily_report(events: DataFrame) -> DataFrame:
    """Recompute the daily report from raw events, with exact user counts."""
    return events.groupBy(
        col("event_time").cast("date").alias("event_date"), "event_type"
    ).agg(
        count_distinct("user_id").alias("unique_users"),
        F.sum("points_spent").alias("total_spent"),
        count("*").alias("total_actions"),
    )
