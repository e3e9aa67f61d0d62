"""Predefined queries on the ``user_events`` table in ``folder``.

Queries that write data use a new path in the shared folder unless ``output`` is given.
Reports built from daily states are read-only if the store already contains states.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyworks.operators import cohorts
from tallyworks.operators.sessions import sessionize
from tallyworks.plans.activity import job, returns, rollup
from tallyworks.sources.store import TableStore, open_store, replace
from tallyworks.sources.tables import read_table, stream_table
from tallyworks.streaming.activity import start_retention, start_rollup
from tallyworks.streaming.batches import split_by_range, replay

NOW = datetime(2025, 10, 31, 3)
FIRST_SCORED_DAY = date(2025, 9, 1)
SESSION_GAP = timedelta(minutes=30)


def _read_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_events")


def _get_or_create_state_store(
    spark: SparkSession, folder: str, output: str | None, *extra_keys: str
) -> TableStore:
    """Open the store at ``output``, building daily states from the events only if it has none."""
    store = open_store(spark, output, "activity")
    if not store.has(job.STATES):
        store.commit(
            job.build_states_append(
                rollup.daily_states(_read_events(spark, folder), extra_keys).drop(
                    *extra_keys
                )
            )
        )
    return store


def retention_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users in each daily cohort who returned within 7 days."""
    return cohorts.retention(_read_events(spark, folder), "user_id", "event_time")


def user_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp and date of each user's first event."""
    return cohorts.get_first_seen(_read_events(spark, folder), "user_id", "event_time")


def events_with_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with its user's cohort date and the number of days since that date."""
    return cohorts.with_cohort(
        _read_events(spark, folder).drop("insert_batch"), "user_id", "event_time"
    )


def user_sessions(
    spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each user's events, totaling actions and points. Inactivity longer than ``gap`` ends a session."""
    totals = {"total_actions": lit(1), "total_spent": col("points_spent")}
    return sessionize(
        _read_events(spark, folder), "user_id", "event_time", gap, **totals
    )


def retention_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily retention curve for each cohort's first week."""
    return cohorts.retention_curve(_read_events(spark, folder), "user_id", "event_time")


def retention_after_expiry(
    spark: SparkSession, folder: str, as_of: datetime = NOW
) -> DataFrame:
    """Compute retention over the last 30 days of events and count existing users misclassified as new."""
    return returns.compute_retention_after_expiry(
        _read_events(spark, folder), as_of, job.EVENT_TTL_DAYS
    )


def stream_retention_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the events in insertion order and return the final retention report."""
    store = open_store(spark, None, "retention")
    for events in replay(
        _read_events(spark, folder).select("user_id", "event_time", "insert_batch"),
        "insert_batch",
    ):
        start_retention(events, store).awaitTermination()
    return store.read("retention")


def predict_7d_return(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    score_from: date = FIRST_SCORED_DAY,
    as_of: datetime = NOW,
) -> DataFrame:
    """Predict each recent user's 7-day return probability with a model trained on earlier cohorts."""
    store = open_store(spark, output, "returns")
    return returns.forecast_returns(
        _read_events(spark, folder), store, score_from, as_of.date()
    )


def daily_event_rollup(
    spark: SparkSession, folder: str, as_of: datetime = NOW
) -> DataFrame:
    """Load the events incrementally into a new store, apply the TTLs, and report from its states."""
    increments = [
        (str(i), batch)
        for i, batch in enumerate(
            split_by_range(_read_events(spark, folder), "insert_batch")
        )
    ]
    return job.run_rollup_job(open_store(spark, None, "activity"), increments, as_of)


def daily_rollup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the exact daily report from raw events, for validating the stored estimates."""
    return rollup.build_exact_daily_report(_read_events(spark, folder))


def events_time_ordered(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recreate the event table, append the events incrementally, and read it back."""
    store = open_store(spark, output, "activity")
    job.create_tables(store, anew=True)
    for batch in split_by_range(_read_events(spark, folder), "insert_batch"):
        store.commit(job.build_events_append(batch))
    return store.read(job.EVENTS).drop("insert_batch")


def events_compact_days(spark: SparkSession, folder: str) -> DataFrame:
    """Load the events incrementally, compact partitions fragmented by late events, and read the table back."""
    store = open_store(spark, None, "activity")
    for batch in split_by_range(_read_events(spark, folder), "insert_batch"):
        store.commit(job.build_events_append(batch))
    job.compact_events(store)
    return store.read(job.EVENTS).drop("insert_batch")


def events_expire_ttl(
    spark: SparkSession, folder: str, as_of: datetime = NOW
) -> DataFrame:
    """Load the events into a new store, expire those older than 30 days, and read back the rest."""
    store = open_store(spark, None, "activity")
    store.commit(job.build_events_append(_read_events(spark, folder)))
    job.expire_events(store, as_of)
    return store.read(job.EVENTS).drop("event_date")


def rollup_batch_states(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store separate aggregate states for each insert batch and return their metrics."""
    store = open_store(spark, output, "activity")
    store.commit(
        replace(
            "insert_states",
            rollup.daily_states(_read_events(spark, folder), ["insert_batch"]),
        )
    )
    return store.read("insert_states").select(
        "insert_batch", *rollup.DAY_AND_TYPE, *rollup.metric_columns()
    )


def rollup_compact(
    spark: SparkSession, folder: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Store the states of each insert batch, then merge them by day and event type and drop expired days."""
    store = _get_or_create_state_store(spark, folder, output, "insert_batch")
    job.compact_states(store, as_of)
    return store.read(job.STATES).select(
        *rollup.DAY_AND_TYPE, *rollup.metric_columns(), "states_merged"
    )


def rollup_merge_monthly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute monthly users, points and actions from stored daily states."""
    return rollup.build_monthly_report(
        _get_or_create_state_store(spark, folder, output).read(job.STATES)
    )


def rolling_active_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute daily, weekly and 30-day active users for each day from stored daily states."""
    return rollup.build_rolling_report(
        _get_or_create_state_store(spark, folder, output).read(job.STATES)
    )


def rollup_weekly_retention(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute week-over-week user retention from stored daily states."""
    return rollup.compute_weekly_retention(
        _get_or_create_state_store(spark, folder, output).read(job.STATES)
    )


def rollup_check(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile the states stored at ``output`` with the raw events to detect missing or duplicate increments.

    Days before the first event are excluded because states are retained longer than events. If no
    store exists, the states of each insert batch are built first.
    """
    states = _get_or_create_state_store(spark, folder, output, "insert_batch").read(
        job.STATES
    )
    events = _read_events(spark, folder)
    first_day = events.select(F.min("event_time").cast("date")).scalar()
    return rollup.reconcile_with_events(
        states.filter(col("event_date") >= first_day), events
    )


def stream_event_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the events into stored states and return the daily report once the stream finishes."""
    store = open_store(spark, output, "activity")
    start_rollup(stream_table(spark, folder, "user_events"), store).awaitTermination()
    return rollup.build_daily_report(store.read(job.STATES))
