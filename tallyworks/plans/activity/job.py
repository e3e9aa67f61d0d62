"""The activity store: raw ``events`` with a 30-day TTL and aggregated ``daily_states`` with a 180-day TTL."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, trunc

from tallyworks.operators import lifecycle
from tallyworks.plans.activity.rollup import (
    DAY_AND_TYPE,
    STATE_SCHEMA,
    build_daily_report,
    daily_states,
    merge_states,
)
from tallyworks.sources.store import TableStore, TableWrite, append
from tallyworks.sources.tables import SCHEMAS

EVENTS, STATES = "events", "daily_states"
EVENT_TTL_DAYS, STATE_TTL_DAYS = 30, 180


def create_tables(store: TableStore, anew: bool = False) -> None:
    """Create both tables if they don't exist. If ``anew`` is set, replace existing tables with empty ones."""
    store.create(
        EVENTS, f"{SCHEMAS['user_events']}, event_date date", "event_date", anew
    )
    create_states(store, anew)


def create_states(store: TableStore, anew: bool = False) -> None:
    store.create(STATES, f"{STATE_SCHEMA}, stored_month date", "stored_month", anew)


def build_events_append(events: DataFrame) -> TableWrite:
    """Build an append of events partitioned by event date, with each file sorted by time and user."""
    return append(
        EVENTS,
        lifecycle.cluster_by_time(events, "event_date", "event_time", "user_id"),
        "event_date",
    )


def build_states_append(states: DataFrame) -> TableWrite:
    """Build an append of states partitioned by month, so compaction can skip unchanged months."""
    return append(
        STATES,
        states.withColumn("stored_month", trunc("event_date", "month")),
        "stored_month",
    )


def load_increment(store: TableStore, events: DataFrame, name: str) -> bool:
    """Append new events and their aggregate states, unless an increment with this ``name`` is already loaded.

    Only the increment is read. A late event adds another state for its day without modifying existing ones.
    """
    return store.commit(
        build_events_append(events),
        build_states_append(daily_states(events)),
        step=f"load {name}",
    )


def expire_events(
    store: TableStore, as_of: datetime, ttl_days: int = EVENT_TTL_DAYS
) -> None:
    """Delete expired raw events. Their aggregate states are retained, so reports are unaffected."""
    lifecycle.delete_expired_rows(
        store, EVENTS, "event_time", ttl_days, as_of, "user_id"
    )


def compact_events(store: TableStore) -> None:
    """Compact the small files that incremental inserts and late events leave in each date partition."""
    lifecycle.compact_days(store, EVENTS, "event_time", "user_id")


def compact_states(
    store: TableStore, as_of: datetime, ttl_days: int = STATE_TTL_DAYS
) -> None:
    """Merge states into one per day and event type and drop expired days. Only affected months are rewritten."""
    key_counts = store.read(STATES).groupBy("stored_month", *DAY_AND_TYPE).count()
    to_compact = key_counts.filter(
        (col("count") > 1) | ~lifecycle.is_unexpired("event_date", ttl_days, as_of)
    )
    if months := set(to_compact.select(collect_set("stored_month")).first()[0]):
        unexpired = lifecycle.filter_unexpired(
            store.read(STATES, days=months.__contains__), "event_date", ttl_days, as_of
        )
        store.commit(
            replace(
                build_states_append(merge_states(unexpired)),
                replaces=months.__contains__,
            )
        )
        store.purge(STATES)


def run_rollup_job(
    store: TableStore,
    increments: Sequence[tuple[str, DataFrame]],
    as_of: datetime,
    event_ttl_days: int = EVENT_TTL_DAYS,
    state_ttl_days: int = STATE_TTL_DAYS,
) -> DataFrame:
    """Load the named increments, apply both tables' TTLs, and return the daily report from the states."""
    create_tables(store)
    for name, events in increments:
        load_increment(store, events, name)
    expire_events(store, as_of, event_ttl_days)
    compact_states(store, as_of, state_ttl_days)
    return build_daily_report(store.read(STATES))
