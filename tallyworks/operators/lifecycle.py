"""Table maintenance: time-based clustering, TTL expiry and compaction."""

from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyworks.functions.dates import days_before, naive_utc
from tallyworks.operators.ordering import last_per_key
from tallyworks.sources.store import TableStore, TableWrite, replace


def cluster_by_time(
    df: DataFrame, day_column: str, time_column: str, *tie_breakers: str
) -> DataFrame:
    """Derive ``day_column`` from ``time_column`` and cluster so that each file holds sorted rows from one day.

    Rebalancing produces one file for a low-volume day and as many as needed for a high-volume day.
    Unlike range partitioning, it needs no extra scan for sampling.
    """
    dated_df = df.withColumn(day_column, col(time_column).cast("date"))
    return dated_df.hint("rebalance", day_column).sortWithinPartitions(
        day_column, time_column, *tie_breakers
    )


def is_unexpired(time_column: str, ttl_days: int, as_of: datetime) -> Column:
    """Return false where ``time + ttl_days <= as_of``. Dates are treated as midnight; nulls never expire."""
    timestamp = col(time_column).cast("timestamp_ntz")
    return timestamp.isNull() | (timestamp > days_before(as_of, ttl_days))


def filter_unexpired(
    df: DataFrame, time_column: str, ttl_days: int, as_of: datetime
) -> DataFrame:
    return df.filter(is_unexpired(time_column, ttl_days, as_of))


def delete_expired_rows(
    store: TableStore,
    table: str,
    time_column: str,
    ttl_days: int,
    as_of: datetime,
    *tie_breakers: str
) -> None:
    """Delete expired rows from a table partitioned by day.

    Fully expired partitions are dropped without being read. Only the cutoff-day and null partitions
    are rewritten, and only if either has expired rows. Files are deleted after the commit, so an
    interruption loses no unexpired data; see ``TableStore.purge`` for which files are deleted.
    """
    cutoff_day = (naive_utc(as_of) - timedelta(days=ttl_days)).date()
    boundary_df = store.read(table, days=lambda day: day in (cutoff_day, None))
    needs_rewrite = not boundary_df.filter(
        col(time_column) <= days_before(as_of, ttl_days)
    ).isEmpty()

    def should_replace(day: date | None) -> bool:
        return needs_rewrite if day in (cutoff_day, None) else day < cutoff_day

    if any(map(should_replace, store.days(table))):
        day_column = store.day_column(table)
        unexpired_df = filter_unexpired(
            boundary_df, time_column, ttl_days, as_of
        ).filter(lit(needs_rewrite))
        store.commit(
            TableWrite(
                table,
                cluster_by_time(unexpired_df, day_column, time_column, *tie_breakers),
                day_column,
                should_replace,
            )
        )
    store.purge(table)


def compact_days(
    store: TableStore,
    table: str,
    time_column: str,
    *tie_breakers: str,
    min_fragments: int = 2
) -> None:
    """Compact and sort each day partition that appends have split into at least ``min_fragments`` fragments."""
    fragmented_days = {
        day
        for day, num_fragments in Counter(store.days(table)).items()
        if num_fragments >= min_fragments
    }
    if fragmented_days:
        day_column = store.day_column(table)
        df = cluster_by_time(
            store.read(table, days=fragmented_days.__contains__),
            day_column,
            time_column,
            *tie_breakers
        )
        store.commit(TableWrite(table, df, day_column, fragmented_days.__contains__))
        store.purge(table)


def compact_table(store: TableStore, table: str, key: str) -> None:
    """Compact a table built from many small appends into a few files sorted by ``key``.

    A table with a ``revision`` column is deduplicated to the latest revision per key.
    """
    df = store.read(table)
    if "revision" in df.columns:
        df = last_per_key(df, [key], ["revision"])
    repartitioned_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(key, "_origin")
        .drop("_origin")
    )
    store.commit(
        replace(
            table, repartitioned_df.sortWithinPartitions(key), store.day_column(table)
        )
    )
    store.purge(table)
