"""Gap-based sessionization of events by key.

A key's events within a time slice no longer than the gap always belong to the same session. Pre-aggregating
them reduces even the hottest key to a few rows per slice before the window. This costs an extra shuffle,
so when slices are sparse only hot keys are pre-aggregated.

A task that aggregates slices or sessions holds nearly all of its input in memory. The task count
therefore scales with the event count, and no aggregation runs in the scan stage.

The event count, hot keys and slice density are estimated from a sample. Sampling affects only
the partitioning, never the result.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    timestamp_diff,
    when,
)

from tallyworks.functions.dates import EPOCH, at
from tallyworks.operators.partitioning import divide_work

_EVENTS_PER_TASK = 500_000
# Number of salt values: a burst of events in one slice is spread across up to this many tasks.
_LANES = 32
# Minimum events per slice at which pre-aggregation saves more in sorting than its shuffle costs.
_FULL_SLICE = 3


def sessionize(
    events: DataFrame, key: str, time_column: str, gap: timedelta, **metrics: Column
) -> DataFrame:
    """Return each session's 1-based ``session_no``, ``session_start``, ``session_end`` and the sums of ``metrics``.

    An event starts a new session if it occurs more than ``gap`` after the key's previous event. Events with a null
    timestamp are dropped. ``events`` is scanned up to three times, so ``materialize`` it if it is expensive.
    """
    slice_micros = max(gap // timedelta(microseconds=1), 1)
    epoch_micros = timestamp_diff("MICROSECOND", at(EPOCH), col(time_column))
    slice_start = epoch_micros - pmod(epoch_micros, lit(slice_micros))
    valid_df = events.filter(isnotnull(time_column))
    num_tasks, should_preaggregate = divide_work(
        valid_df, key, slice_start, _EVENTS_PER_TASK, _FULL_SLICE
    )
    sum_exprs = [F.sum(name).alias(name) for name in metrics]
    sliced_df = valid_df.select(
        *[expr.alias(name) for name, expr in metrics.items()],
        key,
        col(time_column).alias("session_start"),
        slice_start.alias("_slice"),
    )
    preaggregated_df = (
        sliced_df.filter(should_preaggregate)
        .withColumn("_lane", spark_partition_id() % _LANES)
        .repartition(num_tasks, key, "_slice", "_lane")
        .groupBy(key, "_slice", "_lane")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_start").alias("session_end"),
            *sum_exprs,
        )
    )
    # Raw events mean more rows to sort than slices, so double the tasks. Their session_end is set after the shuffle.
    intervals_df = (
        sliced_df.filter(~should_preaggregate)
        .unionByName(preaggregated_df, allowMissingColumns=True)
        .drop("_slice", "_lane")
        .repartition(2 * num_tasks, key)
        .withColumn("session_end", coalesce("session_end", "session_start"))
    )
    window = Window.partitionBy(key).orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("session_start") <= previous_end + lit(gap)
    flagged_df = intervals_df.withColumn("opens", when(is_same_session, 0).otherwise(1))
    numbered_df = flagged_df.withColumn("session_no", F.sum("opens").over(window))
    return numbered_df.groupBy(key, "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *sum_exprs,
    )
