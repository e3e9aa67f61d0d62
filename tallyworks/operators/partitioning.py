"""Partitioning helpers for increasing parallelism and limiting skew."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    rand,
    when,
)

from tallyworks.session import get_default_parallelism

# With this many splits per core, the other cores stay busy while one processes a large split.
_MIN_SPLITS_PER_CORE = 4
# Expected number of sampled rows per task. A key with at least 5% of that number is hot.
_SAMPLES_PER_TASK = 1000
_HOT_KEY_MIN_HITS = _SAMPLES_PER_TASK // 20
# Hot keys are tracked by hash bucket to bound the list. Other keys in the same bucket are also treated as hot.
_NUM_BUCKETS = 16_384


def repartition_if_few_splits(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` if it has so few splits that one straggler could delay the job.

    Streaming DataFrames and those with enough partitions for the cluster are returned unchanged.
    """
    num_tasks = get_default_parallelism(df.sparkSession)
    if df.isStreaming or df.rdd.getNumPartitions() >= _MIN_SPLITS_PER_CORE * num_tasks:
        return df
    return df.repartition(num_tasks, *keys)


def divide_work(
    df: DataFrame, key: str, group: Column, rows_per_task: int, full_group: float
) -> tuple[int, Column]:
    """Return the task count for a shuffle by ``key`` and a predicate for rows to pre-aggregate by key and ``group``.

    The predicate matches hot keys, which would overload a task. It matches all rows unless the other keys'
    sampled groups average fewer than ``full_group`` rows. It is never null and is constant within a key.
    Both values are estimated from a sample, so correctness should not depend on them.
    """
    sample_fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    bucket = pmod(F.hash(key), lit(_NUM_BUCKETS))
    # Sample random rows to detect hot keys, and all rows of a few keys to estimate group sizes.
    is_sampled_key = bucket < sample_fraction * _NUM_BUCKETS
    sample_df = df.withColumn("_hit", rand(seed=0) < sample_fraction).filter(
        col("_hit") | is_sampled_key
    )
    key_stats_df = sample_df.groupBy(key).agg(
        count_if("_hit").alias("_hits"),
        count("*").alias("_rows"),
        approx_count_distinct(when(is_sampled_key, group), rsd=0.1).alias("_groups"),
    )
    is_hot = col("_hits") >= _HOT_KEY_MIN_HITS
    row_count, group_count = (
        F.sum(when(is_sampled_key & ~is_hot, col(name)))
        for name in ("_rows", "_groups")
    )
    sample_count, hot_buckets, is_sparse = key_stats_df.agg(
        F.sum("_hits"),
        collect_set(when(is_hot, bucket)),
        row_count < full_group * group_count,
    ).first()
    num_tasks = max(
        get_default_parallelism(df.sparkSession),
        math.ceil((sample_count or 0) / sample_fraction / rows_per_task),
    )
    return num_tasks, bucket.isin(hot_buckets) if is_sparse else lit(True)
