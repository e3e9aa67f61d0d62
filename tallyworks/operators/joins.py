"""Joins that handle skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyworks.session import get_shuffle_partitions
from tallyworks.sources import storage

_MAX_SALTS = 1024
_SAMPLE_FRACTION = 0.02
_BYTES_PER_KEY = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, which may be skewed, to ``lookup_df`` on ``keys``.

    ``lookup_df`` is broadcast if its input files fit the session's broadcast threshold, so it must
    not fan out its input. Call ``materialize`` first on a small aggregate of a large table.
    Above the threshold, both sides are shuffled and hot keys are salted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join by salting the hot keys in ``df`` and replicating their lookup rows for each salt value.

    AQE skew join handling does the same, but not when ``lookup_df`` is aggregated on the join key.
    Hot keys are detected by sampling; a misclassified key affects performance, never the result.
    """
    num_salts = min(max(get_shuffle_partitions(df.sparkSession), 2), _MAX_SALTS)
    # Keys of different types hash differently even when they compare equal.
    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    sample_df = df.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    is_hot = key_hash.isin(
        sample_df.freqItems(["key"], support=0.25 / num_salts).first()[0]
    )

    # Unlike rand(), this salt doesn't depend on row order, which can change when a task is retried.
    # Including the partition id spreads duplicate rows across salts.
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable_columns), lit(num_salts))
    salted_df = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return salted_df.join(
        lookup_df.withColumn("_salt", explode(salt_values)), [*keys, "_salt"], how
    ).drop("_salt")


def drop_existing_keys(
    batch_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``batch_df`` whose numeric ``key`` is not in the much larger ``existing_df``."""
    if not storage.has_input_files(existing_df) and existing_df.isEmpty():
        return batch_df
    return batch_df.join(
        _prune_by_key_range(existing_df.select(key), batch_df, key), key, "left_anti"
    ).select(*batch_df.columns)


def filter_to_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of the large table ``existing_df`` whose numeric ``key`` is in ``batch_df``."""
    return (
        _prune_by_key_range(existing_df, batch_df, key)
        .join(batch_df.select(key), key, "left_semi")
        .select(*existing_df.columns)
    )


def _prune_by_key_range(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Cheaply pre-filter ``existing_df``, keeping at least every row whose key is in the batch.

    Only the batch's key range is read. If keys increase over time, Parquet statistics then skip
    most of the history. If the batch's keys are small enough to broadcast, a semi join filters
    the range further, so that a single outlier key can't force a shuffle of the history.
    """
    if fits_broadcast(existing_df) or not storage.has_input_files(existing_df):
        return existing_df
    min_key, max_key, key_count = batch_df.agg(
        F.min(key), F.max(key), count(key)
    ).first()
    in_range_df = existing_df.filter(col(key).between(min_key, max_key))
    if key_count * _BYTES_PER_KEY <= _get_broadcast_threshold(batch_df.sparkSession):
        return in_range_df.join(
            broadcast(batch_df.select(key).dropna()), key, "left_semi"
        )
    return in_range_df


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is backed by files that fit the session's broadcast threshold."""
    return storage.is_input_size_within(df, _get_broadcast_threshold(df.sparkSession))
