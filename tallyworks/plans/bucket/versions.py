"""Queries on a table of object versions. When timestamps tie, the version with the higher id is newer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    length,
    max_by,
    row_number,
    sha2,
    struct,
    when,
)

from tallyworks.functions.dates import at
from tallyworks.operators.ordering import last_per_key, number_rows

VERSION_ORDER = ["last_modified", "version_id"]
VERSION_KEY_COLUMNS = ["object_key", "version_id", "last_modified"]


def size_bytes() -> Column:
    return length("content").cast("long").alias("size_bytes")


def content_sha256() -> Column:
    return sha2("content", 256).alias("content_sha256")


def get_version_metadata(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the versions with ``content`` replaced by its size and SHA-256 digest."""
    return versions.select(
        *VERSION_KEY_COLUMNS, size_bytes(), content_sha256(), *extra_cols
    )


def current(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key."""
    return last_per_key(versions, ["object_key"], VERSION_ORDER)


def get_latest_versions(versions: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` versions of each key, with their ``version_rank``.

    Spark also applies a small rank limit before the shuffle, so even a heavily skewed key
    shuffles at most ``limit`` rows per task.
    """
    window = Window.partitionBy("object_key").orderBy(*map(desc, VERSION_ORDER))
    return versions.withColumn("version_rank", row_number().over(window)).filter(
        col("version_rank") <= limit
    )


def previous(versions: DataFrame, back: int = 1) -> DataFrame:
    """Return the version ``back`` steps before the current one, for each key that has one."""
    return (
        get_latest_versions(versions, back + 1)
        .filter(col("version_rank") == back + 1)
        .select(*VERSION_KEY_COLUMNS, "content")
    )


def build_history(versions: DataFrame) -> DataFrame:
    """Rank the versions of each key, with 1 as the latest. ``content`` is dropped before the shuffle."""
    metadata = versions.select(*VERSION_KEY_COLUMNS, size_bytes())
    ranked = number_rows(
        metadata, ["object_key"], VERSION_ORDER, "version_rank", descending=True
    )
    return ranked.select(
        *VERSION_KEY_COLUMNS,
        "version_rank",
        (col("version_rank") == 1).alias("is_latest"),
        "size_bytes",
    )


def build_inventory(versions: DataFrame) -> DataFrame:
    """Return each key's current size, last modified time, version count and total stored bytes."""
    return (
        versions.select(*VERSION_KEY_COLUMNS, size_bytes())
        .groupBy("object_key")
        .agg(
            max_by("size_bytes", struct(*VERSION_ORDER)).alias("size_bytes"),
            F.max("last_modified").alias("last_modified"),
            count("*").alias("version_count"),
            F.sum("size_bytes").alias("stored_bytes"),
        )
    )


def get_current_and_previous(versions: DataFrame) -> DataFrame:
    """Return each key's version count and the ids and digests of its two latest versions."""
    agg_exprs = [
        F.max(when(col("version_rank") == rank, col(column))).alias(
            f"{prefix}_{suffix}"
        )
        for rank, prefix in enumerate(["current", "previous"], start=1)
        for column, suffix in [
            ("version_id", "version_id"),
            ("content_sha256", "sha256"),
        ]
    ]
    latest = (
        get_latest_versions(get_version_metadata(versions), 2)
        .groupBy("object_key")
        .agg(*agg_exprs)
    )
    return (
        versions.groupBy("object_key")
        .agg(count("*").alias("version_count"))
        .join(latest, "object_key")
    )


def as_of(versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each key's version as of ``cutoff``. ``changed_since`` is true if the current content differs."""
    sort_key = struct(*VERSION_ORDER)
    snapshots = versions.groupBy("object_key").agg(
        max_by(
            struct(*VERSION_ORDER, "content"),
            when(col("last_modified") <= at(cutoff), sort_key),
        ).alias("then"),
        max_by("content", sort_key).alias("now"),
    )
    changed = (col("then.content") != col("now")).alias("changed_since")
    return snapshots.filter(isnotnull("then")).select("object_key", "then.*", changed)


def check_keys_exist(requested_keys: DataFrame, versions: DataFrame) -> DataFrame:
    """Add a ``key_exists`` flag and the latest ``last_modified`` time to each requested ``object_key``."""
    latest = versions.groupBy("object_key").agg(
        F.max("last_modified").alias("last_modified")
    )
    joined = requested_keys.join(latest, "object_key", "left")
    return joined.select(
        *requested_keys.columns,
        isnotnull("last_modified").alias("key_exists"),
        "last_modified",
    )
