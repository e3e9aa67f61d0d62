"""A bucket backed by the ``versions`` table, partitioned by day so that expiry can drop whole partitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    element_at,
    every,
    explode,
    forall,
    isnotnull,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    split,
    transform,
    when,
)

from tallyworks.functions.dates import at
from tallyworks.functions.text import glob_match
from tallyworks.operators import lifecycle
from tallyworks.operators.joins import drop_existing_keys
from tallyworks.operators.ordering import assign_serial_ids
from tallyworks.plans.bucket.versions import VERSION_KEY_COLUMNS, current
from tallyworks.sources import storage
from tallyworks.sources.access import StoreAccess
from tallyworks.sources.objects import fetch_objects, put_objects
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore, append
from tallyworks.sources.tables import SCHEMAS

VERSIONS = "versions"
VERSION_TTL_DAYS = 3

# File system limits, in bytes, on the length of a file name and of a full path.
_LONGEST_NAME, _LONGEST_PATH = 255, 4095
_INVALID_PATH_PATTERN = r"(\A|/)\.{0,2}/|\x00"


def read_versions(store: TableStore) -> DataFrame:
    """Read all unexpired versions, with the schema expected by the ``versions`` module."""
    return store.read(VERSIONS).drop("written_on")


def _create_versions_table(store: TableStore) -> None:
    store.create(
        VERSIONS, f"{SCHEMAS['object_versions']}, written_on date", "written_on"
    )


def add_versions(store: TableStore, versions: DataFrame) -> None:
    """Append versions that already have ids and timestamps, skipping ids that exist in the store."""
    _create_versions_table(store)
    new_rows = drop_existing_keys(
        versions.select(*VERSION_KEY_COLUMNS, "content"),
        read_versions(store),
        "version_id",
    )
    clustered = lifecycle.cluster_by_time(
        new_rows, "written_on", "last_modified", "version_id"
    )
    store.commit(append(VERSIONS, clustered, "written_on"))


def upload(store: TableStore, objects: DataFrame, as_of: datetime) -> None:
    """Store each row's ``content`` as the latest version of its ``object_key``."""
    _create_versions_table(store)
    versions = assign_serial_ids(
        objects, ["object_key"], after=read_versions(store), name="version_id"
    )
    add_versions(store, versions.withColumn("last_modified", at(as_of)))


def expire(
    store: TableStore, as_of: datetime, ttl_days: int = VERSION_TTL_DAYS
) -> None:
    """Delete versions older than ``ttl_days``. This includes current versions, so a key may be removed entirely."""
    lifecycle.delete_expired_rows(
        store, VERSIONS, "last_modified", ttl_days, as_of, "version_id"
    )


def download(versions: DataFrame, pattern: str, folder: str) -> DataFrame:
    """Write the current content of each key matching the glob ``pattern`` to a file named after the key.

    Returns those versions with their ``content`` read back from the files.
    """
    matched = versions.filter(glob_match(col("object_key"), pattern)).withColumn(
        "file_path", col("object_key")
    )
    put_objects(current(matched), folder)
    return fetch_objects(current(matched.drop("content")), folder).drop("file_path")


def download_versions(
    versions: DataFrame,
    selected: DataFrame,
    folder: str,
    suffix: str = "_previous",
    access: StoreAccess | None = None,
) -> DataFrame:
    """Write each version whose ``object_key`` and ``version_id`` are in ``selected`` to a separate file.

    ``file_path`` is the key with ``suffix`` inserted before the extension. If that path is invalid under
    ``folder`` or collides with a selected version that has a higher id, the name falls back to the version
    id and a hash of the key. Returns the downloads with their ``content`` read back from the files.
    """
    spark = versions.sparkSession
    if access:
        access.use_in(spark)
    join_keys = ["object_key", "version_id"]
    max_dir_bytes = (
        _LONGEST_PATH
        - len(f"{storage.qualify_path(spark, folder)}/".encode())
        - _LONGEST_NAME
    )
    manifest = materialize(
        _with_file_paths(
            versions.select(*join_keys).join(selected, join_keys, "left_semi"),
            suffix,
            max_dir_bytes,
        )
    )
    put_objects(versions.join(manifest, join_keys), folder)
    return fetch_objects(manifest, folder)


def _with_file_paths(versions: DataFrame, suffix: str, max_dir_bytes: int) -> DataFrame:
    """Add a unique ``file_path`` to each version, limiting its directory portion to ``max_dir_bytes``."""
    key = col("object_key")
    parts = split("path", "/")
    extension = regexp_extract(key, r"\.[^./]*+\z", 0)
    stem = left(key, length(key) - length(extension))
    with_paths = versions.withColumn("path", concat(stem, lit(suffix), extension))
    # Assign each path to its highest version id, unless the path is a parent directory of another file.
    ancestors = transform(
        parts, lambda _, depth: array_join(F.slice(parts, 1, depth), "/")
    )
    paths = with_paths.select("path", "version_id").union(
        with_paths.select(explode(ancestors), lit(None))
    )
    owners = paths.groupBy("path").agg(
        when(every(isnotnull("version_id")), F.max("version_id")).alias("owner")
    )
    is_valid_path = (
        (col("owner") == col("version_id"))
        & ~col("path").rlike(_INVALID_PATH_PATTERN)
        & forall(parts, lambda name: octet_length(name) <= _LONGEST_NAME)
        & (octet_length(element_at(ancestors, -1)) <= max_dir_bytes)
    )
    fallback_path = concat_ws("-", lit("version"), "version_id", sha2(key, 256))
    file_path = when(is_valid_path, col("path")).otherwise(fallback_path)
    return with_paths.join(owners, "path").select(
        *versions.columns, file_path.alias("file_path")
    )
