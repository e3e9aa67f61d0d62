"""Predefined queries on the ``object_versions`` table in ``folder``.

Queries that persist data write to ``output``, which defaults to a new path in the shared folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.bucket import job, versions
from tallyworks.sources.access import StoreAccess
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.store import open_store, replace
from tallyworks.sources.tables import read_table
from tallyworks.streaming.batches import split_by_range

NOW = datetime(2025, 10, 31, 3)
RESTORE_POINT = datetime(2025, 10, 28, 3)
PUBLISHED_SALES_GLOB = "sales_*_filter.csv"


def _read_object_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "object_versions")


def versioned_object_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the versions to a bucket in batches, then read back each key's two latest versions."""
    store = open_store(spark, output, "bucket")
    for batch in split_by_range(_read_object_versions(spark, folder), "last_modified"):
        job.add_versions(store, batch)
    return versions.get_current_and_previous(job.read_versions(store))


def expire_versions(
    spark: SparkSession, folder: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Write the versions to a bucket, expire those over three days old, and return metadata for the rest."""
    store = open_store(spark, output, "bucket")
    job.add_versions(store, _read_object_versions(spark, folder))
    job.expire(store, as_of)
    return versions.get_version_metadata(job.read_versions(store))


def bucket_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List each key with its current size, last modified time and total storage across versions."""
    return versions.build_inventory(_read_object_versions(spark, folder))


def bucket_fetch_objects(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pattern: str = PUBLISHED_SALES_GLOB,
) -> DataFrame:
    """Download the published sales files and return metadata for the downloaded copies."""
    return versions.get_version_metadata(
        job.download(
            _read_object_versions(spark, folder),
            pattern,
            output or new_scratch_path(spark, "download"),
        )
    )


def bucket_download_versions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    access: StoreAccess | None = None,
) -> DataFrame:
    """Download each key's previous version as ``<name>_previous.<extension>`` and return the file metadata."""
    if access:
        access.use_in(spark)
    all_versions = _read_object_versions(spark, folder)
    previous_versions = versions.previous(all_versions).select(
        "object_key", "version_id"
    )
    files = job.download_versions(
        all_versions, previous_versions, output or new_scratch_path(spark, "download")
    )
    return files.select(
        "object_key",
        "version_id",
        "file_path",
        versions.size_bytes(),
        versions.content_sha256(),
    )


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each key's versions, ranked from newest to oldest."""
    return versions.build_history(_read_object_versions(spark, folder))


def previous_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous version of each key that has been overwritten."""
    return versions.previous(_read_object_versions(spark, folder))


def bucket_restore_as_of(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    timestamp: datetime = RESTORE_POINT,
) -> DataFrame:
    """Restore a snapshot of the bucket as of ``timestamp`` to a new location and return its metadata."""
    store = open_store(spark, output, "restored")
    store.commit(
        replace(
            "restored_objects",
            versions.as_of(_read_object_versions(spark, folder), timestamp),
        )
    )
    return versions.get_version_metadata(
        store.read("restored_objects"), "changed_since"
    )
