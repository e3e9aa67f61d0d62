"""Predefined queries on the ``landing_files`` table in ``folder``. The table represents a directory tree.

Queries that persist data write to a new path in the shared folder unless ``output`` is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from tallyworks.functions.text import file_stem
from tallyworks.plans.bucket import job as bucket_job
from tallyworks.plans.bucket.versions import (
    current,
    build_inventory,
    check_keys_exist,
    size_bytes,
)
from tallyworks.plans.inbox import audits, files, publishing, schemas
from tallyworks.sources.store import open_store, replace
from tallyworks.sources.tables import read_table, stream_table
from tallyworks.streaming import inbox as streams

INBOX, ARCHIVE = "data", "data/archive"
NOW = datetime(2025, 10, 31, 3)


def _read_sales_files(spark: SparkSession, folder: str, subfolder: str) -> DataFrame:
    return files.filter_sales_files(
        read_table(spark, folder, "landing_files"), subfolder
    )


def _stream_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.filter_sales_files(stream_table(spark, folder, "landing_files"), INBOX)


def inbox_matching_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files pending ingestion, with their output names."""
    stem = file_stem(col("file_path")).alias("stem")
    return _read_sales_files(spark, folder, INBOX).select(
        "file_path", stem, "output_name", size_bytes(), "modified_at"
    )


def inbox_validate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each inbox file's header and its rejection reason, if any."""
    validated = files.validate_files(_read_sales_files(spark, folder, INBOX))
    return validated.select(
        "file_path", isnull("reason").alias("accepted"), "reason", "header_names"
    )


def inbox_infer_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Return each inbox file's columns and their inferred types."""
    return schemas.infer_schemas(
        files.validate_files(_read_sales_files(spark, folder, INBOX))
    )


def inbox_orders_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load valid inbox files into a typed orders table, and record rejected files with their reasons."""
    store = open_store(spark, output, "orders")
    validated = files.validate_files(_read_sales_files(spark, folder, INBOX))
    rejected = validated.filter(isnotnull("reason")).select("file_path", "reason")
    store.commit(
        replace("orders", files.orders(validated)), replace("rejected_files", rejected)
    )
    return store.read("orders")


def ingest_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream and publish the inbox files, and return the ingestion log."""
    store = open_store(spark, output, "ingest")
    streams.start_publishing(
        _stream_inbox_files(spark, folder), f"{store.root}/published", store
    ).awaitTermination()
    return store.read(streams.INGEST_LOG).drop("size_bytes", "modified_at")


def stream_product_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the inbox files and return the daily laptop and telephone revenue."""
    store = open_store(spark, output, "revenue")
    streams.start_revenue(_stream_inbox_files(spark, folder), store).awaitTermination()
    return store.read(streams.REVENUE)


def published_keys_exist(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each archived input has an output in the bucket."""
    expected_keys = _read_sales_files(spark, folder, ARCHIVE).select(
        "file_path", col("output_name").alias("object_key")
    )
    return check_keys_exist(expected_keys, read_table(spark, folder, "object_versions"))


def republish_missing_outputs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Republish outputs missing from the bucket, using the archived inputs."""
    store = open_store(spark, output, "republish")
    bucket = read_table(spark, folder, "object_versions")
    publishing.republish_missing(
        _read_sales_files(spark, folder, ARCHIVE),
        bucket,
        f"{store.root}/published",
        store,
    )
    return store.read(publishing.REPUBLISH_LOG)


def inbox_inferred_table(spark: SparkSession, folder: str) -> DataFrame:
    """Combine valid inbox files into one table with a merged, inferred schema."""
    return schemas.build_inferred_table(
        files.validate_files(_read_sales_files(spark, folder, INBOX))
    )


def inbox_repeated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending or archived sales files that duplicate an earlier file under a different name."""
    return audits.find_duplicate_files(
        _read_sales_files(spark, folder, INBOX).union(
            _read_sales_files(spark, folder, ARCHIVE)
        )
    )


def published_outputs_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each output in the bucket contains exactly the target-product orders from its archived input."""
    outputs = read_table(spark, folder, "object_versions").filter(
        col("object_key").endswith(files.OUTPUT_SUFFIX)
    )
    return audits.compare_outputs(
        _read_sales_files(spark, folder, ARCHIVE), current(outputs)
    )


def bucket_upload_files(
    spark: SparkSession, folder: str, as_of: datetime = NOW
) -> DataFrame:
    """Upload every landing file as a new version to a copy of the bucket, and return the bucket inventory."""
    store = open_store(spark, None, "bucket")
    bucket_job.add_versions(store, read_table(spark, folder, "object_versions"))
    landing_files = read_table(spark, folder, "landing_files")
    bucket_job.upload(
        store,
        landing_files.select(col("file_path").alias("object_key"), "content"),
        as_of,
    )
    return build_inventory(bucket_job.read_versions(store))
