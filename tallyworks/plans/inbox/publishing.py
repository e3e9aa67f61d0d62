"""Publish filtered sales files and backfill missing outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tallyworks.plans.inbox.files import TARGET_PRODUCTS, validate_files, with_outputs
from tallyworks.sources.objects import put_objects
from tallyworks.sources.scratch import materialize, scratch_scope
from tallyworks.sources.store import TableStore, append

REPUBLISH_LOG = "republish_log"


def publish(
    files: DataFrame, destination: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Filter each valid file to ``products`` and write it to ``destination`` under its ``output_name``.

    Returns each file's ``status``, ``reason``, ``rows_read`` and ``rows_kept``. Invalid files are
    marked as rejected, while a failed write raises so that it is never reported as published.
    The result is materialized, so the input files can safely be moved afterwards.
    """
    processed = materialize(with_outputs(validate_files(files), products))
    is_valid = isnull("reason")
    put_objects(
        processed.filter(is_valid).select(
            col("output_name").alias("file_path"), "content"
        ),
        destination,
    )
    return processed.drop("content").withColumn(
        "status", when(is_valid, "published").otherwise("rejected")
    )


def republish_missing(
    archived: DataFrame, bucket_keys: DataFrame, destination: str, store: TableStore
) -> None:
    """Republish archived files whose output has no matching ``object_key`` in ``bucket_keys``.

    Results are appended to the ``republish_log`` table. Files already logged there are not retried.
    """
    store.create(
        REPUBLISH_LOG,
        "object_key string, status string, rows_read bigint, rows_published bigint",
    )
    processed_keys = (
        bucket_keys.select("object_key")
        .union(store.read(REPUBLISH_LOG).select("object_key"))
        .distinct()
    )
    missing = archived.join(
        processed_keys, col("output_name") == col("object_key"), "left_anti"
    )
    with scratch_scope(store.spark):
        log_entries = publish(missing, destination).select(
            col("output_name").alias("object_key"),
            when(isnull("reason"), "republished").otherwise("rejected").alias("status"),
            "rows_read",
            col("rows_kept").alias("rows_published"),
        )
        store.commit(append(REPUBLISH_LOG, log_entries))
