"""Incremental sales file ingestion: publishing, logging, archiving and running revenue totals."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, length
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.numbers import exact_sum
from tallyworks.operators.joins import lookup_join
from tallyworks.plans.inbox.files import (
    TARGET_PRODUCTS,
    validate_files,
    orders,
    filter_sales_files,
)
from tallyworks.plans.inbox.publishing import publish
from tallyworks.sources.objects import fetch_objects, list_objects, move_objects
from tallyworks.sources.scratch import materialize_with_metrics, scratch_scope
from tallyworks.sources.store import TableStore, TableWrite, append, replace
from tallyworks.streaming.batches import commit_batches

INGEST_LOG = "ingest_log"
REVENUE = "product_revenue"
ARCHIVE_FOLDER = "archive"

# A reused path with a different size or modification time counts as a new file.
_FILE_KEY_COLUMNS = ["file_path", "size_bytes", "modified_at"]
_LOG_SCHEMA = (
    "file_path string, size_bytes bigint, modified_at timestamp_ntz, "
    "status string, reason string, rows_read bigint, rows_kept bigint"
)


def _publish_files(
    files: DataFrame, destination: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Publish the files and return their ingest log entries."""
    results = publish(
        files.withColumn("size_bytes", length("content").cast("long")),
        destination,
        products,
    )
    return results.select(
        *_FILE_KEY_COLUMNS, "status", "reason", "rows_read", "rows_kept"
    )


def start_publishing(
    files: DataFrame, destination: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Publish a stream from ``filter_sales_files`` and append each file's result to the ``ingest_log`` table.

    Each batch creates a new version of the log; earlier versions remain available through ``TableStore.read``.
    """

    def publish_batch(batch_df: DataFrame) -> list[TableWrite]:
        return [append(INGEST_LOG, _publish_files(batch_df, destination).distinct())]

    store.create(INGEST_LOG, _LOG_SCHEMA)
    return commit_batches(files, store, "publishing", publish_batch, every=every)


def run_ingest(
    inbox: str,
    destination: str,
    store: TableStore,
    every: float | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
    archive: str | None = None,
    stop: threading.Event | None = None,
) -> None:
    """Publish, log and archive the files in the ``inbox`` folder. If ``every`` is given, keep polling
    until ``stop`` is set, waiting that many seconds between polls.

    A file moves to ``archive`` (by default a subfolder of the inbox) only after its output is written and
    logged. The next poll completes any interrupted moves. Rejected files stay in place and are logged
    once. Files should be fully written before being renamed into the inbox.

    The log serves as the job's checkpoint. Spark's file source is unsuitable: it skips empty files and
    new files that reuse a path, also lists the archive, and tracks every seen path on the driver.
    """
    store.create(INGEST_LOG, _LOG_SCHEMA)
    stop = stop or threading.Event()
    while True:
        with scratch_scope(store.spark):
            _poll(
                inbox,
                destination,
                archive or f"{inbox}/{ARCHIVE_FOLDER}",
                store,
                products,
            )
        if every is None or stop.wait(every):
            return


def _poll(
    inbox: str,
    destination: str,
    archive: str,
    store: TableStore,
    products: Sequence[str],
) -> None:
    """Run one ingest cycle with a single non-recursive inbox listing and a single read of the log."""
    listing = filter_sales_files(list_objects(store.spark, inbox, recursive=False), "")
    inbox_files, metrics = materialize_with_metrics(listing, files=count("*"))
    if not metrics["files"]:
        return
    is_new = isnull("status")
    is_published = col("status") == "published"
    logged_files = lookup_join(
        store.read(INGEST_LOG), inbox_files, _FILE_KEY_COLUMNS, "left_semi"
    ).select(*_FILE_KEY_COLUMNS, "status")
    inbox_files, metrics = materialize_with_metrics(
        inbox_files.join(logged_files, _FILE_KEY_COLUMNS, "left"),
        new=count_if(is_new),
        unmoved=count_if(is_published),
    )
    files_to_archive = inbox_files.filter(is_published).select("file_path")
    if metrics["new"]:
        log_entries = _publish_files(
            fetch_objects(inbox_files.filter(is_new).drop("status"), inbox),
            destination,
            products,
        )
        store.commit(append(INGEST_LOG, log_entries))
        store.merge_appends(INGEST_LOG)
        files_to_archive = files_to_archive.union(
            log_entries.filter(is_published).select("file_path")
        )
    if metrics["new"] or metrics["unmoved"]:
        move_objects(
            files_to_archive,
            inbox,
            archive,
            keep_displaced_in=f"{store.root}/displaced",
        )


def start_revenue(
    files: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``product_revenue`` table: order count and total amount per day and target product.

    State holds one row per day and product and is never evicted, so late data can update any date.
    """
    target_orders = orders(validate_files(files)).filter(
        col("product").isin(*TARGET_PRODUCTS)
    )
    totals = target_orders.groupBy("order_date", "product").agg(
        count("*").alias("order_count"), exact_sum(col("amount")).alias("total_amount")
    )
    store.create(REVENUE, totals.schema)
    return commit_batches(
        totals,
        store,
        "revenue",
        lambda batch_df: [replace(REVENUE, batch_df)],
        every=every,
        output_mode="complete",
    )
