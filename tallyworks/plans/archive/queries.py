"""Predefined queries on the ``user_documents`` and ``archived_users`` tables in ``folder``.

Queries that persist data write to ``output``, which defaults to a new path in the shared folder.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.plans.archive import dormancy, job
from tallyworks.sources.documents import read_collection, write_collection
from tallyworks.sources.store import TableStore, create_empty_df, open_store
from tallyworks.sources.tables import SCHEMAS, read_table, stream_table
from tallyworks.streaming.archive import start_archiving

NOW = datetime(2024, 2, 4, 12)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_documents")


def _read_archived_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archived_users")


def _init_store(spark: SparkSession, folder: str, output: str | None) -> TableStore:
    store = open_store(spark, output, "archive")
    job.import_archive(store, _read_archived_users(spark, folder))
    return store


def _read_changes(store: TableStore) -> DataFrame:
    if store.has(job.CHANGES):
        return store.read(job.CHANGES)
    return create_empty_df(
        store.spark, "run_date date, user_id bigint, action string, doc_id bigint"
    )


def archive_dormant_users(
    spark: SparkSession, folder: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Run the daily job and return the updated archive, with that day's ``action`` for each user."""
    store = _init_store(spark, folder, output)
    job.run_archive_job(
        _read_documents(spark, folder), store, f"{store.root}/reports", as_of
    )
    daily_changes = _read_changes(store).filter(col("run_date") == as_of.date())
    actions = daily_changes.groupBy("user_id").agg(F.min("action").alias("action"))
    return (
        job.read_archive(store)
        .join(actions, "user_id", "left")
        .fillna({"action": "kept"})
    )


def archive_report(
    spark: SparkSession, folder: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Run the daily job twice and return the stored report, which the second run does not overwrite."""
    store = _init_store(spark, folder, output)
    report_dir = f"{store.root}/reports"
    for _ in range(2):
        job.run_archive_job(_read_documents(spark, folder), store, report_dir, as_of)
    return job.merge_report_parts(job.read_report(spark, report_dir, as_of.date()))


def archive_catch_up(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = NOW,
    days: int = 7,
) -> DataFrame:
    """Backfill ``days`` daily runs ending at ``as_of`` and return the changes from each run."""
    store = _init_store(spark, folder, output)
    run_times = [as_of - timedelta(days=offset) for offset in range(days)]
    job.run_archive_job(
        _read_documents(spark, folder), store, f"{store.root}/reports", *run_times
    )
    return _read_changes(store)


def archive_document_collection(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = NOW,
    start_from: str | None = None,
) -> DataFrame:
    """Run the daily job, export the full archive as JSON documents under ``collection``, and read them back.

    A new store is seeded from ``archived_users``, or from a previously exported collection at ``start_from``.
    """
    store = open_store(spark, output, "archive")
    schema = SCHEMAS["archived_users"]
    seed = (
        read_collection(spark, start_from, schema).drop("document")
        if start_from
        else _read_archived_users(spark, folder)
    )
    job.import_archive(store, seed)
    job.run_archive_job(
        _read_documents(spark, folder), store, f"{store.root}/reports", as_of
    )
    write_collection(job.read_archive(store), f"{store.root}/collection")
    return read_collection(spark, f"{store.root}/collection", schema)


def stream_archive_upsert(
    spark: SparkSession, folder: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Run the streaming upsert to completion and return the resulting archive."""
    store = _init_store(spark, folder, output)
    start_archiving(
        stream_table(spark, folder, "user_documents"), store, as_of
    ).awaitTermination()
    return job.read_archive(store)


def dormant_documents(
    spark: SparkSession, folder: str, as_of: datetime = NOW
) -> DataFrame:
    """Return documents whose account is over 30 days old and whose event is over 14 days old."""
    return _read_documents(spark, folder).filter(dormancy.DEFAULT_RULE.holds(as_of))


def archive_new_users(
    spark: SparkSession, folder: str, as_of: datetime = NOW
) -> DataFrame:
    """Return the document that a run would insert for each dormant user who is not yet archived."""
    return dormancy.find_new_users(
        dormancy.candidates(_read_documents(spark, folder), as_of),
        _read_archived_users(spark, folder),
    )


def archive_changed_users(
    spark: SparkSession, folder: str, as_of: datetime = NOW
) -> DataFrame:
    """Return archived users whose document a run would replace, with the changed columns."""
    candidate_docs = dormancy.candidates(_read_documents(spark, folder), as_of)
    return dormancy.find_changed_users(
        candidate_docs, _read_archived_users(spark, folder)
    )


def inactive_users(
    spark: SparkSession, folder: str, as_of: datetime = NOW
) -> DataFrame:
    """Return users whose latest document is dormant, with the number of days since their last event."""
    return dormancy.find_inactive_users(_read_documents(spark, folder), as_of)


def archived_users_returned(
    spark: SparkSession, folder: str, as_of: datetime = NOW
) -> DataFrame:
    """Return archived users who have been active in the last 14 days."""
    return dormancy.returned(
        _read_documents(spark, folder), _read_archived_users(spark, folder), as_of
    )
