"""Maintain the archive store and its daily JSON reports. Source documents are never modified.

Each run appends its upserted documents as a new revision, so write cost scales with the number of
changes rather than the size of the archive. ``read_archive`` returns each user's latest revision.
"""

import math
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    lit,
    sort_array,
    spark_partition_id,
)

from tallyworks.functions.dates import EPOCH, naive_utc
from tallyworks.operators.ordering import last_per_key
from tallyworks.plans.archive.dormancy import DEFAULT_RULE, Dormancy, archive_changes
from tallyworks.session import run_concurrently
from tallyworks.sources.documents import has_report, scan_documents, write_json_once
from tallyworks.sources.scratch import materialize, scratch_scope
from tallyworks.sources.store import TableStore, TableWrite, append, create_empty_df

ARCHIVE = "archive"
CHANGES = "archive_changes"
RUN_DAYS = "run_days"
IMPORTED = 0
REPORT_SCHEMA = "date string, archived_users_count bigint, part int, archived_user_ids array<bigint>"
IDS_PER_REPORT_PART = 1_000_000

_RUNS = "archive runs"


def import_archive(store: TableStore, archive: DataFrame) -> None:
    """Initialize a store from an existing archive. Subsequent imports are no-ops."""
    store.commit(
        append(ARCHIVE, archive.withColumn("revision", lit(IMPORTED).cast("long"))),
        step="import",
    )


def read_archive(store: TableStore) -> DataFrame:
    """Return the latest archived document for each user."""
    return last_per_key(store.read(ARCHIVE), ["user_id"], ["revision"]).drop("revision")


def build_archive_upsert(store: TableStore, documents: DataFrame) -> TableWrite:
    """Build the write that upserts ``documents`` into the archive, keyed by user."""
    return append(
        ARCHIVE, documents.withColumn("revision", lit(store.version() + 1).cast("long"))
    )


def run_archive_job(
    documents: DataFrame,
    store: TableStore,
    report_dir: str,
    *run_times: datetime,
    rule: Dormancy = DEFAULT_RULE,
) -> None:
    """Archive dormant users as of each run time, and write each day's report under ``report_dir``.

    Pass one run time for a daily run, or several to backfill. Runs before the last completed run are
    skipped and produce no report. Rerunning the last completed run updates the archive again but keeps
    the day's original report. Nothing is written if ``documents`` is empty.
    """
    if documents.isEmpty():
        return
    store.create(ARCHIVE, build_archive_upsert(store, documents).rows.schema)
    times = sorted(map(naive_utc, run_times))
    pending = [
        time for time in times if not store.is_done(_RUNS, _to_epoch_seconds(time) + 1)
    ]
    if pending:
        with scratch_scope(store.spark):
            changes = materialize(
                archive_changes(documents, read_archive(store), pending, rule)
            )
            changelog = changes.select(
                col("run_at").cast("date").alias("run_date"),
                "user_id",
                "action",
                "doc_id",
            )
            days = store.spark.range(1).select(
                explode(lit([time.date() for time in pending])).alias("run_date")
            )
            is_rerun = store.is_done(_RUNS, _to_epoch_seconds(pending[-1]))
            store.commit(
                build_archive_upsert(
                    store,
                    last_per_key(changes, ["user_id"], ["run_at"]).drop(
                        "run_at", "action"
                    ),
                ),
                append(CHANGES, changelog, "run_date"),
                append(RUN_DAYS, days),
                step=None if is_rerun else _RUNS,
                number=_to_epoch_seconds(pending[-1]),
            )
    write_reports(store, report_dir, sorted({time.date() for time in times}))


def _to_epoch_seconds(time: datetime) -> int:
    return int((time - EPOCH).total_seconds())


def write_reports(store: TableStore, report_dir: str, days: Sequence[date]) -> None:
    """Write missing reports for ``days`` that had a run. They are built from the store, so none are lost on a crash."""

    def write_report(day: date) -> None:
        write_json_once(
            build_report_parts(store.read(CHANGES, days=lambda d: d == day), day),
            report_dir,
            str(day),
        )

    missing_days = [
        day for day in days if not has_report(store.spark, report_dir, str(day))
    ]
    if missing_days and store.has(RUN_DAYS):
        runs = store.read(RUN_DAYS).filter(col("run_date").isin(missing_days)).collect()
        run_concurrently(
            store.spark, write_report, sorted({run.run_date for run in runs})
        )


def build_report_parts(
    changes: DataFrame, day: date, ids_per_part: int = IDS_PER_REPORT_PART
) -> DataFrame:
    """Build the daily report as one or more JSON objects of roughly ``ids_per_part`` users each.

    Each object contains the date, the total count of changed users, its ``part`` number and the next
    range of user ids in ascending order. Partitioning avoids collecting all ids in a single task.
    """
    users = changes.select("user_id").distinct()
    user_count = users.count()
    # The null placeholder sorts into the first partition, so one part exists even if no users changed.
    padded = users.union(changes.sparkSession.sql("SELECT NULL"))
    partitioned = padded.repartitionByRange(
        max(math.ceil(user_count / ids_per_part), 1), "user_id"
    )
    parts = partitioned.withColumn("part", spark_partition_id() + 1).groupBy("part")
    return parts.agg(
        sort_array(collect_list("user_id")).alias("archived_user_ids")
    ).select(
        lit(str(day)).alias("date"),
        lit(user_count).cast("long").alias("archived_users_count"),
        "*",
    )


def read_report(spark: SparkSession, report_dir: str, day: date) -> DataFrame:
    """Read the report parts for ``day``, or return an empty DataFrame if the report does not exist."""
    if not has_report(spark, report_dir, str(day)):
        return create_empty_df(spark, REPORT_SCHEMA)
    return scan_documents(spark, f"{report_dir}/{day}", REPORT_SCHEMA)


def merge_report_parts(parts: DataFrame) -> DataFrame:
    """Merge a report's parts into a single record. All of its user ids must fit in memory."""
    user_ids = flatten(sort_array(collect_list("archived_user_ids")))
    return parts.groupBy("date", "archived_users_count").agg(
        user_ids.alias("archived_user_ids")
    )
