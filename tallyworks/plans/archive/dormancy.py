"""Identify dormant documents and compare them with the archive.

Only ``user_id``, ``doc_id``, ``event_time`` and ``user_info.registration_date`` are interpreted.
All other columns are compared and copied as is.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    row_number,
    size,
    struct,
    when,
)

from tallyworks.functions.dates import at, days_before, naive_utc, whole_days_between
from tallyworks.operators.changes import changed_fields
from tallyworks.operators.ordering import first_per_key, last_per_key


@dataclass(frozen=True)
class Dormancy:
    """Account age and event age thresholds, in days. A document is dormant if it exceeds both."""

    account_days: int = 30
    idle_days: int = 14

    def holds(self, as_of: datetime) -> Column:
        """Return the dormancy predicate. Timestamps that are null or exactly at the cutoff do not match."""
        is_old_account = col("user_info.registration_date") < days_before(
            as_of, self.account_days
        )
        return is_old_account & (col("event_time") < days_before(as_of, self.idle_days))


DEFAULT_RULE = Dormancy()


def flatten_user_info(documents: DataFrame) -> DataFrame:
    """Flatten ``user_info`` at its position. ``has_user_info`` distinguishes a null struct from all-null fields."""
    index = documents.columns.index("user_info")
    user_info_cols = [isnotnull("user_info").alias("has_user_info"), "user_info.*"]
    return documents.select(
        *documents.columns[:index], *user_info_cols, *documents.columns[index + 1 :]
    )


def candidates(
    documents: DataFrame, as_of: datetime, rule: Dormancy = DEFAULT_RULE
) -> DataFrame:
    """Select each user's first dormant document by ``doc_id`` for archiving, even if they have recent activity."""
    dormant = documents.filter(rule.holds(as_of) & isnotnull("user_id"))
    return first_per_key(dormant, ["user_id"], ["doc_id"])


def find_new_users(candidate_docs: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the candidate documents of users who are not yet archived."""
    return candidate_docs.join(archive, "user_id", "left_anti").select(*archive.columns)


def _join_archive(candidate_docs: DataFrame, archive: DataFrame, how: str) -> DataFrame:
    """Add each candidate's ``archived`` document and the ``changed_fields`` between the two."""
    schema = archive.drop("user_id").schema
    joined = candidate_docs.join(
        archive.select("user_id", struct(*schema.names).alias("archived")),
        "user_id",
        how,
    )
    return joined.withColumn(
        "changed_fields", changed_fields(col("archived"), struct(*schema.names), schema)
    )


def find_changed_users(candidate_docs: DataFrame, archive: DataFrame) -> DataFrame:
    """Return users whose candidate differs from their archived document, with the changed columns."""
    changed = _join_archive(candidate_docs, archive, "inner").filter(
        size("changed_fields") > 0
    )
    return changed.select(
        "user_id",
        col("archived.doc_id").alias("archived_doc_id"),
        col("doc_id").alias("candidate_doc_id"),
        "changed_fields",
    )


def archive_changes(
    documents: DataFrame,
    archive: DataFrame,
    run_times: Sequence[datetime],
    rule: Dormancy = DEFAULT_RULE,
) -> DataFrame:
    """Return the documents that runs at ``run_times`` would upsert, with their ``run_at`` and ``action``.

    All runs are computed in a single pass. Once dormant, a document stays dormant, so a user's candidate
    changes only when a lower ``doc_id`` becomes dormant. The user's first candidate is compared
    with the archive, and each later one replaces the previous one. The window's input is already
    deduplicated to at most one row per user and run.
    """
    *earlier_runs, last_run = sorted(map(naive_utc, run_times))
    first_dormant_run = coalesce(
        *[when(rule.holds(time), at(time)) for time in earlier_runs], at(last_run)
    )
    dormant = documents.filter(rule.holds(last_run) & isnotnull("user_id")).withColumn(
        "run_at", first_dormant_run
    )
    window = Window.partitionBy("user_id").orderBy("run_at")
    flags = {
        "leads": col("doc_id") == F.min("doc_id").over(window),
        "is_first": row_number().over(window) == 1,
    }
    candidate_docs = (
        first_per_key(dormant, ["user_id", "run_at"], ["doc_id"])
        .withColumns(flags)
        .filter("leads")
    )
    is_update = ~col("is_first") | (size("changed_fields") > 0)
    action = when(col("is_first") & isnull("archived"), "inserted").when(
        is_update, "replaced"
    )
    changes = _join_archive(candidate_docs, archive, "left").select(
        *archive.columns, "run_at", action.alias("action")
    )
    return changes.filter(isnotnull("action"))


def find_inactive_users(
    documents: DataFrame, as_of: datetime, rule: Dormancy = DEFAULT_RULE
) -> DataFrame:
    """Return users whose latest document is dormant, meaning they have no recent activity."""
    user_info = struct(col("user_info.registration_date")).alias("user_info")
    events = documents.dropna(subset=["user_id", "event_time"]).select(
        "user_id", "doc_id", "event_time", user_info
    )
    return (
        last_per_key(events, ["user_id"], ["event_time", "doc_id"])
        .filter(rule.holds(as_of))
        .select(
            "user_id",
            "doc_id",
            col("event_time").alias("last_event_time"),
            "user_info.registration_date",
            whole_days_between(col("event_time"), at(as_of)).alias("idle_days"),
        )
    )


def returned(
    documents: DataFrame,
    archive: DataFrame,
    as_of: datetime,
    rule: Dormancy = DEFAULT_RULE,
) -> DataFrame:
    """Return archived users with activity in the ``rule.idle_days`` days ending at ``as_of``."""
    recent = documents.filter(
        col("event_time").between(days_before(as_of, rule.idle_days), at(as_of))
    )
    activity = recent.groupBy("user_id").agg(
        F.min("event_time").alias("first_recent_time"),
        F.max("event_time").alias("last_recent_time"),
        count("*").alias("recent_documents"),
    )
    return archive.select(
        "user_id", col("event_time").alias("archived_event_time")
    ).join(activity, "user_id")
