"""Upsert a stream of documents into the archive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyworks.plans.archive.dormancy import DEFAULT_RULE, Dormancy, candidates
from tallyworks.plans.archive.job import ARCHIVE, build_archive_upsert
from tallyworks.sources.store import TableStore
from tallyworks.streaming.batches import commit_batches


def start_archiving(
    documents: DataFrame,
    store: TableStore,
    as_of: datetime,
    rule: Dormancy = DEFAULT_RULE,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each user's dormant document with the lowest ``doc_id`` into the archive, regardless of arrival order.

    It overwrites any document archived for that user outside this stream. Spark's state store holds each
    user's current candidate, so a micro-batch looks up only its own users and never reads the archive.
    """
    store.create(ARCHIVE, build_archive_upsert(store, documents).rows.schema)
    return commit_batches(
        candidates(documents, as_of, rule),
        store,
        "archiving",
        lambda batch_df: [build_archive_upsert(store, batch_df)],
        every=every,
        output_mode="update",
        revised={ARCHIVE: "user_id"},
    )
