"""Predefined queries on the ``user_logins`` and ``login_topic`` tables in ``folder``.

Queries that persist data write to a new path in the shared folder unless ``output`` is given.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length
from pyspark.sql.streaming import StreamingQuery

from tallyworks.plans.activity.rollup import build_daily_report
from tallyworks.plans.logins import messages
from tallyworks.sources.scratch import materialize, new_scratch_path
from tallyworks.sources.store import TableStore, open_store, replace
from tallyworks.sources.tables import read_table, stream_table
from tallyworks.sources.topics import FolderTopic
from tallyworks.streaming import logins as streams
from tallyworks.streaming.batches import replay

_LOGIN_COLUMNS = ["username", "event_type", "event_time"]


def _read_outbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_logins")


def _read_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "login_topic")


def _read_repartitioned_topic(spark: SparkSession, folder: str) -> DataFrame:
    return messages.repartition_for_decoding(_read_topic(spark, folder))


def _publish(spark: SparkSession, folder: str, output: str) -> FolderTopic:
    topic = FolderTopic(f"{output}/topic")
    streams.run_producer(
        stream_table(spark, folder, "user_logins"),
        topic,
        TableStore(spark, f"{output}/producer"),
    )
    return topic


def _replay(
    topic: DataFrame, start_query: Callable[[DataFrame, TableStore], StreamingQuery]
) -> TableStore:
    store = open_store(topic.sparkSession, None, "consumer")
    for stream in replay(topic, "appended_at"):
        start_query(stream, store).awaitTermination()
    return store


def replicate_logins(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the unsent logins to a topic, consume it, and return the analytics table."""
    output = output or new_scratch_path(spark, "replication")
    topic = _publish(spark, folder, output)
    target = TableStore(spark, f"{output}/consumer")
    streams.start_loading_once(topic.subscribe(spark), target).awaitTermination()
    return target.read(streams.LOGINS).select(
        col("msg_key").alias("source_id"), *_LOGIN_COLUMNS
    )


def outbox_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the unsent logins, and return the topic's messages with their decoded fields."""
    topic = _publish(spark, folder, output or new_scratch_path(spark, "replication"))
    return messages.decode_messages(
        messages.repartition_for_decoding(topic.read(spark))
    ).select(
        "msg_key",
        col("msg_value").cast("string"),
        col("username").alias("user_field"),
        col("event_type").alias("event_field"),
        col("epoch_seconds").alias("timestamp_field"),
    )


def replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily percentiles of the lag between a login and its arrival in the topic."""
    return messages.compute_daily_lag(_read_repartitioned_topic(spark, folder))


def topic_conflicting_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that were resent with a different payload."""
    return messages.find_conflicting_duplicates(
        _read_repartitioned_topic(spark, folder)
    )


def topic_to_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Consume the topic from the earliest offset and return one row per valid message."""
    store = open_store(spark, output, "consumer")
    streams.start_loading(
        stream_table(spark, folder, "login_topic"), store
    ).awaitTermination()
    return store.read(streams.LOGINS).drop("msg_key")


def topic_dead_letters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write invalid messages to the dead-letter table and return their rejection reasons."""
    store = open_store(spark, output, "consumer")
    streams.start_quarantine(
        stream_table(spark, folder, "login_topic"), store
    ).awaitTermination()
    size = length("msg_value").cast("long").alias("value_bytes")
    return store.read(streams.DEAD_LETTERS).select(
        "msg_partition", "msg_offset", "msg_key", "reason", size
    )


def topic_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic in arrival order and deduplicate by key, keeping the first valid message."""
    return (
        _replay(_read_topic(spark, folder), streams.start_loading_once)
        .read(streams.LOGINS)
        .select("msg_key", *_LOGIN_COLUMNS)
    )


def topic_dedup_within_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic, retaining deduplication state for one day, and return the table as stored.

    A key is loaded again only if it reappears with an event time at least one day later.
    """
    store = _replay(
        _read_repartitioned_topic(spark, folder), streams.start_loading_within
    )
    return store.read(streams.LOGINS).select("msg_key", *_LOGIN_COLUMNS)


def stream_login_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic into daily aggregate states and report user and action counts by date and event type."""
    states = _replay(_read_topic(spark, folder), streams.start_login_rollup).read(
        streams.LOGIN_STATES
    )
    return build_daily_report(states).drop("total_spent")
