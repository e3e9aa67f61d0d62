"""Producer and consumers for the login topic. Each starts and resumes independently."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.joins import drop_existing_keys
from tallyworks.operators.ordering import first_per_key
from tallyworks.plans.activity.rollup import STATE_SCHEMA, daily_states
from tallyworks.plans.logins import database
from tallyworks.plans.logins.messages import (
    decode_messages,
    encode_logins,
    repartition_for_decoding,
    get_valid_messages,
)
from tallyworks.plans.logins.outbox import unsent
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources import storage
from tallyworks.sources.jdbc import Database
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore, TableWrite, append
from tallyworks.sources.tables import FILE_STREAM_OPTIONS
from tallyworks.sources.topics import Topic
from tallyworks.streaming.batches import commit_batches, start

SENT_KEYS = "sent_keys"
LOGINS = "logins"
DEAD_LETTERS = "dead_letters"
LOGIN_STATES = "login_states"

_QUEUE_FOLDER = "queue"
_MESSAGE_COLUMNS = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "msg_key": "bigint",
}
_LOGIN_COLUMNS = _MESSAGE_COLUMNS | {
    "username": "string",
    "event_type": "string",
    "event_time": "timestamp_ntz",
}
_DEAD_LETTER_COLUMNS = _MESSAGE_COLUMNS | {
    "appended_at": "timestamp_ntz",
    "msg_value": "binary",
    "reason": "string",
}
_ARRIVAL_ORDER = ["appended_at", "msg_partition", "msg_offset"]


def _create_table(store: TableStore, table: str, columns: dict[str, str]) -> None:
    store.create(
        table, ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    )


def start_enqueuing(
    outbox: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Enqueue a message for each streamed outbox row that is neither flagged as sent nor in ``sent_keys``."""

    def enqueue_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_messages = drop_existing_keys(
            encode_logins(batch_df), store.read(SENT_KEYS), "msg_key"
        )
        _enqueue(new_messages, store, f"picked-{batch_id}")

    store.create(SENT_KEYS, "msg_key bigint")
    return start(
        unsent(outbox).writeStream.foreachBatch(enqueue_batch),
        store.checkpoint("picking"),
        every,
    )


def resend(logins: DataFrame, store: TableStore) -> None:
    """Enqueue outbox rows regardless of their sent flags. A running producer publishes them on its next poll.

    Deduplicating consumers drop the keys they have already loaded.
    """
    _enqueue(encode_logins(logins), store, f"resent-{uuid.uuid4().hex}")


def _enqueue(messages: DataFrame, store: TableStore, entry_name: str) -> None:
    """Atomically add the messages to the producer's queue, unless ``entry_name`` already exists."""
    entry_path = f"{store.root}/{_QUEUE_FOLDER}/{entry_name}"
    if not storage.exists(store.spark, entry_path):
        staging_path = storage.new_staging_path(store.root)
        messages.write.parquet(staging_path)
        storage.rename(store.spark, staging_path, entry_path)


def start_publishing(
    topic: Topic, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Publish the queued messages."""
    queue_path = f"{store.root}/{_QUEUE_FOLDER}"
    checkpoint = store.checkpoint("publishing")
    storage.make_folder(store.spark, queue_path)
    reader = store.spark.readStream.schema("msg_key bigint, msg_value binary").options(
        **FILE_STREAM_OPTIONS
    )
    return start(
        topic.writer(reader.parquet(queue_path, recursiveFileLookup=True), checkpoint),
        checkpoint,
        every,
    )


def start_confirming(
    topic: Topic, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Record published keys in the ``sent_keys`` table for use by ``outbox.mark_sent``.

    Keys are read back from the topic, so a crash cannot cause an unpublished row to be marked as sent.
    """
    store.create(SENT_KEYS, "msg_key bigint")
    keys = topic.subscribe(store.spark).select("msg_key").dropna()
    return commit_batches(
        keys,
        store,
        "confirming",
        lambda batch_df: [append(SENT_KEYS, batch_df)],
        every=every,
    )


def deliver(topic: Topic, store: TableStore) -> None:
    """Publish the currently queued messages, then record them as sent."""
    start_publishing(topic, store).awaitTermination()
    start_confirming(topic, store).awaitTermination()


def run_producer(outbox: DataFrame, topic: Topic, store: TableStore) -> None:
    """Poll the outbox once and publish new unsent rows. Each ID is sent once, even if its file is rewritten."""
    if store.has(SENT_KEYS):
        # Deliver and record messages left by an interrupted poll first, so their rows aren't enqueued again.
        deliver(topic, store)
    start_enqueuing(outbox, store).awaitTermination()
    deliver(topic, store)


def run_database_producer(
    source: Database, table: str, topic: Topic, store: TableStore
) -> None:
    """Poll a database outbox, publish its rows with ``run_producer``, and flag them as sent in the database."""
    spark = store.spark
    fetched_path = f"{store.root}/fetched"
    database.add_sent_flag(spark, source, table)
    database.poll_outbox(spark, source, table, fetched_path)
    run_producer(
        spark.readStream.schema(database.FETCHED_SCHEMA).parquet(fetched_path),
        topic,
        store,
    )
    database.flag_as_sent(source, table, store.read(SENT_KEYS))


def _consume(
    messages: DataFrame,
    store: TableStore,
    name: str,
    build_valid_writes: Callable[[DataFrame], Sequence[TableWrite]],
    every: str | None,
) -> StreamingQuery:
    """Decode each batch once and commit its dead letters together with the writes for its valid messages."""

    def route_messages(batch_df: DataFrame) -> list[TableWrite]:
        is_invalid = isnotnull("reason")
        decoded_df = decode_messages(repartition_for_decoding(batch_df)).drop(
            "epoch_seconds"
        )
        decoded_df = materialize(
            decoded_df.withColumn("msg_value", when(is_invalid, col("msg_value")))
        )
        return [
            _build_dead_letter_write(decoded_df),
            *build_valid_writes(decoded_df.filter(~is_invalid)),
        ]

    _create_table(store, DEAD_LETTERS, _DEAD_LETTER_COLUMNS)
    _create_table(store, LOGINS, _LOGIN_COLUMNS)
    return commit_batches(messages, store, name, route_messages, every=every)


def _build_dead_letter_write(decoded_df: DataFrame) -> TableWrite:
    return append(
        DEAD_LETTERS,
        decoded_df.filter(isnotnull("reason")).select(*_DEAD_LETTER_COLUMNS),
    )


def _build_login_write(logins: DataFrame) -> TableWrite:
    return append(
        LOGINS, logins.select(*_LOGIN_COLUMNS).sortWithinPartitions("event_time")
    )


def _deduplicate_messages(valid_df: DataFrame, store: TableStore) -> DataFrame:
    """Return the earliest message for each key not yet loaded, plus all messages with a null key."""
    messages = valid_df.select(*_LOGIN_COLUMNS, "appended_at")
    has_key = isnotnull("msg_key")
    earliest_df = first_per_key(messages.filter(has_key), ["msg_key"], _ARRIVAL_ORDER)
    return drop_existing_keys(earliest_df, store.read(LOGINS), "msg_key").unionByName(
        messages.filter(~has_key)
    )


def start_loading(
    messages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append valid messages, including duplicates, to ``logins`` and invalid messages to ``dead_letters``."""
    return _consume(
        messages,
        store,
        "loading",
        lambda valid_df: [_build_login_write(valid_df)],
        every,
    )


def start_loading_once(
    messages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Like ``start_loading``, but deduplicate by key, no matter how late a duplicate arrives.

    Keys are checked against the target table, so no state accumulates on the executors.
    """
    return _consume(
        messages,
        store,
        "loading_once",
        lambda valid_df: [_build_login_write(_deduplicate_messages(valid_df, store))],
        every,
    )


def start_loading_database(
    messages: DataFrame,
    target: Database,
    table: str,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``start_loading_once``, but also append the logins to a database table.

    The database is written first, so delivery is at-least-once: a failure before the commit duplicates the batch there.
    """

    def load_batch(valid_df: DataFrame) -> list[TableWrite]:
        logins = materialize(_deduplicate_messages(valid_df, store))
        target.append_whole(
            logins.select("username", "event_type", "event_time"), table
        )
        return [_build_login_write(logins)]

    return _consume(messages, store, "loading_database", load_batch, every)


def start_login_rollup(
    messages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Like ``start_loading_once``, but also append each batch's daily aggregate states to ``login_states``."""

    def build_writes(valid_df: DataFrame) -> list[TableWrite]:
        logins = materialize(_deduplicate_messages(valid_df, store))
        events = logins.withColumns(
            {"user_id": xxhash64("username"), "points_spent": lit(0)}
        )
        return [_build_login_write(logins), append(LOGIN_STATES, daily_states(events))]

    store.create(LOGIN_STATES, STATE_SCHEMA)
    return _consume(messages, store, "login_rollup", build_writes, every)


def start_quarantine(
    messages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append invalid messages with their raw payloads to ``dead_letters``, ignoring valid messages."""

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        return [
            _build_dead_letter_write(
                decode_messages(repartition_for_decoding(batch_df))
            )
        ]

    _create_table(store, DEAD_LETTERS, _DEAD_LETTER_COLUMNS)
    return commit_batches(messages, store, "quarantine", build_writes, every=every)


def start_loading_within(
    messages: DataFrame,
    store: TableStore,
    delay: str = "24 hours",
    every: str | None = None,
) -> StreamingQuery:
    """Load logins, deduplicating by key within an event-time watermark of ``delay``.

    The target table is never read, so cost doesn't grow with history. The trade-off is that messages more
    than ``delay`` behind the latest event are dropped, and an evicted key that reappears with a recent
    event time is loaded again. Messages with a null key are ignored.

    Deduplication runs in two stages to handle skew: first by key and salt, then by key. A hot key
    therefore reaches its second-stage task at most once per salt value.
    """
    salt = pmod(
        F.hash("msg_partition", "msg_offset"), lit(get_shuffle_partitions(store.spark))
    )
    # The watermark starts at the Unix epoch and drops rows at or before it, so shift event time by one second.
    watermark_time = timestamp_seconds(floor("epoch_seconds") + 1)
    deduplicated_df = (
        get_valid_messages(messages.filter(isnotnull("msg_key")))
        .select(*_LOGIN_COLUMNS, watermark_time.alias("clock"), salt.alias("lane"))
        .withWatermark("clock", delay)
        .dropDuplicatesWithinWatermark(["msg_key", "lane"])
        .dropDuplicatesWithinWatermark(["msg_key"])
    )
    _create_table(store, LOGINS, _LOGIN_COLUMNS)
    return commit_batches(
        deduplicated_df,
        store,
        "loading_within",
        lambda batch_df: [_build_login_write(batch_df)],
        every=every,
    )
