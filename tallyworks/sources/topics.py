"""File-backed and Kafka message topics with a common interface, so the same job runs on either.

Producers publish a stream of ``msg_key`` (bigint) and ``msg_value`` (binary). Subscribers also receive
``msg_partition``, ``msg_offset`` and ``appended_at``, and start from the earliest message.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.functions.dates import to_utc_ntz
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources import storage
from tallyworks.sources.tables import FILE_STREAM_OPTIONS

_STORED_MESSAGE_SCHEMA = "msg_key bigint, msg_value binary, appended_at timestamp_ntz"


class Topic(Protocol):
    def writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that publishes ``messages``. ``checkpoint`` is the producer's checkpoint location."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""


@dataclass(frozen=True)
class FolderTopic:
    """A single-producer topic backed by Parquet files. Spark's file sink provides exactly-once delivery.

    Each file acts as a partition, and a message's row index in its file is its offset.
    """

    folder: str

    def writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        spark = messages.sparkSession
        # The sink skips batch IDs that are already committed, so it would silently drop a new producer's messages.
        if not storage.exists(spark, checkpoint) and storage.children(
            spark, f"{self.folder}/_spark_metadata"
        ):
            raise ValueError(f"the topic {self.folder} already has another producer")
        timestamped_df = messages.select(
            "msg_key", "msg_value", to_utc_ntz(current_timestamp()).alias("appended_at")
        )
        return timestamped_df.writeStream.format("parquet").option("path", self.folder)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        storage.make_folder(spark, self.folder)
        reader = spark.readStream.schema(_STORED_MESSAGE_SCHEMA).options(
            **FILE_STREAM_OPTIONS
        )
        return reader.parquet(self.folder).select(*self._place(), "*")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the messages published so far as a batch DataFrame."""
        return (
            spark.read.schema(_STORED_MESSAGE_SCHEMA)
            .parquet(self.folder)
            .select(*self._place(), "*")
        )

    @staticmethod
    def _place() -> list[Column]:
        partition = xxhash64("_metadata.file_name")
        offset = col("_metadata.row_index")
        return [partition.alias("msg_partition"), offset.alias("msg_offset")]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Spark's Kafka connector. Delivery is at-least-once: a restart may publish duplicates."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self._options(topic=self.name))
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        # Setting minPartitions above the topic's partition count splits a hot partition's offsets across tasks.
        min_partitions = str(get_shuffle_partitions(spark))
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=min_partitions,
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, encoding the key as a decimal string."""
    key = col("msg_key").cast("string").cast("binary")
    return messages.select(key.alias("key"), col("msg_value").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. A key that isn't a decimal integer becomes null."""
    return records.select(
        col("partition").cast("long").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").try_cast("long").alias("msg_key"),
        col("value").alias("msg_value"),
        to_utc_ntz(col("timestamp")).alias("appended_at"),
    )
