"""Login message format: ``{"user": text, "event": text, "timestamp": epoch seconds}``, keyed by row id.

The key distinguishes a redelivered message from a separate login with the same timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    percentile_approx,
    struct,
    try_validate_utf8,
    when,
)

from tallyworks.functions.dates import epoch_seconds, from_epoch
from tallyworks.functions.json_text import (
    encode_object,
    json_number,
    json_string,
    parse_with_sentinel,
    extract_single_object,
)
from tallyworks.operators.columns import with_columns_evaluated_once
from tallyworks.operators.partitioning import repartition_if_few_splits

# The analytics table stores timestamps as unsigned 32-bit epoch seconds.
TIMESTAMP_LIMIT = 2**32
LAG_PERCENTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def encode_logins(logins: DataFrame) -> DataFrame:
    """Serialize each outbox row to ``msg_key`` and ``msg_value``, preserving microsecond precision."""
    fields = {
        "user": col("username"),
        "event": col("event_type"),
        "timestamp": epoch_seconds(col("event_time")),
    }
    return logins.select(
        col("id").alias("msg_key"), encode_object(fields).alias("msg_value")
    )


def repartition_for_decoding(messages: DataFrame) -> DataFrame:
    """Repartition messages if the topic has few partitions. Decoding costs far more than the shuffle."""
    return repartition_if_few_splits(messages, "msg_partition", "msg_offset")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``username``, ``event_type``, ``epoch_seconds``, ``event_time`` and ``reason``.

    ``reason`` is the first validation error, or null for a valid message. Malformed payloads
    never raise. ``event_time`` is truncated to whole seconds.
    """
    value = col("msg_value")
    body = col("body")
    seconds = col("epoch_seconds")
    text = try_validate_utf8(value.cast("string"))
    parsed = with_columns_evaluated_once(
        messages, parsed=parse_with_sentinel(text, ["user", "event", "timestamp"])
    )
    decoded = with_columns_evaluated_once(
        parsed.withColumn("body", extract_single_object(col("parsed"), value)).drop(
            "parsed"
        ),
        username=json_string(body["user"]),
        event_type=json_string(body["event"]),
        epoch_seconds=json_number(body["timestamp"]),
    )
    in_range = seconds.isNotNull() & (seconds >= 0) & (seconds < TIMESTAMP_LIMIT)
    reason = (
        when(value.isNull() | (length(value) == 0), "no_value")
        .when(text.isNull(), "not_utf8")
        .when(body.isNull(), "not_object")
        .when(isnull("username"), "bad_user")
        .when(isnull("event_type"), "bad_event")
        .when(~in_range, "bad_timestamp")
    )
    event_time = when(in_range, from_epoch(seconds, whole_seconds=True))
    return decoded.withColumns({"event_time": event_time, "reason": reason}).drop(
        "body"
    )


def get_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and return those that pass validation."""
    return decode_messages(messages).filter(isnull("reason")).drop("reason")


def find_conflicting_duplicates(messages: DataFrame) -> DataFrame:
    """Find keys whose valid messages have different payloads. Deduplicating by key hides these conflicts."""
    payload = struct("username", "event_type", "epoch_seconds")
    key_stats = (
        get_valid_messages(messages.filter(isnotnull("msg_key")))
        .groupBy("msg_key")
        .agg(
            count("*").alias("copies"),
            count_distinct(payload).alias("different_values"),
            F.min("appended_at").alias("first_appended_at"),
            F.max("appended_at").alias("last_appended_at"),
        )
    )
    return key_stats.filter(col("different_values") > 1)


def compute_daily_lag(messages: DataFrame) -> DataFrame:
    """Compute event-to-topic lag statistics, in seconds, for valid messages by arrival date."""
    lag = epoch_seconds(col("appended_at")).cast("double") - col("epoch_seconds")
    lags = get_valid_messages(messages).select(
        col("appended_at").cast("date").alias("arrival_date"), lag.alias("lag")
    )
    percentiles = percentile_approx("lag", list(LAG_PERCENTILES.values()), 2_000)
    return lags.groupBy("arrival_date").agg(
        count("*").alias("message_count"),
        *[percentiles[i].alias(name) for i, name in enumerate(LAG_PERCENTILES)],
        F.max("lag").alias("max_lag"),
    )
