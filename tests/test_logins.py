"""Tests for login replication. Malformed messages are synthetic test data."""

import json
import math
from datetime import timedelta
from decimal import Decimal
from itertools import count, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest

from tallyworks.functions.dates import EPOCH
from tallyworks.plans.activity.rollup import build_daily_report
from tallyworks.plans.logins import messages, queries, sql
from tallyworks.sources.store import TableStore
from tallyworks.sources.topics import FolderTopic
from tallyworks.streaming import logins as streams
from tests.awkward_tables import MICROSECOND
from tests.support import (
    FileStreamFeed,
    bag,
    uncommit_last_batch,
    make_df,
    run_sql,
    when,
    write_tables,
)

NOON = when("2025-10-20 12:00")
HOUR = 3600
OFFSETS = count()


def make_message(key, user="ann", seconds=0, arrival=NOON):
    value = json.dumps({"user": user, "event": "login", "timestamp": seconds}).encode()
    return 0, next(OFFSETS), key, value, arrival


def login(login_id, user="ann", sent=False):
    return login_id, user, "login", NOON + 999_999 * MICROSECOND, sent


def read_loaded_logins(store):
    return bag(store.read(streams.LOGINS).select("msg_key", "username"))


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path / "feed", "login_topic")


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def test_decode_messages_reports_first_validation_error(spark):
    expected_reasons = {
        None: "no_value",
        b"": "no_value",
        b'{"user":"\xff"}': "not_utf8",
        b'{"user":"a","event":"b","timestamp":1} and more': "not_object",
        b'[{"user":"a","event":"b","timestamp":1}]': "not_object",
        b'{"User":"a","meta":{"user":"a"}}': "bad_user",
        b'{"user":"a","event":7}': "bad_event",
        b'{"user":"a","event":"b","timestamp":"1"}': "bad_timestamp",
        b'{"user":"a","event":"b","timestamp":4294967296}': "bad_timestamp",
        b'{"user":"a","event":"b","timestamp":1e400}': "bad_timestamp",
        b'{"timestamp":4294967295.9,"extra":[],"event":"","user":""}': None,
    }
    decoded_df = messages.decode_messages(
        make_df(spark, "msg_value binary", [(value,) for value in expected_reasons])
    )
    assert bag(decoded_df.select("msg_value", "reason")) == bag(
        expected_reasons.items()
    )


def test_published_messages_match_unsent_outbox_rows(setting):
    unsent_rows = run_sql(
        setting[1], "FROM user_logins WHERE NOT sent_to_kafka ORDER BY id"
    ).to_pylist()
    for row, message in zip(
        unsent_rows, sorted(queries.outbox_publish(*setting).collect()), strict=True
    ):
        event_time = row["event_time"]
        epoch_seconds = (
            event_time and Decimal((event_time - EPOCH) // MICROSECOND) / 10**6
        )
        payload = json.loads(message.msg_value, parse_float=Decimal)
        assert payload == {
            "user": row["username"],
            "event": row["event_type"],
            "timestamp": epoch_seconds,
        }
        assert message[2:] == (
            row["username"],
            row["event_type"],
            event_time and float(epoch_seconds),
        )
        assert message.msg_key == row["id"]


def test_folder_topic_accepts_multiple_resends_but_rejects_second_producer(
    spark, store, topic, tmp_path
):
    for login_id in (1, 2):
        streams.resend(
            make_df(spark, "user_logins", [login(login_id, sent=True)]), store
        )
        streams.deliver(topic, store)
    with pytest.raises(ValueError, match="another producer"):
        streams.deliver(topic, TableStore(spark, str(tmp_path / "other")))
    assert bag(topic.read(spark).select("msg_key")) == [(1,), (2,)]


def test_quarantine_resumes_without_duplicate_messages(store, feed):
    streams.start_quarantine(
        feed.add([make_message(1, None), make_message(2)]), store
    ).awaitTermination()
    uncommit_last_batch(store.checkpoint("quarantine"))
    streams.start_quarantine(
        feed.add([make_message(3, seconds=-1)]), store
    ).awaitTermination()
    assert bag(store.read(streams.DEAD_LETTERS).select("msg_key", "reason")) == [
        (1, "bad_user"),
        (3, "bad_timestamp"),
    ]


def test_basic_consumer_keeps_duplicates_and_dead_letters_invalid_payloads(store, feed):
    streams.start_loading(
        feed.add([make_message(1), (0, -1, 2, b"\xff", NOON)]), store
    ).awaitTermination()
    uncommit_last_batch(store.checkpoint("loading"))
    streams.start_loading(feed.add([make_message(1)]), store).awaitTermination()
    assert read_loaded_logins(store) == [(1, "ann")] * 2
    assert bag(store.read(streams.DEAD_LETTERS).select("msg_value")) == [(b"\xff",)]


def test_rollup_deduplicates_by_key_keeping_first_valid_message(store, feed):
    initial_df = feed.add(
        [
            make_message(1, "first"),
            make_message(1, "second"),
            make_message(2, None),
            make_message(None),
        ]
    )
    streams.start_login_rollup(initial_df, store).awaitTermination()
    uncommit_last_batch(store.checkpoint("login_rollup"))
    streams.start_login_rollup(
        feed.add([make_message(1, "third"), make_message(2), make_message(None)]), store
    ).awaitTermination()
    assert read_loaded_logins(store) == [
        (1, "first"),
        (2, "ann"),
        (None, "ann"),
        (None, "ann"),
    ]
    assert build_daily_report(store.read(streams.LOGIN_STATES)).collect() == [
        (EPOCH.date(), "login", 2, 0, 4)
    ]


def test_watermark_dedup_evicts_expired_keys_and_drops_late_events(store, feed):
    streams.start_loading_within(
        feed.add([make_message(1), make_message(1), make_message(None)]), store
    ).awaitTermination()
    query = streams.start_loading_within(
        feed.add([make_message(1), make_message(2, seconds=100 * HOUR)]), store
    )
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]
    next_batch = [
        make_message(2, seconds=100 * HOUR),
        make_message(3, seconds=76 * HOUR + 1),
        make_message(4, seconds=50 * HOUR),
    ]
    streams.start_loading_within(feed.add(next_batch), store).awaitTermination()
    assert read_loaded_logins(store) == [(1, "ann"), (2, "ann"), (3, "ann")]


def test_watermark_dedup_keeps_every_on_time_key_at_most_once_per_day(setting):
    from_clause = f"FROM ({sql.VALID_MESSAGES}) WHERE msg_key IS NOT NULL"
    keyed_messages = run_sql(
        setting[1],
        f"SELECT msg_key, username, event_type, event_time, appended_at {from_clause}",
    )
    rows = [tuple(row.values()) for row in keyed_messages.to_pylist()]
    on_time_keys = {
        row[0]
        for row in rows
        if max(r[3] for r in rows if r[4] <= row[4]) - row[3] < timedelta(days=1)
    }
    actual = queries.topic_dedup_within_delay(*setting).collect()
    assert on_time_keys <= {row.msg_key for row in actual}
    for previous, current in pairwise(
        sorted(actual, key=lambda row: (row.msg_key, row.event_time))
    ):
        assert (
            previous.msg_key != current.msg_key
            or current.event_time - previous.event_time >= timedelta(days=1)
        )
    assert set(actual) <= {row[:4] for row in rows}


def test_lag_percentiles_are_within_rank_tolerance(spark, tmp_path):
    rng = Random(10)
    arrival_seconds = (NOON - EPOCH).total_seconds()
    lags = sorted(round(rng.expovariate(0.01) - 5, 3) for _ in range(6000))
    rows = [
        make_message(None, seconds=arrival_seconds - lag)
        for lag in rng.sample(lags, len(lags))
    ]
    rows += [
        make_message(1, None),
        make_message(2, seconds=arrival_seconds, arrival=NOON + timedelta(days=1)),
    ]
    first_day, second_day = sorted(
        queries.replication_lag(
            spark, write_tables(tmp_path, login_topic=rows)
        ).collect()
    )
    assert (first_day.message_count, first_day.max_lag) == (
        6000,
        pytest.approx(lags[-1]),
    )
    for column, quantile in messages.LAG_PERCENTILES.items():
        rank = math.ceil(quantile * len(lags))
        assert lags[rank - 10] <= first_day[column] <= lags[rank + 10]
    assert second_day[1:] == (1, *[24.0 * HOUR] * 4)
