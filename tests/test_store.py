"""Tests for the table store: atomic and idempotent commits, retention, compaction and scratch space."""

from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, raise_error

from tallyworks.operators import lifecycle
from tallyworks.session import small_file_tuning
from tallyworks.sources import storage
from tallyworks.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from tallyworks.sources.store import TableStore, append, replace
from tallyworks.streaming.batches import commit_batches
from tests.support import (
    FileStreamFeed,
    bag,
    read_files_under,
    make_df,
    with_task_failures,
    stopped_at,
    when,
)

NOW = when("2025-10-31 03:00")
EXPIRED_TIMES = ["2025-10-20 10:00", "2025-10-28 01:00", "2025-10-28 03:00"]
LIVE_TIMES = [
    "2025-10-28 03:00:00.000001",
    "2025-10-29 00:00",
    "2025-12-01 00:00",
    None,
]


def make_timestamps_df(spark, timestamps):
    return make_df(
        spark,
        "time timestamp_ntz",
        [(timestamp and when(timestamp),) for timestamp in timestamps],
    )


def append_timestamps(store, timestamps):
    store.commit(
        append(
            "t",
            lifecycle.cluster_by_time(
                make_timestamps_df(store.spark, timestamps), "day", "time"
            ),
            "day",
        )
    )


def test_reader_sees_new_commits_and_supports_time_travel(spark, store):
    reader = TableStore(spark, store.root)
    store.commit(append("t", spark.range(2)))
    store.commit(append("t", spark.range(1)))
    store.commit(replace("t", spark.range(7, 8)))
    assert [bag(reader.read("t", version)) for version in (1, 2, None)] == [
        [(0,), (1,)],
        [(0,), (0,), (1,)],
        [(7,)],
    ]


def test_interrupted_commit_leaves_tables_unchanged_and_can_be_retried(spark, store):
    store.commit(replace("a", spark.range(1)), replace("b", spark.range(1)))
    writes = [replace("a", spark.range(2)), append("b", spark.range(2))]
    with stopped_at(storage, "rename"):
        store.commit(*writes, step="load")
    restarted_store = TableStore(spark, store.root)
    assert (
        restarted_store.read("a").count(),
        restarted_store.read("b").count(),
        len(restarted_store.superseded()),
    ) == (1, 1, 2)
    assert [restarted_store.commit(*writes, step="load") for _ in range(2)] == [
        True,
        False,
    ]
    assert (restarted_store.read("a").count(), restarted_store.read("b").count()) == (
        2,
        3,
    )


def test_failed_write_aborts_entire_commit(spark, store):
    failing_df = spark.range(1).select(raise_error("no luck").cast("int").alias("id"))
    with pytest.raises(Exception, match="no luck"):
        store.commit(replace("a", spark.range(1)), replace("b", failing_df))
    assert not store.has("a")


def test_task_retries_do_not_duplicate_rows(spark, store):
    store.commit(append("t", with_task_failures(spark.range(1000))))
    assert bag(store.read("t")) == bag(spark.range(1000))


def test_commit_rejects_schema_mismatch_and_duplicate_target_table(spark, store):
    store.commit(append("t", spark.range(1)))
    with pytest.raises(ValueError, match="need columns"):
        store.commit(append("t", spark.range(1).select(col("id").cast("int"))))
    with pytest.raises(ValueError, match="twice"):
        store.commit(append("t", spark.range(1)), append("t", spark.range(1)))


def test_create_preserves_existing_table_unless_overwrite_is_requested(spark, store):
    store.commit(append("t", spark.range(1)))
    store.create("t", "name string")
    assert store.read("t").count() == 1
    store.create("t", "name string", anew=True)
    assert (store.read("t").columns, store.read("t").count()) == (["name"], 0)


def test_retention_purges_expired_rows_without_rewriting_other_partitions(spark, store):
    append_timestamps(store, EXPIRED_TIMES + LIVE_TIMES)
    unaffected_files = read_files_under(store.root, "day=2025-10-29/*")
    lifecycle.delete_expired_rows(store, "t", "time", 3, NOW)
    on_disk_df = spark.read.parquet(f"{store.root}/t").select("time")
    assert (
        bag(store.read("t").select("time"))
        == bag(on_disk_df)
        == bag(make_timestamps_df(spark, LIVE_TIMES))
    )
    assert read_files_under(store.root, "day=2025-10-29/*") == unaffected_files != {}
    version = store.version()
    lifecycle.delete_expired_rows(store, "t", "time", 3, NOW)
    assert (store.version(), store.superseded()) == (version, [])


def test_interrupted_retention_loses_no_data_and_retry_only_lists_superseded_files(
    spark, store
):
    append_timestamps(store, EXPIRED_TIMES + LIVE_TIMES)
    with stopped_at(storage, "rename"):
        lifecycle.delete_expired_rows(store, "t", "time", 3, NOW)
    restarted_store = TableStore(spark, store.root)
    files_before = read_files_under(store.root)
    assert restarted_store.read("t").count() == len(EXPIRED_TIMES + LIVE_TIMES)
    lifecycle.delete_expired_rows(restarted_store, "t", "time", 3, NOW)
    assert bag(restarted_store.read("t").select("time")) == bag(
        make_timestamps_df(spark, LIVE_TIMES)
    )
    assert files_before.items() <= read_files_under(store.root).items()
    assert any(
        folder.endswith("day=2025-10-20") for folder in restarted_store.superseded()
    )
    assert not [
        file
        for file in restarted_store.read("t").inputFiles()
        for folder in restarted_store.superseded()
        if folder in file
    ]


def test_compaction_rewrites_only_fragmented_partitions(store):
    append_timestamps(store, ["2025-10-01 12:00", "2025-10-02 12:00"])
    append_timestamps(store, ["2025-10-01 06:00"])
    rows_before = bag(store.read("t"))
    unaffected_files = read_files_under(store.root, "day=2025-10-02/*")
    lifecycle.compact_days(store, "t", "time")
    assert sorted(store.days("t")) == [date(2025, 10, 1), date(2025, 10, 2)]
    assert (bag(store.read("t")), read_files_under(store.root, "day=2025-10-02/*")) == (
        rows_before,
        unaffected_files,
    )


def test_compaction_keeps_latest_revision_per_key(spark, store):
    for rows in ([(1, "a", 0), (2, "b", 0)], [(1, "c", 1)]):
        store.commit(
            append("t", make_df(spark, "id int, value string, revision bigint", rows))
        )
    lifecycle.compact_table(store, "t", "id")
    assert bag(store.read("t")) == [(1, "c", 1), (2, "b", 0)]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = Path(urlsplit(materialize(spark.range(1)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.parent.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_small_file_tuning_respects_session_overrides_and_restores_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "123")
    conf_before = session.conf.getAll
    with small_file_tuning(session):
        assert conf_before.items() < session.conf.getAll.items()
    assert session.conf.getAll == conf_before


def test_streaming_compaction_bounds_file_count_over_fifty_batches(
    spark, store, tmp_path
):
    feed = FileStreamFeed(spark, tmp_path / "feed", "id long, revision long")
    file_counts = []
    for revision in range(50):
        feed.add([(revision % 3, revision)])

    def build_writes(batch_df):
        file_counts.append(
            len(store.read("state").inputFiles()) if store.has("state") else 0
        )
        return [append("state", batch_df), append("log", batch_df)]

    stream_df = (
        spark.readStream.schema(feed.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(feed.folder))
    )
    commit_batches(
        stream_df, store, "feed", build_writes, revised={"state": "id"}
    ).awaitTermination()
    assert len(file_counts) == 50 and max(file_counts) <= 8
    assert dict(store.read("state").groupBy("id").max("revision").collect()) == {
        0: 48,
        1: 49,
        2: 47,
    }
    assert (
        store.read("state").count() < 15 and store.read("log", version=3).count() == 3
    )
    assert bag(store.read("log")) == bag(
        (revision % 3, revision) for revision in range(50)
    )
