"""Tests for dormant user archiving and its reports."""

import json
from datetime import timedelta

import pytest

from tallyworks.plans.archive import dormancy, job, queries, sql
from tallyworks.sources import storage
from tallyworks.sources.documents import read_collection, write_collection
from tallyworks.streaming.archive import start_archiving
from tests.awkward_tables import MICROSECOND
from tests.support import (
    FileStreamFeed,
    assert_matches_sql,
    bag,
    read_files_under,
    uncommit_last_batch,
    make_df,
    stopped_at,
    when,
)

NOW = when("2024-02-04 12:00")
DAY = timedelta(days=1)


def document(doc_id, user_id, idle=20 * DAY, age=100 * DAY, payload=None):
    info = {"email": None, "registration_date": NOW - age}
    return {
        "doc_id": doc_id,
        "user_id": user_id,
        "event_time": NOW - idle,
        "user_info": info,
        "payload": payload,
    }


@pytest.fixture
def reports(tmp_path):
    return str(tmp_path / "reports")


def report(reports_dir, day=NOW.date()):
    (line,) = b"".join(
        read_files_under(f"{reports_dir}/{day}", "*.json").values()
    ).splitlines()
    return json.loads(line)


def archived(store):
    return bag(job.read_archive(store).select("user_id", "doc_id"))


def test_document_exactly_at_threshold_is_not_dormant(spark):
    rows = [
        document(1, 1, idle=14 * DAY),
        document(2, 1, age=30 * DAY),
        document(3, 1, idle=14 * DAY + MICROSECOND, age=30 * DAY + MICROSECOND),
        document(4, 1) | {"user_info": None},
    ]
    assert bag(
        make_df(spark, "user_documents", rows)
        .filter(dormancy.DEFAULT_RULE.holds(NOW))
        .select("doc_id")
    ) == [(3,)]


def test_same_day_rerun_updates_archive_but_preserves_report(spark, store, reports):
    job.import_archive(
        store,
        make_df(
            spark, "archived_users", [document(1, 10), document(2, 20), document(9, 90)]
        ),
    )
    rows = [
        document(1, 10),
        document(2, 20, payload=""),
        document(4, 5),
        document(3, 5),
        document(5, 5, idle=DAY),
    ]
    job.run_archive_job(make_df(spark, "user_documents", rows), store, reports, NOW)
    job.run_archive_job(
        make_df(spark, "user_documents", [*rows, document(6, 60)]), store, reports, NOW
    )
    assert report(reports) == {
        "date": "2024-02-04",
        "archived_users_count": 2,
        "part": 1,
        "archived_user_ids": [5, 20],
    }
    assert archived(store) == bag([(5, 3), (10, 1), (20, 2), (60, 6), (90, 9)])


def test_empty_source_writes_nothing_and_no_dormant_users_writes_empty_report(
    spark, store, reports, tmp_path
):
    job.run_archive_job(make_df(spark, "user_documents", []), store, reports, NOW)
    assert read_files_under(tmp_path) == {}
    job.run_archive_job(
        make_df(spark, "user_documents", [document(1, 1, idle=DAY)]),
        store,
        reports,
        NOW,
    )
    assert report(reports) == {
        "date": "2024-02-04",
        "archived_users_count": 0,
        "part": 1,
        "archived_user_ids": [],
    }


def test_rerun_recovers_report_after_crash_before_publish(spark, store, reports):
    documents = make_df(spark, "user_documents", [document(1, 10)])
    with stopped_at(storage, "publish_folder"):
        job.run_archive_job(documents, store, reports, NOW)
    job.run_archive_job(documents, store, reports, NOW)
    assert report(reports)["archived_user_ids"] == [10]


def test_backfill_resumes_after_completed_days(spark, store, reports):
    rows = [
        document(2, 10),
        document(1, 10, idle=14.5 * DAY),
        document(3, 30, idle=15.5 * DAY),
    ]
    documents = make_df(spark, "user_documents", rows)
    run_times = [NOW - 2 * DAY, NOW - DAY, NOW]
    job.run_archive_job(documents, store, reports, run_times[0])
    completed_reports = read_files_under(reports)
    job.run_archive_job(documents, store, reports, *run_times)
    assert completed_reports.items() <= read_files_under(reports).items()
    assert [
        report(reports, run_time.date())["archived_user_ids"] for run_time in run_times
    ] == [[10], [30], [10]]
    assert archived(store) == [(10, 1), (30, 3)]


@pytest.mark.parametrize("users, parts", [(0, 1), (10, 1), (25, 3)])
def test_each_report_part_contains_total_user_count(spark, users, parts):
    actual = job.build_report_parts(
        spark.range(-5, users - 5).toDF("user_id"), NOW.date(), ids_per_part=10
    )
    assert bag(actual.select("part", "archived_users_count")) == [
        (part + 1, users) for part in range(parts)
    ]
    assert job.merge_report_parts(actual).collect() == [
        ("2024-02-04", users, list(range(-5, users - 5)))
    ]


def test_backfill_skips_reports_for_days_before_latest_run(spark, store, reports):
    documents = make_df(spark, "user_documents", [document(1, 10)])
    job.run_archive_job(documents, store, reports, NOW)
    job.run_archive_job(documents, store, reports, NOW - 2 * DAY, NOW - DAY, NOW)
    assert storage.children(spark, reports) == ["2024-02-04"]


def test_json_collection_matches_new_archive_and_rerun_is_idempotent(setting, store):
    written = queries.archive_document_collection(*setting, store.root)
    assert_matches_sql(written.drop("document").toArrow(), setting[1], sql.NEW_ARCHIVE)
    assert all(
        json.loads(row.document).get("payload") == row.payload
        for row in written.collect()
    )
    assert bag(
        queries.archive_document_collection(
            *setting, start_from=f"{store.root}/collection"
        )
    ) == bag(written)


def test_failed_write_leaves_previous_collection_readable(spark, reports):
    write_collection(spark.range(1), reports)
    with stopped_at(storage, "create_text"):
        write_collection(spark.range(2), reports)
    assert bag(read_collection(spark, reports, "id long")) == [(0, '{"id":0}')]
    write_collection(spark.range(3), reports)
    assert read_collection(spark, reports, "id long").count() == 3


def test_stream_keeps_lowest_doc_id_regardless_of_arrival_order(spark, store, tmp_path):
    job.import_archive(
        store, make_df(spark, "archived_users", [document(1, 10), document(9, 90)])
    )
    feed = FileStreamFeed(spark, tmp_path / "feed", "user_documents")
    start_archiving(
        feed.add([document(5, 10), document(6, 20)]), store, NOW
    ).awaitTermination()
    uncommit_last_batch(store.checkpoint("archiving"))
    stream = feed.add(
        [document(7, 10), document(3, 20), document(2, 20, idle=DAY), document(4, None)]
    )
    start_archiving(stream, store, NOW).awaitTermination()
    assert archived(store) == [(10, 5), (20, 3), (90, 9)]
