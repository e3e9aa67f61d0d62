"""Tests for retention, daily aggregates, sessionization and the return forecast."""

from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    timestamp_add,
)

from tallyworks.functions.dates import at
from tallyworks.operators import cohorts, sessions
from tallyworks.plans.activity import job, queries, returns, rollup, sql
from tallyworks.sources import storage
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import read_table
from tallyworks.streaming.activity import start_retention, start_rollup
from tallyworks.streaming.batches import split_by_range
from tests.support import (
    FileStreamFeed,
    bag,
    with_read_counter,
    data_folder,
    uncommit_last_batch,
    make_df,
    get_executed_plan,
    run_sql,
    measure_shuffle_write,
    stopped_at,
    write_tables,
)

NOW = queries.NOW


def event(user_id, days_ago, event_type="login", points=0):
    return user_id, event_type, points, NOW - timedelta(days=days_ago), 1


def day(days_ago):
    return NOW.date() - timedelta(days=days_ago)


def retention(spark, events, horizon=7):
    return cohorts.retention(
        make_df(spark, "user_events", events), "user_id", "event_time", horizon
    )


def test_retention_counts_returns_on_days_one_through_seven(spark):
    first_events = [event(user, 20) for user in range(32)]
    repeats = [event(0, 20), event(1, 13), event(1, 13), event(2, 12)]
    assert retention(spark, [*first_events, *repeats, event(99, 0)]).collect() == [
        (day(20), 32, 1, 3.12),
        (day(0), 1, 0, 0.0),
    ]


@pytest.mark.parametrize("horizon", [1, 7, 30, 31, 70])
def test_retention_matches_reference_implementation(spark, horizon):
    rng = Random(8)
    visits = {
        user: rng.sample(range(20_350, 20_450), rng.randrange(1, 5))
        for user in range(500)
    }
    expected = {}
    for days in visits.values():
        cohort_size, retained = expected.get(day(max(days)), (0, 0))
        expected[day(max(days))] = cohort_size + 1, retained + any(
            1 <= max(days) - d <= horizon for d in days
        )
    actual = retention(
        spark, [event(user, d) for user, days in visits.items() for d in days], horizon
    )
    assert {row[0]: row[1:3] for row in actual.collect()} == expected


def test_late_event_moves_user_to_earlier_cohort(spark, store, tmp_path):
    feed = FileStreamFeed(spark, tmp_path / "feed", "user_events")
    start_retention(
        feed.add([event(1, 10), event(1, 9), event(2, 5)]), store
    ).awaitTermination()
    assert bag(store.read("retention")) == bag(
        [(day(10), 1, 1, 100.0), (day(5), 1, 0, 0.0)]
    )
    uncommit_last_batch(store.checkpoint("retention"))
    start_retention(feed.add([event(1, 74), event(2, 12)]), store).awaitTermination()
    assert bag(store.read("retention")) == bag(
        [(day(74), 1, 0, 0.0), (day(12), 1, 1, 100.0)]
    )


def test_rollup_is_idempotent_and_retains_aggregates_after_events_expire(spark, store):
    first = make_df(
        spark,
        "user_events",
        [event(1, 180), event(1, 179), event(1, 30, "buy", 2**33), event(1, 29)],
    )
    late = make_df(
        spark, "user_events", [event(1, 30, "buy", 1), event(2, 30, "buy", 2)]
    )
    job.load_increment(store, first, "first")
    with stopped_at(storage, "rename"):
        job.load_increment(store, late, "late")
    reopened_store = TableStore(spark, store.root)
    report = job.run_rollup_job(
        reopened_store, [("first", first), ("late", late), ("late", late)], NOW
    )
    assert report.collect() == [
        (day(179), "login", 1, 0, 1),
        (day(30), "buy", 2, 2**33 + 3, 3),
        (day(29), "login", 1, 0, 1),
    ]
    assert bag(reopened_store.read(job.EVENTS).drop("event_date")) == [event(1, 29)]


def test_streaming_rollup_counts_replayed_batch_once_after_compaction(
    spark, store, tmp_path
):
    feed = FileStreamFeed(spark, tmp_path / "feed", "user_events")
    start_rollup(
        feed.add([event(1, 0, "", 5), event(2, 100)]), store
    ).awaitTermination()
    job.compact_states(store, NOW)
    uncommit_last_batch(store.checkpoint("rollup"))
    start_rollup(
        feed.add([event(1, 0, "", 5), event(3, 100)]), store
    ).awaitTermination()
    report = rollup.build_daily_report(store.read(job.STATES))
    assert report.collect() == [(day(100), "login", 2, 0, 2), (day(0), "", 1, 10, 2)]


def test_compaction_rewrites_only_modified_months(spark, store):
    job.run_rollup_job(
        store,
        [("first", make_df(spark, "user_events", [event(1, 100), event(1, 1)]))],
        NOW,
    )
    files_before = set(store.read(job.STATES).inputFiles())
    report = job.run_rollup_job(
        store, [("second", make_df(spark, "user_events", [event(2, 1)]))], NOW
    )
    files_after = set(store.read(job.STATES).inputFiles())
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        2,
        2,
        1,
    )
    assert report.collect() == [
        (day(100), "login", 1, 0, 1),
        (day(1), "login", 2, 0, 2),
    ]


def test_increment_is_scanned_once_for_events_and_once_for_states(spark, store):
    events, rows_read = with_read_counter(make_df(spark, "user_events", [event(1, 1)]))
    job.load_increment(store, events, "first")
    assert rows_read.value == 2


def test_reconciliation_detects_missing_and_duplicate_increments(spark):
    valid = event(1, 4)
    missing = event(1, 3)
    duplicate = event(1, 2, points=5)
    extra = event(1, 1)
    states = rollup.daily_states(
        make_df(spark, "user_events", [valid, duplicate, duplicate, extra])
    )
    reconciled = rollup.reconcile_with_events(
        states, make_df(spark, "user_events", [valid, missing, duplicate])
    )
    errors = [row[-4:] for row in reconciled.orderBy("event_date").collect()]
    assert errors == [
        (0, 0, 0, True),
        (-1, 0, -1, False),
        (0, 5, 1, False),
        (1, 0, 1, False),
    ]


def test_reconciliation_and_reports_do_not_modify_existing_store(
    spark, store, tmp_path
):
    expired = event(1, 90)
    valid = event(1, 4)
    missing = event(1, 3)
    duplicate = event(1, 2)
    batches = {"first": [expired, valid, duplicate], "second": [duplicate]}
    increments = [
        (name, make_df(spark, "user_events", rows)) for name, rows in batches.items()
    ]
    job.run_rollup_job(store, increments, NOW)
    version = store.version()
    args = (
        spark,
        write_tables(tmp_path, user_events=[valid, missing, duplicate]),
        store.root,
    )
    errors = queries.rollup_check(*args).select("event_date", "actions_error")
    assert dict(errors.collect()) == {day(4): 0, day(3): -1, day(2): 1}
    for report in (
        queries.rollup_merge_monthly,
        queries.rolling_active_users,
        queries.rollup_weekly_retention,
    ):
        assert min(row[0] for row in report(*args).collect()) <= day(90)
    assert store.version() == version


def test_session_ends_only_when_gap_exceeds_30_minutes(spark, tmp_path):
    times = [
        NOW + timedelta(seconds=second) for second in (0, 0, 1800, 3600, 5401, 5402)
    ]
    actual = queries.user_sessions(
        spark,
        write_tables(tmp_path, user_events=[(1, "", 2, time, 1) for time in times]),
    )
    assert bag(actual) == [
        (1, 1, times[0], times[3], 4, 8),
        (1, 2, times[4], times[5], 2, 4),
    ]


def test_burst_split_across_partitions_still_extends_session(spark):
    times = [
        NOW + timedelta(seconds=second)
        for second in (0, 1799, 0, 60, 60, 120, 3599, 5400)
    ]
    rdd = spark.sparkContext.parallelize([(None, time) for time in times], 4)
    events = spark.createDataFrame(rdd, "member long, time timestamp_ntz")
    actual = sessions.sessionize(
        events, "member", "time", timedelta(minutes=30), actions=lit(1)
    )
    assert bag(actual) == [
        (None, 1, times[0], times[6], 7),
        (None, 2, times[7], times[7], 1),
    ]


def test_sessionize_scales_partition_count_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(sessions, "_EVENTS_PER_TASK", 500, raising=False)
    for count in (5_000, 25_000):
        events = spark.range(count).select("id", at(NOW).alias("time"))
        actual = sessions.sessionize(
            events, "id", "time", timedelta(minutes=30), actions=lit(1)
        )
        rows_per_task = Counter(
            row.task
            for row in actual.withColumn("task", spark_partition_id()).collect()
        )
        assert rows_per_task.total() == count and max(rows_per_task.values()) < 750
        assert (
            "Aggregate"
            not in get_executed_plan(actual.select("*")).rpartition("Exchange ")[2]
        )


def make_bulk_sessions(spark, member_expr: str, seconds_expr: str):
    """Sessionize 20,000 events whose member and time offset are SQL expressions over ``id``."""
    time = timestamp_add("SECOND", expr(seconds_expr), at(NOW))
    events = spark.range(0, 20_000, 1, 4).select(
        expr(member_expr).alias("member"), time.alias("time")
    )
    return sessions.sessionize(
        events, "member", "time", timedelta(minutes=30), actions=lit(1)
    )


def test_sparse_events_are_shuffled_once(spark):
    assert (
        measure_shuffle_write(make_bulk_sessions(spark, "id % 5000", "id"), "Records")
        == 20_000
    )


@pytest.mark.parametrize("busy", ["-1", "null"])
def test_only_hot_keys_are_preaggregated_before_sorting(spark, monkeypatch, busy):
    monkeypatch.setattr(sessions, "_EVENTS_PER_TASK", 5_000)
    actual = make_bulk_sessions(spark, f"if(id % 5 = 0, {busy}, id % 5000)", "id")
    assert 20_000 < measure_shuffle_write(actual, "Records") < 20_100
    assert actual.where(f"member <=> {busy}").select(
        "session_no", "actions"
    ).collect() == [(1, 4_000)]


def test_bursty_events_are_all_preaggregated_before_sorting(spark):
    assert (
        measure_shuffle_write(
            make_bulk_sessions(spark, "id div 5", "id % 5"), "Records"
        )
        == 20_000 + 4_000
    )


@pytest.mark.parametrize(
    "summed_first", ["true", "false", "member is null", "member <=> 1"]
)
def test_preaggregation_does_not_change_edge_case_sessions(
    spark, monkeypatch, summed_first
):
    monkeypatch.setattr(
        sessions, "divide_work", lambda *_: (2, expr(summed_first)), raising=False
    )
    start, boundary, late = (
        NOW + timedelta(microseconds=micros)
        for micros in (0, 1_800_000_000, 3_600_000_001)
    )
    visits = [
        (late, None),
        (start, 2),
        (boundary, None),
        (None, 9),
        (start, 2),
        (late, None),
        (boundary, -1),
    ]
    rows = [
        (2, None, 5),
        *((member, *visit) for member in (None, 1) for visit in visits),
    ]
    events = make_df(spark, "member long, time timestamp_ntz, points long", rows)
    actual = sessions.sessionize(
        events,
        "member",
        "time",
        timedelta(minutes=30),
        actions=lit(1),
        spent=col("points"),
    )
    expected = [(1, start, boundary, 4, 3), (2, late, late, 2, None)]
    assert bag(actual) == bag(
        (member, *session) for member in (None, 1) for session in expected
    )


def test_event_files_are_partitioned_by_date_and_sorted(spark, store, awkward):
    for batch in split_by_range(
        read_table(spark, awkward, "user_events"), "insert_batch"
    ):
        store.commit(job.build_events_append(batch))
    paths = list(Path(store.root).rglob("*.parquet"))
    assert len(paths) > 20
    for path in paths:
        rows = [
            (row["event_time"], row["user_id"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert rows == sorted(rows)
        assert {f"event_date={time.date()}" for time, _ in rows} == {path.parent.name}


def test_merged_sketches_stay_accurate_at_high_cardinality(spark):
    time = expr("TIMESTAMP_NTZ '2025-01-06' + make_dt_interval(int(id div 50000))")
    constant_cols = {"event_type": lit("login"), "points_spent": lit(1)}
    events = spark.range(500_000).withColumns(
        {"user_id": col("id") % 400_000, "event_time": time, **constant_cols}
    )
    states = rollup.daily_states(events)
    monthly_rows = (
        rollup.build_monthly_report(states)
        .select("unique_users", "total_actions")
        .collect()
    )
    assert monthly_rows == [(pytest.approx(400_000, rel=0.03), 500_000)] * 2
    last_day = rollup.build_rolling_report(states).orderBy(desc("event_date")).first()
    assert last_day[1:] == pytest.approx((50_000, 350_000, 400_000, 350_000), rel=0.03)
    last_week = (
        rollup.compute_weekly_retention(states).orderBy(desc("week_start")).first()
    )
    assert last_week[1:] == pytest.approx((150_000, 350_000, 100_000), rel=0.05)


def roc_auc(labels, scores) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_forecast_meets_auc_and_calibration_targets_on_later_cohorts(spark, store):
    folder = data_folder("sf0.01")
    labels_sql = f"SELECT user_id, bool_or(day_offset BETWEEN 1 AND 7) AS back FROM ({sql.EVENTS_WITH_COHORT}) GROUP BY 1"
    scored = (
        queries.predict_7d_return(spark, folder, store.root)
        .toPandas()
        .merge(run_sql(folder, labels_sql).to_pandas())
    )
    holdout = scored[scored.day_0 < day(7)]
    auc = roc_auc(holdout.back, holdout.return_probability)
    assert (
        len(holdout) >= 500
        and auc >= roc_auc(holdout.back, holdout.day_0_events) - 0.03
    )
    assert holdout.return_probability.mean() == pytest.approx(
        holdout.back.mean(), abs=0.1
    )
    assert store.read("return_quality").first().roc_auc == pytest.approx(auc, abs=0.001)


def test_forecast_uses_only_first_day_features(spark, store):
    training = [event(user, 100) for user in range(40)] + [
        event(u, d, "purchase") for u in range(20) for d in (100, 99)
    ]
    holdout = [
        event(101, 20),
        event(102, 20),
        event(102, 19, "purchase"),
        event(103, 20),
        event(103, 20, "purchase"),
    ]
    events = make_df(spark, "user_events", training + holdout)
    inactive, returning, buyer = (
        returns.forecast_returns(events, store, day(60), day(0))
        .orderBy("user_id")
        .collect()
    )
    assert inactive[1:] == returning[1:] == (day(20), 1, pytest.approx(0, abs=0.2))
    assert buyer[1:] == (day(20), 2, pytest.approx(1, abs=0.2))


def test_forecast_defaults_to_50_percent_without_training_data(spark, store):
    forecast = returns.forecast_returns(
        make_df(spark, "user_events", [event(1, 0)]), store, day(60), day(0)
    )
    assert bag(forecast) == [(1, day(0), 1, 0.5)]
