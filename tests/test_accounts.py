"""Tests for account updates, the audit log and its export."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallyworks.plans.accounts import history, job, renames
from tallyworks.plans.accounts.updates import FIELDS
from tallyworks.sources import storage
from tallyworks.sources.tables import read_table
from tallyworks.streaming.accounts import CHANGES, read_current_accounts, start_auditing
from tests.support import (
    FileStreamFeed,
    bag,
    read_files_under,
    uncommit_last_batch,
    make_df,
    stopped_at,
    when,
)

YESTERDAY = when("2025-10-30 22:00:00.500001")
NOW = when("2025-10-31 03:00")


def make_statement(number, match_key, time=YESTERDAY, **fields):
    return number, match_key, time, "op", list(fields), *map(fields.get, FIELDS)


@pytest.fixture
def accounts(spark):
    return make_df(
        spark,
        "app_users",
        [(1, "ann", "a@example.com", "owner", None), (2, "bob", None, "user", None)],
    )


def test_audit_job_logs_each_change_exactly_once_after_crashes(
    spark, store, accounts, tmp_path
):
    pending = [
        make_statement(1, "ann", name="anne", email="anne@example.com"),
        make_statement(2, "bob", name="rob"),
        make_statement(3, "rob", email="", role="admin"),
    ]

    def run_job():
        return job.run_audit_job(
            store,
            make_df(spark, "name_updates", pending),
            str(tmp_path / "exports"),
            NOW,
        )

    job.import_tables(store, accounts)
    with stopped_at(storage, "create_text"):
        run_job()
    assert (bag(store.read(job.ACCOUNTS)), job.read_log(store).count()) == (
        bag(accounts),
        0,
    )
    with stopped_at(storage, "publish_folder"):
        run_job()
    assert run_job() == "users_audit_export_20251031_0300"
    parts = read_files_under(
        tmp_path / "exports" / "users_audit_export_20251031_0300", "*.csv"
    ).values()
    assert {part.decode().splitlines()[0] for part in parts} == {
        ",".join(job.LOG_COLUMNS)
    }
    assert sorted(
        line for part in parts for line in part.decode().splitlines()[1:]
    ) == [
        f"1,1,{YESTERDAY},op,name,ann,anne",
        f"2,1,{YESTERDAY},op,email,a@example.com,anne@example.com",
        f"3,2,{YESTERDAY},op,name,bob,rob",
        f'4,2,{YESTERDAY},op,email,,""',
        f"5,2,{YESTERDAY},op,role,user,admin",
    ]
    assert bag(store.read(job.ACCOUNTS).select("name", "updated_at")) == [
        ("anne", YESTERDAY),
        ("rob", YESTERDAY),
    ]


def test_log_ids_are_sequential_across_runs_and_update_types(spark, store, accounts):
    job.import_tables(store, accounts, make_df(spark, "users_audit", [{"id": 40}]))
    first = make_statement(1, 1, role="user")
    second = make_statement(2, 1, role=None)
    job.run_id_statements(store, make_df(spark, "user_updates", [first, first]))
    job.run_update(
        store, col("role") == "user", {"role": lit("guest")}, YESTERDAY, "admin"
    )
    job.run_id_statements(store, make_df(spark, "user_updates", [first, second]))
    assert bag(
        job.read_log(store).select(
            "id", "user_id", "changed_by", "old_value", "new_value"
        )
    ) == [
        (40, None, None, None, None),
        (41, 1, "op", "owner", "user"),
        (42, 1, "admin", "user", "guest"),
        (43, 2, "admin", "user", "guest"),
        (44, 1, "op", "guest", None),
    ]


def test_only_audited_fields_can_be_updated(store):
    with pytest.raises(ValueError, match="can be assigned"):
        job.run_update(store, lit(True), {"id": lit(1)})


def test_audit_log_has_no_chain_breaks_and_restores_initial_state(
    spark, store, awkward
):
    original = read_table(spark, awkward, "app_users")
    job.import_tables(store, original)
    job.run_id_statements(store, read_table(spark, awkward, "user_updates"))
    updated = store.read(job.ACCOUNTS)
    log = job.read_log(store)
    assert log.count() > 100 and history.find_chain_breaks(updated, log).isEmpty()
    assert bag(history.get_accounts_as_of(updated, log, when("2025-01-01"))) == bag(
        original.drop("updated_at")
    )


def test_updates_by_name_match_sequential_execution(spark):
    rng = Random(9)
    names = [None, "", *"abcdef"]
    users = {
        n: {"name": rng.choice(names), "email": None, "role": "user"} for n in range(30)
    }
    users[30] = {"name": "link 0", "email": None, "role": None}
    updates = [
        (f"link {n}", {"name": f"link {n + 1}" if n < 150 else "a"}) for n in range(151)
    ]
    for _ in range(150):
        fields = rng.sample(FIELDS, rng.randrange(3))
        update = rng.choice(names), {
            field: rng.choice(names + names[1:] * 5) for field in fields
        }
        updates.insert(rng.randrange(len(updates)), update)
    initial = make_df(
        spark, "app_users", [{"id": n, **user} for n, user in users.items()]
    )
    log, match_counts = [], dict.fromkeys(users, 0)
    for update_id, (name, fields) in enumerate(updates):
        for n, user in users.items():
            if name is not None and user["name"] == name:
                log += [
                    (update_id, n, field, user[field], new)
                    for field, new in fields.items()
                    if user[field] != new
                ]
                user.update(fields)
                match_counts[n] += 1
    statements = [
        make_statement(update_id, name, **fields)
        for update_id, (name, fields) in enumerate(updates)
    ]
    chains = renames.resolve_statement_chains(
        make_df(spark, "name_updates", statements)
    )
    final = renames.apply_chains(initial, chains).drop("updated_at")
    assert bag(final) == bag(
        (n, *user.values(), match_counts[n]) for n, user in users.items()
    )
    assert bag(
        renames.get_chain_changes(initial, chains).drop("changed_at", "changed_by")
    ) == bag(log)


def test_noop_updates_on_merged_names_do_not_inflate_intermediate_rows(
    foreign_spark, monkeypatch
):
    count = 20_000
    row_counts = []
    materialize = renames.materialize

    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(renames, "materialize", materialize_and_count)
    initial = make_df(
        foreign_spark,
        "app_users",
        [{"id": n, "name": str(n), "role": "user"} for n in range(count)],
    )
    merge_updates = [make_statement(n, str(n), name="all") for n in range(count)]
    noops = [
        make_statement(count + n, "all", name="all", role="user") for n in range(count)
    ]
    chains = renames.resolve_statement_chains(
        materialize(make_df(foreign_spark, "name_updates", merge_updates + noops))
    )
    changes = renames.get_chain_changes(materialize(initial), chains)
    assert bag(changes.select("update_id", "user_id", "new_value")) == bag(
        (n, n, "all") for n in range(count)
    )
    assert len(row_counts) > 10 and max(row_counts) <= count + 1


def test_new_accounts_get_sequential_ids_and_default_values(spark, store):
    for rows in ([("late", 2), (None, 1)], [("next", 0)]):
        job.register_accounts(
            store, make_df(spark, "name string, turn int", rows), ["turn"], NOW
        )
    expected = [
        (n, name, None, None, NOW)
        for n, name in enumerate([None, "late", "next"], start=1)
    ]
    assert bag(store.read(job.ACCOUNTS)) == expected


def test_stream_keeps_state_across_batches_and_ignores_redelivered_statements(
    spark, store, accounts, tmp_path
):
    feed = FileStreamFeed(spark, tmp_path / "feed", "user_updates")
    first_batch = [
        make_statement(1, 1, name="x"),
        make_statement(2, 1, name="y"),
        make_statement(3, 99, name="nobody"),
    ]
    start_auditing(feed.add(first_batch), accounts, store).awaitTermination()
    uncommit_last_batch(store.checkpoint("auditing"))
    start_auditing(
        feed.add([first_batch[0], make_statement(4, 1, NOW, name="ann")]),
        accounts,
        store,
    ).awaitTermination()
    changes = store.read(CHANGES).select("update_id", "old_value", "new_value")
    assert bag(changes) == [(1, "ann", "x"), (2, "x", "y"), (4, "y", "ann")]
    assert bag(read_current_accounts(store).select("name", "updated_at")) == [
        ("ann", NOW),
        ("bob", None),
    ]
