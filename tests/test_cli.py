"""End-to-end tests for each CLI command, from argument parsing to stored output."""

import json

import pytest

from tallyworks import cli
from tallyworks.plans.accounts import sql as accounts_sql
from tallyworks.plans.activity import sql as activity_sql
from tallyworks.plans.activity.rollup import build_daily_report
from tallyworks.plans.archive import sql as archive_sql
from tallyworks.plans.logins import sql as logins_sql
from tallyworks.sources.csv_files import read_exports
from tallyworks.sources.tables import SCHEMAS, read_table
from tallyworks.sources.topics import KafkaTopic
from tests.support import assert_matches_sql, read_files_under

NOW = "--as-of=2025-10-31T06:00+03:00"


@pytest.fixture
def run(store):
    return lambda command, *args: cli.main([command, f"--store={store.root}", *args])


def test_query(spark, awkward, tmp_path):
    cli.main(
        ["query", "user_first_seen", f"--tables={awkward}", f"--save={tmp_path}/result"]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result").toArrow(),
        awkward,
        activity_sql.FIRST_SEEN,
    )


def test_query_accepts_only_supported_options(awkward, capsys):
    cli.main(
        ["query", "dormant_documents", f"--tables={awkward}", "--as-of=2000-01-01"]
    )
    assert "2023" not in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --output"):
        cli.main(
            ["query", "dormant_documents", f"--tables={awkward}", "--output=anywhere"]
        )


def test_retail_then_show(run, tmp_path, capsys):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "1.csv").write_bytes(b"header\r\nT1,ann,Tea,pot,2.5,4\r\n")
    run("retail", f"--exports={tmp_path}/exports")
    run("show", "clean_sales")
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|top_categories|1|Tea|4.0|" in output
        and "|T1|ann|Tea|pot|2.5|4|10.0|" in output
    )


def test_rollup_twice_then_superseded(run, store, awkward, capsys):
    for _ in range(2):
        run("rollup", NOW, f"{awkward}/user_events.parquet")
    assert_matches_sql(
        build_daily_report(store.read("daily_states")).toArrow(),
        awkward,
        activity_sql.UNEXPIRED_DAILY_METRICS,
    )
    assert store.superseded() == []
    run("rollup", NOW, "--aggregate-days=10")
    capsys.readouterr()
    run("superseded")
    superseded_dirs = capsys.readouterr().out.splitlines()
    assert superseded_dirs and all(
        folder.startswith(f"{store.root}/daily_states/") for folder in superseded_dirs
    )


def test_audit(spark, run, awkward, tmp_path, capsys):
    table_args = [
        f"--accounts={awkward}/app_users.parquet",
        f"--log={awkward}/users_audit.parquet",
    ]

    def read_exported_log():
        return read_exports(
            spark,
            f"{tmp_path}/exports",
            capsys.readouterr().out.split(),
            SCHEMAS["users_audit"],
        )

    run("audit", NOW, f"--exports={tmp_path}/exports", "--backfill", *table_args)
    assert_matches_sql(
        read_exported_log().toArrow(), awkward, accounts_sql.DAILY_EXPORTS
    )
    run(
        "audit",
        NOW,
        f"--exports={tmp_path}/exports",
        f"--by-name={awkward}/name_updates.parquet",
    )
    assert_matches_sql(
        read_exported_log().drop("export_name").toArrow(),
        awkward,
        accounts_sql.PREVIOUS_DAY_LOG,
    )


def test_audit_by_id(run, store, awkward, tmp_path):
    table_args = [
        f"--accounts={awkward}/app_users.parquet",
        f"--by-id={awkward}/user_updates.parquet",
    ]
    run("audit", NOW, f"--exports={tmp_path}/exports", *table_args)
    assert_matches_sql(
        store.read("accounts").toArrow(), awkward, accounts_sql.UPDATED_ACCOUNTS
    )


def test_archive_json_documents_with_custom_idle_threshold(run, store, tmp_path):
    user_info = {"registration_date": "2023-01-01T00:00:00"}
    documents = [
        {
            "doc_id": day,
            "user_id": day,
            "event_time": f"2024-02-0{day}T00:00:00.001",
            "user_info": user_info,
        }
        for day in (1, 3)
    ]
    (tmp_path / "documents.json").write_text("\n".join(map(json.dumps, documents)))
    path_args = [
        f"--documents={tmp_path}/documents.json",
        f"--reports={tmp_path}/reports",
    ]
    run(
        "archive",
        "--as-of=2024-02-04T12:00",
        "--idle-days=2",
        f"--collection={tmp_path}/archived",
        *path_args,
    )
    assert store.read("archive").select("user_id").collect() == [(1,)]
    assert (
        json.loads(
            b"".join(read_files_under(tmp_path / "archived", "*.json").values())
        )["doc_id"]
        == 1
    )


def test_archive_then_compact(run, store, awkward, tmp_path):
    table_args = [
        f"--documents={awkward}/user_documents.parquet",
        f"--existing={awkward}/archived_users.parquet",
    ]
    run(
        "archive",
        "--as-of=2024-02-04T12:00",
        "--days=7",
        "--format=parquet",
        f"--reports={tmp_path}/reports",
        *table_args,
    )
    assert len(read_files_under(tmp_path / "reports", "_SUCCESS")) == 7
    run("compact", "archive", "--key=user_id")
    assert_matches_sql(
        store.read("archive").drop("revision").toArrow(),
        awkward,
        archive_sql.NEW_ARCHIVE,
    )


def test_produce_and_consume_with_file_based_topic(run, store, awkward, tmp_path):
    run("produce", f"--outbox={awkward}/user_logins.*", f"--topic={tmp_path}/topic")
    run("consume", f"--topic={tmp_path}/topic")
    loaded = store.read("logins").selectExpr(
        "msg_key AS source_id", "username", "event_type", "event_time"
    )
    assert_matches_sql(loaded.toArrow(), awkward, logins_sql.REPLICATED_LOGINS)


def test_kafka_url_is_parsed_into_servers_and_topic():
    args = cli.build_parser().parse_args(
        ["consume", "--store=s", "--topic=kafka://a:9092,b:9092/logins"]
    )
    assert args.topic == KafkaTopic("a:9092,b:9092", "logins")


def test_ingest_then_upload_and_download(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "sales_2025-10-01_12:00:00.csv").write_text(
        "product\nlaptop\nfridge\n"
    )
    path_args = [
        f"--inbox={tmp_path}/inbox",
        f"--destination={tmp_path}/published",
        f"--archive={tmp_path}/done",
    ]
    run("ingest", *path_args, "--products=fridge")
    assert (
        read_files_under(tmp_path / "inbox"),
        len(read_files_under(tmp_path / "done")),
    ) == ({}, 1)
    run("upload", f"--folder={tmp_path}/published")
    run("download", f"--folder={tmp_path}/copy", "--pattern=sales_*")
    assert read_files_under(tmp_path / "copy") == {
        "sales_2025-10-01_12:00:00_filter.csv": b"product\nfridge\n"
    }
    (tmp_path / "chosen.json").write_text(
        '{"object_key": "sales_2025-10-01_12:00:00_filter.csv", "version_id": 1}'
    )
    run("download", f"--folder={tmp_path}/chosen", f"--versions={tmp_path}/chosen.json")
    assert list(read_files_under(tmp_path / "chosen")) == [
        "sales_2025-10-01_12:00:00_filter_previous.csv"
    ]
