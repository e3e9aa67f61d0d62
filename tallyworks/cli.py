"""Run a job from the command line. Every job may be stopped at any point and started again."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from importlib import import_module
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import naive_utc, utc_now
from tallyworks.operators.lifecycle import compact_table
from tallyworks.plans.accounts import job as accounts_job
from tallyworks.plans.activity import job as activity_job
from tallyworks.plans.archive import job as archive_job
from tallyworks.plans.archive.dormancy import DEFAULT_RULE, Dormancy
from tallyworks.plans.bucket import job as bucket_job
from tallyworks.plans.inbox.files import TARGET_PRODUCTS
from tallyworks.plans.retail.job import run_retail_job
from tallyworks.session import build_session
from tallyworks.sources.access import StoreAccess
from tallyworks.sources.documents import (
    get_latest_version_path,
    scan_documents,
    write_collection,
)
from tallyworks.sources.jdbc import Database
from tallyworks.sources.objects import read_objects
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import FILE_STREAM_OPTIONS, SCHEMAS, get_read_schema
from tallyworks.sources.topics import FolderTopic, KafkaTopic, Topic
from tallyworks.streaming import logins
from tallyworks.streaming.inbox import run_ingest

AREAS = ["retail", "activity", "accounts", "archive", "logins", "inbox", "bucket"]
MAX_DISPLAY_ROWS = 60


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every area's ``queries`` module, by name."""
    modules = [import_module(f"tallyworks.plans.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _topic(address: str) -> Topic:
    parts = urlsplit(address)
    return (
        KafkaTopic(parts.netloc, parts.path.lstrip("/"))
        if parts.scheme == "kafka"
        else FolderTopic(address)
    )


def _moment(text: str) -> datetime:
    return naive_utc(datetime.fromisoformat(text))


def _get_trigger_interval(args: argparse.Namespace) -> str | None:
    return f"{args.every} seconds" if args.every else None


def _create_database(url: str, properties: Path | None) -> Database:
    return Database(url, json.loads(properties.read_text()) if properties else {})


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    query = discover_queries()[args.name]
    options = {
        name: getattr(args, name) for name in ("output", "as_of") if getattr(args, name)
    }
    for name in options:
        if name not in inspect.signature(query).parameters:
            raise SystemExit(f"{args.name} takes no --{name.replace('_', '-')}")
    result = query(spark, args.tables, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _retail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean exported sales files and write their reports."""
    store = run_retail_job(spark, args.exports, args.store)
    store.read("reports").orderBy("report", "line_no").show(MAX_DISPLAY_ROWS)


def _rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new events, update the daily aggregates and expire old data."""
    increments = [
        (path, _read_parquet(spark, path, "user_events")) for path in args.events
    ]
    store = TableStore(spark, args.store)
    activity_job.run_rollup_job(
        store, increments, args.as_of, args.event_days, args.aggregate_days
    ).show(MAX_DISPLAY_ROWS)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply and log update statements, then export yesterday's log."""
    store = TableStore(spark, args.store)
    accounts_job.create_tables(store)
    if args.accounts:
        log = _read_parquet(spark, args.log, "users_audit") if args.log else None
        accounts_job.import_tables(
            store, _read_parquet(spark, args.accounts, "app_users"), log
        )
    if args.by_id:
        accounts_job.run_id_statements(
            store, _read_parquet(spark, args.by_id, "user_updates")
        )
    if args.by_name:
        accounts_job.run_name_statements(
            store, _read_parquet(spark, args.by_name, "name_updates")
        )
    if args.backfill:
        print(
            *accounts_job.backfill_exports(
                accounts_job.read_log(store), args.exports, args.as_of
            ),
            sep="\n",
        )
    else:
        print(accounts_job.export_previous_day(store, args.exports, args.as_of))


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive dormant users and write the day's report."""
    store = TableStore(spark, args.store)
    if args.existing:
        existing = scan_documents(
            spark,
            get_latest_version_path(spark, args.existing),
            SCHEMAS["archived_users"],
            args.format,
        )
        archive_job.import_archive(store, existing)
    documents = scan_documents(
        spark, args.documents, SCHEMAS["user_documents"], args.format
    )
    run_times = [args.as_of - timedelta(days=back) for back in range(args.days)]
    rule = Dormancy(args.account_days, args.idle_days)
    archive_job.run_archive_job(documents, store, args.reports, *run_times, rule=rule)
    if args.collection and store.has(archive_job.ARCHIVE):
        print(write_collection(archive_job.read_archive(store), args.collection))


def _produce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish unsent logins to a topic."""
    store = TableStore(spark, args.store)
    while True:
        if args.outbox.startswith("jdbc:"):
            logins.run_database_producer(
                _create_database(args.outbox, args.properties),
                args.table,
                args.topic,
                store,
            )
        else:
            reader = spark.readStream.schema(get_read_schema("user_logins")).options(
                **FILE_STREAM_OPTIONS
            )
            logins.run_producer(reader.parquet(args.outbox), args.topic, store)
        if not args.every:
            return
        time.sleep(args.every)


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a topic's logins, each key once."""
    messages = args.topic.subscribe(spark)
    store = TableStore(spark, args.store)
    if args.database:
        target = _create_database(args.database, args.properties)
        logins.start_loading_database(
            messages, target, args.table, store, _get_trigger_interval(args)
        ).awaitTermination()
    else:
        logins.start_loading_once(
            messages, store, _get_trigger_interval(args)
        ).awaitTermination()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, filter, publish and archive the sales files in an inbox."""
    store = TableStore(spark, args.store)
    run_ingest(
        args.inbox, args.destination, store, args.every, args.products, args.archive
    )


def _upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a folder's files as new versions in a bucket, and expire the old versions."""
    store = TableStore(spark, args.store)
    files = materialize(read_objects(spark, args.folder))
    bucket_job.upload(
        store, files.withColumnRenamed("file_path", "object_key"), args.as_of
    )
    bucket_job.expire(store, args.as_of, args.keep_days)


def _download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a bucket's current objects that fit a pattern, or chosen versions, to a folder."""
    stored = bucket_job.read_versions(TableStore(spark, args.store))
    if args.versions:
        chosen = scan_documents(
            spark, args.versions, "object_key string, version_id bigint"
        )
        bucket_job.download_versions(stored, chosen, args.folder)
    else:
        bucket_job.download(stored, args.pattern, args.folder)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a stored table."""
    TableStore(spark, args.store).read(args.table, args.version).show(MAX_DISPLAY_ROWS)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a stored table's small files and drop its outdated revisions. Stop its stream first."""
    compact_table(TableStore(spark, args.store), args.table, args.key)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a store's folders that have expired or been replaced, and that its owner may delete."""
    for folder in TableStore(spark, args.store).superseded():
        print(folder)


def _days(default: int, meaning: str) -> dict:
    return {
        "type": int,
        "default": default,
        "metavar": "DAYS",
        "help": f"{meaning} (default: {default})",
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    parser.add_argument(
        "--object-store",
        type=Path,
        help="a JSON file of endpoint, region, access_key and secret_key",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    stored, timed, streamed, replicated = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument(
        "--store", required=True, help="the folder of the job's tables and checkpoints"
    )
    timed.add_argument(
        "--as-of",
        type=_moment,
        default=utc_now(),
        help="the run time, ISO 8601 (default: now, UTC)",
    )
    streamed.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; without it, stop when caught up",
    )
    replicated.add_argument(
        "--topic",
        type=_topic,
        required=True,
        help="a folder, or kafka://HOST:PORT/NAME",
    )
    replicated.add_argument(
        "--table",
        default="user_logins",
        help="the table in the database (default: %(default)s)",
    )
    replicated.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of JDBC properties, such as the password",
    )

    def command(run: Callable, *shared: argparse.ArgumentParser) -> Callable:
        summary = inspect.getdoc(run)
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, description=summary, parents=shared
        )
        added.set_defaults(run=run)
        return added.add_argument

    option = command(_query)
    option(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    option("--tables", required=True, help="the folder of Parquet tables")
    option(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    option("--output", help="the folder for what the query stores")
    option(
        "--as-of",
        type=_moment,
        help="the run time, ISO 8601, in place of the query's fixed one",
    )

    option = command(_retail, stored)
    option("--exports", required=True, help="the folder of CSV files")

    option = command(_rollup, stored, timed)
    option(
        "events",
        nargs="*",
        help="Parquet paths of new events; a path that was loaded before is skipped",
    )
    option(
        "--event-days",
        **_days(activity_job.EVENT_TTL_DAYS, "how long raw events are kept"),
    )
    option(
        "--aggregate-days",
        **_days(activity_job.STATE_TTL_DAYS, "how long daily aggregates are kept"),
    )

    option = command(_audit, stored, timed)
    option("--exports", required=True, help="the folder for the CSV exports")
    option("--by-id", help="Parquet statements that name their account by id")
    option("--by-name", help="Parquet statements that find their accounts by name")
    option("--accounts", help="Parquet accounts to start a new store from")
    option("--log", help="their existing change log")
    option(
        "--backfill",
        action="store_true",
        help="export every past day, not only yesterday",
    )

    option = command(_archive, stored, timed)
    option("--documents", required=True, help="the collection of user documents")
    option("--reports", required=True, help="the folder for the JSON reports")
    option("--existing", help="an archive to start a new store from")
    option(
        "--collection",
        help="a folder that gets the whole new archive as JSON documents",
    )
    option(
        "--format",
        default="json",
        help="the format of both collections (default: json)",
    )
    option(
        "--days", **_days(1, "catch up this many daily runs, ending at the run time")
    )
    option(
        "--account-days",
        **_days(DEFAULT_RULE.account_days, "how old a dormant user's account must be"),
    )
    option(
        "--idle-days", **_days(DEFAULT_RULE.idle_days, "how old their event must be")
    )

    option = command(_produce, stored, streamed, replicated)
    option(
        "--outbox",
        required=True,
        help="a folder of Parquet files, or the JDBC URL of the outbox's database",
    )

    option = command(_consume, stored, streamed, replicated)
    option("--database", help="the JDBC URL of a database that gets the logins too")

    option = command(_ingest, stored, streamed)
    option("--inbox", required=True, help="the folder in which files arrive")
    option(
        "--destination",
        required=True,
        help="the folder or bucket for the filtered files",
    )
    option(
        "--archive",
        help="the folder for handled files (default: archive, in the inbox)",
    )
    option(
        "--products",
        nargs="+",
        default=TARGET_PRODUCTS,
        help="the products to keep (default: %(default)s)",
    )

    option = command(_upload, stored, timed)
    option("--folder", required=True, help="the folder whose files are uploaded")
    option(
        "--keep-days",
        **_days(bucket_job.VERSION_TTL_DAYS, "how long versions are kept"),
    )

    option = command(_download, stored)
    option("--folder", required=True, help="the folder to write to")
    option(
        "--pattern",
        default="*",
        help="such as 'sales_*_filter.csv' (default: every key outside folders)",
    )
    option(
        "--versions",
        help="JSON lines of object_key and version_id, to download in place of a pattern",
    )

    option = command(_show, stored)
    option("table")
    option("--version", type=int, help="as it was after this commit")

    option = command(_compact, stored)
    option("table")
    option("--key", required=True, help="the column that identifies a row")

    command(_superseded, stored)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = build_session()
    if args.object_store:
        StoreAccess(**json.loads(args.object_store.read_text())).use_in(spark)
    args.run(spark, args)
