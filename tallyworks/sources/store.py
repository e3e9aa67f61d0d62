"""Store a job's output tables as Parquet folders with atomic multi-table commits.

Spark writes every change to a new folder. A small versioned JSON manifest then lists the folders
that make up each table, and readers use the latest manifest. An interrupted commit has no visible
effect, and a commit with a step label is idempotent.

A store supports one writer at a time and any number of readers.
"""

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyworks.session import run_concurrently, small_file_tuning
from tallyworks.sources import storage
from tallyworks.sources.scratch import new_scratch_path

DayFilter = Callable[[date | None], bool]

FOLDERS_PER_MERGE = 4
_MERGED_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class TableWrite:
    """A pending write: the new rows, the date partitions they overwrite, and their folders once staged."""

    table: str
    rows: DataFrame
    day_column: str | None
    replaces: DayFilter
    folders: list[str] | None = None


def append(table: str, df: DataFrame, day_column: str | None = None) -> TableWrite:
    """Build a write that appends ``df``, creating the table if needed. ``day_column`` partitions it by date."""
    return TableWrite(table, df, day_column, lambda day: False)


def replace(table: str, df: DataFrame, day_column: str | None = None) -> TableWrite:
    """Build a write that overwrites the entire table with ``df``."""
    return TableWrite(table, df, day_column, lambda day: True)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            *[lit(None).cast(f.dataType).alias(f.name) for f in _parse_schema(schema)]
        )
        .limit(0)
    )


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _parse_partition_date(folder: str) -> date | None:
    try:
        return date.fromisoformat(folder.rpartition("=")[2])
    except ValueError:
        return None


def _get_merge_level(folder: str) -> int:
    return len(re.search("write_id=(m*)", folder)[1])


def _get_latest_revisions(df: DataFrame, key: str) -> DataFrame:
    is_latest = col("revision") == F.max("revision").over(Window.partitionBy(key))
    return (
        df.repartitionByRange(key)
        .withColumn("_newest", is_latest)
        .filter("_newest")
        .drop("_newest")
    )


class TableStore:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        manifest_files = storage.children(spark, f"{self.root}/_versions")
        self._version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )
        self._listing = self._load(self._version)
        self._written: set[str] = set()

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        self._current()
        return self._version

    def has(self, table: str) -> bool:
        return table in self._current()["tables"]

    def is_done(self, step: str, number: int = 0) -> bool:
        """Return whether ``step`` has been committed with a sequence number of at least ``number``."""
        return self._current()["steps"].get(step, -1) >= number

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def day_column(self, table: str) -> str | None:
        return self._current()["tables"][table]["day_column"]

    def days(self, table: str) -> list[date | None]:
        """Return the partition date of each of the table's folders. Dates are not deduplicated."""
        return [
            _parse_partition_date(folder)
            for folder in self._current()["tables"][table]["folders"]
        ]

    def read(
        self, table: str, version: int | None = None, days: DayFilter | None = None
    ) -> DataFrame:
        """Read the table's latest snapshot, or its snapshot as of ``version``."""
        entry = (self._current() if version is None else self._load(version))["tables"][
            table
        ]
        return self._scan(
            table,
            entry,
            [
                f
                for f in entry["folders"]
                if days is None or days(_parse_partition_date(f))
            ],
        )

    def _scan(self, table: str, entry: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        with small_file_tuning(self.spark):
            return reader.parquet(
                *[f"{self.root}/{folder}" for folder in folders]
            ).select(*schema.names)

    def create(
        self,
        table: str,
        schema: StructType | str,
        day_column: str | None = None,
        anew: bool = False,
    ) -> None:
        """Create an empty table if it doesn't exist. With ``anew``, replace any existing table."""
        if not self.has(table) or anew:
            entry = {
                "schema": _parse_schema(schema).jsonValue(),
                "day_column": day_column,
                "folders": [],
            }
            self._publish(self._version, {table: entry}, {})

    def prepare(self, write: TableWrite) -> TableWrite:
        """Stage files before a commit. The result's ``rows`` reads them, so other tables can be derived from it."""
        folders = self._write(write)
        staged_df = self._scan(
            write.table, {"schema": write.rows.schema.jsonValue()}, folders
        )
        return TableWrite(
            write.table, staged_df, write.day_column, write.replaces, folders
        )

    def commit(
        self, *writes: TableWrite, step: str | None = None, number: int = 0
    ) -> bool:
        """Commit ``writes`` atomically. Return False without writing if ``step`` is already done."""
        if step is not None and self.is_done(step, number):
            return False
        current_tables = self._current()["tables"]
        base_version = self._version
        updated_tables = {
            write.table: _drop_replaced_folders(write, current_tables.get(write.table))
            for write in writes
        }
        if len(updated_tables) < len(writes):
            raise ValueError("one commit can't write a table twice")
        for write, folders in zip(
            writes, run_concurrently(self.spark, self._write, writes), strict=True
        ):
            updated_tables[write.table]["folders"] += folders
        self._publish(
            base_version, updated_tables, {} if step is None else {step: number}
        )
        return True

    def merge_appends(self, table: str, key: str | None = None) -> None:
        """Compact an append-heavy table so that its folder count grows logarithmically.

        Whenever the latest ``FOLDERS_PER_MERGE`` folders share a merge level, they are compacted into
        one. With ``key``, the output is sorted by that key and keeps only each key's highest ``revision``.
        Earlier versions of the table stay readable.
        """
        while True:
            entry = self._current()["tables"][table]
            base_version = self._version
            older_folders, latest_folders = (
                entry["folders"][:-FOLDERS_PER_MERGE],
                entry["folders"][-FOLDERS_PER_MERGE:],
            )
            if (
                entry["day_column"]
                or len(latest_folders) < FOLDERS_PER_MERGE
                or len(set(map(_get_merge_level, latest_folders))) > 1
            ):
                return
            df = self._scan(table, entry, latest_folders)
            total_bytes = sum(
                storage.size_in_bytes(self.spark, f"{self.root}/{folder}")
                for folder in latest_folders
            )
            df = (
                _get_latest_revisions(df, key)
                if key
                else df.coalesce(1 + total_bytes // _MERGED_FILE_BYTES)
            )
            merged_folders = self._write(
                append(table, df), _get_merge_level(latest_folders[0]) + 1
            )
            self._publish(
                base_version,
                {table: entry | {"folders": older_folders + merged_folders}},
                {},
            )

    def purge(self, table: str) -> None:
        """Delete the folders that this instance wrote for ``table`` and that it no longer references.

        Files from earlier runs are never deleted; ``superseded`` lists them for their owner to clean up.
        """
        for folder in self._unused(
            table, [path for path in self._written if path.startswith(f"{table}/")]
        ):
            filesystem, hadoop_path = storage.resolve_hadoop_path(self.spark, folder)
            filesystem.delete(hadoop_path, True)

    def superseded(self) -> list[str]:
        """List the folders that the current tables don't reference: expired, replaced or never committed.

        Call this only while no job is writing, since in-progress writes are also unreferenced.
        """
        unreferenced_folders = []
        for table in self._current()["tables"]:
            names = storage.children(self.spark, f"{self.root}/{table}")
            unreferenced_folders += self._unused(
                table, [f"{table}/{name}" for name in names]
            )
        return unreferenced_folders

    def _unused(self, table: str, write_folders: list[str]) -> list[str]:
        """Return the unreferenced ``write_folders``, plus the unreferenced date partitions of the rest."""
        referenced = set(self._current()["tables"][table]["folders"])
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = [
            path
            for folder in write_folders
            for path in (
                self._days_in(folder) if folder in referenced_parents else [folder]
            )
        ]
        return [f"{self.root}/{path}" for path in candidates if path not in referenced]

    def _write(self, write: TableWrite, merge_level: int = 0) -> list[str]:
        if write.folders is not None:
            return write.folders
        folder = f"{write.table}/write_id={'m' * merge_level}w{uuid.uuid4().hex}"
        self._written.add(folder)
        write.rows.write.parquet(f"{self.root}/{folder}", partitionBy=write.day_column)
        return self._days_in(folder) if write.day_column else [folder]

    def _days_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{partition}"
            for partition in storage.children(self.spark, f"{self.root}/{folder}")
        ]

    def _publish(self, base_version: int, tables: dict, steps: dict) -> None:
        """Write the manifest for ``base_version + 1``. Fails if another writer has already committed it."""
        manifest = {
            "tables": self._listing["tables"] | tables,
            "steps": self._listing["steps"] | steps,
        }
        storage.create_text(
            self.spark, self._listing_path(base_version + 1), json.dumps(manifest)
        )
        self._version, self._listing = base_version + 1, manifest

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _load(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "steps": {}}
        return json.loads(storage.read_text(self.spark, self._listing_path(version)))

    def _current(self) -> dict:
        latest_version = self._version
        while storage.exists(self.spark, self._listing_path(latest_version + 1)):
            latest_version += 1
        if latest_version != self._version:
            self._version, self._listing = latest_version, self._load(latest_version)
        return self._listing


def _drop_replaced_folders(write: TableWrite, entry: dict | None) -> dict:
    """Return the table's manifest entry without the folders that ``write`` replaces."""
    retained_folders = (
        [
            folder
            for folder in entry["folders"]
            if not write.replaces(_parse_partition_date(folder))
        ]
        if entry
        else []
    )
    if not retained_folders:
        return {
            "schema": write.rows.schema.jsonValue(),
            "day_column": write.day_column,
            "folders": [],
        }
    expected_dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(entry["schema"])
    }
    if (
        dict(write.rows.dtypes) != expected_dtypes
        or write.day_column != entry["day_column"]
    ):
        raise ValueError(
            f"rows for {write.table} need columns {expected_dtypes} and day column {entry['day_column']}"
        )
    return entry | {"folders": retained_folders}


def open_store(
    spark: SparkSession, root: str | None, scratch_prefix: str
) -> TableStore:
    """Open the store at ``root``, or a new store in the session's scratch space if no root is given."""
    return TableStore(spark, root or new_scratch_path(spark, scratch_prefix))
