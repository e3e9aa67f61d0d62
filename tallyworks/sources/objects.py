"""List, fetch, write and move files and objects in bulk on the executors.

Spark's writers choose their own file names, and its ``binaryFile`` reader skips empty
files. These operations use Arrow's file systems instead, which support local storage, HDFS,
S3, Google Cloud Storage and Azure. A ``file_path`` is always relative to the given root folder.

Every operation is idempotent, so task retries are safe.
"""

import os
import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring_index

from tallyworks.functions.dates import from_epoch
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources import storage
from tallyworks.sources.access import StoreAccess

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_S3_SCHEMES = ("s3://", "s3a://")
_IN_PROGRESS_MARKER = ".unfinished-"
_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_ms bigint"
)
_LISTING_BATCH_ROWS = 10_000
_FETCH_BATCH_BYTES = 32 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _StorageRoot:
    """A root folder URI and the options that a task needs to open its file system."""

    uri: str
    s3_options: dict = field(repr=False)

    @property
    def scheme(self) -> str:
        return "s3" if self.uri.startswith(_S3_SCHEMES) else self.uri.partition(":")[0]

    def open(self) -> tuple[fs.FileSystem, str]:
        path = self.uri.partition(":")[2]
        if self.scheme == "file":
            return fs.LocalFileSystem(), "/" + path.lstrip("/")
        if self.s3_options:
            return fs.S3FileSystem(**self.s3_options), path.lstrip("/")
        return fs.FileSystem.from_uri(f"{self.scheme}:{quote(path, safe='/:@')}")


def _resolve_root(spark: SparkSession, folder: str) -> _StorageRoot:
    uri = (
        folder.rstrip("/")
        if folder.startswith(_S3_SCHEMES)
        else storage.qualify_path(spark, folder)
    )
    access = (
        StoreAccess.of_session(spark, uri.split("/")[2])
        if uri.startswith(_S3_SCHEMES)
        else StoreAccess()
    )
    return _StorageRoot(uri, access.arrow_options())


def _join_path(root_path: str, file_path: str) -> str:
    if {"", ".", ".."} & set(file_path.split("/")):
        raise ValueError(f"{file_path!r} doesn't name a file inside its folder")
    return f"{root_path}/{file_path}"


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.readall()


def _create_parent_dir(filesystem: fs.FileSystem, path: str) -> None:
    if filesystem.type_name in ("local", "hdfs"):
        filesystem.create_dir(path.rpartition("/")[0])


def _write(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a file atomically. Object stores do this natively; local storage and HDFS need a rename."""
    _create_parent_dir(filesystem, path)
    is_object_store = filesystem.type_name not in ("local", "hdfs")
    write_path = (
        path
        if is_object_store
        else f"{path.rpartition('/')[0]}/{_IN_PROGRESS_MARKER}{uuid.uuid4().hex}"
    )
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if not is_object_store:
        filesystem.move(write_path, path)


def _run_on_partitions(df: DataFrame, task: Callable[[Batches], int]) -> int:
    """Run ``task`` on each partition and sum the counts that it returns."""

    def run_task(batches: Batches) -> Batches:
        yield pa.record_batch({"done": pa.array([task(batches)], pa.int64())})

    return df.mapInArrow(run_task, "done bigint").agg(F.sum("done")).first()[0] or 0


def put_objects(objects: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``file_path``, overwriting any existing file."""
    root = _resolve_root(objects.sparkSession, folder)

    def write_partition(batches: Batches) -> int:
        filesystem, root_path = root.open()
        written_count = 0
        for batch in batches:
            for file_path, content in zip(*batch.columns, strict=True):
                _write(
                    filesystem,
                    _join_path(root_path, file_path.as_py()),
                    content.as_buffer(),
                )
            written_count += len(batch)
        return written_count

    return _run_on_partitions(objects.select("file_path", "content"), write_partition)


def move_objects(
    listing: DataFrame, folder: str, target_folder: str, keep_displaced_in: str
) -> int:
    """Move each ``file_path`` that still exists to ``target_folder`` on the same file system; return the count.

    An existing target file is backed up to the folder ``keep_displaced_in`` before it is overwritten.
    """
    roots = [
        _resolve_root(listing.sparkSession, path)
        for path in (folder, target_folder, keep_displaced_in)
    ]
    if roots[0].scheme != roots[1].scheme:
        raise ValueError(f"{folder} and {target_folder} are on different file systems")

    def move_partition(batches: Batches) -> int:
        (filesystem, source_root), (_, target_root), (backup_fs, backup_root) = (
            root.open() for root in roots
        )
        moved_count = 0
        for file_path in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            source, target = filesystem.get_file_info(
                [_join_path(source_root, file_path), _join_path(target_root, file_path)]
            )
            if source.is_file:
                if target.is_file:
                    _write(
                        backup_fs,
                        _join_path(backup_root, f"{file_path}.{target.mtime_ns}"),
                        _read_bytes(filesystem, target.path),
                    )
                _create_parent_dir(filesystem, target.path)
                filesystem.move(source.path, target.path)
                moved_count += 1
        return moved_count

    return _run_on_partitions(
        _repartition_entries(listing.select("file_path")), move_partition
    )


def list_objects(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List the ``file_path``, ``size_bytes`` and ``modified_at`` of each file, including empty files.

    The top two levels of folders are distributed across tasks, which list their subtrees in
    parallel. A missing folder is treated as empty.
    """
    root = _resolve_root(spark, folder)

    def expand_folders(entries: DataFrame, recurse: bool) -> DataFrame:
        def list_partition(batches: Batches) -> Batches:
            filesystem, root_path = root.open()
            for batch in batches:
                yield batch.filter(
                    [not is_folder for is_folder in batch["is_folder"].to_pylist()]
                )
                for path in batch.filter(batch["is_folder"])["file_path"].to_pylist():
                    file_infos = _iter_file_infos(
                        filesystem, f"{root_path}/{path}".rstrip("/"), recurse
                    )
                    for page in batched(file_infos, _LISTING_BATCH_ROWS):
                        yield pa.RecordBatch.from_pylist(
                            [_to_listing_entry(root_path, info) for info in page],
                            batch.schema,
                        )

        return entries.mapInArrow(list_partition, _ENTRY_SCHEMA)

    entries = spark.sql(
        "SELECT '' AS file_path, true AS is_folder, 0L AS size_bytes, 0L AS modified_ms"
    )
    entries = expand_folders(entries, recurse=False)
    if recursive:
        entries = expand_folders(
            _repartition_entries(
                expand_folders(_repartition_entries(entries), recurse=False)
            ),
            recurse=True,
        )
    is_complete_file = ~col("is_folder") & ~substring_index(
        "file_path", "/", -1
    ).startswith(_IN_PROGRESS_MARKER)
    modified_at = from_epoch(col("modified_ms") * expr("0.001"))
    return entries.filter(is_complete_file).select(
        "file_path", "size_bytes", modified_at.alias("modified_at")
    )


def _iter_file_infos(
    filesystem: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Non-recursive local listings are paginated; Arrow loads all others in full."""
    if filesystem.type_name != "local" or recursive or not os.path.isdir(folder):
        yield from filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        )
        return
    with os.scandir(folder) as entries:
        for page in batched(entries, _LISTING_BATCH_ROWS):
            file_infos = filesystem.get_file_info([entry.path for entry in page])
            yield from (
                info for info in file_infos if info.type != fs.FileType.NotFound
            )


def _to_listing_entry(root_path: str, info: fs.FileInfo) -> dict:
    return {
        "file_path": info.path[len(root_path) :].lstrip("/"),
        "is_folder": info.type == fs.FileType.Directory,
        "size_bytes": info.size or 0,
        "modified_ms": (info.mtime_ns or 0) // 1_000_000,
    }


def _repartition_entries(entries: DataFrame) -> DataFrame:
    """Repartition paths across all tasks. Spark would size partitions by the tiny rows, not the I/O per path."""
    return entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "file_path"
    )


def fetch_objects(listing: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column with the bytes of the file at each row's ``file_path``."""
    root = _resolve_root(listing.sparkSession, folder)

    def fetch_partition(batches: Batches) -> Batches:
        filesystem, root_path = root.open()
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, file_path in enumerate(batch["file_path"].to_pylist(), start=1):
                contents.append(
                    _read_bytes(filesystem, _join_path(root_path, file_path))
                )
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _FETCH_BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return _repartition_entries(listing).mapInArrow(
        fetch_partition, listing.withColumn("content", lit(None).cast("binary")).schema
    )


def read_objects(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Return the ``list_objects`` listing with each file's ``content``."""
    return fetch_objects(list_objects(spark, folder, recursive), folder)
