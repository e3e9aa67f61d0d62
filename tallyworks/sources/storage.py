"""Folder operations on any file system that Spark can write to.

These run on the driver and are meant for a small number of paths. For bulk file
operations, use ``sources.objects``.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, so that it resolves identically on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def has_input_files(rows: DataFrame) -> bool:
    return len(_input_files(rows)) > 0


def is_input_size_within(rows: DataFrame, byte_budget: int) -> bool:
    """Return whether ``rows`` has input files and their total size is at most ``byte_budget``."""
    for uri in _input_files(rows):
        filesystem, hadoop_path = resolve_hadoop_path(rows.sparkSession, unquote(uri))
        byte_budget -= filesystem.getFileStatus(hadoop_path).getLen()
        if byte_budget < 0:
            return False
    return has_input_files(rows)


def _input_files(rows: DataFrame) -> Sequence[str]:
    """Like ``DataFrame.inputFiles``, but fetch paths from the JVM lazily, since there may be a million."""
    return rows._jdf.inputFiles()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding those hidden from Spark. A missing folder is treated as empty."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_child(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any name in ``folder``, including hidden ones, matches the glob ``pattern``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return (
        filesystem.exists(hadoop_path)
        and len(filesystem.listStatus(hadoop_path, glob_filter)) > 0
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if ``target`` already exists."""
    filesystem, target_path = resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Fails if ``path`` already exists."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


def new_staging_path(parent: str) -> str:
    """Return a unique path under ``parent``, hidden from readers, for staging in-progress output."""
    return f"{parent}/_drafts/{uuid.uuid4().hex}"


def publish_folder(spark: SparkSession, draft: str, parent: str, name: str) -> str:
    """Publish the completed staging folder ``draft`` as ``<parent>/<name>``.

    Downstream consumers may have used the previous output, so it is archived under
    ``_earlier/<name>``.
    """
    target = f"{parent}/{name}"
    if exists(spark, target):
        archive_folder = f"{parent}/_earlier/{name}"
        rename(
            spark,
            target,
            f"{archive_folder}/{len(children(spark, archive_folder)) + 1:04d}-{uuid.uuid4().hex[:8]}",
        )
    rename(spark, draft, target)
    return target
