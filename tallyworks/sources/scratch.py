"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyworks.sources import storage

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/tallyworks/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope``, or else the application, exits."""
    folder = new_scratch_path(spark, prefix)
    tracked_folders = _scoped_folders.get()
    filesystem, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    if tracked_folders is None:
        filesystem.deleteOnExit(hadoop_path)
    else:
        tracked_folders.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    return _read_materialized(rows, create_scratch_folder(rows.sparkSession, "step"))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch folders that it created."""
    folder = create_scratch_folder(spark, "step")
    with scratch_scope(spark):
        return _read_materialized(build_df(), folder)


def _read_materialized(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the values of ``aggregates`` observed during the write."""
    observation = Observation()
    return (
        materialize(
            rows.observe(
                observation, *[expr.alias(name) for name, expr in aggregates.items()]
            )
        ),
        observation.get,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block so that streams don't accumulate them."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            filesystem, hadoop_path = storage.resolve_hadoop_path(spark, folder)
            filesystem.delete(hadoop_path, True)
