"""Helpers for creating a Spark session and tuning an existing one."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings don't affect results, so the library also works in a session without them.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches and percentiles use object hash aggregation. By default a task falls back to sorting
    # its whole input after 128 groups, which one month of event types already exceeds.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Keep large streaming state, such as per-customer totals or a day of message keys, off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job generates several hundred classes, and a stream needs the same ones for every micro-batch.
    # They are compiled only once if they all fit in the codegen cache and streams share a class loader.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site for each column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "tallyworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the Spark UI disabled by default.

    The master and resources are left to ``spark-submit``, whose settings also override ``DEFAULTS``.
    """
    requested_conf = {
        "spark.app.name": app_name,
        "spark.ui.enabled": "false",
        **(settings or {}),
    }
    active_conf = SparkContext.getOrCreate(
        SparkConf().setAll(list(requested_conf.items()))
    ).getConf()
    missing_defaults = {
        key: value for key, value in DEFAULTS.items() if not active_conf.contains(key)
    }
    return SparkSession.builder.config(
        map={**missing_defaults, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    The jobs inherit the caller's job group, so stopping a stream still cancels them.
    """
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def small_file_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark so that each task lists many paths and reads hundreds of small files.

    By default Spark starts a task for each path that it lists and for every 32 files that it reads.
    Settings already configured in the session are not overridden.
    """
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
            spark
        ),
        "spark.sql.files.openCostInBytes": 256 << 10,
    }
    return _temporary_conf_defaults(spark, defaults)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each action, unless already configured in the session.

    By default shuffle files remain until the JVM garbage-collects their plan, so they can accumulate in
    a long job. Use this for steps that write to files and whose shuffle output is never reused.
    """
    return _temporary_conf_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def prefer_sort_aggregate(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable sort-based aggregation for sorted input, unless already configured in the session.

    By default Spark ignores the existing order and hashes or re-sorts the rows in memory.
    """
    return _temporary_conf_defaults(
        spark, {"spark.sql.execution.replaceHashWithSortAgg": True}
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, wanted: Mapping[str, int | bool]
) -> Iterator[None]:
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
