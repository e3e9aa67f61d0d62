"""Shared test helpers for building small tables and comparing Spark results with DuckDB SQL."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tallyworks.sources.tables import SCHEMAS


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def when(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table for a known table name or a DDL schema. Dict rows may omit null columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


class FileStreamFeed:
    """A streaming file source that tests feed by adding Parquet files to a directory."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir(parents=True)

    def add(self, rows: Iterable[tuple | dict]) -> DataFrame:
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{len(os.listdir(self.folder))}.parquet",
        )
        return self.stream()

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(
            SCHEMAS.get(self.schema, self.schema)
        ).parquet(str(self.folder))


def uncommit_last_batch(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    last_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_at(owner: object, name: str) -> Iterator[None]:
    """Simulate a crash by patching ``owner.name`` to raise, and assert that the block fails with that error."""
    with mock.patch.object(
        owner, name, side_effect=OSError("power cut")
    ), pytest.raises(Exception, match="power cut"):
        yield


def with_task_failures(rows: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of each task after it has emitted its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that counts how many are read."""
    counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), counter


def largest_task_share(rows: DataFrame) -> float:
    """Measure skew as the fraction of ``rows`` in the largest partition of the final stage."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        counts = [
            row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
        ]
    return max(counts) / sum(counts)


def measure_shuffle_write(rows: DataFrame, unit: str) -> int:
    """Compute ``rows`` and return the total shuffle write in ``unit`` ("Records" or "Bytes")."""

    def sum_shuffle_writes(node) -> int:
        written = (
            node.metrics().apply(f"shuffle{unit}Written").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_writes(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = rows.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return sum_shuffle_writes(plan)


def read_files_under(folder: Path | str, pattern: str = "*") -> dict[str, bytes]:
    paths = (
        path
        for path in Path(folder).rglob(pattern)
        if path.is_file() and not path.name.startswith(".")
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}") + 0.0
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def bag(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Sort rows for comparison, rounding doubles to 12 significant digits and treating NaNs as equal."""
    return sorted(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=repr,
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list<{dtype.value_type}>"
        if pa.types.is_list(dtype)
        else str(dtype).replace(" not null", "")
    )


@contextmanager
def started_queries(
    request, spark: SparkSession, folder: str
) -> Iterator[dict[Callable, Future[pa.Table]]]:
    """Run the ``query`` of each selected test in the module concurrently, since small queries mostly wait."""

    def run_query(query: Callable) -> pa.Table:
        return query(spark, folder).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(run_query, query)
            for query in dict.fromkeys(t.callspec.params["query"] for t in tests)
        }
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(
    actual: pa.Table, folder: str, sql: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the result of ``sql`` over the tables in ``folder``."""
    expected = run_sql(folder, sql)
    actual_types, expected_types = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert actual_types == expected_types
    normalize = (
        (lambda records: list(map(_normalize_value, records))) if ordered else bag
    )
    assert normalize(actual.to_pylist()) == normalize(expected.to_pylist())
