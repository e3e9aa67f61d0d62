"""Test that shards are balanced, contiguous and sorted by key, regardless of sampling."""

import random
import zlib
from collections import Counter

from pyspark.sql.functions import col, lit

from tallyworks.llm.queries import document_shards
from tallyworks.llm.sharding import assign_shards, write_shards
from tests.llm.support import read_table_rows
from tests.support import (
    bag,
    data_folder,
    make_df,
    largest_task_share,
    get_executed_plan,
)

RECORDS_SCHEMA = "id long, key string, size long"


def shard_records(df, num_shards=8):
    return assign_shards(df, num_shards, col("key"), col("size"), col("id"))


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    sizes = [max(row.size or 0, 1) for row in rows]
    mean = sum(sizes) / num_shards
    for shard in range(num_shards):
        assert sorted(
            slots := [row.slot for row in rows if row.shard == shard]
        ) == list(range(len(slots)))
        assert abs(
            sum(size for size, row in zip(sizes, rows) if row.shard == shard) - mean
        ) <= max(0.01 * mean, *sizes)
    assert all(0 <= row.shard < num_shards for row in rows)


def test_documents_form_16_balanced_shards_without_python_udfs(spark):
    sharded_df = document_shards(spark, data_folder("sf0.01"))
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows("sf0.01", "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert bag(sharded_df.drop("shard", "slot")) == bag(expected)
    assert_balanced_and_contiguous(sharded_df.collect(), 16)
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Arrow", "ExistingRDD")
    )


def test_splits_only_hot_key_and_preserves_key_order(spark):
    rng = random.Random(0)
    keys = [
        "hot" if n % 3 == 0 else f'{rng.choice("aé😀")}"{n % 2000}' for n in range(9000)
    ]
    records = [(n, key, rng.randint(1, 99)) for n, key in enumerate(keys)]
    rows = (
        shard_records(make_df(spark, RECORDS_SCHEMA, records))
        .orderBy("shard", "slot")
        .collect()
    )
    assert_balanced_and_contiguous(rows, 8)
    assert [(row.key, row.id) for row in rows] == sorted(
        (key, record_id) for record_id, key, _ in records
    )
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert [key for key, count in shards_per_key.items() if count > 1] == ["hot"]
    assert bag(
        shard_records(make_df(spark, RECORDS_SCHEMA, records[::-1]).repartition(3))
    ) == bag(rows)


def test_many_small_records_do_not_cause_task_skew(spark):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id) AS key", "if(id % 2 = 0, NULL, 9999) AS size"
    )
    assert largest_task_share(shard_records(df).filter("slot >= 0")) < 0.3


def test_handles_oversized_records_nulls_duplicates_and_column_collisions(spark):
    records = [
        (1, "a", 10**12),
        (None, None, None),
        (None, None, 0),
        (2, "b", 5),
        (2, "b", 5),
        (3, "", -1),
    ]
    sharded_df = shard_records(
        make_df(spark, RECORDS_SCHEMA, records).withColumns(
            {"shard": lit("old"), "range": lit(1)}
        )
    )
    assert sharded_df.columns == ["id", "key", "size", "range", "shard", "slot"]
    assert bag(sharded_df.select("id", "key", "size")) == bag(records)
    assert_balanced_and_contiguous(sharded_df.collect(), 8)
    assert shard_records(make_df(spark, RECORDS_SCHEMA, [])).isEmpty()


def test_writes_shards_as_partition_directories(spark, tmp_path):
    sharded_df = shard_records(
        spark.range(100).selectExpr("id", "id AS key", "1 AS size"), 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(
        row.id for row in spark.read.parquet(str(tmp_path / "shards/shard=2")).collect()
    ) == [*range(50, 75)]
