"""Tests for sales file ingestion. Malformed files are synthetic test data."""

import csv
import io
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from unittest import mock

import pytest

from tallyworks.plans.inbox import audits, files, publishing, queries, schemas
from tallyworks.streaming import inbox as streams
from tests.support import (
    FileStreamFeed,
    bag,
    read_files_under,
    uncommit_last_batch,
    make_df,
    largest_task_share,
    run_sql,
    stopped_at,
    when,
)

ORDERS_CSV = (
    b'note,product\r\n"a,\nb",laptop\r\nc,Laptop\r\n\r\nd,"telephone"\r\nshort\r\n'
)
FILTERED_ORDERS_CSV = b'note,product\n"a,\nb",laptop\nd,"telephone"\n'


def name(index, suffix=".csv"):
    return f"sales_2025-10-01_12:00:{index:02d}{suffix}"


def make_sales_files(spark, *contents):
    rows = [
        (name(i), when("2025-10-01"), content) for i, content in enumerate(contents)
    ]
    return files.filter_sales_files(make_df(spark, "landing_files", rows), "")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def bucket(tmp_path):
    return str(tmp_path / "bucket")


@pytest.fixture
def ingest(inbox, bucket, store):
    return partial(streams.run_ingest, str(inbox), bucket, store)


def drop(inbox, contents_by_name):
    for file_name, content in contents_by_name.items():
        (inbox / file_name).write_bytes(content)


def read_ingest_log(store, version=None):
    return bag(
        store.read(streams.INGEST_LOG, version).select(
            "file_path", "reason", "rows_read", "rows_kept"
        )
    )


def test_ingest_publishes_and_archives_only_valid_files(inbox, bucket, store, ingest):
    valid_files = {name(1): ORDERS_CSV, name(2): b"\xef\xbb\xbfproduct"}
    skipped_files = {
        name(3): b"",
        name(4): b"product\n\xff",
        name(5): b"Product\n",
        name(6, "_filter.csv"): ORDERS_CSV,
    }
    drop(inbox, valid_files | skipped_files)
    for _ in range(2):
        ingest()
        assert read_files_under(bucket) == {
            name(1, "_filter.csv"): FILTERED_ORDERS_CSV,
            name(2, "_filter.csv"): b"product\n",
        }
        assert read_files_under(inbox) == skipped_files | {
            f"archive/{file_name}": content
            for file_name, content in valid_files.items()
        }
        assert read_ingest_log(store) == [
            (name(1), None, 4, 2),
            (name(2), None, 0, 0),
            (name(3), "empty", None, None),
            (name(4), "bad_encoding", None, None),
            (name(5), "missing_product", None, None),
        ]


def test_ingest_archives_only_after_publishing_and_resumes_interrupted_move(
    inbox, bucket, store, ingest
):
    drop(inbox, {name(1): ORDERS_CSV})
    with stopped_at(publishing, "put_objects"):
        ingest()
    assert (
        read_files_under(inbox),
        read_files_under(bucket),
        read_ingest_log(store),
    ) == ({name(1): ORDERS_CSV}, {}, [])
    ingest()
    first_version = store.version()
    (inbox / "archive" / name(1)).rename(inbox / name(1))
    drop(inbox, {name(2): ORDERS_CSV})
    ingest()
    assert sorted(read_files_under(inbox)) == [
        f"archive/{name(1)}",
        f"archive/{name(2)}",
    ]
    assert read_ingest_log(store) == [(name(1), None, 4, 2), (name(2), None, 4, 2)]
    assert read_ingest_log(store, first_version) == [(name(1), None, 4, 2)]


def test_reuploaded_file_overwrites_its_output(inbox, bucket, store, ingest):
    drop(inbox, {name(1): b"product\n", name(2): b"wrong\n"})
    ingest()
    drop(inbox, {name(1): ORDERS_CSV, name(2): ORDERS_CSV})
    ingest()
    assert list(read_files_under(bucket).values()) == [FILTERED_ORDERS_CSV] * 2
    assert read_files_under(inbox) == {
        f"archive/{name(1)}": ORDERS_CSV,
        f"archive/{name(2)}": ORDERS_CSV,
    }
    assert len(read_ingest_log(store)) == 4


def test_polling_ingest_processes_backlog_new_and_reuploaded_files(
    inbox, store, ingest, tmp_path
):
    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        drop(inbox, {name(1): ORDERS_CSV})
        future = pool.submit(ingest, every=0.2, stop=stop_event)
        try:
            for content in (b"product\n", ORDERS_CSV):
                drop(tmp_path, {name(2): content})
                (tmp_path / name(2)).rename(inbox / name(2))
                deadline = time.monotonic() + 60
                while (
                    (inbox / name(2)).exists()
                    and time.monotonic() < deadline
                    and not future.done()
                ):
                    time.sleep(0.1)
        finally:
            stop_event.set()
    assert read_files_under(inbox) == {
        f"archive/{name(1)}": ORDERS_CSV,
        f"archive/{name(2)}": ORDERS_CSV,
    }
    assert (future.result(), len(read_ingest_log(store))) == (None, 3)


def test_poll_lists_inbox_once_non_recursively(spark, inbox, ingest):
    drop(inbox, {name(1): ORDERS_CSV})
    with mock.patch.object(
        streams, "list_objects", wraps=streams.list_objects
    ) as list_objects_spy:
        ingest()
    list_objects_spy.assert_called_once_with(spark, str(inbox), recursive=False)


def test_publishing_stream_resumes_without_duplicate_log_entries(
    spark, bucket, store, tmp_path
):
    feed = FileStreamFeed(spark, tmp_path / "feed", "landing_files")
    stream_df = files.filter_sales_files(feed.add([(name(1), None, ORDERS_CSV)]), "")
    streams.start_publishing(stream_df, bucket, store).awaitTermination()
    uncommit_last_batch(store.checkpoint("publishing"))
    streams.start_publishing(
        files.filter_sales_files(feed.add([(name(2), None, b"")]), ""), bucket, store
    ).awaitTermination()
    assert read_ingest_log(store) == [
        (name(1), None, 4, 2),
        (name(2), "empty", None, None),
    ]


def test_revenue_includes_late_files_without_double_counting(spark, store, tmp_path):
    feed = FileStreamFeed(spark, tmp_path / "feed", "landing_files")
    initial_df = feed.add(
        [
            (
                name(1),
                None,
                b"product,amount,date\nlaptop,0.1,2020-01-01\ntelephone,n/a,\nfridge,9,\n",
            )
        ]
    )
    streams.start_revenue(initial_df, store).awaitTermination()
    uncommit_last_batch(store.checkpoint("revenue"))
    late_df = feed.add([(name(2), None, b"date,amount,product\n2020-01-01,.2,laptop")])
    streams.start_revenue(late_df, store).awaitTermination()
    assert set(store.read(streams.REVENUE).collect()) == {
        (when("2020-01-01").date(), "laptop", 2, 0.3),
        (None, "telephone", 1, None),
    }


def test_republish_writes_only_missing_outputs_and_is_idempotent(spark, bucket, store):
    existing_df = make_df(
        spark,
        "object_key string",
        [(name(0, "_filter.csv"),), (name(1, "_filter.csv.bak"),)],
    )
    for _ in range(2):
        publishing.republish_missing(
            make_sales_files(spark, ORDERS_CSV, ORDERS_CSV, b""),
            existing_df,
            bucket,
            store,
        )
    assert read_files_under(bucket) == {name(1, "_filter.csv"): FILTERED_ORDERS_CSV}
    assert bag(store.read(publishing.REPUBLISH_LOG)) == [
        (name(1, "_filter.csv"), "republished", 4, 2),
        (name(2, "_filter.csv"), "rejected", None, None),
    ]


@pytest.mark.parametrize("count", [99_999, 100_000])
def test_large_file_is_parsed_in_parallel_without_losing_rows(spark, count):
    content = "".join(
        ["order_id,product\n", *(f'{order_id},"a\nb"\n' for order_id in range(count))]
    ).encode()
    orders_df = files.orders(files.validate_files(make_sales_files(spark, content)))
    assert sorted(
        orders_df.filter("product = 'a\\nb'").toArrow()["order_id"].to_pylist()
    ) == list(range(count))
    assert (
        largest_task_share(orders_df) < 0.2 + 2 / spark.sparkContext.defaultParallelism
    )


def test_inferred_table_merges_schemas_and_widens_types(spark):
    contents = [
        b"product,id,price,paid\npen,1,2,TRUE\n",
        b"paid,price,product,note\n7,2.5,,\n",
        b"id\nrejected\n",
    ]
    df = schemas.build_inferred_table(
        files.validate_files(make_sales_files(spark, *contents))
    ).drop("file_path", "other_columns")
    assert (
        df.schema.simpleString()
        == "struct<paid:string,product:string,price:double,id:bigint,note:string>"
    )
    assert bag(df) == [("7", None, 2.5, None, None), ("TRUE", "pen", 2.0, 1, None)]


def test_inferred_table_disambiguates_column_names(spark, tmp_path):
    content = b"product,Product,file_path,,a.b\npen,Pen,x,y,z\n"
    df = schemas.build_inferred_table(
        files.validate_files(make_sales_files(spark, content))
    )
    df.write.parquet(str(tmp_path / "table"))
    assert df.first().asDict() == {
        "file_path": name(0),
        "_": "y",
        "a.b": "z",
        "file_path_": "x",
        "product": "pen",
        "Product_": "Pen",
        "other_columns": {},
    }


def test_inferred_table_stores_overflow_columns_in_map(spark):
    column_names = [f"c{i:04d}" for i in range(1001)]
    wide_csv = f"product,{','.join(column_names)},c1000\npen,{','.join(column_names)},again\n".encode()
    df = schemas.build_inferred_table(
        files.validate_files(make_sales_files(spark, b"product\ncup\n", wide_csv)),
        typed_columns=3,
    )
    assert df.orderBy("file_path").drop("file_path").collect() == [
        ("cup", None, None, {}),
        ("pen", "c0000", "c0001", {column: column for column in column_names[2:]}),
    ]


def test_duplicate_detection_ignores_files_without_orders(spark):
    duplicates_df = audits.find_duplicate_files(
        make_sales_files(spark, *[ORDERS_CSV, b"product\n", b"", b"wrong\nx\n"] * 2)
    )
    assert bag(duplicates_df.select("file_path", "first_path", "copies")) == [
        (name(4), name(0), 2)
    ]


def test_inferred_table_row_counts_match_orders_table(setting):
    inferred_df = queries.inbox_inferred_table(*setting)
    orders_df = queries.inbox_orders_table(*setting)
    assert bag(inferred_df.groupBy("file_path").count()) == bag(
        orders_df.groupBy("file_path").count()
    )


def test_outputs_are_compared_as_multisets_of_orders(spark):
    source_csv = b"order_id,product\n1,laptop\n1,laptop\n2,fridge\n"
    output_csvs = [
        b'product,order_id\n"laptop",1\nlaptop,1\n',
        b"order_id,product\n1,laptop\n2,fridge\n",
        b"\xff",
    ]
    keys = [name(i, "_filter.csv") for i in range(len(output_csvs))]
    outputs_df = make_df(
        spark, "object_key string, content binary", zip(keys, output_csvs, strict=True)
    )
    comparison_df = audits.compare_outputs(
        make_sales_files(spark, *[source_csv] * 4), outputs_df
    ).orderBy("object_key")
    assert comparison_df.drop("object_key").collect() == [
        (2, 0, 0, True),
        (2, 1, 1, False),
        (2, 2, 0, False),
    ]


def count_orders(content: bytes) -> Counter:
    try:
        header, *records = filter(
            None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        )
    except ValueError:
        return Counter()
    column_indices = [
        header.index(column) if column in header else None
        for column in files.ORDER_HEADERS.values()
    ]
    indexed_records = (
        dict(enumerate(record)) for record in records if "product" in header
    )
    return Counter(
        tuple(record.get(index) or None for index in column_indices)
        for record in indexed_records
    )


def test_published_outputs_check_matches_reference_implementation(setting):
    pairs_sql = """
        SELECT object_key, f.content AS source, arg_max(v.content, (last_modified, version_id)) AS output
        FROM landing_files f JOIN object_versions v ON object_key = file_path[14:-5] || '_filter.csv'
        WHERE file_path LIKE 'data/archive/%.csv' GROUP BY ALL"""
    expected = []
    for pair in run_sql(setting[1], pairs_sql).to_pylist():
        expected_orders = Counter(
            order
            for order in count_orders(pair["source"]).elements()
            if order[1] in files.TARGET_PRODUCTS
        )
        actual_orders = count_orders(pair["output"])
        counts = (
            expected_orders.total(),
            (expected_orders - actual_orders).total(),
            (actual_orders - expected_orders).total(),
        )
        expected.append((pair["object_key"], *counts, expected_orders == actual_orders))
    assert bag(queries.published_outputs_check(*setting)) == bag(expected)
