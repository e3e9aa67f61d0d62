"""Tests for file readers and writers. All malformed input is synthetic test data."""

import csv
import io
import pickle
import sys
from datetime import date
from unittest import mock

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.types import StructType

from tallyworks.sources import catalog, csv_files, documents, objects, storage, topics
from tallyworks.sources.access import StoreAccess
from tallyworks.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import TEXTS
from tests.support import (
    bag,
    read_files_under,
    make_df,
    largest_task_share,
    with_task_failures,
    settings,
    stopped_at,
    when,
)

EXPORT_SCHEMA = "id bigint, at timestamp_ntz, first string, last string"
FILE_CONTENTS = {
    "empty": b"",
    "a:b c+%41.txt": b"\xff\x00",
    "_x/é/3/4/deep.gz": b"not compressed",
    "_x/y": b"y" * 100_000,
}


def test_scan_csv_nulls_malformed_fields_and_preserves_valid_fields(spark, tmp_path):
    lines = [
        '\ufeffA,B,C\r\n" x,""y""\n",1.5,2024-01-31\r\n',
        "\r\nshort\r\n",
        ",n/a,31.12.2024\n",
        "z,2,,surplus",
    ]
    (tmp_path / "12:00.csv").write_bytes("".join(lines).encode())
    (tmp_path / "empty.csv").touch()
    df = csv_files.scan_csv(
        spark, str(tmp_path), StructType.fromDDL("a string, b double, c date")
    )
    expected = [
        (' x,"y"\n', 1.5, date(2024, 1, 31)),
        ("short", None, None),
        (None, None, None),
        ("z", 2.0, None),
    ]
    assert bag(df) == bag(expected)


def test_scan_csv_reads_hidden_files_and_very_wide_records(spark, tmp_path):
    (tmp_path / "_a.csv").write_bytes(b'\xef\xbb\xbfA,B\r\n"x\n",1\r\n\r\n,n/a,surplus')
    (tmp_path / ".b:c.csv").write_text("A,B\nshort")
    (tmp_path / "_SUCCESS").write_text("not\na table")
    (tmp_path / "wide.csv").write_text("A,B\nwide,2" + ",more" * 21_000)
    df = csv_files.scan_csv(
        spark, str(tmp_path), StructType.fromDDL("a string, b double")
    )
    assert bag(df) == bag([("x\n", 1.0), (None, None), ("short", None), ("wide", 2.0)])


def test_tasks_open_object_store_with_session_endpoint_and_credentials(spark, request):
    # The endpoints and credentials are fake, and no request is sent.
    for name in ("endpoint", "endpoint.region", "access.key", "secret.key"):
        request.addfinalizer(
            lambda name=name: spark._jsc.hadoopConfiguration().unset(f"fs.s3a.{name}")
        )
    StoreAccess(
        "https://store.invalid", "north-1", "made-up-id", "made-up-secret"
    ).use_in(spark)
    session = spark.newSession()
    session.conf.set("fs.s3a.bucket.other.endpoint", "https://other.invalid")
    for bucket, endpoint in [
        ("shop", "https://store.invalid"),
        ("other", "https://other.invalid"),
    ]:
        serialized_root = cloudpickle.dumps(
            objects._resolve_root(session, f"s3a://{bucket}/sales/")
        )
        with mock.patch.dict(
            sys.modules,
            {name: None for name in sys.modules if name.startswith("tallyworks")},
        ):
            deserialized_root = pickle.loads(serialized_root)
        filesystem, path = deserialized_root.open()
        options = filesystem.__reduce__()[1][0]
        assert (path, options["endpoint_override"], options["secret_key"]) == (
            f"{bucket}/sales",
            endpoint,
            "made-up-secret",
        )
        assert "made-up" not in repr(
            [deserialized_root, StoreAccess.of_session(session, bucket)]
        )


@pytest.mark.parametrize(
    "opening, last_line, last_text, is_shared",
    [
        ("", '"a,""b"""', 'a,"b"', True),
        ("\ufeff", 'tablet 9"', 'tablet 9"', True),
        ("\ufeff\r\n\n", " x ", " x ", True),
        ("", '"two""\nlines"', 'two"\nlines', False),
        ("", "  \r\n", "  ", False),
    ],
)
def test_large_csv_is_split_across_tasks_only_when_safe(
    spark, tmp_path, opening, last_line, last_text, is_shared
):
    texts = [text for text in TEXTS if "\n" not in str(text)] * 100
    with open(tmp_path / "large.csv", "w", newline="", encoding="utf-8") as large_file:
        large_file.write(opening)
        csv.writer(large_file).writerows([["A", "B"], [], *enumerate(texts)])
        large_file.write(last_line)
    (tmp_path / "small.csv").write_text('A,B\n,"in\nsmall"\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = csv_files.scan_csv(
            spark,
            str(tmp_path),
            StructType.fromDDL("a string, b string"),
            large_file_bytes=1000,
        )
        indexed_rows = [(str(index), text or None) for index, text in enumerate(texts)]
        assert bag(df) == bag([*indexed_rows, (last_text, None), (None, "in\nsmall")])
        assert (largest_task_share(df) < 0.25) == is_shared


def test_export_round_trips_through_spark_and_python_csv_readers(spark, tmp_path):
    values = [
        *TEXTS,
        '"',
        "\\",
        "NULL",
        "\ttab",
        "\r",
        "end\r",
        "\0",
        "\ufeff",
        '""',
        "x" * 100_000,
    ]
    df = make_df(
        spark,
        EXPORT_SCHEMA,
        [(n, when("2025-03-09 02:30:00.000010"), v, v) for n, v in enumerate(values)],
    )
    csv_files.write_export(df, str(tmp_path), "day")
    assert bag(
        csv_files.read_exports(spark, str(tmp_path), ["day"], EXPORT_SCHEMA).drop(
            "export_name"
        )
    ) == bag(df)
    parts = [
        io.StringIO(body.decode(), newline="")
        for body in read_files_under(tmp_path / "day", "*.csv").values()
    ]
    parsed = {
        int(record["id"]): record["last"]
        for part in parts
        for record in csv.DictReader(part)
    }
    assert parsed == {n: value or "" for n, value in enumerate(values)}


def test_empty_export_includes_header(spark, tmp_path):
    csv_files.write_export(make_df(spark, EXPORT_SCHEMA, []), str(tmp_path), "day")
    assert list(read_files_under(tmp_path / "day", "*.csv").values()) == [
        b"id,at,first,last\n"
    ]


def test_export_overwrites_previous_export_only_when_complete(spark, tmp_path):
    def export_rows(rows):
        return csv_files.write_exports(
            make_df(spark, "name string, id bigint", rows), str(tmp_path), "name"
        )

    def read_exported_rows():
        return bag(
            csv_files.read_exports(spark, str(tmp_path), ["a", "b"], "id bigint")
        )

    assert export_rows([("a", 1), ("b", 2)]) == ["a", "b"]
    with stopped_at(storage, "publish_folder"):
        export_rows([("a", 3)])
    assert read_exported_rows() == [("a", 1), ("b", 2)]
    export_rows([("a", 3)])
    assert read_exported_rows() == [("a", 3), ("b", 2)]


def test_documents_round_trip(foreign_spark, awkward, tmp_path):
    df = read_table(foreign_spark, awkward, "user_documents")
    folder = str(tmp_path / "collection")
    documents.write_documents(df, folder)
    assert bag(
        documents.scan_documents(foreign_spark, folder, SCHEMAS["user_documents"])
    ) == bag(df)


def test_write_json_once_skips_only_when_complete_report_exists(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "part-0.json").write_text('{"id":')
    assert [
        documents.write_json_once(spark.range(n, n + 1), str(tmp_path), "day")
        for n in (1, 2)
    ] == [True, False]
    assert bag(documents.scan_documents(spark, str(tmp_path / "day"), "id bigint")) == [
        (1,)
    ]


def test_objects_round_trip_despite_task_failures(spark, tmp_path):
    objects_df = with_task_failures(
        make_df(spark, "file_path string, content binary", FILE_CONTENTS.items())
    )
    assert objects.put_objects(objects_df, str(tmp_path)) == len(FILE_CONTENTS)
    assert read_files_under(tmp_path) == FILE_CONTENTS
    actual_df = objects.read_objects(spark, str(tmp_path)).select(
        "file_path", "size_bytes", "content"
    )
    assert bag(actual_df) == bag(
        (path, len(body), body) for path, body in FILE_CONTENTS.items()
    )
    assert objects.list_objects(spark, str(tmp_path), recursive=False).count() == 2
    assert objects.list_objects(spark, str(tmp_path / "absent")).isEmpty()


@pytest.mark.parametrize("path", ["../outside", "/absolute"])
def test_put_objects_rejects_paths_outside_root(spark, tmp_path, path):
    with pytest.raises(Exception, match="inside its folder"):
        objects.put_objects(
            make_df(spark, "file_path string, content binary", [(path, b"")]),
            str(tmp_path / "bucket"),
        )
    assert read_files_under(tmp_path) == {}


def test_move_objects_is_idempotent_and_backs_up_overwritten_objects(spark, tmp_path):
    root = str(tmp_path / "tree")
    backup_dir = str(tmp_path / "kept")
    objects.put_objects(
        make_df(
            spark,
            "file_path string, content binary",
            [("a", b"new"), ("done/a", b"old")],
        ),
        root,
    )
    listing_df = make_df(spark, "file_path string", [("a",)])
    assert [
        objects.move_objects(listing_df, root, f"{root}/done", backup_dir)
        for _ in range(2)
    ] == [1, 0]
    assert (read_files_under(root), list(read_files_under(backup_dir).values())) == (
        {"done/a": b"new"},
        [b"old"],
    )


def test_add_column_is_idempotent_and_does_not_rewrite_catalog_table(spark, tmp_path):
    for _ in range(2):
        catalog.create_table_if_absent(
            spark, "people", "id bigint, role string DEFAULT 'user'", str(tmp_path)
        )
    catalog.append_by_name(spark.range(1), "people")
    files_before = read_files_under(tmp_path)
    assert catalog.add_column_if_absent(
        spark, "people", "flag", "boolean DEFAULT false"
    )
    assert read_files_under(tmp_path) == files_before
    catalog.append_by_name(
        spark.range(1, 2).select(lit(True).alias("flag"), "id"), "people"
    )
    assert not catalog.add_column_if_absent(
        spark, "people", "flag", "boolean DEFAULT false"
    )
    assert bag(spark.table("people")) == [(0, "user", False), (1, "user", True)]
    assert bag(spark.table("people").filter(~col("flag"))) == [(0, "user", False)]


def test_kafka_record_round_trip_preserves_key_and_value(foreign_spark):
    messages_df = make_df(
        foreign_spark, "msg_key bigint, msg_value binary", [(-7, b"\xff"), (None, None)]
    )
    broker_metadata = {
        "partition": lit(2),
        "offset": lit(9),
        "timestamp": timestamp_seconds(lit(60)),
    }
    received_df = topics.from_kafka_records(
        topics.to_kafka_records(messages_df).withColumns(broker_metadata)
    )
    assert bag(received_df) == bag(
        (2, 9, *message, when("1970-01-01 00:01")) for message in bag(messages_df)
    )
