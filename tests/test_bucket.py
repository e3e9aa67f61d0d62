"""Tests for the versioned object bucket."""

from datetime import timedelta

from tallyworks.plans.bucket import job, versions
from tests.support import bag, read_files_under, make_df, when

NOW = when("2025-10-31 03:00")


def upload(store, days_ago, **contents):
    objects = make_df(
        store.spark, "object_key string, content binary", contents.items()
    )
    job.upload(store, objects, NOW - timedelta(days=days_ago))


def collect_object_contents(df):
    return dict(bag(df.select("object_key", "content")))


def test_overwrite_retains_previous_versions_until_expiry(store):
    upload(store, 3, note=b"one", once=b"only")
    upload(store, 0, note=b"")
    upload(store, 0, note=b"three")
    stored = job.read_versions(store)
    assert collect_object_contents(versions.current(stored)) == {
        "note": b"three",
        "once": b"only",
    }
    assert collect_object_contents(versions.previous(stored)) == {"note": b""}
    assert collect_object_contents(versions.previous(stored, back=2)) == {
        "note": b"one"
    }
    job.expire(store, NOW)
    assert bag(versions.build_inventory(job.read_versions(store))) == [
        ("note", 5, NOW, 2, 5)
    ]


def test_redelivered_versions_are_deduplicated(spark, store):
    first = (7, "note", NOW, b"a")
    second = (3, "note", NOW, b"a")
    for batch in ([first], [first, second], [second]):
        job.add_versions(store, make_df(spark, "object_versions", batch))
    assert bag(job.read_versions(store).select("version_id")) == [(3,), (7,)]


def test_download_writes_current_version_of_each_matching_key(spark, tmp_path):
    keys = ["a_1:2.csv", "a_1:2.csv", "a_.csv", "a_x/y.csv", "b.csv"]
    stored = make_df(
        spark,
        "object_versions",
        [(n, key, NOW, b"\xff" * (n % 2)) for n, key in enumerate(keys)],
    )
    downloaded = job.download(stored, "a_*.csv", str(tmp_path))
    assert (
        collect_object_contents(downloaded)
        == read_files_under(tmp_path)
        == {"a_1:2.csv": b"\xff", "a_.csv": b""}
    )


def test_selected_versions_download_to_unique_paths_inside_target_folder(
    spark, tmp_path
):
    safe_paths = {
        "a.b/Ж +%:.tar.gz": "a.b/Ж +%:.tar_previous.gz",
        "a.b/c": "a.b/c_previous",
        ".x": "_previous.x",
    }
    safe_paths |= {"d/": "d/_previous", "e_previous/f": "e_previous/f_previous"}
    keys = ["e", "../out", "/top", "a//b", "é" * 130, ".x", *safe_paths, "not chosen"]
    stored = make_df(
        spark,
        "object_versions",
        [(n, key, NOW, b"\xff" * n) for n, key in enumerate(keys)],
    )
    selected = make_df(
        spark,
        "version_id long, object_key string",
        [*enumerate(keys[:-1]), (0, "e"), (1, "e")],
    )
    rows = (
        job.download_versions(stored, selected, str(tmp_path / "files"))
        .orderBy("version_id")
        .collect()
    )
    assert [row.file_path.split("-")[0] for row in rows] == ["version"] * 6 + [
        *safe_paths.values()
    ]
    assert read_files_under(tmp_path) == {
        f"files/{row.file_path}": b"\xff" * row.version_id for row in rows
    }
