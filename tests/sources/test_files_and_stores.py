import datetime
import hashlib

import pytest
from pyspark.sql.types import StructType

from loupe.errors import DataQualityError
from loupe.sources import filesystem
from loupe.sources.file_store import FileStore
from loupe.sources.fingerprints import (
    audit_folder,
    fingerprint_files,
    fingerprint_lines,
)
from loupe.sources.image_records import read_labeled_images
from loupe.sources.upserts import UpsertTable
from tests.helpers import collect_sorted_rows, table

LINES_SCHEMA = "download_id bigint, line_no bigint, line_id bigint, line_text string"


def stop(*arguments):
    raise InterruptedError


def test_write_bytes_overwrites_existing_file(spark, tmp_path):
    for content in (b"first and longer", b"\x00\xff"):
        filesystem.write_bytes(spark, f"{tmp_path}/new/file", content)
        assert filesystem.read_bytes(spark, f"{tmp_path}/new/file") == content
    assert filesystem.list_names(spark, f"{tmp_path}/new") == ["file"]
    assert filesystem.list_names(spark, f"{tmp_path}/absent") == []


def test_fingerprint_files_returns_checksum_size_and_line_count(spark, tmp_path):
    contents = {"lot 1.data": "é\n\nx\n".encode(), "lot+2.data": b"cut short"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    actual = collect_sorted_rows(
        fingerprint_files(spark, str(tmp_path), expected_lines=3).drop("path")
    )
    digests = [
        (hashlib.sha256(content).hexdigest(), len(content))
        for content in contents.values()
    ]
    assert set(actual) == {(*digests[0], 3, True), (*digests[1], 1, False)}


def test_audit_reports_empty_files_as_failures(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in {
        "empty 100%": b"",
        "a+é": b"x\ry\r\nz\n",
        "unexpected": b"\n",
    }.items():
        (tmp_path / "in" / name).write_bytes(content)
    manifest_df = table(
        spark,
        "file_name string, expected_lines long",
        ("empty 100%", 2),
        ("a+é", 3),
        ("absent", 1),
    )
    audit_df = audit_folder(f"{tmp_path}/in", manifest_df, str(tmp_path))
    actual = collect_sorted_rows(
        audit_df.select("file_name", "byte_count", "line_count", "count_ok")
    )
    assert actual == [
        ("a+é", 7, 3, True),
        ("empty 100%", 0, 0, False),
        ("unexpected", 1, 1, False),
    ]
    assert (
        audit_df.filter("byte_count = 0").first().sha256 == hashlib.sha256().hexdigest()
    )
    with pytest.raises(DataQualityError, match="line_count"):
        audit_folder(f"{tmp_path}/in", manifest_df, str(tmp_path), strict=True)


@pytest.mark.parametrize("short_file_lines", [0, 3, 1000])
def test_checksum_is_independent_of_partitioning(spark, as_if_large, short_file_lines):
    files = {
        1: [f"line {n} é" * (n % 3) for n in range(50)],
        2: ["", " a ", ""],
        3: ["x"] * 4,
    }
    rows = [
        (file_id, n, 100 * file_id - n, line)
        for file_id, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]
    contents = {
        file_id: "".join(f"{line}\n" for line in lines).encode()
        for file_id, lines in files.items()
    }
    expected = [
        (file_id, hashlib.sha256(data).hexdigest(), len(data), len(files[file_id]))
        for file_id, data in contents.items()
    ]
    assert (
        collect_sorted_rows(
            fingerprint_lines(
                table(spark, LINES_SCHEMA, *rows[::-1]).repartition(3), short_file_lines
            )
        )
        == expected
    )


def test_read_labeled_images_parses_records_and_rejects_truncated_files(
    spark, tmp_path
):
    records = [bytes([label, 200, 0, 10, 255]) for label in (9, 0, 0)]
    files = {
        "train/a.bin": records[0] + records[1],
        "train/b.bin": records[2],
        "held out/a.bin": records[0],
        "test/a.bin": b"",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    expected = [
        (split, label, records[0][1:])
        for split, label in [("held out", 9), ("train", 0), ("train", 0), ("train", 9)]
    ]
    assert (
        collect_sorted_rows(read_labeled_images(spark, str(tmp_path), (1, 2, 2)))
        == expected
    )
    (tmp_path / "test/cut.bin").write_bytes(records[0][:-1])
    with pytest.raises(DataQualityError, match="cut.bin"):
        read_labeled_images(spark, str(tmp_path), (1, 2, 2))


def test_upsert_replaces_by_key_and_is_idempotent(spark, tmp_path, monkeypatch):
    schema = "name string, n int"
    upsert_table = UpsertTable(
        spark, str(tmp_path), ["name"], StructType.fromDDL(schema), compact_every=2
    )
    assert collect_sorted_rows(upsert_table.read()) == []
    upsert_table.upsert(table(spark, schema, ("a", 1), (None, 1)), 0)
    upsert_table.upsert(table(spark, schema, ("b", 2), (None, 2)), 1)
    upsert_table.upsert(table(spark, schema, ("b", 99)), 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_bytes", stop)
        upsert_table.upsert(table(spark, schema, ("uncommitted", 3)), 2)
    assert dict(upsert_table.read().collect()) == {"a": 1, "b": 2, None: 2}
    upsert_table.upsert(table(spark, schema, ("a", 3)), 2)
    assert dict(upsert_table.read().collect()) == {"a": 3, "b": 2, None: 2}
    assert dict(upsert_table.read(before=1).collect()) == {"a": 1, None: 1}


@pytest.fixture
def fetched(spark):
    def make_timestamp(day):
        return datetime.datetime(2025, 1, day)

    download_rows = [
        (1, "a", make_timestamp(1), 3),
        (2, "a", make_timestamp(2), 1),
        (3, "a", make_timestamp(2), 2),
        (4, "a", make_timestamp(3), 9),
        (5, "b", make_timestamp(1), None),
    ]
    line_rows = [
        (download_id, n, 10 * download_id + n, f"{download_id}:{n}")
        for download_id, line_count in enumerate([1, 3, 1, 2, 1, 1])
        for n in range(line_count)
    ]
    schema = "download_id bigint, file_name string, fetched_at timestamp_ntz, expected_lines bigint"
    return table(spark, schema, *download_rows), table(spark, LINES_SCHEMA, *line_rows)


@pytest.mark.parametrize(
    "runs", [["true", "true"], ["download_id >= 3", "download_id < 4"]]
)
def test_file_store_is_idempotent_and_order_independent(spark, tmp_path, fetched, runs):
    (downloads_df, lines_df), store = fetched, FileStore(spark, str(tmp_path))
    for predicate in runs:
        store.apply(downloads_df.filter(predicate), lines_df)
    assert collect_sorted_rows(store.files()) == [
        ("a", 4, 1, 3, 2),
        ("b", 1, 1, None, None),
    ]
    assert collect_sorted_rows(store.lines().select("line_text")) == [
        ("3:0",),
        ("3:1",),
    ]
    assert collect_sorted_rows(store.rejected().select("download_id")) == [(4,), (5,)]


def test_file_store_replaces_files_atomically(spark, tmp_path, fetched, monkeypatch):
    (downloads_df, lines_df), store = fetched, FileStore(spark, str(tmp_path))
    store.apply(downloads_df.filter("download_id = 1"), lines_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_bytes", stop)
        store.apply(downloads_df, lines_df)
    assert collect_sorted_rows(store.lines().select("line_text")) == [
        ("1:0",),
        ("1:1",),
        ("1:2",),
    ]
    store.apply(downloads_df, lines_df)
    assert collect_sorted_rows(store.lines().select("line_text")) == [
        ("3:0",),
        ("3:1",),
    ]
