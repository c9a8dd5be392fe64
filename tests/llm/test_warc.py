import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from loupe.llm.warc import read_warc, resolve_revisits, write_warc
from tests.helpers import assert_same_rows, table


def record(payload: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(payload), payload)
    )


# Synthetic payloads with embedded WARC records. One ends exactly where its enclosing record does, so its offset chain stays valid.
PAYLOADS = [
    record(b"quoted") * 40,
    b"",
    record(b"last")[:-4],
    bytes(range(256)) * 9,
    gzip.compress(record(b"zipped")),
]
PAYLOADS += [
    b"WARC/1.0\r\nContent-Length: 99999999999\r\n\r\n",
    *(b"page %d" % n for n in range(30)),
]


@pytest.mark.parametrize("range_bytes", [300, 1 << 20])
def test_reads_only_top_level_records(spark, tmp_path, range_bytes):
    (tmp_path / "plain 100%.warc").write_bytes(b"".join(map(record, PAYLOADS)))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(gzip.compress(record(payload), 0) for payload in PAYLOADS)
    )
    (tmp_path / "empty.warc").touch()
    result = (
        read_warc(spark, str(tmp_path), range_bytes).orderBy("file", "offset").collect()
    )
    assert [row.payload for row in result] == PAYLOADS * 2
    assert {row.record_type for row in result} == {"resource"}


def test_truncated_archive_raises_if_strict_else_returns_complete_records(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        record(b"first") + record(record(b"quoted") * 9)[:-30]
    )
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), 400, strict=False).collect()
    ] == [b"first"]
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_warc(spark, str(tmp_path)).collect()


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    nested_warc = record(b"inner").decode() * 3
    long_html = "<p>long</p>" * 100_000
    pages = [
        (1, "http://a.example/", large_html),
        (7, None, large_html),
        (3, "http://a.example/x y\r\nContent-Length: 0", large_html),
    ]
    pages += [
        (4, "u", small_html),
        (5, "u", small_html),
        (6, "u", None),
        (8, "", ""),
        (9, "u", nested_warc),
        (10, "u", long_html),
    ]
    pages += [(None, "u", large_html), pages[0], pages[1]]
    archive_dir = str(tmp_path / "archive")
    write_warc(
        table(spark, "page_id long, url string, html string", *pages).selectExpr(
            "*", "1 AS payload"
        ),
        archive_dir,
    )
    result = resolve_revisits(read_warc(spark, archive_dir, 400_000)).selectExpr(
        "int(headers['loupe-page-id'])",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_headers['loupe-page-id']",
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    revisits = {1: ("revisit", "7"), 3: ("revisit", "7")}
    digests = [
        (page_id, len(data), hashlib.sha1(data).hexdigest())
        for page_id, data in payloads
    ]
    expected = [(*page, *revisits.get(page[0], ("response", None))) for page in digests]
    assert_same_rows(result, expected)
    assert (
        sum(
            file.read_bytes().count(large_html.encode())
            for file in (tmp_path / "archive").glob("part-*")
        )
        == 3
    )


def test_empty_input_writes_archive_with_no_records(spark, tmp_path):
    write_warc(
        table(spark, "page_id long, url string, html string"), str(tmp_path / "archive")
    )
    assert resolve_revisits(read_warc(spark, str(tmp_path / "archive"))).collect() == []
