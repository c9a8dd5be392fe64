"""SHA-256 fingerprints and line counts of source files, for provenance."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loupe.functions.sql import to_columns, literal
from loupe.operators.joins import attach_columns, fits_broadcast
from loupe.operators.quality import count_rule_violations, enforce_checks
from loupe.operators.rules import Rule
from loupe.runtime import create_local_table, materialize
from loupe.sources.sinks import write_table

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
EMPTY_FILE_FINGERPRINT = {"sha256": EMPTY_SHA256, "byte_count": 0, "line_count": 0}
SMALL_FILE_MAX_LINES = 10_000
SMALL_FILE_MAX_BYTES = 8 << 20

_LINE_ORDER = ("download_id", "line_no", "line_id")
_CHUNK_SCHEMA = "download_id bigint, line_no bigint, line_id bigint, line_count bigint, content binary"
_FINGERPRINT_SCHEMA = pa.schema(
    {
        "download_id": pa.int64(),
        "sha256": pa.string(),
        "byte_count": pa.int64(),
        "line_count": pa.int64(),
    }
)
_FINGERPRINTS_PER_BATCH = 1000


def fingerprint_files(
    spark: SparkSession, path: str, expected_lines: int | None = None
) -> DataFrame:
    """Return ``(path, sha256, byte_count, line_count, count_ok)`` for each file, including empty ones.

    Files may be up to 2 GB, and lines end at LF, CR or CRLF. Spark's scans skip empty files, so the results are
    left-joined onto the file listing.
    """
    files = spark.read.format("binaryFile").load(path)
    file_listing = create_local_table(
        spark, [(uri,) for uri in files.inputFiles()], "uri string"
    )

    def normalize_path(uri: str) -> str:
        return f"regexp_replace({uri}, '^([^:/]+):///', '$1:/') AS path"

    path_expr = normalize_path("_metadata.file_path")
    digests = files.selectExpr(
        path_expr, "sha2(content, 256) AS sha256", "length AS byte_count"
    )
    counts = (
        spark.read.text(path)
        .selectExpr(path_expr)
        .groupBy("path")
        .agg(expr("count(*) AS line_count"))
    )
    joined = (
        file_listing.selectExpr(normalize_path("uri"))
        .join(digests, "path", "left")
        .join(counts, "path", "left")
    )
    return joined.fillna(EMPTY_FILE_FINGERPRINT).selectExpr(
        "*", f"line_count <=> {literal(expected_lines)} AS count_ok"
    )


def audit_folder(
    folder: str, expected_counts: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Fingerprint every file in a folder, validate its line count, and write the result to ``audit``.

    ``expected_counts`` has one ``(file_name, expected_lines)`` row per file; a file with no expected count fails
    the check. If ``strict``, any failed check raises after the audit is written.
    """
    name_expr = (
        "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name"
    )
    files = fingerprint_files(expected_counts.sparkSession, folder).selectExpr(
        name_expr, *EMPTY_FILE_FINGERPRINT
    )
    joined = files.join(
        expected_counts.select("file_name", "expected_lines"), "file_name", "left"
    )
    audit = write_table(
        joined.selectExpr("*", "line_count <=> expected_lines AS count_ok"),
        f"{output_dir}/audit",
    )
    if strict:
        enforce_checks(
            count_rule_violations(audit, [Rule("line_count", "NOT count_ok")])
        )
    return audit


def fingerprint_lines(
    lines: DataFrame, small_file_max_lines: int = SMALL_FILE_MAX_LINES
) -> DataFrame:
    """Return ``(download_id, sha256, byte_count, line_count)`` for files stored as one row per line.

    ``lines`` has ``download_id``, ``line_no``, ``line_id`` and ``line_text``. A file's content is its lines
    in order, each followed by a line feed. File sizes are measured first, and small files are concatenated and
    hashed in one aggregation. Large files are sorted and concatenated into chunks in parallel. SHA-256 is
    sequential, so each file's chunks are then hashed incrementally, without holding them all in memory.
    """
    lines = lines.selectExpr(*_LINE_ORDER, "concat(line_text, '\\n') AS line")
    is_large = f"count(*) > {small_file_max_lines} OR sum(octet_length(line)) > {SMALL_FILE_MAX_BYTES} AS is_long"
    large_files = materialize(
        lines.groupBy("download_id")
        .agg(expr(is_large))
        .filter("is_long")
        .select("download_id")
    )
    if large_files.isEmpty():
        return _hash_whole_files(lines)
    can_broadcast = fits_broadcast(large_files)
    small_df, large_df = (
        attach_columns(lines, large_files, ["download_id"], how, can_broadcast)
        for how in ("left_anti", "left_semi")
    )
    small_hashes = _hash_whole_files(small_df)
    chunks = (
        large_df.repartitionByRange(*_LINE_ORDER)
        .sortWithinPartitions(*_LINE_ORDER)
        .mapInArrow(_concat_lines, _CHUNK_SCHEMA)
    )
    sorted_chunks = chunks.repartition("download_id").sortWithinPartitions(*_LINE_ORDER)
    return small_hashes.union(
        sorted_chunks.mapInArrow(_hash_incrementally, small_hashes.schema)
    )


def _hash_whole_files(lines: DataFrame) -> DataFrame:
    content_expr = "array_join(sort_array(collect_list(struct(line_no, line_id, line))).line, '') AS content"
    files = lines.groupBy("download_id").agg(
        *to_columns(content_expr, "count(*) AS line_count")
    )
    return files.selectExpr(
        "download_id",
        "sha2(content, 256) AS sha256",
        "bigint(octet_length(content)) AS byte_count",
        "line_count",
    )


def _concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's lines in a sorted batch into one chunk, which keeps its first line's sort key."""
    aggregates = [
        ("line_no", "first"),
        ("line_id", "first"),
        ("line", "list"),
        ("line", "count"),
    ]
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("download_id", use_threads=False)
            .aggregate(aggregates)
        )
        renamed = grouped.rename_columns(
            {"line_no_first": "line_no", "line_id_first": "line_id"}
        )
        content = pc.binary_join(grouped["line_list"], "").cast(pa.binary())
        yield from renamed.select([*_LINE_ORDER, "line_count"]).append_column(
            "content", content
        ).to_batches()


def _hash_incrementally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(download_id: int, chunks: Iterator[dict]) -> dict:
        digest = hashlib.sha256()
        byte_count = 0
        line_count = 0
        for chunk in chunks:
            digest.update(chunk["content"])
            byte_count += len(chunk["content"])
            line_count += chunk["line_count"]
        return dict(
            zip(
                _FINGERPRINT_SCHEMA.names,
                (download_id, digest.hexdigest(), byte_count, line_count),
            )
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    fingerprints = (
        hash_chunks(*group) for group in groupby(rows, itemgetter("download_id"))
    )
    for output_rows in batched(fingerprints, _FINGERPRINTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(output_rows), _FINGERPRINT_SCHEMA)
