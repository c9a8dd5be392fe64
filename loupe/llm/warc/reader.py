"""Read archives in parallel byte ranges, with record boundaries verified from the start of each file.

A task that starts mid-file cannot distinguish a real record from one embedded in an archived page, so tasks first
report only candidates, each with the offset of its successor. The real records are those on the chain from offset
zero. Pointer jumping finds them in a logarithmic number of steps: locally within each range, and with joins across
ranges. Each range is then read from its verified entry offset. Only offsets are shuffled, never payloads.
"""

from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_schema

from loupe.errors import DataQualityError
from loupe.llm.texts import batch_by_size
from loupe.llm.warc.records import ArchiveRange
from loupe.runtime import choose_task_count
from loupe.scratch import stored

_BYTES_PER_BATCH = 2 << 20
_CANDIDATE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read every record in the archives under ``path`` as ``(file, offset, record_type, headers, payload)``.

    Header names are lowercased, and a repeated header keeps its last value. Files must be on a file system that
    PyArrow supports. An empty file or folder yields no records. A broken record chain, as in a truncated file, fails
    the read if ``strict``; otherwise the records before the break are returned.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file", "length")
    )
    starts_expr = f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    ranges = files.where("length > 0").selectExpr("*", starts_expr)
    ranges = ranges.selectExpr(
        "file", "start", f"least(start + {range_bytes}, length) AS end"
    )
    num_ranges, max_start = ranges.agg(count("*"), F.max("start")).first()
    num_tasks = choose_task_count(spark, max(num_ranges, 1))
    candidates = ranges.repartition(num_tasks).mapInArrow(
        _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    entries = _find_entry_offsets(
        stored(candidates, "warc-candidates"),
        files,
        hops=(max_start or 0) // range_bytes,
    )
    verified_ranges = ranges.join(
        entries.selectExpr("*", f"offset - offset % {range_bytes} AS start"),
        ["file", "start"],
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for entry in batch.to_pylist()
            for row in _read_record_chain(strict, **entry)
        )
        for chunk in batch_by_size(
            rows, lambda row: len(row["payload"]) + 1024, _BYTES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    return verified_ranges.repartition(num_tasks).mapInArrow(
        read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``(record_type, headers, payload_bytes, payload_digest, original_headers)`` without shuffling payloads.

    Size and SHA-1 are computed from the payload as read. A revisit takes both from the original record it refers to,
    along with that record's headers. All three are NULL if the original is missing from ``records``.
    """
    metadata = records.selectExpr(
        "record_type",
        "headers",
        "IF(record_type = 'revisit', headers['warc-refers-to'], headers['warc-record-id']) AS original",
        "struct(bigint(length(payload)) AS payload_bytes, sha1(payload) AS payload_digest) AS payload",
    )
    metadata = stored(metadata, "warc-index")
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = metadata.where(~is_revisit)
    revisits = metadata.where(is_revisit).drop("payload")
    originals = non_revisits.join(
        revisits.select("original").distinct(), "original", "left_semi"
    ).dropDuplicates(["original"])
    originals = stored(
        originals.selectExpr("original", "payload", "headers AS original_headers"),
        "warc-originals",
    )
    resolved = revisits.join(originals, "original", "left").unionByName(
        non_revisits, allowMissingColumns=True
    )
    return resolved.select("record_type", "headers", "payload.*", "original_headers")


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each range's candidates with the ``exit`` offset where their chain leaves the range (NULL if it breaks)."""
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with closing(
            ArchiveRange(byte_range["file"], byte_range["start"], byte_range["end"])
        ) as archive:
            candidates = archive.candidates()
        if candidates:
            offsets, successors = np.array(candidates).T
            pointers = np.minimum(
                np.searchsorted(offsets, successors), len(candidates) - 1
            )
            pointers = np.where(
                offsets[pointers] == successors, pointers, np.arange(len(candidates))
            )
            for _ in range(len(candidates).bit_length()):
                pointers = pointers[pointers]
            exits = pa.array(
                successors[pointers], mask=successors[pointers] < byte_range["end"]
            )
            yield pa.record_batch(
                [[byte_range["file"]] * len(candidates), offsets, successors, exits],
                schema=_CANDIDATE_SCHEMA,
            )


def _find_entry_offsets(
    candidates: DataFrame, files: DataFrame, hops: int
) -> DataFrame:
    """Find the ``(file, offset)`` where the chain from offset zero enters each range, doubling the jump each step."""
    entries = files.selectExpr("file", "0L AS offset")
    jumps = candidates.where("exit IS NOT NULL").select("file", "offset", "exit")
    for step in range(hops.bit_length()):
        if step:
            targets = (
                jumps.selectExpr("file", "exit AS offset")
                .unionByName(entries)
                .distinct()
            )
            next_jumps = jumps.selectExpr("file", "offset AS exit", "exit AS beyond")
            doubled_jumps = jumps.join(targets, ["file", "offset"], "left_semi").join(
                next_jumps, ["file", "exit"]
            )
            jumps = stored(
                doubled_jumps.selectExpr("file", "offset", "beyond AS exit"),
                "warc-jumps",
            )
        new_entries = entries.join(jumps, ["file", "offset"]).selectExpr(
            "file", "exit AS offset"
        )
        entries = stored(entries.unionByName(new_entries), "warc-entries")
    return entries


def _read_record_chain(
    strict: bool, file: str, start: int, end: int, offset: int
) -> Iterator[dict]:
    with closing(ArchiveRange(file, start, end)) as archive:
        while offset < end and (record := archive.record_at(offset)):
            values = (
                file,
                offset,
                record.headers.get("warc-type"),
                record.headers,
                record.payload,
            )
            yield dict(zip(_RECORD_SCHEMA.names, values))
            offset = record.successor
    if strict and offset < end:
        raise DataQualityError(f"{file} has no whole WARC record at offset {offset:,}.")
