"""Exact substring deduplication using a partitioned suffix array.

A window is the first ``length`` bytes of a suffix, and its anchor (minimizer) is the minimum hash of its short
substrings. Identical windows have the same anchor, so suffixes can be bucketed by anchor and each bucket sorted
independently. Adjacent suffixes usually share an anchor and are shuffled together as one piece of text, which keeps
the shuffle size to a few times the duplicated text rather than hundreds of times the corpus. Buckets with a single
run of suffixes are never shuffled, and identical pieces are shuffled once with a copy count. Buckets that are still
too large for one task are split recursively using longer anchors, up to the full window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from loupe.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    expand_ranges,
    hash_pair,
    find_runs,
    rebatch_by_group,
)
from loupe.llm.suffix_sort import MIN_DEPTH, SuffixSorter
from loupe.llm.texts import (
    attach_results,
    bind_once,
    batch_by_size,
    document_key,
    utf8_or_empty,
)
from loupe.runtime import ensure_min_partitions
from loupe.scratch import stored

_BYTES_PER_CHUNK = 1 << 16
_MAX_WINDOWS_PER_PIECE = 1024
_PIECES_PER_SORT = 1024
_RESULT_COLUMNS = ("kept_bytes", "removed_spans", "n_bytes", "n_removed")


def dedup_substrings(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 400,
    bucket_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every occurrence, including the first, of any ``length``-byte substring that is repeated in the corpus.

    Adds ``kept_bytes``, the maximal ``removed_spans`` as ``(start, end)`` offsets into the UTF-8 text, ``n_bytes`` and
    ``n_removed``. Spans may split a multi-byte character. Matches may overlap or occur within the same document, but
    never cross document boundaries. Each task sorts buckets of at most ``bucket_bytes`` of text.

    Nothing is removed from NULL, empty or short texts. Duplicate rows count as a single document, not as a repeat,
    and all get the same result. Existing columns with the output names are overwritten, and empty input produces
    empty output.
    """
    if length < MIN_DEPTH:
        raise ValueError(f"Repeats must be at least {MIN_DEPTH} bytes long.")
    doc_key = document_key(key, text)
    data = utf8_or_empty(text)
    texts_df = docs.select(
        doc_key.alias("owner"), data.alias("data"), lit(1).cast("long").alias("copies")
    )
    repeats_df = _find_repeated_windows(texts_df, length, length // 8, bucket_bytes)
    span = struct(col("first").alias("start"), (col("last") + length).alias("end"))
    spans_df = repeats_df.groupBy("owner").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    merged_df = spans_df.select("owner", _merge_spans(col("spans")).alias("spans"))

    def build_output(result: Column) -> dict[str, Column]:
        return {
            "kept_bytes": bind_once(
                data, lambda raw: _remove_spans(raw, coalesce(result["spans"], array()))
            )
        }

    nested_df = attach_results(
        docs, doc_key, stored(merged_df, "repeated-spans"), build_output
    )
    return nested_df.withColumns(
        {name: col("kept_bytes")[name] for name in _RESULT_COLUMNS}
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input is sorted by start, and therefore also by end."""
    first_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["start"] > get(spans, i - 1)["end"], lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    values = (
        concat_ws("", gaps).cast("binary"),
        spans,
        F.length(data).cast("long"),
        n_removed,
    )
    return struct(*(value.alias(name) for name, value in zip(_RESULT_COLUMNS, values)))


def _find_repeated_windows(
    texts_df: DataFrame, length: int, anchor_length: int, bucket_bytes: int
) -> DataFrame:
    """Return ``(owner, first, last)`` for each run of repeated windows in the ``(owner, data, copies)`` input."""
    pieces_df = _build_piece_index(texts_df, length, anchor_length)
    distinct_df = pieces_df.groupBy("anchor", "digest").agg(
        F.min(struct("owner", "start", "size")).alias("place"),
        F.max(struct("owner", "start", "size")).alias("last_place"),
        F.max("copies").alias("copies"),
        F.max("periodic").alias("periodic"),
    )
    # We only need to know whether a piece has multiple copies. Comparing its min and max locations instead of
    # counting rows ignores duplicate input rows.
    copies_expr = "IF(place = last_place, copies, 2L) AS copies"
    distinct_df = stored(
        distinct_df.selectExpr("anchor", "digest", "place.*", copies_expr, "periodic"),
        "distinct-pieces",
    )
    buckets_df = distinct_df.groupBy("anchor").agg(
        expr("sum(copies) > 1 OR any(periodic) AS shared"),
        expr(f"sum(size) > {bucket_bytes} AND {anchor_length < length} AS crowded"),
    )
    buckets_df = stored(buckets_df.filter("shared").drop("shared"), "suffix-buckets")

    def fetch_pieces(condition: str) -> DataFrame:
        return _attach_piece_bytes(
            distinct_df.join(buckets_df.filter(condition), "anchor", "left_semi"),
            texts_df,
        )

    repeats_df = _find_repeats_in_buckets(fetch_pieces("NOT crowded"), length)
    if not buckets_df.filter("crowded").isEmpty():
        oversized_df = stored(
            fetch_pieces("crowded").selectExpr("digest AS owner", "data", "copies"),
            "crowded-pieces",
        )
        next_anchor_length = length - (length - anchor_length) // 8
        repeats_df = repeats_df.unionByName(
            _find_repeated_windows(
                oversized_df, length, next_anchor_length, bucket_bytes
            )
        )
    runs_df = repeats_df.groupBy(col("owner").alias("digest")).agg(
        collect_set(struct("first", "last")).alias("runs")
    )
    joined_df = pieces_df.join(stored(runs_df, "repeated-windows"), "digest").select(
        "owner", "start", inline("runs")
    )
    return joined_df.selectExpr(
        "owner", "start + first AS first", "start + last AS last"
    ).distinct()


def _build_piece_index(
    texts_df: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Split each text into pieces and return their locations, anchors and digests, without their bytes."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            eligible_rows = (
                (row, data)
                for row, data in enumerate(batch["data"].to_pylist())
                if len(data) >= length
            )
            for chunk in batch_by_size(
                eligible_rows, lambda item: len(item[1]), 16 * _BYTES_PER_CHUNK
            ):
                subchunks = batch_by_size(
                    chunk, lambda item: len(item[1]), _BYTES_PER_CHUNK
                )
                parts = [
                    split_into_pieces(*zip(*subchunk), length, anchor_length)
                    for subchunk in subchunks
                ]
                rows, *columns = (np.concatenate(column) for column in zip(*parts))
                yield pa.record_batch(
                    [batch["owner"].take(rows), batch["copies"].take(rows), *columns],
                    names,
                )

    names = ["owner", "copies", "start", "size", "anchor", "periodic", "digest"]
    types = [
        texts_df.schema["owner"].dataType.simpleString(),
        "long",
        "int",
        "int",
        "long",
        "boolean",
        "binary",
    ]
    schema = ", ".join(map(" ".join, zip(names, types)))
    return stored(
        ensure_min_partitions(texts_df).mapInArrow(index_batches, schema), "pieces"
    )


def split_into_pieces(
    rows: tuple[int], texts: tuple[bytes], length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return ``row, start, size, anchor, periodic, digest`` for each run of windows that share an anchor.

    A piece is periodic if it contains its anchor more than once. Otherwise, all its windows are distinct.
    """
    buffer = b"".join(texts)
    sizes = np.array([len(data) for data in texts])
    offsets = np.cumsum(sizes) - sizes
    hashes = _sliding_reduce(hash_pair, sliding_uint64(buffer), 8, anchor_length)
    hashes = hash_pair(hashes, hashes).view(np.int64)
    n_candidates = length - anchor_length + 1
    text_indices, windows = expand_ranges(offsets, sizes - length + 1)
    anchors = _sliding_reduce(np.minimum, hashes, 1, n_candidates)[windows]
    is_start = run_start_mask(anchors) | run_start_mask(text_indices)
    for first, count in zip(
        *(
            values[find_runs(is_start)[1] > _MAX_WINDOWS_PER_PIECE]
            for values in find_runs(is_start)
        )
    ):
        is_start[first : first + count : _MAX_WINDOWS_PER_PIECE] = True
    firsts, counts = find_runs(is_start)
    starts = windows[firsts]
    lasts = windows[firsts] + counts - 1
    candidates = sliding_window_view(hashes, n_candidates)
    periodic = starts + candidates[starts].argmin(
        axis=1
    ) < lasts + n_candidates - 1 - candidates[lasts, ::-1].argmin(axis=1)
    digests = [
        xxhash.xxh3_128_digest(buffer[a : b + length])
        for a, b in zip(starts.tolist(), lasts.tolist())
    ]
    return (
        np.array(rows)[text_indices[firsts]],
        (starts - offsets[text_indices[firsts]]).astype(np.int32),
        (counts + length - 1).astype(np.int32),
        anchors[firsts],
        periodic,
        np.array(digests, object),
    )


def _sliding_reduce(
    combine, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by combining overlapping windows."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _attach_piece_bytes(pieces_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return ``(anchor, digest, copies, data)`` for each piece.

    Pieces are grouped by owner before the join, so each text is shuffled only once.
    """
    piece_list = collect_list(
        struct("anchor", "digest", "copies", "start", "size")
    ).alias("wanted")
    joined_df = texts_df.select("owner", "data").join(
        pieces_df.groupBy("owner").agg(piece_list), "owner"
    )
    return joined_df.select("data", inline("wanted")).selectExpr(
        "anchor", "digest", "copies", "substring(data, start + 1, size) AS data"
    )


def _find_repeats_in_buckets(pieces_df: DataFrame, length: int) -> DataFrame:
    """Return ``(owner, first, last)`` for each run of repeated windows in a piece, with its digest as ``owner``."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(
            _drop_duplicate_pieces(batches), "anchor", _PIECES_PER_SORT
        ):
            rows, firsts, lasts = find_repeated_runs(
                table["data"].to_pylist(), table["copies"].to_numpy(), length
            )
            digests = table["digest"].combine_chunks().take(rows)
            yield pa.record_batch({"owner": digests, "first": firsts, "last": lasts})

    sorted_df = pieces_df.repartition("anchor").sortWithinPartitions("anchor", "digest")
    return sorted_df.mapInArrow(find_repeats, "owner binary, first int, last int")


def _drop_duplicate_pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop duplicate pieces produced by duplicate input rows. The input is sorted, so duplicates are consecutive."""
    previous_digest = None
    for batch in batches:
        digests = np.array([previous_digest, *batch["digest"].to_pylist()], object)
        previous_digest = digests[-1]
        yield batch.filter(run_start_mask(digests)[1:])


def find_repeated_runs(
    pieces: list[bytes], copies: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return ``piece, first, last`` for each run of repeated windows.

    A window is repeated if it equals another window in the suffix array or its piece has multiple copies.
    """
    sizes = np.array([len(piece) for piece in pieces])
    offsets = np.cumsum(sizes) - sizes
    is_repeated = np.zeros(sizes.sum(), bool)
    weights = np.repeat(np.minimum(copies, 2).astype(np.int8), sizes)
    _, suffixes = expand_ranges(offsets, sizes - length + 1)
    for order, is_start in SuffixSorter(b"".join(pieces), length).buckets(suffixes):
        starts, group_sizes = find_runs(is_start)
        is_repeated[order] = np.repeat(
            np.add.reduceat(weights[order], starts, dtype=np.int64) > 1, group_sizes
        )
    bounds = np.flatnonzero(np.diff(is_repeated, prepend=False))
    rows = np.searchsorted(offsets, bounds[::2], "right") - 1
    return (
        rows,
        (bounds[::2] - offsets[rows]).astype(np.int32),
        (bounds[1::2] - 1 - offsets[rows]).astype(np.int32),
    )
