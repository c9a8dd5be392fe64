"""Near-duplicate detection using SimHash and bit-sliced Hamming distance.

Fingerprints are deduplicated first, and their 64 bits are split into ``radius + 2`` bands. By the pigeonhole
principle, two fingerprints within the radius match on at least two bands, so bucketing by each pair of bands misses
no matches. Large buckets are split into tiles. Each task stores its fingerprints as bit planes, 64 per machine word,
and computes 64 distances at a time. It emits a spanning forest of its matches instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from loupe.llm.arrays import run_start_mask, expand_ranges, find_runs, rebatch_by_group
from loupe.llm.components import attach_root, union_find
from loupe.llm.texts import attach_results, document_key, map_texts, temp_column_name
from loupe.runtime import ensure_min_partitions
from loupe.scratch import stored

_SEED = 42
_BITS = 64
_ALL_LANES = ~np.uint64(0)
_SHINGLES_PER_CHUNK = 1 << 16
_ROWS_PER_TABLE = 8192
_QUERIES_PER_CHUNK = 512
_PLANES_BETWEEN_CHECKS = 8


def simhash_components(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    radius: int = 2,
    tile_size: int = 4096,
) -> DataFrame:
    """Add each document's ``fingerprint`` (a long) and ``component_id``, the minimum id in its connected component.

    Two fingerprints are linked if their Hamming distance is at most ``radius``, and components are the transitive
    closure of these links. Each task compares at most about ``tile_size`` fingerprints from a bucket against
    ``tile_size`` others.

    NULL, empty and blank texts have fingerprint zero, which is matched like any other value. Duplicate rows get the
    same result. Rows with a NULL id are linked too, but ``component_id`` is NULL only if the component has no non-NULL
    id. Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    fingerprints_df, groups_df = _fingerprint_groups(
        docs, key, text, shingle, radius, tile_size
    )
    component_ids_df = stored(
        groups_df.groupBy("root").agg(F.min("id").alias("component_id")),
        "component-names",
    )
    # Deduplicate before the join. Doing it afterwards would prevent Spark from splitting a skewed fingerprint.
    joined_df = fingerprints_df.distinct().join(
        groups_df.join(component_ids_df, "root"), "fingerprint"
    )
    results_df = joined_df.select("document", "fingerprint", "component_id")
    return attach_results(
        docs,
        document_key(key, text),
        results_df,
        lambda row: {name: row[name] for name in results_df.columns[1:]},
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    radius: int = 2,
    tile_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_components` component: the one with the smallest id, NULLs first."""
    _, groups_df = _fingerprint_groups(docs, key, text, shingle, radius, tile_size)
    key_col = temp_column_name(docs)
    canonical_df = (
        groups_df.groupBy("root").agg(F.min("first").alias(key_col)).select(key_col)
    )
    # The join and the deduplication use the same key, so they share one shuffle.
    retained_df = docs.withColumn(key_col, document_key(key, text)).join(
        canonical_df.hint("merge"), key_col, "left_semi"
    )
    return retained_df.dropDuplicates([key_col]).drop(key_col)


def _fingerprint_groups(
    docs: DataFrame, key: str, text: str, shingle: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and group the fingerprints into connected components.

    Returns two DataFrames: ``(document, fingerprint)`` for each input row, and the ``first`` document, minimum ``id``
    and component ``root`` for each distinct fingerprint.
    """
    simhash = map_texts(text, partial(fingerprint, shingle=shingle), "long").alias(
        "fingerprint"
    )
    hashed_df = stored(
        ensure_min_partitions(docs).select(
            document_key(key, text).alias("document"), simhash
        ),
        "fingerprints",
    )
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min("document").alias("first"), F.min("document.id").alias("id")
    )
    distinct_df = stored(distinct_df, "distinct-fingerprints")
    groups_df = attach_root(
        distinct_df,
        "fingerprint",
        union_find(hamming_links(distinct_df, radius, tile_size)),
        "root",
    )
    return hashed_df, stored(groups_df, "fingerprint-groups")


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Return the SimHash of a text as a signed 64-bit integer: the bitwise majority of its XXH64 word shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than ``shingle`` words is
    treated as a single shingle. Tied bits are set to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLES_PER_CHUNK]).sum(
            axis=0, dtype=np.int32
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def hamming_links(distinct_df: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within Hamming distance ``radius``.
    """
    bands = [
        sum(1 << bit for bit in range(offset, _BITS, radius + 2))
        for offset in range(radius + 2)
    ]
    masks = (
        np.array([left | right for left, right in combinations(bands, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    bucketed_df = distinct_df.select("fingerprint", explode(buckets).alias("bucket"))
    tiles_df = (
        bucketed_df.groupBy("bucket")
        .count()
        .filter("count > 1")
        .selectExpr("bucket", f"ceil(count / {tile_size}) AS tiles")
    )
    cells_df = (
        bucketed_df.join(stored(tiles_df, "shared-buckets"), "bucket")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), tiles) AS own",
            "explode(sequence(0L, tiles - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS cell",
            "fingerprint",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, "cell", _ROWS_PER_TABLE):
            fingerprints = table["fingerprint"].to_numpy()
            roots = fingerprints[
                _link_cells(
                    table["cell"].to_numpy(), fingerprints.view(np.uint64), radius
                )
            ]
            yield pa.record_batch({"a": fingerprints, "b": roots}).filter(
                fingerprints != roots
            )

    sorted_df = cells_df.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return stored(
        sorted_df.mapInArrow(find_edges, "a long, b long"), "fingerprint-links"
    )


def _link_cells(cells: np.ndarray, fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Return the lowest row index in each row's connected component.

    Each row is compared against the blocks of its cell, up to and including its own block.
    """
    planes = _to_bit_planes(fingerprints)
    starts, sizes = find_runs(run_start_mask(cells))
    first_block = np.repeat(starts, sizes) // _BITS
    roots = np.arange(len(fingerprints))
    for start in range(0, len(fingerprints), _QUERIES_PER_CHUNK):
        rows = np.arange(start, min(start + _QUERIES_PER_CHUNK, len(fingerprints)))
        row_indices, blocks = expand_ranges(
            first_block[rows], rows // _BITS - first_block[rows] + 1
        )
        pairs, lanes = _match_within_radius(
            planes, fingerprints[rows[row_indices]], blocks, radius
        )
        queries = rows[row_indices[pairs]]
        matches = blocks[pairs] * _BITS + lanes
        is_earlier = matches < queries
        _union_roots(roots, queries[is_earlier], matches[is_earlier])
    return roots


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, _BITS)


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where ``planes[bit, block]`` holds that bit of a block's 64 values, one per lane."""
    bits = _unpack_bits(np.pad(values, (0, -len(values) % _BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _match_within_radius(
    planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Compare each query against its block and return the query index and lane of every match within the radius.

    Distances are accumulated in vertical counters, one word per binary digit, initialised to overflow when the
    distance exceeds the radius. A carry-save adder processes two planes at a time, and a block is pruned once all its
    lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    initial = (1 << width) - 1 - radius
    digits = [
        np.full(len(queries), _ALL_LANES if initial >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    overflow = np.zeros(len(queries), np.uint64)
    pairs = np.arange(len(queries))
    for plane in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (queries >> np.uint64(bit) & 1) * _ALL_LANES
            for bit in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        digits[0], carry = (
            digits[0] ^ partial_sum,
            diff_a & diff_b | digits[0] & partial_sum,
        )
        for digit in range(1, width):
            digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
        overflow |= carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = overflow != _ALL_LANES
            pairs, queries, blocks, overflow, *digits = (
                x[active] for x in (pairs, queries, blocks, overflow, *digits)
            )
    match_indices, lanes = np.nonzero(_unpack_bits(~overflow))
    return pairs[match_indices], lanes


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the linked rows in place. ``roots`` maps each row to the lowest row index in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
