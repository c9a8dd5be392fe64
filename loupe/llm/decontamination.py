"""Benchmark contamination detection using approximate substring matching and the q-gram lemma.

If an item of ``m`` characters occurs with at most ``k`` edits, then at least ``m + 1 - q * (k + 1)`` of its q-grams are
preserved, all within ``k + 1`` adjacent diagonals of the alignment matrix. Shared q-grams are therefore counted in
overlapping diagonal bands, and only bands that reach this threshold are aligned. The filter has no false negatives.
The benchmark is broadcast in blocks of bounded size, so the search does not shuffle documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    inline,
    length,
    sha2,
    sort_array,
    struct,
)

from loupe.errors import SizeLimitError
from loupe.functions.sql import as_column
from loupe.llm.arrays import (
    FIBONACCI_MULTIPLIER,
    hash_to_buckets,
    run_start_mask,
    expand_ranges,
    find_runs,
)
from loupe.llm.texts import (
    attach_results,
    batch_by_size,
    map_text_batches,
    utf8_or_empty,
)
from loupe.operators.ordering import running_totals
from loupe.runtime import ensure_min_partitions
from loupe.scratch import stored

_CHARACTERS_PER_CHUNK = 1 << 16
_HITS_PER_CHUNK = 1 << 21
# Extra hash bits beyond what the q-gram count requires, giving a false positive rate of about 1 in 32 lookups.
_EXTRA_INDEX_BITS = 5
_MAX_INDEX_BITS = 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.1,
    q: int = 8,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Add ``leaks``, a sorted array of ``(item_id, edits)`` for each matching item, and a ``contaminated`` flag.

    Documents and items are lowercased and their whitespace is collapsed. An item matches if its Levenshtein distance to
    some substring of the text is at most ``floor(error_rate * length)``. Items too short for the lemma at this ``q``
    use a smaller one. A benchmark larger than ``block_bytes`` requires one pass over the documents per block; a single
    item that exceeds the block size raises ``SizeLimitError``.

    NULL or blank items and NULL or empty texts never match. Duplicate items count once, and duplicate documents each
    receive a result. Existing columns with the output names are overwritten. An empty benchmark flags no documents,
    and empty input produces empty output.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items_df = benchmark.select(
        as_column(item_key).alias("item_id"), utf8_or_empty(item_text).alias("text")
    ).distinct()
    items_df = items_df.withColumn("bytes", length("text").cast("long") + 1)
    total_bytes, max_item_bytes = items_df.agg(F.sum("bytes"), F.max("bytes")).first()
    if (max_item_bytes or 0) > block_bytes:
        raise SizeLimitError(
            f"A benchmark item is longer than the block size of {block_bytes:,} bytes."
        )
    if (total_bytes or 0) <= block_bytes:
        flagged_df = ensure_min_partitions(docs).withColumn(
            "leaks", _find_leaks(text, items_df, error_rate, q)
        )
    else:
        flagged_df = _find_leaks_by_block(
            docs,
            text,
            items_df,
            error_rate,
            q,
            block_bytes,
            math.ceil(total_bytes / block_bytes),
        )
    return flagged_df.withColumn("contaminated", F.size("leaks") > 0)


def _find_leaks(text: str, items_df: DataFrame, error_rate: float, q: int) -> Column:
    """Build the leaks column for one block of items. The caller must ensure the block is small enough to collect."""
    broadcast_items = items_df.sparkSession.sparkContext.broadcast(
        [(row.item_id, normalize(row.text)) for row in items_df.collect()]
    )
    indexes = []

    def search_batch(texts: list[bytes]) -> Iterator[list[tuple]]:
        if not indexes:
            indexes.extend(build_indexes(broadcast_items.value, error_rate, q))
        for chunk in batch_by_size(map(normalize, texts), len, _CHARACTERS_PER_CHUNK):
            matches = [{} for _ in chunk]
            for index in indexes:
                for text_idx, item_id, edits in index.search(chunk):
                    matches[text_idx][item_id] = min(
                        edits, matches[text_idx].get(item_id, edits)
                    )
            yield from (list(leaks.items()) for leaks in matches)

    id_type = items_df.schema["item_id"].dataType.simpleString()
    return sort_array(
        map_text_batches(
            text, search_batch, f"array<struct<item_id: {id_type}, edits: int>>"
        )
    )


def _find_leaks_by_block(
    docs: DataFrame,
    text: str,
    items_df: DataFrame,
    error_rate: float,
    q: int,
    block_bytes: int,
    num_blocks: int,
) -> DataFrame:
    """Search each benchmark block in turn, materialize only its matches, and join them back on the text digest."""
    items_df = stored(
        running_totals(items_df, ["item_id", "text"], ["bytes"]), "benchmark"
    )
    digest = sha2(utf8_or_empty(text), 256)
    matches_df = None
    for block_idx in range(num_blocks):
        leaks = _find_leaks(
            text,
            items_df.filter(f"bytes_before DIV {block_bytes} = {block_idx}"),
            error_rate,
            q,
        )
        block_matches_df = stored(
            ensure_min_partitions(docs).select(digest.alias("digest"), inline(leaks)),
            "leaks",
        )
        matches_df = (
            block_matches_df
            if matches_df is None
            else matches_df.unionByName(block_matches_df)
        )
    min_edits_df = matches_df.groupBy("digest", "item_id").agg(
        F.min("edits").alias("edits")
    )
    leaks_df = min_edits_df.groupBy("digest").agg(
        sort_array(collect_list(struct("item_id", "edits"))).alias("leaks")
    )
    return attach_results(
        docs, digest, leaks_df, lambda row: {"leaks": coalesce(row["leaks"], array())}
    )


def normalize(text: bytes) -> str:
    """Decode the text, lowercase it and collapse whitespace."""
    return " ".join(text.decode(errors="replace").lower().split())


class QGramIndex:
    """Hashed q-gram index of ``(id, text, max_edits)`` items. Hash collisions add candidates but never drop matches."""

    def __init__(self, items: Sequence[tuple[object, str, int]], q: int):
        self.items, self.q = items, q
        lengths = np.array([len(text) for _, text, _ in items])
        self.widths = np.array([max_edits + 1 for _, _, max_edits in items])
        self.needed = lengths + 1 - q * self.widths
        self.longest = int(lengths.max())
        self.owners, self.offsets = expand_ranges(
            np.zeros(len(items), np.int64), lengths - q + 1
        )
        self.bits = min(
            len(self.owners).bit_length() + _EXTRA_INDEX_BITS, _MAX_INDEX_BITS
        )
        buckets = np.concatenate([self._buckets(text) for _, text, _ in items])
        self.by_bucket = np.argsort(buckets)
        self.bounds = np.cumsum(
            np.bincount(buckets + 1, minlength=(1 << self.bits) + 1), dtype=np.int32
        )
        self.occupied = np.diff(self.bounds) > 0

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, object, int]]:
        """Yield ``(text index, item ID, edits)`` for each region where an item matches within its edit limit."""
        text_starts = np.cumsum([0, *map(len, texts)])
        for item_idx, min_diag, max_diag in self._regions("".join(texts)):
            item_id, pattern, max_edits = self.items[item_idx]
            first_idx, last_idx = (
                np.searchsorted(
                    text_starts, [min_diag, max_diag + len(pattern)], "right"
                )
                - 1
            )
            for text_idx in range(max(first_idx, 0), min(last_idx + 1, len(texts))):
                edits = banded_distance(
                    pattern,
                    texts[text_idx],
                    min_diag - text_starts[text_idx],
                    max_diag - text_starts[text_idx],
                    max_edits,
                )
                if edits <= max_edits:
                    yield text_idx, item_id, edits

    def _buckets(self, text: str) -> np.ndarray:
        code_points = _code_points(text).astype(np.uint64)
        hashes = np.zeros(max(len(text) - self.q + 1, 0), np.uint64)
        for offset in range(self.q):
            hashes *= FIBONACCI_MULTIPLIER
            hashes += code_points[offset : offset + len(hashes)]
        return hash_to_buckets(hashes, self.bits)

    def _regions(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield ``(item index, min diagonal, max diagonal)`` for bands that reach the threshold, merging adjacent ones.

        Diagonals are grouped into bins of width ``max_edits + 1``, and a band spans two adjacent bins. Bands whose
        lower bin has no hits are not enumerated, so every region starts one bin early to cover them.
        """
        num_bins = len(text) + self.longest + 2
        cells, counts = self._bin_counts(text, num_bins)
        band_counts = (
            counts + np.append(counts[1:] * (np.diff(cells) == 1), 0)[: len(counts)]
        )
        bands = cells[band_counts >= self.needed[cells // num_bins]]
        for start, size in zip(*find_runs(np.diff(bands, prepend=-3) > 2)):
            item_idx, first_bin = divmod(int(bands[start]), num_bins)
            end_bin = int(bands[start + size - 1]) % num_bins + 2
            width = int(self.widths[item_idx])
            yield item_idx, (
                first_bin - 1
            ) * width - self.longest, end_bin * width - 1 - self.longest

    def _bin_counts(self, text: str, num_bins: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted cells (``item_idx * num_bins + bin``) with hits, and the matching q-gram count of each."""
        buckets = self._buckets(text)
        positions = np.flatnonzero(self.occupied[buckets])
        bucket_starts = self.bounds[buckets[positions]]
        bucket_sizes = self.bounds[buckets[positions] + 1] - bucket_starts
        split_points = np.flatnonzero(
            run_start_mask(np.cumsum(bucket_sizes) // _HITS_PER_CHUNK)
        )[1:]
        partial_counts = []
        for chunk_positions, chunk_starts, chunk_sizes in zip(
            *(
                np.split(values, split_points)
                for values in (positions, bucket_starts, bucket_sizes)
            )
        ):
            hit_indices, slots = expand_ranges(chunk_starts, chunk_sizes)
            qgram_indices = self.by_bucket[slots]
            item_indices = self.owners[qgram_indices]
            cells = (
                item_indices * num_bins
                + (
                    chunk_positions[hit_indices]
                    - self.offsets[qgram_indices]
                    + self.longest
                )
                // self.widths[item_indices]
            )
            cell_offset_keys = np.sort(
                cells * self.longest + self.offsets[qgram_indices]
            )
            cells = cell_offset_keys[run_start_mask(cell_offset_keys)] // self.longest
            run_starts, counts = find_runs(run_start_mask(cells))
            partial_counts.append((cells[run_starts], counts))
        if len(partial_counts) == 1:
            return partial_counts[0]
        cells, inverse = np.unique(
            np.concatenate([cells for cells, _ in partial_counts]), return_inverse=True
        )
        return cells, np.bincount(
            inverse, np.concatenate([counts for _, counts in partial_counts])
        )


def build_indexes(
    items: Sequence[tuple[object, str]], error_rate: float, q: int
) -> list[QGramIndex]:
    """Index each item by the largest q-gram size, up to ``q``, for which the lemma guarantees a shared q-gram."""
    items_by_qgram_size = defaultdict(list)
    for item_id, text in items:
        if text:
            max_edits = min(math.floor(error_rate * len(text) + 1e-9), len(text) - 1)
            items_by_qgram_size[min(q, len(text) // (max_edits + 1))].append(
                (item_id, text, max_edits)
            )
    return [
        QGramIndex(group, qgram_size)
        for qgram_size, group in items_by_qgram_size.items()
    ]


def banded_distance(
    pattern: str, text: str, min_diag: int, max_diag: int, max_edits: int
) -> int:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, within the given diagonal band.

    A diagonal is a text position minus a pattern position. Returns ``max_edits + 1`` early once the distance is known
    to exceed ``max_edits``.
    """
    start = max(min_diag, 0)
    stop = max(max_diag + len(pattern), 0)
    region = text[start:stop]
    if pattern in region:
        return 0
    if len(region) < len(pattern) - max_edits:
        return max_edits + 1
    # Pad out-of-bounds positions with -1, which never matches, so aligning to one costs the same as a deletion.
    window = np.full(max_diag - min_diag + len(pattern), -1, np.int32)
    window[start - min_diag :][: len(region)] = _code_points(region)
    band_offsets = np.arange(max_diag - min_diag + 1, dtype=np.int32)
    costs = np.zeros_like(band_offsets)
    for row, code_point in enumerate(map(ord, pattern)):
        next_costs = costs + (window[row : row + len(band_offsets)] != code_point)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
        if row % (max_edits + 1) == 0 and costs.min() > max_edits:
            return max_edits + 1
    return int(costs.min())


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")
