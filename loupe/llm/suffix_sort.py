"""Blockwise suffix sorting with a difference cover (Karkkainen 2007), for the bounded text of one task.

Suffixes are ordered by their first ``depth`` bytes. Only a sample is ranked up front: the suffixes whose position
modulo a period lies in a difference cover. Any two suffixes reach sampled positions after a common shift of less than
one period, so a tie on the first period is broken by comparing two ranks, regardless of the match length. The suffix
array is then generated one bucket at a time and is never fully held in memory.
"""

from collections.abc import Iterator

import numpy as np

from loupe.llm.arrays import run_start_mask

PERIOD = 32
# Every residue modulo the period is the difference of two of these values.
_DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
_IS_SAMPLED = np.isin(np.arange(PERIOD), _DIFFERENCE_COVER)
_IS_SAMPLED_AFTER_SHIFT = _IS_SAMPLED[
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD
]
# For each pair of residues, the smallest shift that moves both into the cover.
_COMMON_SHIFT = (
    _IS_SAMPLED_AFTER_SHIFT[:, None, :] & _IS_SAMPLED_AFTER_SHIFT[None, :, :]
).argmax(axis=2)
MIN_DEPTH = 2 * PERIOD
_WORD_BYTES = 8


class SuffixSorter:
    """Sorts suffixes of ``text`` that are at least ``depth`` bytes long. Requires ``depth`` >= :data:`MIN_DEPTH`."""

    def __init__(self, text: bytes, depth: int):
        self._depth = depth
        self._words = np.ndarray(
            len(text) + PERIOD, ">u8", text + bytes(PERIOD + _WORD_BYTES), strides=1
        ).astype(np.uint64)
        self._ranks = self._rank_sample(len(text), depth - PERIOD)

    def buckets(
        self, suffixes: np.ndarray, size: int = 1 << 15
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted buckets of about ``size`` suffixes, each with a mask of where groups of equal suffixes start."""
        prefixes = self._words[suffixes]
        splitters = np.unique(np.sort(prefixes[:: max(size // 16, 1)])[16::16])
        bucket_ids = np.searchsorted(splitters, prefixes)
        for bucket_id in range(len(splitters) + 1):
            if len(bucket := suffixes[bucket_ids == bucket_id]):
                yield self._sort_bucket(bucket)

    def _sort_bucket(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first period of bytes, then by sample rank, then by the last period, which ranks may not span."""
        is_start = np.arange(len(order)) == 0
        self._refine_by_period(order, is_start, 0)
        tied = _tied_positions(is_start)
        while len(tied):
            # The shift depends on both suffixes, so each tied group gets a three-way partition, as in quicksort.
            group_ids = np.cumsum(is_start[tied]) - 1
            group_starts = np.flatnonzero(is_start[tied])
            suffixes = order[tied]
            pivots = suffixes[
                (group_starts + np.append(group_starts[1:], len(suffixes))) // 2
            ][group_ids]
            shifts = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
            signs = np.sign(
                self._ranks[suffixes + shifts] - self._ranks[pivots + shifts]
            )
            for offset in range(self._depth - PERIOD, self._depth, _WORD_BYTES):
                words = self._words[suffixes + offset]
                pivot_words = self._words[pivots + offset]
                signs = np.where(
                    signs,
                    signs,
                    (words > pivot_words).astype(np.int32) - (words < pivot_words),
                )
            differs_from_pivot = _refine_groups(order, is_start, tied, signs) != 0
            tied = tied[differs_from_pivot][
                _tied_positions(is_start[tied][differs_from_pivot])
            ]
        return order, is_start

    def _refine_by_period(
        self, order: np.ndarray, is_start: np.ndarray, start: int
    ) -> None:
        for offset in range(start, start + PERIOD, _WORD_BYTES):
            tied = _tied_positions(is_start)
            _refine_groups(order, is_start, tied, self._words[order[tied] + offset])

    def _rank_sample(self, length: int, depth: int) -> np.ndarray:
        """Rank the sampled suffixes by their first ``depth`` bytes using prefix doubling."""
        order = np.flatnonzero(np.resize(_IS_SAMPLED, length))
        is_start = np.arange(len(order)) == 0
        ranks = np.zeros(length + depth, np.int32)
        self._refine_by_period(order, is_start, 0)
        sorted_depth = PERIOD
        while step := min(sorted_depth, (depth - sorted_depth) // PERIOD * PERIOD):
            ranks[order] = np.cumsum(is_start)
            tied = _tied_positions(is_start)
            _refine_groups(order, is_start, tied, ranks[order[tied] + step])
            sorted_depth += step
        if sorted_depth < depth:
            self._refine_by_period(order, is_start, depth - PERIOD)
        ranks[order] = np.cumsum(is_start)
        return ranks


def _tied_positions(is_start: np.ndarray) -> np.ndarray:
    """Return the positions in groups with more than one member, given a mask of group starts."""
    return np.flatnonzero(~(is_start & np.append(is_start[1:], True)[: len(is_start)]))


def _refine_groups(
    order: np.ndarray, is_start: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort and split the complete groups at ``positions`` by ``keys``, in place. Return the reordered keys."""
    group_ids = np.cumsum(is_start[positions])
    has_mixed_keys = np.zeros(len(positions) + 1, bool)
    has_mixed_keys[group_ids[run_start_mask(keys) & ~is_start[positions]]] = True
    to_sort = np.flatnonzero(has_mixed_keys[group_ids])
    by_key = np.argsort(keys[to_sort])
    sorted_idx = to_sort[
        by_key[
            np.sort(group_ids[to_sort][by_key] << 32 | np.arange(len(to_sort)))
            & 0xFFFFFFFF
        ]
    ]
    order[positions[to_sort]], keys[to_sort] = (
        order[positions[sorted_idx]],
        keys[sorted_idx],
    )
    is_start[positions] |= run_start_mask(keys)
    return keys
