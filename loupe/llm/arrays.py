"""NumPy and Arrow helpers that run on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Standard Fibonacci hashing multiplier: the odd 64-bit integer nearest to 2**64 divided by the golden ratio.
FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash two arrays of 64-bit values element-wise. The result depends on argument order."""
    hashes = left * FIBONACCI_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes += right
    hashes *= FIBONACCI_MULTIPLIER
    return hashes


def hash_to_buckets(values: np.ndarray, bits: int) -> np.ndarray:
    """Hash 64-bit values to bucket indices in ``[0, 2**bits)``."""
    return ((values * FIBONACCI_MULTIPLIER) >> np.uint64(64 - bits)).view(np.int64)


def sliding_uint64(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window at each offset of ``data`` as an integer, zero-padded at the end."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=1)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)`` and return each element's range index and value."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(sizes) + sizes)[range_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and wherever a value differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by ``start_mask``."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by a numeric ``key`` into tables of about ``target_rows`` rows without splitting a group."""
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            chunk = batch.slice(start, target_rows)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                pending and pending[-1][key][-1].as_py() != keys[0]
            ):
                yield pa.Table.from_batches(
                    [*pending, chunk.slice(0, last_group_start)]
                )
                pending = []
            pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)
