"""Corpus-wide counts of hashed features."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loupe.llm.texts import batch_by_size, utf8_or_empty
from loupe.runtime import ensure_min_partitions

MAX_BITS = 22
_BYTES_PER_CHUNK = 1 << 20


def count_buckets(
    docs: DataFrame, text_col: str, feature_fn: Callable[[bytes], np.ndarray], bits: int
) -> np.ndarray:
    """Count how often ``feature_fn`` returns each bucket index in ``[0, 2**bits)`` across all texts.

    Only per-partition totals are shuffled, and the result has a fixed size of at most 32 MB regardless of corpus size.
    """
    if not 0 < bits <= MAX_BITS:
        raise ValueError(f"Hashed features take 1 to {MAX_BITS} bits.")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for texts in batch_by_size(
                batch["text"].to_pylist(), len, _BYTES_PER_CHUNK
            ):
                totals += np.bincount(
                    np.concatenate([feature_fn(text) for text in texts]),
                    minlength=len(totals),
                )
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": totals[nonzero_buckets]})

    partial_counts_df = ensure_min_partitions(
        docs.select(utf8_or_empty(text_col).alias("text"))
    ).mapInArrow(count_partition, "bucket long, n long")
    counts_table = (
        partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(1 << bits, np.int64)
    counts[counts_table["bucket"].to_numpy()] = counts_table["n"].to_numpy()
    return counts
