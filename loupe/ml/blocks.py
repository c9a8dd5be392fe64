"""Aggregate fixed-size statistics in repeated passes over a numeric table.

Each pass of an iterative fit needs a sum over all rows: gradients, cross products or cluster totals. The table is
cached once as dense blocks, each task reduces its blocks to one array, and the arrays are summed by tree aggregation.
Many models can share a pass, so sixty cross-validation fits need no more scans than one.
"""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loupe.runtime import get_parallelism, get_partition_count, get_shuffle_partitions

_MIN_ROWS_PER_TASK = 2000
_WAVES_PER_PASS = 4
_MAX_COLLECTED_BYTES = 16 << 20
_MAX_COLLECTED_PARTS = 1024
_FAN_IN = 16


class MatrixBlocks:
    """Caches the SQL expressions ``columns`` of a materialized table of about ``rows`` rows as matrices of doubles.

    The cache is only an optimization: Spark recomputes lost blocks from the table.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], rows: int):
        numeric_df = df.selectExpr(
            *(f"double({column}) AS c{index}" for index, column in enumerate(columns))
        )
        num_cores = get_parallelism(df.sparkSession)
        self._width = len(columns)
        self._partitions = get_partition_count(numeric_df)
        # With only one or two waves of tasks, a single skewed partition would slow down every pass.
        if self._partitions < 2 * num_cores:
            self._partitions = min(num_cores, math.ceil(rows / _MIN_ROWS_PER_TASK))
            numeric_df = numeric_df.repartition(self._partitions)
        self._blocks = numeric_df.mapInArrow(_pack_blocks, "data binary")
        self._cached, self._lock = None, threading.Lock()

    def sum(
        self, statistic: Callable[[np.ndarray], np.ndarray], shape: Sequence[int]
    ) -> np.ndarray:
        """Sum ``statistic(block)``, an array of the given shape, over all blocks in one pass."""
        width = self._width

        def compute_statistics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            return (
                statistic(block.reshape(-1, width))
                for block in _deserialize_arrays(batches)
            )

        with self._lock:
            cached = self._cached = self._cached or cache_batches(
                as_batches(self._blocks)
            )
        # Each task emits one partial sum, so coalesce tables with very many partitions into fewer, longer tasks.
        num_tasks = min(
            self._partitions,
            _WAVES_PER_PASS * get_shuffle_partitions(self._blocks.sparkSession),
        )
        blocks = cached.coalesce(num_tasks) if num_tasks < self._partitions else cached
        return sum_arrays(blocks, compute_statistics, shape, num_tasks)

    def map(
        self,
        block_fn: Callable[[np.ndarray], Iterable[dict[str, np.ndarray]]],
        schema: str,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block in one pass and return the named columns it yields as a DataFrame."""
        width = self._width

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(rows)
                for block in _deserialize_arrays(batches)
                for rows in block_fn(block.reshape(-1, width))
            )

        return self._blocks.mapInArrow(map_blocks, schema)

    def release(self) -> None:
        """Unpersist the cached blocks."""
        if self._cached:
            self._cached.unpersist()


def as_batches(blocks: DataFrame) -> RDD[pa.RecordBatch]:
    """Convert a DataFrame with one block per row to an RDD with one Arrow batch per block."""
    return blocks.rdd.map(lambda row: pa.RecordBatch.from_pylist([row.asDict()]))


def cache_batches(batches: RDD[pa.RecordBatch]) -> RDD[pa.RecordBatch]:
    """Persist batches in the serialized form that Python reads. A cached DataFrame would be converted on every pass."""
    return batches.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def sum_arrays(
    blocks: DataFrame | RDD[pa.RecordBatch],
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: Sequence[int],
    num_partitions: int,
) -> np.ndarray:
    """Sum all arrays that ``partition_fn`` yields for the partitions of ``blocks``.

    Partial sums are merged on the executors until the remainder is small enough to collect to the driver.
    """
    size = math.prod(shape)
    max_collected = max(
        1, min(_MAX_COLLECTED_PARTS, _MAX_COLLECTED_BYTES // (8 * size))
    )
    if isinstance(blocks, RDD):
        partial_sums = blocks.mapPartitions(
            lambda batches: [sum(map(np.ravel, partition_fn(batches)), np.zeros(size))]
        )
        while num_partitions > max_collected:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            keyed_sums = partial_sums.mapPartitionsWithIndex(
                lambda index, parts: ((index // _FAN_IN, part) for part in parts)
            )
            partial_sums = keyed_sums.reduceByKey(np.add, num_partitions, int).values()
        return sum(partial_sums.collect(), np.zeros(size)).reshape(shape)
    partial_sums = blocks.mapInArrow(
        lambda batches: _sum_partition(partition_fn(batches)), "data binary"
    )
    while num_partitions > max_collected:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        keyed_sums = partial_sums.withColumn(
            "target", expr(f"spark_partition_id() % {num_partitions}")
        )
        keyed_sums = keyed_sums.repartitionById(num_partitions, "target")
        partial_sums = keyed_sums.mapInArrow(
            lambda batches: _sum_partition(_deserialize_arrays(batches)), "data binary"
        )
    return sum(
        (np.frombuffer(row.data) for row in partial_sums.collect()), np.zeros(size)
    ).reshape(shape)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _serialize_array(
                np.column_stack([np.asarray(column) for column in batch.columns])
            )


def _sum_partition(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = reduce(np.add, arrays, np.float64(0))
    if np.ndim(total):
        yield _serialize_array(total)


def _serialize_array(array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"data": [np.asarray(array, np.float64).tobytes()]})


def _deserialize_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(value.as_buffer()) for batch in batches for value in batch["data"]
    )
