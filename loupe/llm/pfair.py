"""Proportionally fair (Pfair) scheduling for integer weights, computed in parallel over slot ranges.

For a source with share ``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and due before
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, with ties broken by the
lowest source index.

A range depends only on which blocks are pending when it starts. The number pending before any slot (the backlog) can be
derived from the release times alone. Which blocks they are can be derived from the backlog's suffix minima: the slots
after which it stays strictly higher. The first pass finds these minima, and the second schedules each range exactly as
a sequential run from slot zero would.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loupe.errors import SizeLimitError
from loupe.runtime import ROWS_PER_TASK, collect_bounded, get_setting, choose_task_count
from loupe.scratch import stored

MAX_RANGES = 1_000_000


def pfair_turns(
    spark: SparkSession, weights: Sequence[int], block_counts: Sequence[int]
) -> DataFrame:
    """Return ``(number, turn, turn_slot)`` for each turn of each source, where ``number`` indexes into ``weights``.

    The schedule repeats after ``sum(weights)`` slots. The result ends there, or earlier once all the blocks in
    ``block_counts`` are due.
    """
    period = sum(weights)
    range_size = get_setting(spark, ROWS_PER_TASK)
    slots = range(
        max(
            (
                _deadline(min(n, weight) - 1, weight, period)
                for n, weight in zip(block_counts, weights)
            ),
            default=0,
        )
    )
    n_ranges = max(_ceil_div(slots.stop, range_size), 1)
    if n_ranges > MAX_RANGES:
        raise SizeLimitError(
            f"The weights need {slots.stop:,} slots in over {MAX_RANGES:,} ranges."
        )
    n_tasks = choose_task_count(spark, n_ranges)
    ranges = spark.range(0, n_ranges, numPartitions=n_tasks).toDF("part")

    def find_minima(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for range_id in batch["part"].to_pylist():
                range_minima = backlog_minima(
                    weights, slots[range_id * range_size :][:range_size]
                )
                yield from _to_int64_table(
                    ((range_id, *row) for row in range_minima),
                    "part",
                    "slot",
                    "backlog",
                ).to_batches()

    minima = ranges.filter(f"part < {n_ranges - 1}").mapInArrow(
        find_minima, "part long, slot long, backlog long"
    )
    minima = stored(minima, "backlog-lows")
    min_by_range = dict(
        collect_bounded(
            minima.groupBy("part").min("backlog"), MAX_RANGES, "slot ranges"
        )
    )

    def find_last_dependent_range(range_id: int, backlog: int) -> int:
        """Return the last range that depends on this minimum.

        A minimum is needed only until the backlog is that low again, so no range gets more minima than there are sources.
        """
        return next(
            (
                i
                for i in range(range_id + 1, n_ranges - 1)
                if min_by_range[i] <= backlog
            ),
            n_ranges - 1,
        )

    def add_last_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last_ranges = map(
                find_last_dependent_range,
                batch["part"].to_pylist(),
                batch["backlog"].to_pylist(),
            )
            yield batch.append_column("last", pa.array(last_ranges, pa.int64()))

    def schedule_range(prior_minima: pa.Table) -> pa.Table:
        range_slots = slots[prior_minima["part"][0].as_py() * range_size :][:range_size]
        turns = pfair_range(
            weights,
            range_slots,
            zip(prior_minima["slot"].to_pylist(), prior_minima["backlog"].to_pylist()),
        )
        return _to_int64_table(turns, "number", "turn", "turn_slot")

    range_inputs = (
        minima.mapInArrow(
            add_last_range, "part long, slot long, backlog long, last long"
        )
        .selectExpr("explode(sequence(part + 1, last)) AS part", "slot", "backlog")
        .union(
            ranges.selectExpr("part", "0L", "0L")
        )  # The backlog is empty before slot zero.
        .repartition(n_tasks, "part")
    )
    return stored(
        range_inputs.groupBy("part").applyInArrow(
            schedule_range, "number long, turn long, turn_slot long"
        ),
        "turns",
    )


def pfair_range(
    weights: Sequence[int], slots: range, minima: Iterable[tuple[int, int]] = ()
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(source, block, slot)`` for each of ``slots``, given the :func:`backlog_minima` of all earlier slots."""
    period = sum(weights)
    served = _count_served_before(weights, slots.start, minima)
    unreleased = sorted(
        (n * period // weights[source], source) for source, n in enumerate(served)
    )
    released = []
    for slot in slots:
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            heapq.heappush(
                released, (_deadline(served[source], weights[source], period), source)
            )
        _, source = heapq.heappop(released)
        yield source, served[source], slot
        served[source] += 1
        heapq.heappush(unreleased, (served[source] * period // weights[source], source))


def backlog_minima(weights: Sequence[int], slots: range) -> list[tuple[int, int]]:
    """Return ``(slot, backlog)`` for each slot whose starting backlog is lower than that of every later one in ``slots``."""
    period = sum(weights)
    start_counts = _count_released_before(weights, slots.start)
    stop_counts = _count_released_before(weights, slots.stop)
    releases = Counter(
        block * period // weight
        for weight, *bounds in zip(weights, start_counts, stop_counts)
        for block in range(*bounds)
    )
    minima = []
    backlog = sum(start_counts) - slots.start
    for slot in slots:
        while minima and minima[-1][1] >= backlog:
            minima.pop()
        minima.append((slot, backlog))
        backlog += releases[slot] - 1
    return minima


def _count_served_before(
    weights: Sequence[int], slot: int, minima: Iterable[tuple[int, int]]
) -> list[int]:
    """Count each source's blocks served before ``slot``: all released blocks, minus the latest if it is still pending.

    Backlog growth since a minimum consists of blocks released since then; those with the latest deadlines are pending.
    """
    period = sum(weights)
    served = _count_released_before(weights, slot)
    latest_releases = sorted(
        ((n - 1) * period // weights[source], source)
        for source, n in enumerate(served)
        if n
    )
    deadline_max_heap = []
    backlog = sum(served) - slot
    for minimum_slot, minimum_backlog in sorted(minima, reverse=True):
        while latest_releases and latest_releases[-1][0] >= minimum_slot:
            _, source = latest_releases.pop()
            heapq.heappush(
                deadline_max_heap,
                (-_deadline(served[source] - 1, weights[source], period), -source),
            )
        while backlog > minimum_backlog:
            served[-heapq.heappop(deadline_max_heap)[1]] -= 1
            backlog -= 1
    return served


def _count_released_before(weights: Sequence[int], slot: int) -> list[int]:
    period = sum(weights)
    return [_ceil_div(slot * weight, period) for weight in weights]


def _deadline(block: int, weight: int, period: int) -> int:
    return _ceil_div((block + 1) * period, weight)


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _to_int64_table(rows: Iterable[Sequence[int]], *names: str) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(values, pa.int64()) for values in columns], list(names))
