import random
from collections import Counter

import numpy as np
import pytest

from loupe.errors import SizeLimitError
from loupe.llm.mixing import mix_sources, schedule_documents, tempered_quotas
from loupe.llm.pfair import backlog_minima, pfair_range, pfair_turns
from loupe.runtime import ROWS_PER_TASK
from tests.helpers import table

SCHEMA = "doc_id long, text string, source string"


def earliest_deadline_first(weights: list[int]) -> list[tuple[int, int, int]]:
    """Return the ``(source, block, slot)`` schedule for one period by scanning every source at every slot."""
    period = sum(weights)
    served = [0] * len(weights)
    schedule = []
    for slot in range(period):
        released = (
            source
            for source, weight in enumerate(weights)
            if served[source] * period // weight <= slot
        )
        source = min(released, key=lambda i: -(-(served[i] + 1) * period // weights[i]))
        schedule.append((source, served[source], slot))
        served[source] += 1
    return schedule


@pytest.mark.parametrize("seed", range(20))
def test_every_schedule_prefix_is_within_one_block_of_target_shares(seed):
    rng = random.Random(seed)
    weights = [rng.choice((1, 1, 2, 7, 30, 400)) for _ in range(rng.randint(1, 12))]
    schedule = list(pfair_range(weights, range(sum(weights))))
    slots_by_source = [
        [slot for source, _, slot in schedule if source == i]
        for i in range(len(weights))
    ]
    period = sum(map(len, slots_by_source))
    assert sorted(sum(slots_by_source, [])) == list(range(period))
    for weight, source_slots in zip(weights, slots_by_source):
        served = np.cumsum(np.isin(np.arange(period), source_slots))
        assert np.abs(
            served * sum(weights) - weight * np.arange(1, period + 1)
        ).max() < sum(weights)


def test_mix_maintains_target_shares_until_a_source_is_exhausted(spark, configured):
    sources = ["web"] * 300 + ["books"] * 60 + [None] * 50 + ["unlisted"] * 5
    rows = [(n, "x" * 5, source) for n, source in enumerate(sources)]
    weights = {"web": 50, "books": 30, None: 20, "absent": 10}
    with configured():
        result = mix_sources(
            table(spark, SCHEMA, *rows), weights, block_size=10
        ).collect()
    mix = sorted(
        (row for row in result if row.selected), key=lambda row: (row.slot, row.offset)
    )
    assert [(row.slot, row.offset) for row in mix] == [
        (n // 2, n % 2 * 5) for n in range(len(mix))
    ]
    assert Counter(row.source for row in mix)["books"] == 60
    for source in ("web", "books", None):
        served = np.cumsum([row.source == source for row in mix[::2]])
        assert (
            np.abs(served - weights[source] / 100 * np.arange(1, len(served) + 1)).max()
            < 1
        )
    assert {
        (row.slot, row.target_share) for row in result if row.source == "unlisted"
    } == {(None, 0)}
    assert set(
        mix_sources(table(spark, SCHEMA, *rows[::-1]), weights, block_size=10).collect()
    ) == set(result)


def test_mix_schedules_all_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "xy", "a"),
        (3, "x" * 500_000, "b"),
        *[(4, "same", "b")] * 2,
    ]
    docs = table(spark, SCHEMA, *rows).selectExpr(
        "*", "'extra' AS size", "'extra' AS slot"
    )
    result = mix_sources(docs, block_size=1_000_000).collect()
    assert len(result) == 6 and all(
        row.selected and row.size == "extra" for row in result
    )
    assert len({(row.slot, row.offset) for row in result}) == 5
    assert mix_sources(docs.limit(0)).collect() == []


def test_tempering_does_not_downsample_small_sources():
    assert tempered_quotas({"tiny": 1, "usual": 100, "hot": 10_000}) == {
        "tiny": 1,
        "usual": 100,
        "hot": 1000,
    }


def test_tiny_source_keeps_exact_quota_in_large_corpus():
    assert tempered_quotas({"tiny": 3, "usual": 10**9, "hot": 10**11}) == {
        "tiny": 3,
        "usual": 10**9,
        "hot": 10**10,
    }


@pytest.mark.parametrize("width", [250_000, 20])
def test_source_quotas_are_met_regardless_of_range_count(spark, configured, width):
    sources = ["tiny"] * 2 + ["usual"] * 100 + ["hot"] * 400
    docs = table(spark, SCHEMA, *((n, "x", source) for n, source in enumerate(sources)))
    with configured({ROWS_PER_TASK: str(width)}):
        mix = mix_sources(docs, block_size=1).filter("selected").collect()
    source_counts = Counter(row.source for row in mix)
    assert (source_counts["tiny"], source_counts["usual"]) == (
        2,
        100,
    ) and 200 <= source_counts["hot"] <= 202
    assert len({row.slot for row in mix}) == len(mix)


def test_large_mix_stays_within_one_block_of_unrounded_shares(spark):
    source_sizes = {
        "a": 3,
        "b": 14,
        "c": 100,
        "d": 70_001,
        "e": 72_000,
        "f": 80_000,
        "g": 90_000,
    }
    sources = table(spark, "source string, n long", *source_sizes.items())
    docs = sources.selectExpr(
        "explode(sequence(1L, n)) AS doc_id", "'x' AS text", "source"
    )
    mix = (
        schedule_documents(docs, block_size=1)
        .filter("selected")
        .drop("document")
        .toArrow()
        .sort_by("slot")
    )
    quotas = tempered_quotas(source_sizes)
    total = sum(quotas.values())
    assert len(mix) >= total > 250_000 and mix["slot"].to_pylist() == list(
        range(len(mix))
    )
    for source, quota in quotas.items():
        source_mask = mix["source"].to_numpy() == source
        assert set(mix["target_share"].to_numpy()[source_mask]) == {quota / total}
        assert (
            np.abs(
                np.cumsum(source_mask) * total - quota * np.arange(1, len(mix) + 1)
            ).max()
            < total
        )


@pytest.mark.parametrize("seed", range(20))
def test_pfair_range_can_start_at_any_slot(seed):
    rng = random.Random(seed)
    weights = [
        rng.randint(1, rng.choice((2, 9, 60))) for _ in range(rng.randint(1, 25))
    ]
    expected = earliest_deadline_first(weights)
    for slot, assignment in enumerate(expected):
        assert list(
            pfair_range(
                weights, range(slot, slot + 1), backlog_minima(weights, range(slot))
            )
        ) == [assignment]


@pytest.mark.parametrize("width", [3, 50])
def test_parallel_schedule_matches_sequential_schedule(spark, configured, width):
    weights = [1, 1, 2, 3, 3, 5, 7, 14, 30, 100, 101, 400]
    with configured({ROWS_PER_TASK: str(width)}):
        schedule = pfair_turns(spark, weights, weights).orderBy("turn_slot").collect()
    assert list(map(tuple, schedule)) == earliest_deadline_first(weights)


def test_large_weights_generate_only_needed_slots_or_raise_size_limit_error(spark):
    assert pfair_turns(spark, [10**17 + 1, 10**17], [5, 5]).count() == 11
    with pytest.raises(SizeLimitError):
        pfair_turns(spark, [10**17, 1], [5, 5])
