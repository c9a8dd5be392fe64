import pytest

from loupe.ml import blocks
from loupe.ml.blocks import MatrixBlocks


@pytest.fixture
def numbers(spark):
    """Yield matrix blocks whose input has more partitions than a pass has tasks, half of them empty."""
    num_partitions = 5 * max(8, spark.sparkContext.defaultParallelism)
    matrix_blocks = MatrixBlocks(
        spark.range(2000, numPartitions=num_partitions).filter("id < 1000"),
        ["id", "1"],
        1000,
    )
    yield matrix_blocks
    matrix_blocks.release()


def test_sum_uses_tree_aggregation_when_too_large_to_collect(numbers, monkeypatch):
    monkeypatch.setattr(blocks, "_MAX_COLLECTED_BYTES", 1)
    monkeypatch.setattr(blocks, "_FAN_IN", 4)
    assert numbers.sum(lambda block: block.sum(axis=0), [2]).tolist() == [499_500, 1000]


def test_subsequent_passes_reuse_cache_without_arrow_conversion(numbers, monkeypatch):
    first_result = numbers.sum(lambda block: block.sum(axis=0), [2]).tolist()
    monkeypatch.setattr(type(numbers._blocks), "mapInArrow", None)
    assert (
        numbers.sum(lambda block: block.sum(axis=0), [2]).tolist()
        == first_result
        == [499_500, 1000]
    )
    numbers.release()
    assert not numbers._cached.is_cached
