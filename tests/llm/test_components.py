import random

import pyarrow as pa

from loupe.llm.arrays import rebatch_by_group
from loupe.llm.components import union_find
from tests.helpers import table
from tests.llm.corpus import connected_components


def test_union_find_handles_long_chains_stars_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(20)),
        (50, 51),
        (51, 50),
        (50, 51),
        (60, 60),
    ]
    components = connected_components(
        {node for edge in edges for node in edge},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        dict(
            union_find(table(spark, "a long, b long", *edges))
            .select("node", "root")
            .collect()
        )
        == expected
    )


def test_rebatch_by_group_does_not_split_groups():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 4, 5]
    batches = [
        pa.record_batch({"key": pa.array(keys[a:b], pa.int64())})
        for a, b in ((0, 3), (3, 3), (3, 8), (8, 12))
    ]
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key", 2)
    ]
    assert sum(keys_per_batch, []) == keys and len(keys_per_batch) > 2
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
