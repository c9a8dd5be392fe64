import random

import numpy as np
import pytest

from loupe.llm.simhash import drop_near_duplicates, hamming_links, simhash_components
from tests.helpers import table
from tests.llm import brute_force
from tests.llm.corpus import (
    connected_components,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

ROWS = [
    (100 - n, apply_random_edits(generate_text(n % 3, 400), n % 4, n))
    for n in range(40)
]
ROWS += [
    (1, None),
    (2, ""),
    (3, " \t"),
    (4, "One"),
    (5, "oNE\n"),
    (6, "É two"),
    (7, "é two"),
    (8, "a b c d"),
]
ROWS += [(9, generate_text(9, 70_000)), (10, "no break here"), ROWS[0], ROWS[39]]


@pytest.fixture(scope="module")
def expected():
    fingerprints = {doc_id: brute_force.fingerprint(text) for doc_id, text in ROWS}
    components = connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert any(
        len({fingerprints[doc_id] for doc_id in component}) > 1
        for component in components.values()
    )
    return {
        doc_id: (fingerprints[doc_id], min(components[doc_id]))
        for doc_id in fingerprints
    }


def test_matches_brute_force_on_edge_case_rows(spark, expected):
    result = simhash_components(
        create_documents_df(
            spark, [*ROWS, (None, "ONE")], clashing=["root", "fingerprint"]
        )
    ).collect()
    assert len(result) == len(ROWS) + 1 and {row.root for row in result} == {"extra"}
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in result
    } == {**expected, None: expected[4]}


def test_dedup_keeps_one_row_per_component(spark, expected):
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, ROWS, clashing=["first"])
    )
    assert deduped_df.columns == ["doc_id", "text", "first"]
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {component_id for _, component_id in expected.values()}
    )


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_tiling_preserves_components_in_dense_clusters(spark, radius):
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 5)))
        for _ in range(600)
    )
    fingerprints = (
        np.array(list({rng.choice(centers) ^ mask for mask in flip_masks}), np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges = {
        frozenset(edge)
        for edge in hamming_links(
            table(spark, "fingerprint long", *fingerprints), radius, 40
        ).collect()
    }
    expected = connected_components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius
    )
    assert connected_components(fingerprints, lambda a, b: {a, b} in edges) == expected


def test_handles_empty_input(spark):
    assert simhash_components(create_documents_df(spark, [])).collect() == []
