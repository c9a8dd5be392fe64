import random

import numpy as np
import pytest

from loupe.errors import SizeLimitError
from loupe.llm.decontamination import build_indexes, find_contamination
from tests.helpers import table
from tests.llm.corpus import create_documents_df, apply_random_edits, generate_text


def fewest_edits(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using full dynamic programming."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return int(costs.min())


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
def test_index_search_matches_brute_force_edit_distance(error_rate):
    rng = random.Random(7)
    items = [
        (n, "".join(rng.choices("abc", k=rng.choice((4, 12, 30, 60, 90)))))
        for n in range(25)
    ]
    items.append((25, "ab" * 20))
    noise = [
        "".join(rng.choices("abc", k=rng.choice((0, 0, 5, 80)))) for _ in range(241)
    ]
    variants = [
        apply_random_edits(text, rng.randint(0, len(text) // 4), n)
        for n, (_, text) in enumerate(items * 6)
    ]
    texts = [noise[n] + variant + noise[n + 1] for n, variant in enumerate(variants)]
    actual = {}
    for index in build_indexes(items, error_rate, 8):
        for row, item, edits in index.search(texts):
            actual[row, item] = min(edits, actual.get((row, item), edits))
    distances = {
        (row, n): fewest_edits(item, text)
        for row, text in enumerate(texts)
        for n, item in items
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= error_rate * len(items[pair[1]][1])
    }


@pytest.mark.parametrize("block_bytes", [2 << 20, 400])
def test_finds_fuzzy_matches_in_edge_case_rows_for_any_block_size(spark, block_bytes):
    first = generate_text(1, 30)
    second = generate_text(2, 40) + " süß"
    third = generate_text(3, 30)
    item_rows = [(1, first), (1, first), (2, second), (3, third), (4, None), (5, " ")]
    items_df = table(spark, "item_id long, text string", *item_rows)
    reformatted_text = (
        f"{generate_text(5, 30_000)} {second.replace(' ', '  \n').title()} {first}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, first),
        (3, first),
        (None, reformatted_text),
        (5, f"so {first[:50]}Q{first[51:]} end"),
    ]
    rows += [(6, third[:100]), (7, third[100:]), (8, generate_text(8, 300))]
    actual = find_contamination(
        create_documents_df(spark, rows, ["item_id", "leaks"]),
        items_df,
        block_bytes=block_bytes,
    ).collect()
    assert len(actual) == len(rows) and all(
        row.contaminated == bool(row.leaks) for row in actual
    )
    assert {row.doc_id: row.leaks for row in actual if row.leaks} == {
        3: [(1, 0)],
        None: [(1, 0), (2, 0)],
        5: [(1, 1)],
    }


def test_handles_empty_inputs_and_rejects_oversized_items(spark):
    empty_items_df, items_df = (
        table(spark, "item_id long, text string", *rows)
        for rows in ([], [(1, "some question")])
    )
    assert (
        not find_contamination(
            create_documents_df(spark, [(1, "some text")]), empty_items_df
        )
        .first()
        .contaminated
    )
    assert find_contamination(create_documents_df(spark, []), items_df).collect() == []
    with pytest.raises(SizeLimitError):
        find_contamination(create_documents_df(spark, []), items_df, block_bytes=5)
