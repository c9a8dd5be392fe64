import random

import numpy as np
import pytest

from loupe.llm.substring_dedup import dedup_substrings
from loupe.llm.suffix_sort import SuffixSorter
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, apply_random_edits, generate_text


@pytest.mark.parametrize("depth", [64, 75, 128, 400])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = random.Random(depth)
    passage = bytes(rng.choices(b"ab\x00\xff", k=700))
    text = b"".join(
        passage[rng.randrange(200) :].replace(passage[300 + n * 9 :][:9], b"x", 1)
        for n in range(9)
    )
    text += b"a" * 500 + b"abc" * 200 + passage
    suffixes = np.arange(len(text) - depth + 1)
    buckets = list(SuffixSorter(text, depth).buckets(suffixes, size=500))
    suffix_array, is_group_start = map(np.concatenate, zip(*buckets))
    windows = [text[start : start + depth] for start in suffix_array]
    assert (
        len(buckets) > 5
        and sorted(suffix_array) == list(suffixes)
        and windows == sorted(windows)
    )
    assert list(is_group_start) == [
        current != previous for current, previous in zip(windows, [None, *windows])
    ]


@pytest.mark.parametrize(("length", "bucket_bytes"), [(400, 2 << 20), (70, 1500)])
def test_matches_brute_force_on_edge_case_rows(spark, length, bucket_bytes):
    passage = generate_text(1, 150)
    full_text = generate_text(2, 200)
    rows = [
        (
            10 + n,
            f"{generate_text(100 + n, n)} {apply_random_edits(passage, n % 2, n)}é{generate_text(200 + n, 70)}",
        )
        for n in range(40)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "short"),
        (None, f"{generate_text(3, 90)} | {generate_text(3, 90)}"),
        (4, generate_text(4, 90)),
    ]
    rows += [
        (4, generate_text(4, 90)),
        (5, "z" * length),
        (6, "y" * (length + 1)),
        (7, "日本" * 3000),
        (8, generate_text(8, 30_000)),
    ]
    rows += [
        (60, full_text),
        (61, full_text[: length - 1]),
        (62, full_text[length - 1 :][: length - 1]),
        (63, full_text[-length:]),
    ]
    rows += [
        (70, generate_text(7, 100)),
        (71, generate_text(7, 100)),
        (72, f"ä{generate_text(9, 80)}ö"),
        (73, f"Ĥ{generate_text(9, 80)}ü"),
        rows[3],
    ]
    docs = create_documents_df(spark, rows, clashing=["owner", "data", "n_bytes"])
    result = dedup_substrings(docs, length=length, bucket_bytes=bucket_bytes).collect()
    expected = brute_force.remove_duplicate_substrings(rows, length)
    assert len(result) == len(rows) and {(row.owner, row.data) for row in result} == {
        ("extra", "extra")
    }
    for row in result:
        assert (
            row.kept_bytes,
            row.removed_spans,
            row.n_bytes,
            row.n_removed,
        ) == expected[row.doc_id], row.doc_id


def test_handles_empty_input(spark):
    assert dedup_substrings(create_documents_df(spark, [])).collect() == []
