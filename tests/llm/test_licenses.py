import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pytest

from loupe.llm.license_templates import TEMPLATES
from loupe.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.corpus import create_documents_df, generate_text


def tokenize_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


@cache
def best_dice(text: str) -> float:
    """Return the highest Dice coefficient between any passage and any template, without pruning."""
    sentence_ends = set(
        accumulate(
            len(tokenize_words(sentence))
            for sentence in re.split(r"\n|(?<=[.!?])\s", text)
        )
    )
    words, best_score = tokenize_words(text), 0.0
    for _, template_text in TEMPLATES:
        template = list(pairwise(tokenize_words(template_text)))
        for start in range(len(words)):
            unmatched = list(template)
            for size, bigram in enumerate(pairwise(words[start:]), 1):
                if bigram in unmatched:
                    unmatched.remove(bigram)
                if (
                    size >= len(template)
                    or bigram == template[-1]
                    or start + size + 1 in sentence_ends
                ):
                    best_score = max(
                        best_score,
                        2 * (len(template) - len(unmatched)) / (size + len(template)),
                    )
    return best_score


def test_matches_every_template_embedded_in_text():
    matcher = LicenseMatcher(TEMPLATES, 0.8)
    for name, template_text in TEMPLATES:
        assert matcher.match(
            f"{generate_text(1, 30)}. {template_text}\n{generate_text(2, 9)}".encode()
        ) == [(name, 1.0)]


def test_matches_every_template_embedded_in_longer_sentence():
    matcher = LicenseMatcher(TEMPLATES, 0.8)
    for name, template_text in TEMPLATES:
        assert matcher.match(
            f"{generate_text(1, 30)} {template_text.rstrip('.')} {generate_text(2, 30)}.".encode()
        ) == [(name, 1.0)]


# These notices are synthetic test data.
@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("Copyright 2020 Acme Inc, all rights reserved.", ["Proprietary"]),
        (
            "Code is released under the MIT License, the logo has all rights reserved by us.",
            ["MIT", "Proprietary"],
        ),
        ("This work is licensed under the Acme Evaluation License.", []),
        (
            "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 License.",
            [],
        ),
    ],
)
def test_matches_only_licenses_quoted_in_notice(notice, expected):
    assert LicenseMatcher(TEMPLATES, 0.8).match(notice.encode()) == [
        (name, 1.0) for name in expected
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_size_pruning_matches_brute_force(threshold):
    rng = random.Random(3)
    matcher = LicenseMatcher(TEMPLATES, threshold)
    for _, template_text in TEMPLATES[::2]:
        words = (
            word if rng.random() < 0.9 else rng.choice(("", "odd", "odd one"))
            for word in template_text.split()
        )
        noisy_notice = " ".join(words)
        text = f"{generate_text(1, 5)}.\n{noisy_notice} {generate_text(2, 2)}. {generate_text(3, 40)}"
        scores = [dice for _, dice in matcher.match(text.encode())]
        assert scores[:1] == [dice for dice in [best_dice(text)] if dice >= threshold]


def test_scan_handles_edge_case_rows(spark):
    dual_notice = "# RELEASED under\n# the “MIT” licence.\nAll rights reserved!"
    rows = [
        (1, None),
        (2, ""),
        (None, dual_notice),
        (4, "A license lay under the sofa."),
    ]
    rows += [(5, "Licensed under CC BY-NC 4.0")]
    rows += [
        rows[-1],
        (
            6,
            f"{generate_text(1, 50_000)}\nLicensed under the Apache License, Version 2.0.",
        ),
    ]
    result = scan_licenses(
        create_documents_df(spark, rows, ["dice", "license"])
    ).collect()
    assert len(result) == len(rows) and {row.dice for row in result} == {"extra"}
    license_by_doc = {row.doc_id: row.license for row in result if row.licenses}
    assert license_by_doc == {None: "MIT", 5: "CC-BY-NC-4.0", 6: "Apache-2.0"}
    assert [row.licenses for row in result if row.doc_id is None] == [
        [("MIT", 1.0), ("Proprietary", 1.0)]
    ]
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
