import math
import re
from collections import Counter

import pytest

from loupe.llm.quality_rules import COUNT_COLUMNS, QualityRules, apply_quality_rules
from tests.llm.corpus import create_documents_df, generate_text


def brute_force_counts(text: str) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_duplicate_lines,
        len(repeated_positions),
    ]


def trigrams(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + 3] for i in range(len(data) - 2)]


def test_counts_scores_and_filter_flags_on_edge_case_rows(spark):
    clean_rows = [(n, generate_text(n, 120)) for n in range(40)]
    noisy_rows = [
        (50, generate_text(50, 90).upper().replace(" ", "!! ")),
        (51, generate_text(51, 90).replace(" ", "#*$ | ")),
    ]
    base_failed_rows = [
        (60, None),
        (61, ""),
        (62, generate_text(62, 19)),
        (63, "a b 😀\x0b<é>\n \n \nx\r\nx\nx\r"),
        (64, "ba re " * 40),
    ]
    boundary_rows = [
        (70, generate_text(70, 20)),
        (71, f"{generate_text(1, 15)} {generate_text(71, 70)} {generate_text(1, 15)}"),
        (None, generate_text(72, 30_000)),
    ]
    rows = [*clean_rows, *noisy_rows, *base_failed_rows, *boundary_rows, clean_rows[0]]
    docs = create_documents_df(spark, rows, ["bucket", "kept"])
    result = apply_quality_rules(
        docs, create_documents_df(spark, clean_rows[:30]), rules=QualityRules(bits=22)
    ).collect()
    target_counts, raw_counts = (
        Counter(gram for _, text in corpus for gram in trigrams(text))
        for corpus in (clean_rows[:30], rows)
    )
    log_ratios = {
        gram: math.log(
            0.95 * target_counts[gram] / target_counts.total() * raw_counts.total() / n
            + 0.05
        )
        for gram, n in raw_counts.items()
    }
    assert len(result) == len(rows)
    for row in result:
        grams = trigrams(row.text)
        assert [row[name] for name in COUNT_COLUMNS] == brute_force_counts(
            row.text or ""
        )
        assert row.log_ratio == pytest.approx(
            sum(map(log_ratios.get, grams)) / max(len(grams), 1), abs=0.01
        )
    assert {row.doc_id for row in result if row.base_failed} == set(
        dict(base_failed_rows)
    )
    assert {row.doc_id for row in result if not row.kept} == set(
        dict(base_failed_rows + noisy_rows)
    )


def test_falls_back_to_count_rules_without_trusted_text(spark):
    empty_df = create_documents_df(spark, [])
    (row,) = apply_quality_rules(
        create_documents_df(spark, [(1, generate_text(1, 30))]), empty_df
    ).collect()
    assert row.kept and row.log_ratio == 0
    assert apply_quality_rules(empty_df, empty_df).collect() == []
