from functools import cache
from pathlib import Path

import pytest

from loupe.llm import line_dedup
from loupe.llm.line_dedup import LineSimilarity, dedup_lines
from tests.llm.corpus import (
    connected_components,
    create_documents_df,
    apply_random_edits,
    generate_text,
)


@cache
def shingles(line: str) -> set[str]:
    return {line[i : i + 5] for i in range(len(line) - 4)} or {line}


def jaccard(a: str, b: str) -> float:
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def brute_force_line_dedup(rows) -> dict:
    lines_by_doc = {
        doc_id: (text or "").split("\n")
        for doc_id, text in sorted(rows, key=lambda row: row[0] or -1)
    }
    components = connected_components(
        {line for lines in lines_by_doc.values() for line in lines},
        lambda a, b: jaccard(a, b) >= 0.8,
    )
    seen, results = set(), {}
    for doc_id, lines in lines_by_doc.items():
        kept_lines = []
        for line in lines:
            if not line.strip() or line not in seen:
                kept_lines.append(line)
                seen |= components[line]
        results[doc_id] = (
            "\n".join(kept_lines),
            sum(bool(line.strip()) for line in lines),
            len(lines) - len(kept_lines),
        )
    return results


def test_matches_brute_force_on_edge_case_rows(spark):
    edit_chain = [generate_text(1, 40)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    variants = [
        apply_random_edits(generate_text(2, 40), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    first_lines = enumerate(edit_chain + variants)
    rows = [
        (200 - n, f"{line}\nthe footer of every page\n{generate_text(100 + n, 8)}")
        for n, line in first_lines
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, "ok\n\nok\nök\n"),
        (None, "ök"),
        rows[5],
        rows[5],
    ]
    rows += [
        (5, generate_text(3, 20_000)),
        (6, apply_random_edits(generate_text(3, 20_000), 30, 0)),
        (7, "ha " * 20),
        (8, "ha " * 900),
    ]
    docs = create_documents_df(
        spark, rows, clashing=["node", "line", "document", "n_lines"]
    )
    result = dedup_lines(
        docs, similarity=LineSimilarity(bands=16, rows=2, tile=8)
    ).collect()
    expected = brute_force_line_dedup(rows)
    assert len(result) == len(rows) and {
        (row.node, row.line, row.document) for row in result
    } == {("extra",) * 3}
    assert [
        row.doc_id
        for row in result
        if (row.kept_text, row.n_lines, row.n_removed) != expected[row.doc_id]
    ] == []


def test_default_bands_have_high_recall_near_threshold_and_no_false_positives(spark):
    pairs = [
        (
            line := generate_text(seed, 8 * (1 + seed % 3)),
            apply_random_edits(line, 1 + seed % 3, seed),
        )
        for seed in range(1500)
    ]
    docs = create_documents_df(spark, enumerate(map("\n".join, pairs)))
    removed_by_doc = dict(dedup_lines(docs).select("doc_id", "n_removed").collect())
    removed_above = [
        removed_by_doc[n]
        for n, pair in enumerate(pairs)
        if 0.8 <= jaccard(*pair) < 0.85
    ]
    removed_below = [
        removed_by_doc[n] for n, pair in enumerate(pairs) if jaccard(*pair) < 0.8
    ]
    assert len(removed_above) > 300 and sum(removed_above) / len(removed_above) > 0.98
    assert removed_below and not any(removed_below)


def test_removes_short_line_with_one_middle_character_changed(spark):
    lines = [
        generate_text(seed, 30)[:length] for seed, length in enumerate(range(60, 99, 2))
    ]
    docs = create_documents_df(
        spark, enumerate(f"{line}\n{line[:30]}Q{line[31:]}" for line in lines)
    )
    assert dict(dedup_lines(docs).select("doc_id", "kept_text").collect()) == dict(
        enumerate(lines)
    )


def test_exact_jaccard_is_computed_only_for_similar_pairs(spark, monkeypatch):
    pair_counts = []
    original_verified = line_dedup._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    lines = [
        f"{generate_text(0, 30)} {generate_text(seed, 12)}" for seed in range(1, 60)
    ]
    # Sharing 40 of 50 shingles is exactly at the Jaccard threshold; 39 is below it.
    letters = "".join(map(chr, range(0x400, 0x480)))
    lines += [letters[:54], letters[:44], letters[-54:], letters[-43:]]
    result = dedup_lines(create_documents_df(spark, enumerate(lines))).collect()
    assert {
        row.doc_id: (row.kept_text, row.n_lines, row.n_removed) for row in result
    } == brute_force_line_dedup(enumerate(lines))
    assert sum(row.n_removed for row in result) == 1 and sum(pair_counts) <= 3


def find_single_bucket_roots(
    spark, lines: list[str], similarity: LineSimilarity
) -> dict:
    """Cluster the lines in a single bucket with the first line as pivot and return a node-to-root mapping."""
    lines_df = create_documents_df(spark, enumerate(lines)).toDF("node", "line")
    members = lines_df.selectExpr(
        "0L AS bucket", "node", f"{len(lines)}L AS size", "0L AS pivot"
    )
    return dict(
        line_dedup._cluster_lines(members, lines_df, similarity)
        .select("node", "root")
        .collect()
    )


def test_near_duplicates_not_matching_pivot_avoid_pairwise_expansion(
    spark, monkeypatch
):
    row_counts = []
    original_stored = line_dedup.stored

    def spy_stored(df, name):
        result = original_stored(df, name)
        row_counts.append(result.count())
        return result

    monkeypatch.setattr(line_dedup, "stored", spy_stored)
    lines = [generate_text(0, 40), *(f"{generate_text(1, 40)} {n}" for n in range(150))]
    assert find_single_bucket_roots(spark, lines, LineSimilarity()) == dict.fromkeys(
        range(2, len(lines)), 1
    )
    assert max(row_counts) <= len(lines)


@pytest.mark.parametrize("tile", [5, 2048])
def test_tiling_preserves_components_and_skips_shingling_dissimilar_lines(
    spark, monkeypatch, tile
):
    shingled_nodes = set()
    original_spanning_links = line_dedup._spanning_links

    def spy_spanning_links(members, similarity):
        shingled_nodes.update(row.node for row in members.select("node").collect())
        return original_spanning_links(members, similarity)

    monkeypatch.setattr(line_dedup, "_spanning_links", spy_spanning_links)
    dissimilar = [
        f"{generate_text(0, 30)} {generate_text(seed, 20)}" for seed in range(1, 11)
    ]
    chain = [generate_text(20, 200)[start : start + 200] for start in range(0, 450, 15)]
    variants = [
        apply_random_edits(generate_text(21 + seed % 2, 120), 6 + seed % 13, seed)
        for seed in range(40)
    ]
    # Sharing 40 of 50 shingles is exactly at the Jaccard threshold; 39 is below it.
    letters = "".join(map(chr, range(0x400, 0x480)))
    lines = [
        *dissimilar,
        *chain[::2],
        *variants,
        *chain[1::2],
        letters[:54],
        letters[:44],
        letters[-54:],
        letters[-43:],
    ]
    components = connected_components(
        range(len(lines)), lambda a, b: jaccard(lines[a], lines[b]) >= 0.8
    )
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert find_single_bucket_roots(spark, lines, LineSimilarity(tile=tile)) == expected
    assert min(shingled_nodes) == len(dissimilar)


def test_signatures_are_not_shuffled(spark):
    lines_df = create_documents_df(
        spark, enumerate(generate_text(seed, 9) for seed in range(20))
    ).toDF("node", "line")
    plan = (
        line_dedup._band_buckets(lines_df, LineSimilarity())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    after_shuffle, _, before_shuffle = plan.partition("Exchange")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle


def test_cleans_up_only_its_own_band_checkpoint(spark):
    unrelated_dir = Path(spark.conf.get("spark.checkpoint.dir"), "line-bands-other")
    unrelated_dir.mkdir()
    assert (
        dedup_lines(create_documents_df(spark, [(1, "one line\none line")]))
        .first()
        .n_removed
        == 1
    )
    assert list(unrelated_dir.parent.glob("line-bands-*")) == [unrelated_dir]


def test_handles_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
