"""Tests for the corpus jobs and pipeline on the sample tables."""

import hashlib
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from loupe.__main__ import build_parser
from loupe.llm import jobs, sql
from loupe.llm.__main__ import JOBS
from tests.helpers import assert_same_table, run_sql, table, to_pandas
from tests.llm import brute_force
from tests.llm.corpus import apply_random_edits, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def run(spark, data_dir):
    """Return a function that runs a job and joins its output to the documents and their labels."""
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").merge(
        pd.read_parquet(f"{data_dir}/labels.parquet"), "left"
    )

    def run_and_join(job) -> pd.DataFrame:
        result = docs.merge(to_pandas(job(spark, data_dir)), validate="1:1")
        assert len(result) == len(docs)
        return result

    return run_and_join


def test_every_job_has_cli_command():
    parser = build_parser({job.__name__: job for job in JOBS})
    assert (
        len(JOBS) == 10
        and parser.parse_args(
            ["page_archive", "data", "--output-dir", "out"]
        ).output_dir
        == "out"
    )


def test_pii_digests_and_counts_match_brute_force(run):
    for row in run(jobs.document_personal_data).itertuples():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.find_standard_pii_spans(row.text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )


def test_page_archive_matches_reference_sql(spark, data_dir):
    assert_same_table(
        jobs.page_archive(spark, data_dir).toArrow(),
        run_sql(data_dir, sql.PAGE_ARCHIVE),
    )


def test_contamination_detects_all_verbatim_benchmark_items(run, data_dir):
    result = run(jobs.document_contamination)
    items = pd.read_parquet(f"{data_dir}/benchmark.parquet").text
    has_item = result.text.map(lambda text: any(item in text for item in items))
    assert (
        has_item.any()
        and (result.fewest_edits[has_item] == 0).all()
        and result.contaminated[~has_item].mean() < 0.005
    )


def test_quality_scores_on_held_out_labels(run):
    result = run(jobs.document_quality_scores)
    assert (
        result.held_out
        == result.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2)
    ).all()
    held_out = result[result.held_out & result.quality.notna()]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_quality_rules_keep_good_documents_and_reject_bad_ones(run):
    keep_rate = (
        run(jobs.document_quality_rules)
        .query("not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.1


def test_fingerprints_are_hexadecimal(run):
    result = run(jobs.document_simhash_groups)
    assert list(result.fingerprint) == [
        f"{brute_force.fingerprint(text):016x}" for text in result.text
    ]


def test_substring_dedup_matches_brute_force(run):
    result = run(jobs.document_substring_dedup)
    expected = brute_force.remove_duplicate_substrings(
        zip(result.doc_id, result.text), 400
    )
    for row in result.itertuples():
        kept_bytes, spans, n_bytes, n_removed = expected[row.doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (
            n_bytes,
            n_removed,
            len(spans),
        )
        assert row.kept_sha256 == hashlib.sha256(kept_bytes).hexdigest()


def test_substring_dedup_returns_remaining_text(spark, tmp_path):
    # The texts are synthetic. The two accented letters share their first UTF-8 byte, so that byte is removed too.
    passage = generate_text(1, 200)
    unique_text = generate_text(2, 200)
    texts = [f"A{passage}é1", f"B{passage}è2", unique_text, None]
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts)]
    table(spark, SCHEMA, *rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = to_pandas(jobs.document_substring_dedup(spark, str(tmp_path)), "doc_id")
    assert result.kept_text.tolist() == ["A\ufffd1", "B\ufffd2", unique_text, ""]
    assert result.kept_sha256[0] == hashlib.sha256(b"A\xa91").hexdigest()


def test_detects_license_notices(run):
    result = run(jobs.document_licenses)
    has_mit_notice = result.text.str.contains(r"(?m)^Released under the MIT License\.$")
    assert (
        has_mit_notice.any()
        and result.licenses[has_mit_notice].str.contains("MIT").all()
    )
    assert result.license[~result.text.str.contains("(?i)licen|rights")].isna().all()


def test_source_mix_includes_every_source(run):
    result = run(jobs.document_source_mix)
    assert result.groupby("source").selected.mean().min() > 0.5
    assert result.groupby("source").target_share.first().sum() == pytest.approx(1)


def test_pipeline_applies_every_stage_to_edge_case_rows(spark, tmp_path):
    item = generate_text(500, 30)
    long_text = generate_text(600, 20_000)
    texts = {
        n: f"{generate_text(n, 80)}\n{apply_random_edits(generate_text(400, 60), 1, n)}"
        for n in range(30)
    }
    texts |= {40: None, 41: "", 42: generate_text(42, 90).upper().replace(" ", "!! ")}
    texts |= {43: texts[3], 44: f"{generate_text(44, 50)} {item}"}
    texts |= {
        45: long_text,
        46: long_text.replace(" ", "  "),
        None: generate_text(47, 80),
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs = table(spark, SCHEMA, *rows, rows[5]).selectExpr(
        "*", "'extra' AS kept", "'extra' AS rest", "'extra' AS slot"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(
        spark, "doc_id long, quality int", *((n, 1) for n in (*range(20), 45, 46))
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, "item_id long, text string", (1, item)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*docs.columns, "mix_slot", "mix_offset"]
    result = mix.collect()
    expected = {n: generate_text(n, 80) for n in range(30)} | {
        doc_id: texts[doc_id] for doc_id in (0, 45, None)
    }
    assert (
        len(result) == len(expected)
        and {row.doc_id: row.text for row in result} == expected
    )
    assert all(
        row.n_chars == len(row.text) and row.kept == row.rest == row.slot == "extra"
        for row in result
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, tiny_dir, stage):
    empty_df = table(spark, SCHEMA)
    result = stage(spark, empty_df, tiny_dir)
    assert result.dtypes[:5] == empty_df.dtypes and result.collect() == []
