"""Tests for PII redaction. All addresses and numbers in this file are synthetic."""

import random
import re

import pytest

from loupe.errors import ModelError
from loupe.llm.pii import (
    fit_span_model,
    redact_personal_data,
    seed_examples,
    seed_model,
)
from tests.llm.brute_force import find_standard_pii_spans
from tests.llm.corpus import create_documents_df, generate_text


@pytest.fixture(scope="module")
def model(spark):
    return seed_model(spark)


def test_standard_spans_match_reference_regexes(spark, model):
    rng = random.Random(5)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "1.2.3.4",
        "0000255",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) 010",
        "99",
        "+",
    ]
    fragments += ["😀", "é", " ", "-", "\n", "x", "7"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for n in range(1500)
    ]
    for row in redact_personal_data(create_documents_df(spark, rows), model).collect():
        standard_spans = {
            (span.kind, span.start, span.end) for span in row.spans if span.standard
        }
        assert standard_spans == set(find_standard_pii_spans(row.text)), row.text
        redacted_offsets = {
            i for span in row.spans for i in range(span.start, span.end)
        }
        remaining_text = "".join(
            char for i, char in enumerate(row.text) if i not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", row.redacted) == remaining_text


def test_high_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = seed_examples(spark, 1500, seed=7).withColumnRenamed("spans", "truth")
    rows = redact_personal_data(held_out_df, model).collect()
    true_spans = {(row.doc_id, *span) for row in rows for span in row.truth}
    predicted = {
        (row.doc_id, span.kind, span.start, span.end): span.standard
        for row in rows
        for span in row.spans
    }
    model_spans = {span for span, is_standard in predicted.items() if not is_standard}
    assert (
        len(model_spans) > 300
        and len(model_spans & true_spans) / len(model_spans) > 0.95
    )
    assert len(true_spans & set(predicted)) / len(true_spans) > 0.95


def test_redaction_uses_context_and_handles_edge_case_rows(spark, model):
    cases = {
        "please call 5550109999 today": "please call [PHONE] today",
        "your order 5550109999 shipped": "your order 5550109999 shipped",
        "ask jo [at] example [dot] org or zoé.m@example.org.": "ask [EMAIL] or [EMAIL].",
        "on 2024-03-05 at 12:30:45": "on 2024-03-05 at 12:30:45",
        None: "",
        "": "",
    }
    for filler in (
        generate_text(1, 40_000),
        "a" * 200_000,
        "1 " * 30_000,
        "a." * 50_000,
    ):
        cases[f"{filler}, from 10.0.0.1"] = f"{filler}, from [IP]"
    rows = [
        *enumerate(cases),
        (None, "please call 5550109999 today"),
        (0, "please call 5550109999 today"),
    ]
    result = redact_personal_data(
        create_documents_df(spark, rows, ["span", "body", "spans"]), model
    ).collect()
    assert len(result) == len(rows) and {(row.span, row.body) for row in result} == {
        ("extra", "extra")
    }
    assert [
        row.redacted[-60:] for row in result if row.redacted != cases[row.text]
    ] == []


def test_redaction_plan_has_no_shuffle_or_python_udf(spark, model):
    redacted_df = redact_personal_data(
        spark.range(9).selectExpr("string(id) AS text"), model
    )
    assert not re.search(
        "Exchange|Python", redacted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_is_accepted_for_redaction_but_not_training(spark, model):
    assert redact_personal_data(create_documents_df(spark, []), model).collect() == []
    with pytest.raises(ModelError):
        fit_span_model(seed_examples(spark, 0))
