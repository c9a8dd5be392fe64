"""Every job with a SQL equivalent must match its DuckDB reference query and preserve its schema on empty input."""

import re

import pandas as pd
import pyarrow as pa
import pytest

from loupe.catalog import JOBS
from loupe.errors import DataQualityError
from tests.helpers import (
    SQL_FILES,
    assert_same_table,
    read_report,
    read_summary,
    run_jobs,
    run_sql,
    run_sql_to_pandas,
    read_job_sql,
)


@pytest.fixture(scope="module")
def inner_plans() -> list[str]:
    """Collect the physical plan of every DataFrame that is checkpointed or written by the ``usual`` fixture's jobs."""
    return []


@pytest.fixture(scope="module")
def usual(spark, data_dir, inner_plans, tmp_path_factory):
    def with_plan_capture(method):
        def wrapper(df):
            inner_plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return method(df)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        return run_jobs(spark, SQL_FILES, data_dir, tmp_path_factory.mktemp("usual"))


@pytest.fixture(scope="module")
def odd(spark, configured, odd_dir, tmp_path_factory):
    with configured():
        return run_jobs(spark, SQL_FILES, odd_dir, tmp_path_factory.mktemp("odd"))


@pytest.mark.parametrize("job", SQL_FILES)
def test_job_matches_reference_sql(usual, data_dir, job):
    assert_same_table(usual(job).result, run_sql(data_dir, read_job_sql(job)))


@pytest.mark.parametrize("job", SQL_FILES)
def test_job_matches_reference_sql_on_skewed_edge_case_data(odd, odd_dir, job):
    assert_same_table(odd(job).result, run_sql(odd_dir, read_job_sql(job)))


def test_plans_have_no_cross_joins_or_row_wise_python_udfs(usual, odd, inner_plans):
    banned_operators = re.compile(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    )
    assert [
        job
        for job in SQL_FILES
        for get_run in (usual, odd)
        if banned_operators.search(get_run(job).plan)
    ] == []
    assert (
        len(inner_plans) > 100
        and list(filter(banned_operators.search, inner_plans)) == []
    )


def test_penguin_explore_writes_all_reports(usual, data_dir):
    reports = {
        folder.name: read_report(folder)
        for folder in usual("penguin_explore").output.iterdir()
    }
    overview = usual("penguin_explore").frame
    record_ids = run_sql_to_pandas(
        data_dir, "SELECT record_id FROM penguins ORDER BY 1"
    )["record_id"]
    assert len(reports) == 17 and all(len(report) for report in reports.values())
    assert len(reports["quarantine"]) + overview["records"].sum() == len(record_ids)
    assert reports["first_records"]["record_id"].tolist() == record_ids[:5].tolist()
    assert len(reports["histograms"]) == 4 * 18
    flagged = reports["flagged_records"]
    assert len(flagged) == overview["flagged"].sum()
    assert (
        record_ids[flagged["source_row"] - 1].tolist() == flagged["record_id"].tolist()
    )


@pytest.mark.parametrize(
    "job, accepted",
    [("vehicle_text_ingest", "vehicles"), ("penguin_csv_ingest", "records")],
)
def test_every_line_is_either_accepted_or_quarantined(usual, job, accepted):
    lines = usual(job).frame
    output_dir = usual(job).output
    for name, mask in [
        (accepted, lines["status"] == "ok"),
        ("quarantine", lines["status"] != "ok"),
    ]:
        assert sorted(pd.read_parquet(output_dir / name)["line_id"]) == sorted(
            lines["line_id"][mask]
        )


def test_nested_audit_json_matches_returned_counts(usual):
    nested = read_summary(usual("vehicle_audit_summary").output / "audit")
    flattened = {
        (field, measure, n)
        for field, counts in nested.items()
        for measure, n in counts.items()
    }
    assert flattened == set(
        usual("vehicle_audit_summary").frame.itertuples(index=False, name=None)
    )


@pytest.mark.parametrize(
    "job, failure",
    [
        ("vehicle_text_ingest", "bad_shape"),
        ("vehicle_prepare", "duplicate"),
        ("penguin_explore", "species"),
    ],
)
def test_strict_mode_raises_before_writing(spark, odd_dir, tmp_path, job, failure):
    with pytest.raises(DataQualityError, match=failure):
        JOBS[job](spark, odd_dir, str(tmp_path), strict=True)
    assert list(tmp_path.iterdir()) == []


def test_strict_mode_raises_on_remaining_missing_values(spark, odd_dir):
    with pytest.raises(DataQualityError, match="still missing"):
        JOBS["vehicle_remaining_gaps"](spark, odd_dir, strict=True)


@pytest.mark.parametrize("job", ["source_refresh", "stream_daily_quality"])
def test_rerun_with_same_output_dir_is_idempotent(spark, usual, data_dir, job):
    assert_same_table(
        JOBS[job](spark, data_dir, str(usual(job).output)).toArrow(), usual(job).result
    )
