import math

import numpy as np
import pandas as pd
import pytest

from loupe.ml import load_model
from loupe.plans import biopsies
from tests import brute_force
from tests.helpers import (
    SQL_FILES,
    read_report,
    read_summary,
    run_jobs,
    run_sql_to_pandas,
    read_job_sql,
)


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    jobs = [job for job in biopsies.__all__ if job not in SQL_FILES]
    return run_jobs(spark, jobs, data_dir, tmp_path_factory.mktemp("out"))


@pytest.fixture(scope="module")
def cases(data_dir):
    query = f"FROM biopsies JOIN ({read_job_sql('biopsy_ratio_features')}) USING (biopsy_id)"
    return (
        run_sql_to_pandas(data_dir, query)
        .dropna()
        .drop(columns="diagnosis_label")
        .set_index("biopsy_id")
    )


@pytest.mark.parametrize(
    "job", ["biopsy_diagnosis", "biopsy_forest_model", "biopsy_kernel_svm"]
)
def test_classifiers_are_accurate_on_stratified_test_split(run, cases, job):
    scored = run(job).frame
    test = scored[scored["split"] == "test"]
    assert sorted(scored["biopsy_id"]) == sorted(cases.index) and len(
        test
    ) == math.ceil(len(cases) / 5)
    assert test["diagnosis"].sum() == pytest.approx(
        len(test) * cases["diagnosis"].mean(), abs=1
    )
    assert brute_force.f1(test["diagnosis"], test["predicted"]) > 0.9
    assert brute_force.auc(test["diagnosis"], test["p_benign"]) > 0.95
    assert ((test["diagnosis"] - test["p_benign"]) ** 2).mean() < 0.08


def test_diagnosis_summary_matches_returned_predictions(run, cases):
    scored = run("biopsy_diagnosis").frame
    output_dir = run("biopsy_diagnosis").output
    summary = read_summary(output_dir / "summary")
    test = scored[scored["split"] == "test"]
    cv_means = {
        name: np.mean(candidate["folds"])
        for name, candidate in summary["candidates"].items()
    }
    assert set(scored["model"]) == {summary["winner"]} and cv_means[
        summary["winner"]
    ] == max(cv_means.values())
    assert summary["test_metrics"]["roc_auc"] == pytest.approx(
        brute_force.auc(test["diagnosis"], test["p_benign"])
    )
    assert len(summary["selected_features"]) == summary["best"]["settings"]["keep"]
    quarantined_count = sum(entry["count"] for entry in summary["set_aside"])
    assert quarantined_count + len(cases) == len(
        pd.read_parquet(output_dir / "labelled")
    )
    assert read_report(output_dir / "confusion_matrix")["n"].sum() == len(test)
    assert len(read_report(output_dir / "classification_report")) == 5
    assert read_report(output_dir / "roc_curve")["tpr"].max() == 1


def test_logistic_coefficients_match_reference_fit(run, cases):
    features = cases.drop(columns="diagnosis")
    y = cases["diagnosis"].to_numpy()
    selected = features.iloc[:, brute_force.select_k_best(features.to_numpy(), y, 15)]
    expected = dict(
        zip(
            [*selected, "intercept"],
            brute_force.logistic(brute_force.standardize(selected), y, 1.0),
        )
    )
    actual = run("biopsy_logistic_model").frame
    assert dict(zip(actual["term"], actual["coefficient"])) == pytest.approx(
        expected, abs=1e-5
    )
    assert (
        actual.dropna()
        .sort_values("weight_rank")["coefficient"]
        .abs()
        .is_monotonic_decreasing
    )


def test_model_comparison_uses_same_stratified_folds(run, cases):
    folds = (
        run("biopsy_model_comparison")
        .frame.eval("benign = tp + fn")
        .eval("size = tp + fp + fn + tn")
    )
    assert (
        len(folds[["fold", "benign", "size"]].drop_duplicates()) == 5
        and np.ptp(folds["benign"]) <= 1
    )
    for _, group in folds.groupby("model"):
        assert group["size"].sum() == len(cases) and group["f1"].mean() > 0.92
        assert group[["mean_f1", "std_f1"]].iloc[0].tolist() == pytest.approx(
            [group["f1"].mean(), group["f1"].std(ddof=0)]
        )
    assert folds[folds["is_best"]]["mean_f1"].tolist() == [folds["mean_f1"].max()] * 5


def test_grid_search_scores_are_close_to_full_data_fit(run, cases):
    x = brute_force.standardize(cases.drop(columns="diagnosis"))
    y = cases["diagnosis"].to_numpy()
    for candidate in run("biopsy_grid_search").frame.itertuples():
        selected = x[:, brute_force.select_k_best(x, y, candidate.k)]
        *weights, intercept = brute_force.logistic(selected, y, candidate.c)
        assert candidate.mean_f1 == pytest.approx(
            brute_force.f1(y, selected @ weights + intercept > 0), abs=0.015
        )


def test_splits_and_folds_cover_all_labelled_biopsies(run, data_dir):
    labelled_ids = run_sql_to_pandas(
        data_dir, "SELECT biopsy_id FROM biopsies WHERE diagnosis IN (0, 1)"
    )["biopsy_id"]
    split = run("biopsy_stratified_split").frame
    folds = run("biopsy_stratified_folds").frame
    assert (
        sorted(split["biopsy_id"]) == sorted(folds["biopsy_id"]) == sorted(labelled_ids)
    )
    assert (split["split"] == "test").sum() == math.ceil(len(labelled_ids) / 5)
    assert (
        np.ptp(
            pd.crosstab(folds["fold"], folds["diagnosis"], margins=True).to_numpy()[:5],
            axis=0,
        ).max()
        <= 1
    )
