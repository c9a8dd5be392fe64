from functools import partial

import numpy as np
import pandas as pd
import pytest

from loupe.plans import shoppers
from loupe.plans.shoppers.records import FEATURES
from tests import brute_force
from tests.helpers import (
    SQL_FILES,
    read_report,
    read_summary,
    run_jobs,
    run_sql_to_pandas,
)

# Silhouette scores are estimated from cluster summaries regardless of table size, so allow a small tolerance.
approx_estimate = partial(pytest.approx, abs=0.003)


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run(spark, folder, tmp_path_factory):
    jobs = [
        "stream_segment_assignment",
        *(job for job in shoppers.__all__ if job not in SQL_FILES),
    ]
    return run_jobs(spark, jobs, folder, tmp_path_factory.mktemp("out"))


@pytest.fixture(scope="module")
def complete(folder):
    query = "FROM shoppers WHERE isfinite(age + annual_income_k + spending_score)"
    return run_sql_to_pandas(folder, query).set_index("shopper_id")


@pytest.fixture(scope="module")
def x(complete):
    return brute_force.standardize(complete[list(FEATURES)])


def test_segmentation_converges_to_low_inertia_and_writes_reports(run, complete, x):
    actual = (
        run("shopper_segmentation").frame.set_index("shopper_id").loc[complete.index]
    )
    labels = actual["cluster"].to_numpy()
    output_dir = run("shopper_segmentation").output
    assert brute_force.inertia(x, labels) <= 1.02 * brute_force.best_kmeans_inertia(
        x, 5, 30
    )
    assert (
        brute_force.distances(x, brute_force.cluster_means(x, labels)).argmin(axis=1)
        == labels
    ).mean() >= 0.99
    np.testing.assert_allclose(
        actual[["pc1", "pc2"]], x @ brute_force.principal_axes(x)[0].T, atol=1e-8
    )
    assert read_summary(output_dir / "validity")["silhouette"] == approx_estimate(
        brute_force.silhouettes(x, labels).mean()
    )
    profiles = read_report(output_dir / "cluster_profiles")
    assert (
        profiles.groupby("cluster")["n"].max().tolist() == np.bincount(labels).tolist()
    )
    assert len(read_report(output_dir / "k_sweep")) == 9 and read_report(
        output_dir / "ward_merges"
    )["size"].max() == len(x)


def test_k_sweep_metrics_match_reported_centroids(run, x):
    sweep = run("shopper_k_sweep").frame
    assert sweep["k"].tolist() == list(range(2, 11)) and sweep["chosen"].sum() == 1
    for row in sweep.itertuples():
        centroids = row.centres.reshape(row.k, 3)
        min_distances = brute_force.distances(x, centroids).min(axis=1)
        labels = brute_force.distances(x, centroids).argmin(axis=1)
        scatter = np.bincount(labels, min_distances) / np.bincount(labels)
        ratios = (scatter + scatter[:, None]) / (
            brute_force.distances(centroids, centroids) + np.diag([np.inf] * row.k)
        )
        assert (row.inertia, row.davies_bouldin) == pytest.approx(
            ((min_distances**2).sum(), ratios.max(axis=1).mean())
        )
        assert row.silhouette == approx_estimate(
            brute_force.silhouettes(x, labels).mean()
        )
        assert row.inertia <= 1.05 * brute_force.best_kmeans_inertia(x, row.k, 25)


def test_ward_hierarchy_merges_closest_pair_at_each_level(run, complete, x):
    assignments = run("shopper_ward_hierarchy").frame
    labels_by_k = assignments.pivot(
        index="shopper_id", columns="k", values="cluster"
    ).loc[complete.index]
    for k in range(10, 2, -1):
        assert set(labels_by_k[k]) == set(range(k))
        assert brute_force.is_same_partition(
            brute_force.ward_step(x, labels_by_k[k].to_numpy())[1], labels_by_k[k - 1]
        )
    for k in (10, 5):
        assert brute_force.inertia(
            x, labels_by_k[k].to_numpy()
        ) <= 1.25 * brute_force.best_kmeans_inertia(x, k, 25)


def test_ward_cut_approximates_exact_cut(run, complete, x):
    actual = run("shopper_ward_cut").frame.set_index("shopper_id").loc[complete.index]
    labels = actual["cluster"].to_numpy()
    exact_labels = brute_force.ward_cut(x, 7.0)
    assert set(actual["k"]) == {labels.max() + 1} and labels.max() == pytest.approx(
        exact_labels.max(), rel=0.25
    )
    assert brute_force.ward_step(x, labels)[0] > 7.0
    assert brute_force.inertia(x, labels) <= 1.15 * brute_force.inertia(x, exact_labels)


def test_tier_silhouettes_approximate_exact_scores(run, complete):
    tiered = complete.dropna(subset="card_tier")
    exact_scores = pd.Series(
        brute_force.silhouettes(
            brute_force.standardize(tiered[list(FEATURES)]), tiered["card_tier"]
        ),
        tiered.index,
    )
    actual = run("shopper_tier_silhouette").frame.set_index("card_tier")
    assert actual["silhouette"].to_dict() == approx_estimate(
        exact_scores.groupby(tiered["card_tier"]).mean().to_dict()
    )
    assert actual["overall_silhouette"].to_numpy() == approx_estimate(
        exact_scores.mean()
    )


def test_stream_assigns_segments_ordered_by_mean_age(run, folder, complete, x):
    assigned = run("stream_segment_assignment").frame.set_index("shopper_id")
    assert sorted(assigned.index) == sorted(
        run_sql_to_pandas(folder, "FROM shoppers")["shopper_id"]
    )
    assert assigned.drop(complete.index).isna().all(axis=None)
    assert complete["age"].groupby(assigned["segment"]).mean().is_monotonic_increasing
    assert (
        assigned["distance"][complete.index].to_numpy() ** 2
    ).sum() <= 1.02 * brute_force.best_kmeans_inertia(x, 5, 30)
