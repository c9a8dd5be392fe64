import numpy as np
import pandas as pd
import pytest

from loupe.errors import ModelError
from loupe.ml import clustering
from loupe.ml.clustering import NearestCentre, Points, silhouettes, validity
from tests import brute_force
from tests.helpers import (
    NAN,
    assert_same_rows,
    from_pandas,
    collect_sorted_rows,
    table,
    to_pandas,
)

FEATURE_COLS = ["x", "y.y"]


def make_blobs(sizes, seed=12) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    groups = np.repeat(np.arange(len(sizes)), sizes)
    pdf = pd.DataFrame(
        3 * rng.normal(size=(len(sizes), 2))[groups]
        + rng.normal(size=(len(groups), 2)),
        columns=FEATURE_COLS,
    )
    return pdf.assign(id=range(len(pdf)), group=groups)


def test_kmeans_matches_best_of_many_restarts_with_duplicates_and_outlier(spark):
    pdf = make_blobs([3000, 1500, 1000, 500])
    pdf.loc[:1999, FEATURE_COLS], pdf.loc[5999, FEATURE_COLS] = 1.0, [90.0, -70.0]
    x = brute_force.standardize(pdf[FEATURE_COLS])
    df = from_pandas(spark, pdf)
    with Points(df, "id", FEATURE_COLS) as points, Points(
        df.repartition(5), "id", FEATURE_COLS
    ) as repartitioned_points:
        results = clustering.kmeans(points, [2, 5])
        repartitioned_results = clustering.kmeans(repartitioned_points, [5])
    np.testing.assert_allclose(
        repartitioned_results[5].centres, results[5].centres, atol=1e-9
    )
    for k, clusters in results.items():
        assignments = to_pandas(
            NearestCentre(clusters.centres).transform(points.rows), "id"
        )
        assert (
            assignments["cluster"].tolist()
            == brute_force.distances(x, clusters.centres).argmin(axis=1).tolist()
        )
        assert clusters.inertia == pytest.approx((assignments["distance"] ** 2).sum())
        assert clusters.inertia <= 1.005 * brute_force.best_kmeans_inertia(x, k, 20)


def test_too_few_distinct_points_raises(spark):
    with Points(spark.range(50).selectExpr("id", "id % 3 AS x"), "id", ["x"]) as points:
        assert clustering.kmeans(points, [3])[3].inertia == pytest.approx(0)
        with pytest.raises(ModelError, match="distinct points"):
            clustering.kmeans(points, [4])
        with pytest.raises(ModelError, match="distinct points"):
            clustering.ward_hierarchy(points).cut(points.rows, [4])


def test_nearest_centre_breaks_ties_by_lowest_index_and_propagates_nulls(spark):
    df = table(spark, "features array<double>", [0.0, 0.0], [2.0, 0.0], [None, 0.0])
    assignments = NearestCentre([[-1.0, 0.0], [1.0, 0.0]]).transform(df).collect()
    assert [(row.cluster, row.distance) for row in assignments] == [
        (0, 1.0),
        (1, 1.0),
        (None, None),
    ]


def test_silhouette_is_exact_for_small_table(spark):
    pdf = make_blobs([60, 30, 2, 1])
    pdf.loc[:9, FEATURE_COLS] = 0.5
    exact_scores = pd.Series(
        brute_force.silhouettes(
            brute_force.standardize(pdf[FEATURE_COLS]), pdf["group"]
        )
    )
    expected = [
        (group, len(scores), scores.mean(), exact_scores.mean())
        for group, scores in exact_scores.groupby(pdf["group"].tolist())
    ]
    df = from_pandas(spark, pd.concat([pdf, pdf[:1].assign(id=-1, x=NAN)]))
    assert_same_rows(clustering.silhouette(df, FEATURE_COLS, "group", "id"), expected)
    assert collect_sorted_rows(
        clustering.silhouette(df.where("group = 1"), FEATURE_COLS, "group", "id")
    ) == [(1, 30, None, None)]


def test_approximate_silhouette_is_close_to_exact(spark):
    pdf = make_blobs([8000, 4000, 12])
    x = brute_force.standardize(pdf[FEATURE_COLS])
    df = from_pandas(spark, pdf)
    exact_scores = pd.Series(brute_force.silhouettes(x, pdf["group"]))
    result = to_pandas(clustering.silhouette(df, FEATURE_COLS, "group", "id"), "group")
    assert result["silhouette"].tolist() == pytest.approx(
        exact_scores.groupby(pdf["group"]).mean().tolist(), abs=0.02
    )
    assert result["overall_silhouette"][0] == pytest.approx(
        exact_scores.mean(), abs=0.01
    )
    with Points(df, "id", FEATURE_COLS) as points:
        sweep = clustering.k_sweep(points, [2, 3], restarts=2)
    labels = brute_force.distances(x, sweep.partitions[3].centres).argmin(axis=1)
    assert sweep.silhouettes[3] == pytest.approx(
        brute_force.silhouettes(x, labels).mean(), abs=0.01
    )


def test_blockwise_metrics_match_brute_force_for_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(silhouettes, "_CELLS_PER_BLOCK", 3000)
    monkeypatch.setattr(validity, "_CENTRES_PER_BLOCK", 3000)
    pdf = make_blobs([3] * 400 + [1] * 4600)
    x = brute_force.standardize(pdf[FEATURE_COLS])
    labels = pdf["group"].to_numpy()
    df = from_pandas(spark, pdf)
    exact_scores = pd.Series(brute_force.silhouettes(x, labels)).groupby(labels).mean()
    result = to_pandas(clustering.silhouette(df, FEATURE_COLS, "group", "id"), "group")
    np.testing.assert_allclose(result["silhouette"], exact_scores, atol=1e-6)
    means = brute_force.cluster_means(x, labels)
    scatter = np.bincount(
        labels, np.linalg.norm(x - means[labels], axis=1)
    ) / np.bincount(labels)
    ratios = (scatter + scatter[:, None]) / (
        brute_force.distances(means, means) + np.diag([np.inf] * 5000)
    )
    expected = (5800, 5000, brute_force.inertia(x, labels), ratios.max(axis=1).mean())
    assert clustering.cluster_validity(df, FEATURE_COLS, "group").first()[
        :4
    ] == pytest.approx(expected)


@pytest.mark.parametrize("tile_size", [40, 200, 1000])
def test_ward_cut_merges_all_pairs_within_height_for_any_tile_size(spark, tile_size):
    pdf = make_blobs([500, 300, 100]).round(2)
    x = brute_force.standardize(pdf[FEATURE_COLS])
    height = 0.4
    result = to_pandas(
        clustering.ward_cut(
            from_pandas(spark, pdf), "id", FEATURE_COLS, height, tile_size
        ),
        "id",
    )
    labels = result["cluster"].to_numpy()
    exact_labels = brute_force.ward_cut(x, height)
    assert set(labels) == set(range(result["k"][0])) and result["k"][
        0
    ] == pytest.approx(exact_labels.max() + 1, rel=0.1)
    assert brute_force.ward_step(x, labels)[0] > height
    assert brute_force.inertia(x, labels) <= 1.15 * brute_force.inertia(x, exact_labels)
    assert tile_size < len(x) or brute_force.is_same_partition(labels, exact_labels)


def test_validity_indices_handle_edge_cases(spark):
    def compute_validity(*data):
        return tuple(
            clustering.cluster_validity(
                table(spark, "g string, x double", *data), ["x"], "g"
            ).first()
        )

    assert compute_validity(
        ("a", 0.0), ("a", 2.0), ("b", 4.0), ("b", 6.0)
    ) == pytest.approx((4, 2, 0.8, 0.5, 8.0))
    assert compute_validity(*[("a", 0.1)] * 3, *[("b", 0.7)] * 3) == (
        6,
        2,
        0.0,
        0.0,
        1.0,
    )
    assert compute_validity(("a", -1.0), ("a", 1.0), ("b", -1.0), ("b", 1.0)) == (
        4,
        2,
        4.0,
        0.0,
        0.0,
    )
    assert compute_validity(("a", 1.0), ("b", 2.0), (None, 3.0)) == (
        2,
        2,
        0.0,
        None,
        None,
    )


def test_ward_hierarchy_matches_greedy_agglomerative_clustering(spark):
    pdf = make_blobs([10, 8, 6])
    x = brute_force.standardize(pdf[FEATURE_COLS])
    with Points(from_pandas(spark, pdf), "id", FEATURE_COLS) as points:
        tree = clustering.ward_hierarchy(points)
    labels_by_k = to_pandas(tree.cut(points.rows, range(1, 24)), "id").groupby("k")[
        "cluster"
    ]
    labels = np.arange(24)
    for merge in tree.merge_table(spark).collect():
        height, labels = brute_force.ward_step(x, labels)
        assert merge.height == pytest.approx(height)
        assert brute_force.is_same_partition(
            labels_by_k.get_group(24 - merge.step), labels
        )
        assert tree.clusters_at(merge.height) == 24 - merge.step
    assert merge.size == 24


@pytest.mark.parametrize(
    "scores, chosen",
    [
        ({2: 0.2116, 3: 0.19, 4: 0.2090}, 4),
        ({2: 0.5, 3: 0.47}, 2),
        ({2: 0.1, 3: 0.4, 5: 0.4}, 3),
        ({2: 0.3}, 2),
    ],
)
def test_choose_k_selects_two_clusters_only_when_clearly_better(scores, chosen):
    assert clustering.choose_k(scores) == chosen


def test_batched_restart_totals_match_separate_assignments(spark):
    rng = np.random.default_rng(3)
    centre_sets = [
        *(rng.normal(size=(k, 2)) for k in (3, 2, 3, 1, 2)),
        np.full((2, 2), 1e3),
    ]
    with Points(
        from_pandas(spark, make_blobs([3000, 1500])), "id", FEATURE_COLS
    ) as points:
        for batched, separate in zip(
            points.sum_up(centre_sets), points.assign(centre_sets), strict=True
        ):
            assert batched.sizes.tolist() == separate.sizes.tolist()
            np.testing.assert_allclose(batched.sums, separate.sums, atol=1e-8)
            np.testing.assert_allclose(
                batched.squared_distances, separate.squared_distances, atol=1e-8
            )


def test_k_sweep_silhouettes_match_silhouettes_of_labelled_rows(spark):
    with Points(
        from_pandas(spark, make_blobs([9000, 4000, 12])).repartition(3),
        "id",
        FEATURE_COLS,
    ) as points:
        sweep = clustering.k_sweep(points, [2, 4], restarts=2)
    for k, clusters in sweep.partitions.items():
        labelled_df = NearestCentre(clusters.centres).transform(points.rows)
        expected = (
            clustering.silhouette(labelled_df, FEATURE_COLS, "cluster", "id")
            .first()
            .overall_silhouette
        )
        assert sweep.silhouettes[k] == pytest.approx(expected, abs=1e-9)
