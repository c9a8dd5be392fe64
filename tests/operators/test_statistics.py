import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loupe.operators import correlation, outliers, statistics
from loupe.operators.bootstrap import group_mean_ci
from loupe.operators.distributions import histogram, kde
from loupe.operators.quantiles import add_average_ranks, quantiles
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    from_pandas,
    collect_sorted_rows,
    table,
    to_pandas,
)

floats_with_edge_cases = st.one_of(
    st.integers(-3, 3).map(float),
    st.floats(-1e6, 1e6),
    st.sampled_from([None, NAN, INF]),
)


def test_quartiles_interpolate_and_skip_missing_values(spark):
    df = table(
        spark,
        "`25%` double, one double, none double",
        *[(v, 0.1 if v == 1 else None, NAN) for v in (1, 2, 3, 4)],
    )
    expected = [
        (
            "25%",
            4,
            2.5,
            float(np.std([1, 2, 3, 4], ddof=1)),
            1.0,
            1.75,
            2.5,
            3.25,
            4.0,
            1.5,
        ),
        ("one", 1, 0.1, None, 0.1, 0.1, 0.1, 0.1, 0.1, 0.0),
        ("none", 0, *[None] * 8),
    ]
    assert_same_rows(statistics.describe_numeric(df, df.columns), expected)


@given(st.lists(floats_with_edge_cases, min_size=40, max_size=60))
def test_quantiles_and_ranks_match_pandas_for_skewed_groups(spark, as_if_large, values):
    data = [
        (index, f"small {index // 3}" if index < 15 else "hot", value)
        for index, value in enumerate(values)
    ]
    df = table(spark, "id int, `g.h` string, `a b` double", *data)
    groups = (
        pd.DataFrame(data, columns=["id", "g", "v"])
        .astype({"v": float})
        .replace(INF, NAN)
        .groupby("g")["v"]
    )
    expected = [
        (name, "a b", int(group.count()), *group.quantile([0, 0.1, 0.5, 1]))
        for name, group in groups
        if group.count()
    ]
    assert_same_rows(
        quantiles(df, ["a b"], {"a": 0, "b": 0.1, "c": 0.5, "d": 1}, ["g.h"]), expected
    )
    ranks = to_pandas(add_average_ranks(df, {"a b": "rank"}, ["g.h"]), "id")["rank"]
    np.testing.assert_array_equal(ranks, groups.rank())


def test_mean_and_std_are_numerically_stable_with_large_offset(spark):
    summary = statistics.describe_numeric(
        table(spark, "v double", 1e9 + 1, 1e9 + 2, 1e9 + 3), ["v"]
    ).first()
    assert (summary.mean, summary.std) == (1e9 + 2, 1.0)


def test_approximate_profile_stays_within_error_bounds(spark):
    values = np.random.default_rng(2).lognormal(size=50_000).round(4)
    df = from_pandas(
        spark, pd.DataFrame({"v": [*values, NAN, INF], "none": NAN})
    ).repartition(9)
    profile, empty_profile = statistics.approximate_profile(df, ["v", "none"]).collect()
    assert (profile.n, profile.minimum, profile.maximum) == (
        len(values),
        values.min(),
        values.max(),
    )
    percentile_ranks = [
        (values <= profile[name]).mean() for name in ("q1", "median", "q3")
    ]
    assert percentile_ranks == pytest.approx([0.25, 0.5, 0.75], abs=1e-3)
    assert profile.distinct_values == pytest.approx(len(set(values)), rel=0.05)
    assert tuple(empty_profile) == ("none", 0, *[None] * 6, 0)


def test_frequency_tables_keep_zero_counts_and_normalize_by_total_rows(spark):
    df = table(
        spark,
        "place string, kind string",
        ("x", "b"),
        ("x", "a"),
        ("y", "other"),
        ("z", None),
    )
    assert collect_sorted_rows(
        statistics.crosstab(df, "place", "kind", ["b", "c"])
    ) == [("x", 1, 0), ("y", 0, 0)]
    assert collect_sorted_rows(statistics.value_counts(df, "kind")) == [
        ("a", 1, 0.25),
        ("b", 1, 0.25),
        ("other", 1, 0.25),
    ]
    level_counts_df = statistics.level_counts(df, {"kind": ["b", "c"]})
    assert collect_sorted_rows(level_counts_df) == [
        ("kind", "b", 1, 0.25),
        ("kind", "c", 0, 0.0),
    ]
    assert collect_sorted_rows(statistics.describe_categorical(df, ["kind"])) == [
        ("kind", 3, 3, "a", 1)
    ]


def test_zscore_profile_uses_rounded_means(spark):
    df = table(
        spark,
        "c int, v double, flat double",
        (0, 1.004, 0.1),
        (1, 2.0, 0.101),
        (2, 3.0, 0.1),
        (None, 9.0, 9.0),
    )
    profile_df = statistics.zscore_profile(
        statistics.cluster_profile(df, "c", ["v", "flat"])
    )
    expected = [(c, "v", 1, 33.3, c + 1.0, c - 1.0) for c in range(3)]
    expected += [(c, "flat", 1, 33.3, 0.1, None) for c in range(3)]
    assert_same_rows(profile_df, expected)


def test_correlations_match_pandas_with_missing_values_ties_and_constants(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.normal(size=(60, 3)).round(1), columns=["mean radius", "a.b", "table"]
    ).assign(flat=0.1)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.1)
    df, cols = from_pandas(spark, pdf), list(pdf)
    for result, expected in [
        (correlation.pearson_matrix(df, cols), pdf.corr()),
        (correlation.spearman_matrix(df, cols), pdf.dropna().corr("spearman")),
    ]:
        expected["flat"] = expected.loc["flat"] = NAN
        matrix = to_pandas(result).pivot(
            index="column_a", columns="column_b", values=result.columns[-1]
        )
        np.testing.assert_allclose(matrix.loc[cols, cols], expected, atol=1e-12)


def test_group_correlations_reveal_simpsons_paradox(spark):
    data = [
        ("a", 1, 11),
        ("a", 2, 12),
        ("b", 11, 1),
        ("b", 12, 2),
        ("lone", 6, 6),
        (None, 7, 7),
    ]
    result = correlation.group_correlations(
        table(spark, "g string, x int, y int", *data), "g", {"r": ("x", "y")}, {}
    )
    signs = {row.g: (row.n, row.r and round(row.r)) for row in result.collect()}
    assert signs == {None: (6, -1), "a": (2, 1), "b": (2, 1), "lone": (1, None)}


def test_histogram_matches_numpy(spark):
    values = [0.0, 1.0, 1.0, 2.5, 7.0, 10.0]
    df = table(
        spark,
        "v double, flat double, none double",
        *[(v, 3.0, None) for v in [*values, None, NAN]],
    )
    histograms = to_pandas(histogram(df, df.columns, 4), "bin").groupby("feature")
    assert set(histograms.groups) == {"v", "flat"}
    for name, sample in [("v", values), ("flat", [3.0] * 8)]:
        counts, edges = np.histogram(sample, 4)
        expected = np.column_stack(
            [counts, edges[:-1], edges[1:], np.full(4, np.median(sample))]
        )
        np.testing.assert_allclose(
            histograms.get_group(name)[["n", "bin_start", "bin_end", "median"]],
            expected,
        )


@pytest.mark.parametrize("extremes", [[], [-4e5, 1e6]])
def test_kde_matches_exact_gaussian_kernel_sum(spark, extremes):
    values = np.r_[np.random.default_rng(4).lognormal(size=20_000), extremes]
    result = to_pandas(
        kde(
            from_pandas(spark, pd.DataFrame({"v": [*values, NAN], "flat": 1.0})),
            ["v", "flat"],
        ),
        "point",
    )
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    expected = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    np.testing.assert_allclose(result["position"], grid)
    np.testing.assert_allclose(result["density"], expected, atol=1e-3 * expected.max())


def test_bootstrap_ci_matches_normal_approximation_and_is_independent_of_partitioning(
    spark, as_if_large
):
    sample = np.random.default_rng(5).gamma(2, 500, 9000).round()
    pdf = pd.DataFrame(
        {
            "g": ["wide"] * len(sample) + ["one", "two", "two", "two", None],
            "v": [*sample, 7, 0, 10, NAN, 1],
        }
    )
    df = from_pandas(spark, pdf)
    intervals = collect_sorted_rows(group_mean_ci(df, ["g"], "v"))
    assert intervals == collect_sorted_rows(
        group_mean_ci(df.repartition(3), ["g"], "v")
    )
    assert intervals[:2] == [("one", 1, 7.0, 7.0, 7.0), ("two", 2, 5.0, 0.0, 10.0)]
    std_error = sample.std() / np.sqrt(len(sample))
    assert intervals[2][3:] == pytest.approx(
        [sample.mean() - 1.96 * std_error, sample.mean() + 1.96 * std_error],
        abs=0.3 * std_error,
    )


def test_boundary_and_missing_values_are_not_flagged_as_outliers(spark):
    fences = outliers.compute_iqr_fences(
        table(spark, "`a.b` double, none double", *[(v, None) for v in range(1, 6)]),
        ["a.b", "none"],
    )
    values = [-1.0, 7.0, 7.0 + 1e-12, 7.001, -1.5, None, NAN, INF]
    flagged_df = outliers.flag_outliers(
        table(spark, "`a.b` double, none double", *zip(values, values)),
        fences,
        ["a.b", "none"],
    )
    assert [row[2:] for row in flagged_df.collect()] == [
        (value in (7.001, -1.5), False) for value in values
    ]


def test_outliers_are_flagged_using_per_group_fences(spark, as_if_large):
    data = (
        [("a", v) for v in (1, 2, 3, 4, 50)]
        + [("b", v) for v in (48, 50, 52)]
        + [(None, 999)]
    )
    df = table(spark, "g string, v int", *data)
    flagged_df = outliers.flag_outliers(
        df, outliers.compute_iqr_fences(df, ["v"], ["g"]), ["v"], ["g"]
    )
    assert flagged_df.count() == len(data)
    assert collect_sorted_rows(outliers.filter_flagged_rows(flagged_df, ["v"])) == [
        ("a", 50, "v")
    ]
    expected = [("a", 5, 1, 12.0, 2.5, -9.5), ("b", 3, 0, 50.0, 50.0, 0.0)]
    assert (
        collect_sorted_rows(outliers.outlier_sensitivity(flagged_df, ["v"], ["g"], "v"))
        == expected
    )


def test_boxplot_whiskers_never_end_inside_the_box(spark):
    stats = outliers.boxplot_stats(table(spark, "v int", 0, 0, 0, 100), ["v"]).first()
    assert (
        stats.q3,
        stats.whisker_low,
        stats.whisker_high,
        stats.below,
        stats.above,
    ) == (25.0, 0.0, 25.0, 0, 1)
