"""Test operators against hand-computed expected values on a small table."""

import pytest

from loupe.operators import correlation, outliers, quality, statistics
from tests.helpers import INF, NAN, assert_same_rows, table


@pytest.fixture(scope="module")
def rows(spark):
    """Return a table where group a has x quartiles of 2 and 4, one outlier (100) and two null notes."""
    group_a = [
        ("a", 1.0, "p"),
        ("a", 2.0, "p"),
        ("a", 3.0, None),
        ("a", 4.0, ""),
        ("a", 100.0, None),
    ]
    other_groups = [
        ("b", 10.0, "p"),
        ("b", 20.0, "P"),
        ("b", NAN, "p"),
        (None, INF, "p"),
    ]
    rows_with_ids = (
        (row_id, *row) for row_id, row in enumerate(group_a + other_groups)
    )
    return table(spark, "id int, g string, x double, note string", *rows_with_ids)


def test_counts_missing_values_per_column_and_overall(rows):
    expected = [
        ("id", "integer", 0),
        ("g", "text", 1),
        ("x", "float", 2),
        ("note", "text", 2),
    ]
    assert_same_rows(
        quality.missing_profile(rows),
        [(name, dtype, 9, n, 100 * n / 9) for name, dtype, n in expected],
    )
    assert_same_rows(quality.table_shape(rows), [(9, 4, 5, 4)])


def test_counts_missing_values_per_group(rows):
    expected = [
        ("a", "x", 5, 0, 0.0),
        ("a", "note", 5, 2, 0.4),
        ("b", "x", 3, 1, 1 / 3),
        ("b", "note", 3, 0, 0.0),
    ]
    assert_same_rows(quality.missing_by_group(rows, ["x", "note"], ["g"]), expected)


def test_distinct_values_use_exact_string_matching(rows):
    expected = [
        ("g", "a", 5),
        ("g", "b", 3),
        ("note", "p", 5),
        ("note", "P", 1),
        ("note", "", 1),
    ]
    assert_same_rows(quality.distinct_values(rows, ["g", "note"]), expected)


def test_duplicate_groups_count_duplicates_and_sources(rows):
    assert_same_rows(
        quality.find_duplicate_groups(rows, ["note"], "id", "g"), [(0, 4, 2), (2, 1, 1)]
    )


def test_computes_summary_statistics_per_group(rows):
    result = statistics.group_summary(rows, ["g"], "x").select(
        "g", "n", "mean", "median", "std", "minimum", "maximum"
    )
    assert_same_rows(
        result,
        [
            ("a", 5, 22.0, 3.0, 1902.5**0.5, 1.0, 100.0),
            ("b", 2, 15.0, 15.0, 50**0.5, 10.0, 20.0),
        ],
    )


def test_computes_iqr_fences_per_group(rows):
    result = outliers.group_outlier_thresholds(rows, ["x"], ["g"]).select(
        "g", "lower_fence", "upper_fence", "flagged"
    )
    assert_same_rows(result, [("a", -1.0, 7.0, 1), ("b", 5.0, 25.0, 0)])


def test_training_fences_flag_outliers_in_both_splits(rows):
    fences = outliers.compute_iqr_fences(rows.filter("g = 'a'"), ["x"])
    summary_df = outliers.outlier_summary(
        outliers.flag_outliers(rows, fences, ["x"]), fences, ["x"], "g <=> 'a'"
    )
    counts_df = summary_df.filter("feature = 'x'").select(
        "lower_fence", "upper_fence", "train_flagged", "test_flagged"
    )
    assert_same_rows(counts_df, [(-1.0, 7.0, 1, 2)])


def test_missingness_sensitivity_reports_mean_shift_for_complete_cases(rows):
    result = outliers.missingness_sensitivity(rows, ["g"], "x").select("g", "change")
    assert_same_rows(result, [("a", 7 / 3 - 22), ("b", 0.0)])


def test_adjusted_means_control_for_covariate(spark):
    data = [
        ("poor", 2.0, 20.0),
        ("poor", 4.0, 40.0),
        ("fine", 0.0, 5.0),
        ("fine", 2.0, 25.0),
        ("unlisted", 9.0, 0.0),
    ]
    df = table(spark, "grade string, weight double, price double", *data)
    result = statistics.adjusted_means(
        df, {"grade": ["poor", "fine"]}, "price", "weight"
    )
    assert_same_rows(
        result,
        [
            ("grade", "poor", 2, 3.0, 30.0, 10.0, 20.0),
            ("grade", "fine", 2, 1.0, 15.0, 10.0, 25.0),
        ],
    )


def test_top_correlated_ranks_by_absolute_correlation(spark):
    data = [(1, 8, 1, 5, 1), (2, 6, 3, 5, -1), (3, 4, 2, 5, -1), (4, 2, 4, 5, 1)]
    df = table(
        spark,
        "anchor double, falling double, loose double, flat double, unrelated double",
        *data,
    )
    result = correlation.top_correlated(df, "anchor", df.columns, 3)
    assert result.count() == 9
    expected = [("anchor", 1, -1.0), ("falling", 2, 1.0), ("loose", 3, -0.8)]
    assert_same_rows(
        result.filter("column_a = 'falling'").select("column_b", "rank_b", "r"),
        expected,
    )


def test_pearson_is_stable_with_large_offset_and_null_for_constant_overlap(spark):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "1e12D + id AS far",
        "IF(id % 9 = 0, 0.1D, id) AS stretch",
        "IF(id % 9 = 0, -id, NULL) AS sparse",
    )
    correlations = {
        (row.column_a, row.column_b): row.r
        for row in correlation.pearson_matrix(df, df.columns).collect()
    }
    assert (
        correlations["far", "sparse"] == pytest.approx(-1, abs=1e-6)
        and correlations["stretch", "sparse"] is None
    )


def test_zero_mean_tolerance_does_not_grow_with_row_count(spark):
    prepared_df = spark.range(10_000_000).selectExpr(
        "0 AS id", "id % 2 * 2 - 1 + 1e-8D AS x"
    )
    checks = quality.check_prepared(
        prepared_df, prepared_df, "id", ["x"], ["x"], "true"
    )
    assert not checks.filter("check_name = 'training_means_zero'").first().passed
