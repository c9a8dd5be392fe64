import math

import pytest
from pyspark.errors import PySparkException

from loupe.errors import DataQualityError
from loupe.operators import cleaning, derive, quality, rules
from tests.helpers import INF, NAN, assert_same_rows, collect_sorted_rows, table


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def sizes(spark):
    values = [1.0, 1.0, 0.0, -2.0, None, NAN, INF, 20.0, 20.5]
    return table(spark, "id int, `size.mm` double", *enumerate(values))


def test_select_features_matches_column_names_literally(spark):
    df = table(
        spark, "`mean radius` int, `25%` int, `a.b` int, table int", (1, 2, 3, 4)
    )
    selected_df = cleaning.select_features(df, drop=["25%"], rename={"a.b": "c"})
    assert selected_df.first().asDict() == {"mean radius": 1, "c": 3, "table": 4}


def test_coerce_numeric_distinguishes_invalid_from_missing_values(spark):
    raw_df = table(
        spark, "id int, `a.b` string", *enumerate(["?", "abc", "3504.", None, "??"])
    )
    coerced_df = cleaning.coerce_numeric(
        cleaning.nullify_sentinels(raw_df, ["?"]), ["a.b"]
    )
    assert collect_sorted_rows(coerced_df) == [
        (0, None, False),
        (1, None, True),
        (2, 3504.0, False),
        (3, None, False),
        (4, None, True),
    ]


def test_filters_handle_missing_and_boundary_values(sizes):
    assert collect_sorted_ids(cleaning.complete_cases(sizes)) == [0, 1, 2, 3, 7, 8]
    assert collect_sorted_ids(cleaning.filter_positive(sizes, ["size.mm"])) == [
        0,
        1,
        7,
        8,
    ]
    assert collect_sorted_ids(cleaning.filter_bounds(sizes, {"size.mm": (0, 20)})) == [
        0,
        1,
        2,
        4,
        5,
        6,
        7,
    ]
    assert collect_sorted_ids(
        cleaning.add_missing_indicator(sizes, ["size.mm"]).filter(
            "`size.mm_missing` = 1"
        )
    ) == [4, 5, 6]
    assert collect_sorted_rows(
        cleaning.population_sizes(sizes, {"all": [], "sized": ["size.mm"]})
    ) == [("all", 9), ("sized", 6)]


def test_deduplication_keeps_first_occurrence(sizes):
    df = cleaning.nullify_non_finite(sizes)
    assert collect_sorted_ids(cleaning.drop_duplicates(df, "id")) == [0, 2, 3, 4, 7, 8]
    assert collect_sorted_ids(
        cleaning.mark_duplicates(df, "id", ["size.mm"]).filter("is_duplicate")
    ) == [1, 5, 6]
    assert quality.count_duplicates(sizes, ["size.mm"]).first().duplicates == 3


def test_cleaning_log_accounts_for_every_removed_row(sizes):
    checks = [
        rules.positive("bad_size", ["size.mm"]),
        rules.within_bounds("too_big", {"size.mm": (None, 20)}),
    ]
    cleaned_df, log_df = cleaning.clean_with_log(sizes, "id", checks)
    assert (
        collect_sorted_ids(cleaned_df)
        == collect_sorted_ids(cleaning.clean(sizes, "id", checks))
        == collect_sorted_ids(cleaning.clean(cleaned_df, "id", checks))
        == [0, 7]
    )
    assert log_df.first().asDict() == {
        "rows_before": 9,
        "duplicates_removed": 3,
        "bad_size_removed": 3,
        "too_big_removed": 1,
        "missing_cells": 0,
        "rows_after": 2,
    }


def test_change_log_uses_null_safe_comparison(spark):
    df = table(
        spark,
        "id int, old string, new string",
        (1, "a", "a"),
        (2, "a", None),
        (3, None, None),
        (4, "A", "a"),
    )
    assert collect_sorted_ids(cleaning.change_log(df, "id", "old", "new")) == [2, 4]


def test_derived_columns_are_null_where_undefined(spark):
    df = table(
        spark,
        "id int, a double, b double",
        (1, 3.0, 2.0),
        (2, -0.5, 0.0),
        (3, 0.0, INF),
        (4, NAN, 1.0),
    )
    derived_df = derive.add_log1p(
        derive.add_product(derive.add_ratios(df, {"q": ("a", "b")}), "p", ["a", "b"]),
        ["a"],
    )
    expected = [
        (1, 1.5, 6.0, round(math.log(4), 3)),
        (2, None, 0.0, None),
        (3, None, None, 0.0),
        (4, None, None, None),
    ]
    assert_same_rows(derive.round_columns(derived_df.drop("a", "b"), 3), expected)


def test_ordinal_encode_returns_null_or_raises_for_unknown_level(spark):
    df = table(spark, "cut string", "Good", "Fair", None, "fair")
    level_orders = {"cut": ["Fair", "Good"]}
    assert [
        row.cut_enc
        for row in derive.ordinal_encode(df, level_orders, strict=False).collect()
    ] == [1, 0, None, None]
    with pytest.raises(PySparkException, match="Unlisted level of cut: fair"):
        derive.ordinal_encode(df, level_orders).collect()


def test_missing_values_violate_only_non_nullable_rules(sizes):
    checks = [
        rules.positive("required", ["size.mm"]),
        rules.positive("optional", ["size.mm"], nullable=True),
        rules.one_of("size.mm", [1, 20]),
        rules.one_of("id", []),
    ]
    violations = dict(
        quality.count_rule_violations(sizes, checks)
        .select("check_name", "violations")
        .collect()
    )
    assert violations == {"required": 5, "optional": 2, "size.mm": 6, "id": 9}


def test_check_contract_raises_on_schema_mismatch_and_in_strict_mode(sizes):
    contract = quality.TableContract(
        {"id": "integer", "size.mm": "float"}, [], key="id", rows=10
    )
    assert collect_sorted_rows(quality.check_contract(sizes, contract)) == [
        ("duplicates", 3, False),
        ("row_count", 1, False),
    ]
    with pytest.raises(DataQualityError, match=r"duplicates \(3\), row_count \(1\)"):
        quality.check_contract(sizes, contract, strict=True)
    expected_message = (
        "id should be integer but is text; size.mm should be float but is absent"
    )
    with pytest.raises(DataQualityError, match=expected_message):
        quality.check_contract(sizes.selectExpr("string(id) AS id"), contract)


def test_check_prepared_detects_dropped_rows_missing_values_and_nonzero_means(spark):
    schema = "id bigint, x double, train boolean"
    valid_df = table(spark, schema, (0, -1.0, True), (1, 1.0, True), (2, 5.0, False))
    invalid_df = table(spark, schema, (0, 1.0, True), (0, NAN, False), (2, 5.0, False))
    for prepared_df, should_pass in [(valid_df, True), (invalid_df, False)]:
        checks = quality.check_prepared(
            spark.range(3), prepared_df, "id", ["x"], ["x"], "train"
        ).collect()
        assert [check.passed for check in checks] == [should_pass] * 4
