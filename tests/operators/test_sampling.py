import pandas as pd
import pytest

from loupe.errors import SizeLimitError
from loupe.functions import seeded_hash
from loupe.operators import sampling
from loupe.operators.sampling import (
    kfold,
    sample_n,
    stratified_kfold,
    stratified_split,
    train_test_split,
)
from tests.helpers import collect_sorted_rows, to_pandas


@pytest.mark.parametrize("n, size", [(500, 37), (5, 9), (5, 0), (0, 3)])
def test_sample_n_selects_rows_with_smallest_hashes(spark, n, size):
    df = spark.range(n)
    assert collect_sorted_rows(sample_n(df, size, "id")) == collect_sorted_rows(
        df.orderBy(seeded_hash("sample", "id")).limit(size)
    )


def test_multi_pass_threshold_search_matches_single_pass(spark, monkeypatch):
    df = spark.range(3000)
    expected = collect_sorted_rows(kfold(df, "id", 4))
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "_LISTED_DRAWS", 8)
    assert collect_sorted_rows(kfold(df, "id", 4)) == expected


@pytest.mark.parametrize("n, test_rows", [(398, 80), (15, 3), (1, 1), (0, 0)])
def test_default_test_size_is_20_percent_rounded_up(spark, n, test_rows):
    splits = to_pandas(train_test_split(spark.range(n), "id"))["split"]
    assert ((splits == "test").sum(), (splits == "train").sum()) == (
        test_rows,
        n - test_rows,
    )


@pytest.mark.parametrize(
    "zeros, ones, expected", [(212, 357, [42, 72]), (7, 7, [2, 1]), (1, 29, [0, 6])]
)
def test_stratified_split_allocates_test_rows_proportionally(
    spark, zeros, ones, expected
):
    df = spark.range(zeros + ones).selectExpr("id", f"int(id >= {zeros}) AS label")
    result = to_pandas(stratified_split(df, "id", "label"))
    assert (result["split"] == "test").groupby(
        result["label"]
    ).sum().tolist() == expected


def test_stratified_folds_are_balanced_overall_and_per_class(spark):
    label_expr = "CASE WHEN id < 23 THEN 'a' WHEN id < 26 THEN 'rare' WHEN id < 98 THEN 'b' END AS label"
    folds = to_pandas(
        stratified_kfold(
            spark.range(104).selectExpr("string(id) AS id", label_expr),
            "id",
            "label",
            5,
        )
    )
    counts = pd.crosstab(
        folds["label"].fillna("none"), folds["fold"], margins=True
    ).drop(columns="All")
    assert list(counts.columns) == [0, 1, 2, 3, 4]
    assert (counts.max(axis=1) - counts.min(axis=1)).max() == 1


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(300)
    baseline = collect_sorted_rows(train_test_split(df, "id"))
    assert (
        collect_sorted_rows(
            train_test_split(df.repartition(7).sortWithinPartitions(-df.id), "id")
        )
        == baseline
    )
    assert collect_sorted_rows(train_test_split(df, "id", seed=7)) != baseline


def test_stratified_split_rejects_high_cardinality_label(spark):
    with pytest.raises(SizeLimitError):
        stratified_split(spark.range(sampling.MAX_STRATA + 1), "id", "id")


def test_splitting_does_not_shuffle(spark, capsys):
    kfold(train_test_split(spark.range(100), "id"), "id").explain()
    assert "Exchange" not in capsys.readouterr().out
