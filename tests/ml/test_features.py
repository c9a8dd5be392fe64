import numpy as np
import pandas as pd
import pytest

from loupe import ml
from loupe.errors import ModelError
from tests import brute_force
from tests.helpers import (
    NAN,
    assert_same_rows,
    from_pandas,
    collect_sorted_rows,
    table,
    to_pandas,
)

SCHEMA = "id int, `horse.power` double, flat double, unknown double, `no of doors` int, flag int"
NUMERIC_COLS = ["horse.power", "flat", "unknown"]


@pytest.fixture
def train(spark):
    data = [(1, 1.0, 4), (2, 2.0, 2), (3, 3.0, 10), (4, 4.0, None), (5, None, 2)]
    return table(
        spark,
        SCHEMA,
        *[(row_id, power, 0.1, None, doors, 0) for row_id, power, doors in data],
    )


@pytest.fixture
def new(spark):
    return table(spark, SCHEMA, (6, NAN, 0.1, 5.0, 3, 1), (7, 1002.5, 1.1, 5.0, 10, 0))


def test_preprocessing_steps_use_only_training_statistics(train, new):
    assert collect_sorted_rows(
        ml.impute_median(new, NUMERIC_COLS, fit_on=train).select("`horse.power`")
    ) == [(1002.5,), (2.5,)]
    scaled_df = ml.standardize(new, ["horse.power", "flat"], fit_on=train).select(
        "id", "`horse.power`", "flat"
    )
    assert_same_rows(scaled_df, [(6, None, 0.0), (7, 1000 / 1.25**0.5, 1.0)])
    encoded_df = ml.one_hot(new, ["no of doors"], fit_on=train)
    assert encoded_df.columns[-3:] == [
        "no of doors_2",
        "no of doors_4",
        "no of doors_10",
    ]
    assert [row[-3:] for row in encoded_df.collect()] == [(0, 0, 0), (0, 0, 1)]


def test_preprocessor_scales_after_imputation_and_round_trips(
    spark, train, new, tmp_path
):
    prepared_df = ml.prepare_features(
        new, NUMERIC_COLS, ["no of doors"], ["flag"], fit_on=train
    )
    expected_cols = [
        "numeric__horse.power",
        "numeric__flat",
        *(f"categorical__no of doors_{n}" for n in (2, 4, 10)),
        "missing__flag",
    ]
    assert ml.prepared_columns(prepared_df) == expected_cols
    np.testing.assert_allclose(
        to_pandas(prepared_df, "id")[expected_cols],
        [[0, 0, 0, 0, 0, 1], [1000, 1, 0, 0, 1, 0]],
    )
    reloaded_model = ml.save_and_verify(
        ml.fit_preprocessor(train, NUMERIC_COLS, ["no of doors"], ["flag"]),
        str(tmp_path),
        train,
    )
    pd.testing.assert_frame_equal(
        to_pandas(reloaded_model.transform(new), "id"), to_pandas(prepared_df, "id")
    )


def test_loading_missing_or_corrupt_model_raises(spark, tmp_path):
    with pytest.raises(ModelError, match="no saved model"):
        ml.load_model(spark, str(tmp_path))
    # The truncated manifest is synthetic test data.
    (tmp_path / "model.json").write_text('[{"stage": "Sca')
    with pytest.raises(ModelError, match="damaged"):
        ml.load_model(spark, str(tmp_path))


def test_anova_scores_are_shift_and_scale_invariant_and_rank_nulls_last(spark):
    df = table(
        spark, "y int, a double", (0, 1.0), (0, 3.0), (1, 5.0), (1, 7.0), (None, 99.0)
    )
    df = df.selectExpr(
        "*", "a * 1024 + 1e9 AS b", "0.1D AS constant", "double(y) AS perfect"
    )
    expected = [
        ("a", 8.0, 1, True),
        ("b", 8.0, 2, False),
        ("constant", None, 3, False),
        ("perfect", None, 4, False),
    ]
    assert_same_rows(
        ml.select_k_best(df, ["perfect", "constant", "b", "a"], "y", 1), expected
    )


def test_pca_projection_matches_svd(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4)) + 50, columns=list("abcd")
    ).assign(e=3.0)
    df = from_pandas(
        spark, pd.concat([pdf, pdf[:1].assign(a=NAN)]).assign(id=range(201))
    )
    scores = to_pandas(ml.pca_project(df, list(pdf)), "id")[["pc1", "pc2"]].to_numpy()
    x = brute_force.standardize(pdf)
    np.testing.assert_allclose(
        scores, [*(x @ brute_force.principal_axes(x)[0].T), [NAN, NAN]], atol=1e-9
    )
