"""Compare the regression jobs with reference models refitted from the raw rows for each split."""

import numpy as np
import pandas as pd
import pytest

from loupe.plans.penguins import penguin_adjusted_regression
from loupe.plans.penguins.records import MASS_COLUMN, MEASUREMENTS
from loupe.plans.vehicles.preparation import CATEGORICAL_COLUMNS, SCALED_COLUMNS
from tests import brute_force
from tests.helpers import read_report, run_jobs, run_sql_to_pandas

JOBS = ["vehicle_mpg_backtest", "penguin_adjusted_regression"]
ELIGIBLE_PENGUINS_SQL = f"""
    FROM penguins JOIN code_lists ON list_name = 'species' AND code = species
    WHERE sex IN ('female', 'male') AND survey_year BETWEEN 2007 AND 2009
      AND {" AND ".join(f"isfinite({name}) AND {name} > 0" for name in MEASUREMENTS)}
    ORDER BY sort_order, record_id"""


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run(spark, folder, tmp_path_factory):
    return run_jobs(spark, JOBS, folder, tmp_path_factory.mktemp("out"))


def build_design_matrix(pdf: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    medians = train[list(SCALED_COLUMNS)].median().dropna()
    imputed = train[medians.index].fillna(medians)
    scaled = (pdf[medians.index].fillna(medians) - imputed.mean()) / imputed.std(
        ddof=0
    ).where(imputed.nunique() > 1, 1)
    one_hot = [
        pdf[name] == level
        for name in CATEGORICAL_COLUMNS
        for level in train[name].dropna().unique()
    ]
    return np.column_stack([scaled, *one_hot, pdf["horsepower"].isna()])


def test_backtest_trains_only_on_earlier_years(run, folder):
    raw = (
        run_sql_to_pandas(folder, "FROM vehicles")
        .replace([np.inf, -np.inf], np.nan)
        .set_index("vehicle_id")
    )
    vehicles = raw.dropna(subset=["mpg", "model_year"])
    backtest = run("vehicle_mpg_backtest")
    predictions = pd.read_parquet(backtest.output / "predictions").set_index(
        "vehicle_id"
    )
    assert (
        sorted(backtest.frame["model_year"])
        == sorted(vehicles["model_year"].unique())[1:]
    )
    assert read_report(backtest.output / "set_aside_counts")["count"].sum() == len(
        raw
    ) - len(vehicles)
    for year, *actual in backtest.frame.itertuples(index=False):
        train = vehicles[vehicles["model_year"] < year]
        test = vehicles[vehicles["model_year"] == year]
        x = build_design_matrix(train, train)
        *weights, mean = brute_force.fit_ridge(
            x - x.mean(axis=0), train["mpg"].to_numpy(), 1.0
        )
        errors = (
            test["mpg"]
            - (build_design_matrix(test, train) - x.mean(axis=0)) @ weights
            - mean
        )
        metrics = [
            np.sqrt((errors**2).mean()),
            errors.abs().mean(),
            1 - (errors**2).mean() / test["mpg"].var(ddof=0),
        ]
        assert actual == pytest.approx(
            [
                len(train),
                len(test),
                *metrics,
                np.sqrt(((test["mpg"] - mean) ** 2).mean()),
            ]
        )
        np.testing.assert_allclose(
            predictions["residual"][test.index], errors, atol=1e-7
        )


def test_mass_regression_coefficients_and_holdout_rmse_match_numpy(run, folder):
    eligible = run_sql_to_pandas(folder, ELIGIBLE_PENGUINS_SQL).assign(
        intercept=1.0, sex_male=lambda pdf: pdf["sex"] == "male"
    )
    species_dummies = {
        f"species_{code}": eligible["species"] == code
        for code in eligible["species"].unique()[1:]
    }
    pooled_terms = ["intercept", *MEASUREMENTS[:3]]
    y = eligible[MASS_COLUMN].to_numpy()
    for model, terms in {
        "pooled": pooled_terms,
        "adjusted": [*pooled_terms, "sex_male", *species_dummies],
    }.items():
        x = eligible.assign(**species_dummies)[terms].to_numpy(float)
        coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
        std_errors = np.sqrt(
            np.linalg.inv(x.T @ x).diagonal() * rss / (len(x) - len(terms))
        )
        holdout_masks = [
            (eligible["survey_year"] == year).to_numpy() for year in (2007, 2008, 2009)
        ]
        residuals = np.concatenate(
            [
                y[mask] - x[mask] @ np.linalg.lstsq(x[~mask], y[~mask])[0]
                for mask in holdout_masks
            ]
        )
        actual = (
            run("penguin_adjusted_regression").frame.groupby("model").get_group(model)
        )
        assert actual["term"].tolist() == terms and set(actual["n"]) == {len(x)}
        np.testing.assert_allclose(
            actual[["coefficient", "std_error"]].T,
            [coefficients, std_errors],
            rtol=1e-7,
        )
        np.testing.assert_allclose(
            actual["holdout_rmse"], np.sqrt((residuals**2).mean())
        )


def test_rank_deficient_fits_return_nulls(spark, data_dir, tmp_path):
    run_sql_to_pandas(data_dir, "FROM code_lists").to_parquet(
        tmp_path / "code_lists.parquet"
    )
    males_2008 = run_sql_to_pandas(
        data_dir, "FROM penguins WHERE sex = 'male' AND survey_year = 2008"
    )
    males_2008.to_parquet(tmp_path / "penguins.parquet")
    for row in penguin_adjusted_regression(spark, str(tmp_path)).collect():
        assert row.holdout_rmse is None
        assert (
            (row.coefficient is None)
            == (row.std_error is None)
            == (row.model == "adjusted")
        )
