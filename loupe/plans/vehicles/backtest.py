"""Expanding-window backtest of fuel economy predictions by model year."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from loupe.functions.sql import to_columns, literal
from loupe.functions.text import map_labels
from loupe.ml.cross_products import cross_products, linear_by_group, ridge_weights
from loupe.ml.features import fit_one_hot
from loupe.operators import rules
from loupe.operators.cleaning import nullify_non_finite
from loupe.operators.metrics import regression_metrics, add_residuals
from loupe.operators.quantiles import quantiles
from loupe.plans.vehicles.preparation import CATEGORICAL_COLUMNS, SCALED_COLUMNS
from loupe.runtime import collect_bounded, resolve_output_folder
from loupe.sources.sinks import set_aside, write_csv, write_table
from loupe.sources.tables import load_table

# Treat a feature as constant, up to rounding error, if its variance is below this fraction of its mean square.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def vehicle_mpg_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each model year's mpg by ridge regression on all earlier years, and score it against a mean baseline.

    Medians, scaling and category levels are refitted for each year on the unimputed training data. Writes the
    quarantined vehicles (missing mpg or year), per-vehicle predictions and residuals, and scores to the output folder.
    """
    folder = resolve_output_folder(spark, "vehicle_mpg_backtest", output_dir)
    checks = [
        rules.not_null("no_mpg", ["mpg"]),
        rules.not_null("no_model_year", ["model_year"]),
    ]
    vehicles = set_aside(
        nullify_non_finite(load_table(spark, data_dir, "vehicles")), checks, folder
    )
    levels = fit_one_hot(vehicles, ["model_year", *CATEGORICAL_COLUMNS]).levels
    years = levels.pop("model_year")
    test_df = vehicles.filter(f"model_year > {min(years, default=0)}").withColumns(
        _build_forecast_columns(vehicles, years, levels)
    )
    test_df = test_df.select(
        "vehicle_id", "model_year", "train_rows", "train_mean", "mpg", "predicted_mpg"
    )
    predictions = write_table(
        add_residuals(test_df, "mpg", "predicted_mpg"), f"{folder}/predictions"
    )
    baselines = predictions.groupBy("model_year", "train_rows").agg(
        *to_columns(
            "count(*) AS test_rows",
            "sqrt(avg(pow(mpg - train_mean, 2))) AS baseline_rmse",
        )
    )
    scores = baselines.join(
        regression_metrics(predictions, "mpg", "predicted_mpg", ["model_year"]),
        "model_year",
    )
    scores = scores.select(
        "model_year", "train_rows", "test_rows", "rmse", "mae", "r2", "baseline_rmse"
    )
    write_csv(scores, f"{folder}/scores")
    return scores


def _build_forecast_columns(
    vehicles: DataFrame, years: Sequence[int], levels: Mapping[str, Sequence]
) -> dict[str, Column]:
    """Build the ``predicted_mpg`` column, along with the row count and mean mpg of each vehicle's training set.

    An imputed feature equals its observed value (zero if missing) plus the median times its missing indicator.
    Cross products of those terms are therefore aggregated once per year and reused for all later years, whatever
    their medians. A category level with no training rows gets a weight of zero.
    """
    folds_df = vehicles.select(
        "*", explode(lit(years[1:]).cast("array<int>")).alias("test_year")
    )
    medians_df = quantiles(
        folds_df.filter("model_year < test_year"),
        SCALED_COLUMNS,
        {"median": 0.5},
        ["test_year"],
    )
    median_rows = collect_bounded(
        medians_df.orderBy("test_year"), len(years) * len(SCALED_COLUMNS), "medians"
    )
    medians = {(row.test_year, row.feature): row.median for row in median_rows}
    # Centre each feature on its earliest median for numerical stability.
    offsets = {
        name: next((row.median for row in median_rows if row.feature == name), 0.0)
        for name in SCALED_COLUMNS
    }
    terms = [
        "1",
        *(f"coalesce({name} - {literal(offsets[name])}, 0)" for name in SCALED_COLUMNS),
        *(
            f"{name} <=> {literal(level)}"
            for name in CATEGORICAL_COLUMNS
            for level in levels[name]
        ),
        "horsepower IS NULL",
    ]
    missing_flags = [f"{name} IS NULL" for name in SCALED_COLUMNS]
    year_index = map_labels(
        "model_year", {year: index for index, year in enumerate(years)}
    ).cast("int")
    cumulative_products = cross_products(
        vehicles, [*terms, *missing_flags, "mpg"], year_index, max(len(years), 1)
    ).cumsum(axis=0)
    fills = (
        [
            medians.get((year, name), offsets[name]) - offsets[name]
            for name in SCALED_COLUMNS
        ]
        for year in years[1:]
    )
    train_products = dict(zip(years[1:], cumulative_products))
    train_counts = {
        year: int(products[0, 0]) for year, products in train_products.items()
    }
    train_means = {
        year: products[0, -1] / products[0, 0]
        for year, products in train_products.items()
    }
    return {
        "predicted_mpg": linear_by_group(
            [*terms, *missing_flags],
            [None, *map(_fit_ridge, cumulative_products, fills)],
            year_index,
        ),
        "train_rows": map_labels("model_year", train_counts).cast("long"),
        "train_mean": map_labels("model_year", train_means).cast("double"),
    }


def _fit_ridge(products: np.ndarray, fills: Sequence[float]) -> np.ndarray:
    """Fit ridge weights for the terms and missing indicators.

    Penalising a raw feature by its variance is equivalent to a unit penalty on the standardised feature.
    """
    numeric_idx = 1 + np.arange(len(fills))
    indicator_idx = len(products) - 1 - len(fills) + np.arange(len(fills))
    imputation_matrix = np.delete(np.eye(len(products)), indicator_idx, axis=1)
    imputation_matrix[indicator_idx, numeric_idx] = fills
    imputed_products = imputation_matrix.T @ products @ imputation_matrix
    mean_squares = imputed_products[numeric_idx, numeric_idx] / imputed_products[0, 0]
    variances = (
        mean_squares - (imputed_products[0, numeric_idx] / imputed_products[0, 0]) ** 2
    )
    penalties = np.ones(len(imputed_products) - 2)
    penalties[: len(fills)] = np.where(
        variances > _ZERO_VARIANCE_TOLERANCE * mean_squares, variances, 1 + mean_squares
    )
    return imputation_matrix[:-1, :-1] @ ridge_weights(imputed_products, penalties)
