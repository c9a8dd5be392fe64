"""Linear regression of body mass on bill and flipper size, with and without adjusting for species and sex."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from loupe.functions.sql import to_columns, literal
from loupe.ml.cross_products import cross_products, linear_by_group
from loupe.operators import rules
from loupe.operators.cleaning import nullify_non_finite
from loupe.operators.metrics import add_residuals
from loupe.plans.penguins.records import (
    KEY,
    MASS_COLUMN,
    MEASUREMENTS,
    SEXES,
    YEARS,
    load_penguins,
)
from loupe.runtime import create_local_table, resolve_output_folder
from loupe.sources.sinks import set_aside, write_csv, write_table
from loupe.sources.tables import load_code_lists

# With terms scaled to unit length, a Gram matrix eigenvalue below this indicates collinearity.
_COLLINEARITY_TOLERANCE = 1e-12


class _LeastSquaresFit(NamedTuple):
    """OLS coefficients and their variances per unit of residual variance. Both are None if the fit is rank-deficient."""

    coefficients: np.ndarray | None = None
    variances: np.ndarray | None = None


def penguin_adjusted_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit pooled and adjusted regressions of mass on bill and flipper size, with leave-one-year-out cross-validation.

    Returns each model's coefficients, standard errors and holdout RMSE. Values that depend on a rank-deficient fit are
    NULL. Missing values are not imputed. Writes the quarantined records, each record's holdout prediction and residual
    per model, and the coefficients to the output folder.
    """
    folder = resolve_output_folder(spark, "penguin_adjusted_regression", output_dir)
    species = load_code_lists(spark, data_dir).levels("species")
    domains = {"species": species, "sex": SEXES, "survey_year": YEARS}
    validation_rules = [
        *(rules.one_of(*domain) for domain in domains.items()),
        rules.positive("measurements", MEASUREMENTS),
    ]
    valid_df = set_aside(
        nullify_non_finite(load_penguins(spark, data_dir)), validation_rules, folder
    )

    pooled_terms = {"intercept": "1"} | {
        name: name for name in MEASUREMENTS if name != MASS_COLUMN
    }
    species_dummies = {
        f"species_{code}": f"species = {literal(code)}" for code in species
    }
    terms = pooled_terms | {"sex_male": "sex = 'male'"} | species_dummies
    year_index = col("survey_year") - YEARS[0]
    year_grams = cross_products(
        valid_df, [*terms.values(), MASS_COLUMN], year_index, len(YEARS)
    )
    total_gram = year_grams.sum(axis=0)
    observed_dummies = [
        name
        for name, count in zip(terms, total_gram[0])
        if name in species_dummies and count
    ]
    model_terms = {
        "pooled": list(pooled_terms),
        "adjusted": [*pooled_terms, "sex_male", *observed_dummies[1:]],
    }

    fits, prediction_structs = {}, []
    for model, term_names in model_terms.items():
        term_indices, term_exprs = [list(terms).index(name) for name in term_names], [
            terms[name] for name in term_names
        ]
        fits[model] = _fit_least_squares(total_gram, term_indices)
        train_grams = (
            np.delete(year_grams, fold, axis=0).sum(axis=0)
            for fold in range(len(YEARS))
        )
        holdout_prediction = linear_by_group(
            term_exprs,
            [
                _fit_least_squares(gram, term_indices).coefficients
                for gram in train_grams
            ],
            year_index,
        )
        fitted = linear_by_group(term_exprs, [fits[model].coefficients], lit(0))
        prediction_structs.append(
            struct(
                lit(model).alias("model"),
                fitted.alias("fitted"),
                holdout_prediction.alias("predicted"),
            )
        )
    predictions = add_residuals(
        valid_df.select(KEY, MASS_COLUMN, inline(array(*prediction_structs))),
        MASS_COLUMN,
        "predicted",
    )
    result = _build_coefficient_table(
        write_table(predictions, f"{folder}/predictions"),
        model_terms,
        fits,
        int(total_gram[0, 0]),
    )
    write_csv(result, f"{folder}/coefficients")
    return result


def _fit_least_squares(
    products: np.ndarray, term_indices: list[int]
) -> _LeastSquaresFit:
    """Regress the last term on the terms at ``term_indices``, given the cross-product matrix of all terms."""
    gram = products[np.ix_(term_indices, term_indices)]
    scales = np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    if (
        not scales.all()
        or np.linalg.eigvalsh(gram / scales)[0] < _COLLINEARITY_TOLERANCE
    ):
        return _LeastSquaresFit()
    inverse = np.linalg.inv(gram / scales) / scales
    return _LeastSquaresFit(inverse @ products[term_indices, -1], inverse.diagonal())


def _build_coefficient_table(
    predictions: DataFrame,
    model_terms: Mapping[str, list],
    fits: Mapping[str, _LeastSquaresFit],
    n: int,
) -> DataFrame:
    error_aggs = to_columns(
        f"sum(pow({MASS_COLUMN} - fitted, 2))",
        "IF(count(residual) = count(*), sqrt(avg(pow(residual, 2))), NULL)",
    )
    errors_by_model = {
        model: metrics
        for model, *metrics in predictions.groupBy("model").agg(*error_aggs).collect()
    }
    rows = []
    for model, term_names in model_terms.items():
        (coefficients, variances), (rss, holdout_rmse) = fits[
            model
        ], errors_by_model.get(model, (None, None))
        for index, name in enumerate(term_names):
            coefficient = None if coefficients is None else float(coefficients[index])
            has_std_error = coefficient is not None and n > len(term_names)
            std_error = (
                float(np.sqrt(variances[index] * rss / (n - len(term_names))))
                if has_std_error
                else None
            )
            rows.append((model, name, n, coefficient, std_error, holdout_rmse))
    schema = "model string, term string, n bigint, coefficient double, std_error double, holdout_rmse double"
    return create_local_table(predictions.sparkSession, rows, schema)
