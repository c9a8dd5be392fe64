"""Feature preprocessing without data leakage: fit on the training set, then apply the fitted values to any dataset.

Fitting runs Spark aggregations. Transforming is a plain projection, so it also works on streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loupe.functions.sql import Scalar, literal, value_or_null, quote_identifier
from loupe.ml.moments import anova_f, group_moments, pool_moments, rank_by_score
from loupe.ml.stages import Stage
from loupe.operators.cleaning import complete_cases
from loupe.operators.quantiles import quantiles
from loupe.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_table,
    map_concurrently,
)

MAX_LEVELS = 2000
# The array column in which predictors expect their selected and standardised features.
FEATURES = "features"
# Output column prefixes for scaled numeric features, one-hot levels and passthrough indicators.
NUMERIC = "numeric__"
CATEGORICAL = "categorical__"
INDICATOR = "missing__"


@dataclass(eq=False)
class ColumnCopier(Stage):
    """Copies columns to new names, so that later stages leave the originals unchanged."""

    sources: dict[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.selectExpr(
            "*",
            *(
                f"{quote_identifier(source)} AS {quote_identifier(target)}"
                for target, source in self.sources.items()
            ),
        )


@dataclass(eq=False)
class MedianImputer(Stage):
    """Imputes missing values in each column with its training median."""

    medians: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_exprs = {
            name: f"coalesce({value_or_null(dataset, name)}, {literal(median)})"
            for name, median in self.medians.items()
        }
        return _with_formulas(dataset, imputed_exprs)


@dataclass(eq=False)
class Scaler(Stage):
    """Standardises columns in place, or into the ``features`` array column if ``assemble`` is set."""

    columns: list[str]
    means: np.ndarray
    scales: np.ndarray
    assemble: bool = False

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: f"({value_or_null(dataset, name)} - {literal(mean)}) / {literal(scale)}"
            for name, mean, scale in zip(self.columns, self.means, self.scales)
        }
        return _with_formulas(
            dataset,
            (
                {FEATURES: f"array({', '.join(scaled_exprs.values())})"}
                if self.assemble
                else scaled_exprs
            ),
        )


@dataclass(eq=False)
class OneHotEncoder(Stage):
    """Adds a ``<prefix><column>_<level>`` column per training level. Unseen and missing values encode as all zeros."""

    levels: dict[str, list[Scalar]]
    prefix: str = ""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicator_exprs = {
            f"{self.prefix}{name}_{level}": f"double({quote_identifier(name)} <=> {literal(level)})"
            for name, levels in self.levels.items()
            for level in levels
        }
        return _with_formulas(dataset, indicator_exprs)


def fit_imputer(train_df: DataFrame, cols: Sequence[str]) -> MedianImputer:
    """Fit an imputer using exact medians. Columns with no training values are not imputed."""
    if not cols:
        return MedianImputer({})
    medians = dict(
        collect_bounded(
            quantiles(train_df, cols, {"median": 0.5}).drop("n"), len(cols), "medians"
        )
    )
    return MedianImputer({name: medians[name] for name in cols if name in medians})


def fit_scaler(
    train_df: DataFrame, cols: Sequence[str], assemble: bool = False
) -> Scaler:
    """Fit a scaler using means and population standard deviations. Constant columns get a scale of 1."""
    if not cols:
        return Scaler([], [], [], assemble)
    moments = pool_moments(group_moments(train_df, cols).values())
    return Scaler(list(cols), moments.mean, moments.scale, assemble)


def fit_one_hot(
    train_df: DataFrame, cols: Sequence[str], prefix: str = ""
) -> OneHotEncoder:
    """Fit a one-hot encoder on each column's sorted levels, allowing at most :data:`MAX_LEVELS` per column."""

    def collect_levels(name: str) -> list[Scalar]:
        distinct_df = complete_cases(train_df.select(quote_identifier(name))).distinct()
        return sorted(
            level
            for (level,) in collect_bounded(
                distinct_df, MAX_LEVELS, f"levels of {name}"
            )
        )

    levels = map_concurrently(train_df.sparkSession, collect_levels, cols)
    return OneHotEncoder(dict(zip(cols, levels)), prefix)


def fit_preprocessor(
    train_df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    passthrough: Sequence[str] = (),
) -> PipelineModel:
    """Fit a pipeline that imputes and scales numeric columns, one-hot encodes categories and passes indicators through.

    The model adds its :func:`prepared_columns` and keeps all input columns. A numeric column with no training
    values produces no feature.
    """
    imputer, encoder = run_concurrently(
        train_df.sparkSession,
        lambda: fit_imputer(train_df, numeric),
        lambda: fit_one_hot(train_df, categorical, CATEGORICAL),
    )
    numeric_copier = ColumnCopier({NUMERIC + name: name for name in imputer.medians})
    imputer = MedianImputer(
        {NUMERIC + name: median for name, median in imputer.medians.items()}
    )
    imputed_df = imputer.transform(numeric_copier.transform(train_df))
    scaler = _refine_means(fit_scaler(imputed_df, list(imputer.medians)), imputed_df)
    indicator_copier = ColumnCopier({INDICATOR + name: name for name in passthrough})
    return PipelineModel([numeric_copier, imputer, scaler, encoder, indicator_copier])


def prepared_columns(prepared_df: DataFrame, *prefixes: str) -> list[str]:
    """Return the feature columns added by a preprocessor, in order, optionally filtered by prefix."""
    return [
        name
        for name in prepared_df.columns
        if name.startswith(prefixes or (NUMERIC, CATEGORICAL, INDICATOR))
    ]


def impute_median(df: DataFrame, cols: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Impute missing values in ``df`` with the medians of ``fit_on``."""
    return fit_imputer(fit_on, cols).transform(df)


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Centre and scale columns of ``df`` using the means and standard deviations of ``fit_on``."""
    return fit_scaler(fit_on, cols).transform(df)


def one_hot(df: DataFrame, cols: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Add a 0/1 column to ``df`` for each level seen in ``fit_on``."""
    return fit_one_hot(fit_on, cols).transform(df)


def prepare_features(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    passthrough: Sequence[str],
    fit_on: DataFrame,
) -> DataFrame:
    """Fit a preprocessor on ``fit_on`` with :func:`fit_preprocessor` and apply it to ``df``."""
    return fit_preprocessor(fit_on, numeric, categorical, passthrough).transform(df)


def select_k_best(df: DataFrame, cols: Sequence[str], label: str, k: int) -> DataFrame:
    """Rank columns by ANOVA F-score and return ``(feature, f_score, f_rank, selected)``, selecting the top ``k``."""
    class_moments = list(
        group_moments(complete_cases(df, [label]), cols, [label]).values()
    )
    scores = dict(
        zip(
            cols,
            anova_f(class_moments) if class_moments else np.full(len(cols), np.nan),
        )
    )
    rows = [
        (name, None if np.isnan(scores[name]) else scores[name], rank, rank <= k)
        for rank, name in enumerate(rank_by_score(cols, list(scores.values())), start=1)
    ]
    return create_local_table(
        df.sparkSession,
        rows,
        "feature string, f_score double, f_rank int, selected boolean",
    )


def _refine_means(scaler: Scaler, train_df: DataFrame) -> Scaler:
    """Correct the means with a second pass, since summing centred values accumulates far less rounding error."""
    if not scaler.columns:
        return scaler
    residual_means = (
        scaler.transform(train_df)
        .selectExpr(*(f"avg({quote_identifier(name)})" for name in scaler.columns))
        .first()
    )
    return Scaler(
        scaler.columns,
        scaler.means + np.array(residual_means) * scaler.scales,
        scaler.scales,
    )


def _with_formulas(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
