"""Least squares, ridge and logistic regression.

Penalties are defined relative to the *summed* loss, with an unpenalised intercept, so ``alpha`` and ``c`` have the
same meaning for every fold and dataset size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loupe.functions.sql import literal
from loupe.ml import newton
from loupe.ml.features import FEATURES
from loupe.ml.stages import Stage
from loupe.ml.training import Inputs, Learner, TrainingSet, predict_in_one_pass

# Directions with less than this fraction of the largest variance are treated as exactly collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def dot_features(weights: Sequence[float]) -> str:
    """Return the SQL expression for the dot product of ``weights`` and the ``features`` column."""
    return " + ".join(
        f"{literal(weight)} * {FEATURES}[{index}]"
        for index, weight in enumerate(weights)
    )


@dataclass(eq=False)
class LinearModel(Stage):
    """Predicts ``features . weights + intercept``. If ``logistic``, treats that as log-odds and predicts the class."""

    weights: np.ndarray
    intercept: float
    logistic: bool = False

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score_sql = f"({dot_features(self.weights)} + {literal(self.intercept)})"
        if self.logistic:
            return dataset.selectExpr(
                "*",
                f"1 / (1 + exp(-{score_sql})) AS probability",
                f"int({score_sql} > 0) AS prediction",
            )
        return dataset.selectExpr("*", f"{score_sql} AS prediction")

    def feature_weights(self, spark: SparkSession) -> np.ndarray:
        return self.weights

    def as_function(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to predictions."""
        weights, intercept = self.weights, self.intercept
        return (
            (lambda x: x @ weights + intercept > 0)
            if self.logistic
            else (lambda x: x @ weights + intercept)
        )


@dataclass(frozen=True, kw_only=True)
class _LinearLearner(Learner):
    @classmethod
    def predict_held_out(
        cls, training: TrainingSet, fits: Sequence[tuple[Self, Inputs]]
    ) -> DataFrame:
        predictors = [model.as_function() for model in cls.fit_together(training, fits)]
        return predict_in_one_pass(training, [inputs for _, inputs in fits], predictors)


@dataclass(frozen=True, kw_only=True)
class Ridge(_LinearLearner):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared weights.

    ``alpha=0`` is ordinary least squares; with collinear features it gives the minimum-norm solution. A single
    pass accumulates the normal equations for all folds, which are then solved for each ``alpha``.
    """

    classifies: ClassVar[bool] = False
    alpha: float = 1.0

    @classmethod
    def fit_together(
        cls, training: TrainingSet, fits: Sequence[tuple[Self, Inputs]]
    ) -> list[Stage]:
        views = list(dict.fromkeys(inputs.view for _, inputs in fits))
        num_features = len(training.features)

        def compute_gram_matrices(block: np.ndarray) -> np.ndarray:
            augmented = [
                np.column_stack([x, y, np.ones(len(y))])
                for x, y in (view(block) for view in views)
            ]
            return np.stack([matrix.T @ matrix for matrix in augmented])

        gram_by_view = dict(
            zip(
                views,
                training.blocks.sum(
                    compute_gram_matrices,
                    (len(views), num_features + 2, num_features + 2),
                ),
            )
        )
        return [learner._solve(gram_by_view[inputs.view]) for learner, inputs in fits]

    def _solve(self, gram: np.ndarray) -> LinearModel:
        means = gram[-1, :-1] / gram[-1, -1]
        centred = gram[:-1, :-1] - np.outer(means, gram[-1, :-1])
        penalised = centred[:-1, :-1] + self.alpha * np.eye(len(means) - 1)
        weights = np.linalg.lstsq(
            penalised, centred[:-1, -1], rcond=_COLLINEARITY_TOLERANCE
        )[0]
        return LinearModel(weights, float(means[-1] - means[:-1] @ weights))


@dataclass(frozen=True, kw_only=True)
class Logistic(_LinearLearner):
    """Minimises ``c`` times the summed log-loss plus half the sum of squared weights."""

    classifies: ClassVar[bool] = True
    c: float = 1.0

    @classmethod
    def fit_together(
        cls, training: TrainingSet, fits: Sequence[tuple[Self, Inputs]]
    ) -> list[Stage]:
        problems = [
            newton.OptimizationProblem(
                inputs.view, np.eye(len(inputs.scaler.columns)), learner.c
            )
            for learner, inputs in fits
        ]
        newton.minimize(training.blocks, problems)
        return [
            LinearModel(problem.weights[:-1], float(problem.weights[-1]), logistic=True)
            for problem in problems
        ]
