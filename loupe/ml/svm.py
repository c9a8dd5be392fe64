"""An approximate RBF-kernel support vector machine whose cost is linear in the row count.

An exact kernel SVM compares all pairs of rows. This one also trains on all rows, but builds its decision
function from a fixed number of landmark rows (the Nystroem approximation; Williams and Seeger 2001), and
smooths the hinge loss so that Newton's method applies (Chapelle 2007). Probabilities come from Platt
scaling, a logistic fit to the training margins (Platt 1999).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from loupe.functions.randomness import DEFAULT_SEED, seeded_hash
from loupe.functions.sql import literal
from loupe.ml import newton
from loupe.ml.blocks import as_matrix
from loupe.ml.features import FEATURES
from loupe.ml.stages import Stage
from loupe.ml.training import Inputs, Learner, TrainingSet, View, predict_in_one_pass
from loupe.operators.sampling import sample_n
from loupe.runtime import collect_bounded

# (sharpness, tolerance) steps, each warm-started from the previous solution. At the final sharpness the
# smoothed loss is within 0.09 of the hinge loss at the hinge point, and within 0.003 half a margin away.
_SHARPNESS_SCHEDULE = ((2.0, 1e-2), (8.0, 1e-4))


@dataclass(eq=False)
class KernelMachine(Stage):
    """A fitted SVM that adds ``margin``, ``prediction``, and a ``probability`` non-decreasing in the margin."""

    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    intercept: float
    platt_slope: float = 1.0
    platt_intercept: float = 0.0

    def margin_function(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the margin for each row of a feature matrix."""
        kernel = partial(_rbf_kernel, self.landmarks, self.gamma)
        weights = self.weights
        intercept = self.intercept
        return lambda x: (kernel(x) * weights).sum(axis=1) + intercept

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin_fn = self.margin_function()

        @arrow_udf("double")
        def kernel_margin(features: pa.Array) -> pa.Array:
            return pa.array(margin_fn(as_matrix(features)), from_pandas=True)

        log_odds = (
            f"{literal(self.platt_slope)} * margin + {literal(self.platt_intercept)}"
        )
        return dataset.withColumn("margin", kernel_margin(FEATURES)).selectExpr(
            "*",
            f"1 / (1 + exp(-({log_odds}))) AS probability",
            "int(margin > 0) AS prediction",
        )


@dataclass(frozen=True, kw_only=True)
class KernelSvm(Learner):
    """An SVM learner with kernel ``exp(-gamma * squared distance)``; ``gamma`` defaults to 1 / feature count.

    On standardised features this default matches both common heuristics, ``1 / p`` and ``1 / (p * var)``.
    """

    classifies: ClassVar[bool] = True
    c: float = 1.0
    gamma: float | None = None
    landmarks: int = 128
    seed: int = DEFAULT_SEED

    @classmethod
    def fit_together(
        cls, training: TrainingSet, fits: Sequence[tuple[Self, Inputs]]
    ) -> list[Stage]:
        models = _fit_margins(training, fits)
        calibrations = [
            newton.OptimizationProblem(
                _apply_feature_map(inputs.view, model.margin_function()),
                np.eye(1),
                c=1.0,
            )
            for (_, inputs), model in zip(fits, models)
        ]
        newton.minimize(training.blocks, calibrations, tolerance=1e-4)
        return [
            replace(
                model,
                platt_slope=max(0.0, float(platt.weights[0])),
                platt_intercept=float(platt.weights[1]),
            )
            for model, platt in zip(models, calibrations)
        ]

    @classmethod
    def predict_held_out(
        cls, training: TrainingSet, fits: Sequence[tuple[Self, Inputs]]
    ) -> DataFrame:
        margin_fns = [model.margin_function() for model in _fit_margins(training, fits)]
        predictors = [
            lambda x, margin_fn=margin_fn: margin_fn(x) > 0 for margin_fn in margin_fns
        ]
        return predict_in_one_pass(training, [inputs for _, inputs in fits], predictors)


def _fit_margins(
    training: TrainingSet, fits: Sequence[tuple[KernelSvm, Inputs]]
) -> list[KernelMachine]:
    @cache
    def sample_landmark_candidates(count: int, seed: int) -> np.ndarray:
        # Oversample by 2x so that enough rows remain after a fit excludes its held-out fold.
        sampled_df = sample_n(training.rows, 2 * count, "_key", seed, "landmarks")
        shuffled_df = sampled_df.orderBy(
            seeded_hash("landmarks", "_key", seed=seed)
        ).drop("_key")
        return np.array(collect_bounded(shuffled_df, 2 * count, "landmarks"), float)

    @cache
    def build_kernel_basis(
        inputs: Inputs, count: int, seed: int, gamma: float
    ) -> tuple[np.ndarray, View]:
        landmarks = np.unique(
            inputs.view(sample_landmark_candidates(count, seed))[0][:count], axis=0
        )
        return landmarks, _apply_feature_map(
            inputs.view, partial(_rbf_kernel, landmarks, gamma)
        )

    kernel_params, problems = [], []
    for learner, inputs in fits:
        gamma = learner.gamma or 1 / len(inputs.scaler.columns)
        landmarks, design = build_kernel_basis(
            inputs, learner.landmarks, learner.seed, gamma
        )
        kernel_params.append((landmarks, gamma))
        problems.append(
            newton.OptimizationProblem(
                design, _rbf_kernel(landmarks, gamma, landmarks), learner.c, margin=1.0
            )
        )
    for sharpness, tolerance in _SHARPNESS_SCHEDULE:
        for problem in problems:
            problem.sharpness = sharpness
        newton.minimize(training.blocks, problems, tolerance)
    return [
        KernelMachine(*params, problem.weights[:-1], float(problem.weights[-1]))
        for params, problem in zip(kernel_params, problems)
    ]


def _apply_feature_map(
    view: View, feature_map: Callable[[np.ndarray], np.ndarray]
) -> View:
    def mapped_view(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x, y = view(block)
        return feature_map(x), y

    return mapped_view


def _rbf_kernel(landmarks: np.ndarray, gamma: float, x: np.ndarray) -> np.ndarray:
    kernel = 2 * x @ landmarks.T
    kernel -= (x * x).sum(axis=1)[:, None]
    kernel -= (landmarks * landmarks).sum(axis=1)
    kernel *= gamma
    return np.exp(kernel, out=kernel)
