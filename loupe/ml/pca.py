"""Principal component analysis (PCA) of standardised features in a single pass over the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loupe.ml.features import FEATURES, fit_scaler
from loupe.ml.linear import dot_features
from loupe.ml.stages import Stage
from loupe.operators.cleaning import complete_cases
from loupe.runtime import create_local_table


@dataclass(eq=False)
class PrincipalAxes(Stage):
    """Projects centred ``features`` onto unit-length axes, adding the scores ``pc1``, ``pc2``, etc."""

    axes: np.ndarray
    explained_ratio: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.selectExpr(
            "*",
            *(
                f"{dot_features(axis)} AS pc{n}"
                for n, axis in enumerate(self.axes, start=1)
            ),
        )

    def loadings(self, spark: SparkSession, feature_names: list[str]) -> DataFrame:
        """Return ``(component, feature, loading, explained_ratio)``, with components numbered from 1."""
        rows = [
            (component, name, float(loading), float(ratio))
            for component, (axis, ratio) in enumerate(
                zip(self.axes, self.explained_ratio), start=1
            )
            for name, loading in zip(feature_names, axis)
        ]
        return create_local_table(
            spark,
            rows,
            "component int, feature string, loading double, explained_ratio double",
        )


def fit_principal_axes(
    scaled_df: DataFrame, num_features: int, k: int = 2
) -> PrincipalAxes:
    """Fit the top ``k`` principal axes of centred ``features``, each signed so its largest loading is positive."""
    pairs = list(combinations_with_replacement(range(num_features), 2))
    upper_triangle = np.zeros((num_features, num_features))
    covariances_df = scaled_df.selectExpr(
        *(f"avg({FEATURES}[{a}] * {FEATURES}[{b}])" for a, b in pairs)
    )
    upper_triangle[tuple(zip(*pairs))] = covariances_df.first()
    variances, eigenvectors = np.linalg.eigh(upper_triangle, UPLO="U")
    axes = eigenvectors.T[::-1][:k]
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return PrincipalAxes(
        axes * signs[:, None], variances[::-1][:k] / (variances.sum() or 1)
    )


def pca_project(df: DataFrame, cols: Sequence[str], k: int = 2) -> DataFrame:
    """Add the first ``k`` principal component scores of the standardised columns; NULL for incomplete rows."""
    complete_df = complete_cases(df, cols)
    scaler = fit_scaler(complete_df, cols, assemble=True)
    return (
        fit_principal_axes(scaler.transform(complete_df), len(cols), k)
        .transform(scaler.transform(df))
        .drop(FEATURES)
    )
