"""Per-column moments for a bounded number of groups, used for scaling and ANOVA scores.

Moments of disjoint groups can be pooled exactly. A single aggregation by fold and class therefore gives the scaler
and the feature selection for every cross-validation fit, each using only its own training folds.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from loupe.errors import ModelError
from loupe.functions.sql import to_columns, quote_identifiers
from loupe.operators.reshape import melt_numeric
from loupe.runtime import collect_bounded

MAX_GROUPS = 4096


@dataclass(frozen=True)
class Moments:
    """Count, mean, sum of squared deviations, minimum and maximum of the finite values in each column."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation, or 1 for a constant column."""
        return np.where(
            self.squares > 0, np.sqrt(self.squares / np.maximum(self.n, 1)), 1.0
        )


def group_moments(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Return the moments by group key, for at most :data:`MAX_GROUPS` groups."""
    is_constant = "min(_value) = max(_value)"
    aggregates = to_columns(
        "double(count(*))",
        f"IF({is_constant}, min(_value), avg(_value))",
        f"IF({is_constant}, 0, count(*) * var_pop(_value))",
        "min(_value)",
        "max(_value)",
    )
    per_feature_df = (
        melt_numeric(df, cols, by)
        .groupBy(*quote_identifiers(by), "feature")
        .agg(*aggregates)
    )
    stats_by_group = defaultdict(dict)
    for row in collect_bounded(
        per_feature_df, MAX_GROUPS * len(cols), "moments per group and column"
    ):
        stats_by_group[tuple(row[: len(by)])][row[len(by)]] = row[len(by) + 1 :]
    empty_stats = (0.0, 0.0, 0.0, np.inf, -np.inf)
    return {
        key: Moments(*np.array([stats.get(name, empty_stats) for name in cols]).T)
        for key, stats in stats_by_group.items()
    }


def pool_moments(groups: Iterable[Moments]) -> Moments:
    """Combine the moments of disjoint groups into the moments of their union."""
    stacked = [
        (group.n, group.mean, group.squares, group.low, group.high) for group in groups
    ]
    if not stacked:
        raise ModelError("There are no rows to fit on.")
    n, mean, squares, low, high = np.array(stacked).transpose(1, 0, 2)
    low, high = low.min(axis=0), high.max(axis=0)
    pooled_mean = np.where(
        low == high, low, (n * mean).sum(axis=0) / np.maximum(n.sum(axis=0), 1)
    )
    return Moments(
        n.sum(axis=0),
        pooled_mean,
        (squares + n * (mean - pooled_mean) ** 2).sum(axis=0),
        low,
        high,
    )


def anova_f(class_moments: Sequence[Moments]) -> np.ndarray:
    """Return each column's one-way ANOVA F-statistic, or NaN with a single class or zero within-class variance."""
    overall = pool_moments(class_moments)
    ss_between = sum(
        group.n * (group.mean - overall.mean) ** 2 for group in class_moments
    )
    ss_within = sum(group.squares for group in class_moments)
    num_classes = sum((group.n > 0).astype(int) for group in class_moments)
    denominator = ss_within * (num_classes - 1)
    f_scores = np.full(len(ss_within), np.nan)
    return np.divide(
        ss_between * (overall.n - num_classes),
        denominator,
        out=f_scores,
        where=denominator > 0,
    )


def rank_by_score(names: Sequence[str], scores: Sequence[float]) -> list[str]:
    """Sort names by descending score, with NaN last. Ties at twelve significant digits are broken by name."""
    sort_keys = {
        name: np.inf if np.isnan(score) else -float(f"{score:.12g}")
        for name, score in zip(names, scores)
    }
    return sorted(names, key=lambda name: (sort_keys[name], name))
