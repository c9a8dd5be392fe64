"""Standardised feature vectors and the aggregation passes shared by all clustering methods."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from loupe.functions.randomness import DEFAULT_SEED, seeded_uniform
from loupe.ml.blocks import MatrixBlocks
from loupe.ml.features import FEATURES, fit_scaler
from loupe.operators.cleaning import complete_cases
from loupe.runtime import collect_bounded, run_concurrently, materialize

# Share of the seed sampling weight based on distance from the mean, so that small outlying groups also get seeds.
_OUTLIER_SHARE = 0.25
_DISTANCES_PER_CHUNK = 1 << 16


class Clusters(NamedTuple):
    """Per-cluster aggregates over the points assigned to each centre."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    distances: np.ndarray
    squared_distances: np.ndarray

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all points to their centres."""
        return float(self.squared_distances.sum())

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, or its centre if the cluster is empty."""
        return np.divide(
            self.sums,
            self.sizes[:, None],
            out=self.centres.copy(),
            where=self.sizes[:, None] > 0,
        )


class Points:
    """The rows with no missing values in ``cols``, standardised into ``features`` and cached for repeated passes.

    Use as a context manager to release the cache on exit. ``rows`` remains usable afterwards.
    """

    def __init__(
        self, df: DataFrame, key: str, cols: Sequence[str], seed: int = DEFAULT_SEED
    ):
        self.spark = df.sparkSession
        self.key = key
        self.cols = list(cols)
        self.seed = seed
        complete_df = materialize(complete_cases(df, cols))
        self.scaler, self.size = run_concurrently(
            self.spark, lambda: fit_scaler(complete_df, cols, True), complete_df.count
        )
        self.rows = self.scaler.transform(complete_df)
        self.blocks = MatrixBlocks(
            self.rows, [f"{FEATURES}[{index}]" for index in range(len(cols))], self.size
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.blocks.release()

    def count_distinct(self, up_to: int) -> int:
        """The number of distinct points, or ``up_to`` if there are more."""
        return self.rows.select(FEATURES).distinct().limit(up_to).count()

    def assign(self, centre_sets: Sequence[np.ndarray]) -> list[Clusters]:
        """Assign every point to its nearest centre in each set and aggregate per cluster, in a single pass."""
        end_offsets = np.cumsum([len(centres) for centres in centre_sets])

        def aggregate_block(block: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [cluster_totals(block, centres) for centres in centre_sets]
            )

        totals_by_set = np.split(
            self.blocks.sum(aggregate_block, (end_offsets[-1], len(self.cols) + 3)),
            end_offsets[:-1],
        )
        return [
            Clusters(c, totals[:, 0], totals[:, 3:], totals[:, 1], totals[:, 2])
            for c, totals in zip(centre_sets, totals_by_set)
        ]

    def sum_up(self, centre_sets: Sequence[np.ndarray]) -> list[Clusters]:
        """Like :meth:`assign`, but batches the matrix products of many small sets. ``distances`` is left as NaN."""
        order = sorted(
            range(len(centre_sets)), key=lambda index: len(centre_sets[index])
        )
        stacks = [
            np.stack(list(group), axis=1)
            for _, group in groupby((centre_sets[index] for index in order), len)
        ]
        end_offsets = np.cumsum([len(centre_sets[index]) for index in order])
        totals = self.blocks.sum(
            lambda block: _stacked_totals(block, stacks),
            (end_offsets[-1], len(self.cols) + 2),
        )
        totals_by_set = dict(zip(order, np.split(totals, end_offsets[:-1])))
        results = []
        for index, centres in enumerate(centre_sets):
            sums = totals_by_set[index][:, :-2]
            sizes = totals_by_set[index][:, -2]
            sq_norms = totals_by_set[index][:, -1]
            sq_distances = sq_norms + (
                centres * (sizes[:, None] * centres - 2 * sums)
            ).sum(axis=1)
            results.append(
                Clusters(
                    centres,
                    sizes,
                    sums,
                    np.full(len(sizes), np.nan),
                    np.maximum(sq_distances, 0),
                )
            )
        return results

    def summarize(self, max_clusters: int, refinements: int = 0) -> Clusters:
        """Reduce all points to at most ``size`` small, non-empty clusters. Fewer distinct points stay apart.

        Seeds are drawn by a hash of their values, so copies of a point do not crowd out other points.
        """
        candidates = self.rows.select(
            seed_priority(*self.cols, seed=self.seed).alias("priority"), FEATURES
        )
        pruned = candidates.mapInArrow(
            lambda batches: _prune_by_priority(batches, max_clusters), candidates.schema
        )
        seeds = pruned.distinct().orderBy("priority").limit(max_clusters)
        centres = np.array(
            [
                row[FEATURES]
                for row in collect_bounded(seeds, max_clusters, "seed points")
            ]
        )
        for _ in range(refinements + 1):
            (clusters,) = self.assign([centres])
            clusters = Clusters(*(field[clusters.sizes > 0] for field in clusters))
            centres = clusters.means
        return clusters


def seed_priority(*key: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a weighted random priority by ``key`` for sampling seeds (lowest first) from standardised ``features``."""
    mean_square = expr(
        f"aggregate({FEATURES}, 0D, (sum, x) -> sum + x * x) / size({FEATURES})"
    )
    return seeded_uniform("seeds", *key, seed=seed) / (
        1 - _OUTLIER_SHARE + _OUTLIER_SHARE * mean_square
    )


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre. A tiny bias breaks exact ties in favour of the lowest index."""
    bias = (centres * centres).sum(axis=1) / 2 + 1e-13 * np.arange(len(centres))
    chunk_size = max(1, _DISTANCES_PER_CHUNK // len(centres))
    x, hyperplanes = np.column_stack([x, np.ones(len(x))]), np.vstack(
        [centres.T, -bias]
    )
    return np.concatenate(
        [
            (x[i : i + chunk_size] @ hyperplanes).argmax(axis=1)
            for i in range(0, len(x), chunk_size)
        ]
    )


def cluster_totals(
    x: np.ndarray, centres: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Sum the weight, distance, squared distance and coordinates of the points assigned to each centre."""
    labels = nearest_centre(x, centres)
    residuals = x - centres[labels]
    sq_distances = np.einsum("ij,ij->i", residuals, residuals)
    terms = (np.ones(len(x)), np.sqrt(sq_distances), sq_distances, *x.T)
    return np.column_stack(
        [np.bincount(labels, term * weights, len(centres)) for term in terms]
    )


def _stacked_totals(x: np.ndarray, stacks: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the coordinates, count and squared norm per set and centre. Each stack has shape (k, sets, features)."""
    terms = np.column_stack([x, np.ones(len(x)), np.einsum("ij,ij->i", x, x)])
    x_transposed = np.ascontiguousarray(terms[:, :-1].T)
    results = []
    for stack in stacks:
        k, num_sets, _ = stack.shape
        bias = (stack * stack).sum(axis=2) / 2 + 1e-13 * np.arange(k)[:, None]
        hyperplanes = np.dstack([stack, -bias]).reshape(k * num_sets, -1)
        totals = np.zeros((k * num_sets, terms.shape[1]))
        chunk_size = max(1, _DISTANCES_PER_CHUNK // (k * num_sets))
        for start in range(0, len(x), chunk_size):
            scores = (
                hyperplanes @ x_transposed[:, start : start + chunk_size]
            ).reshape(k, -1)
            is_nearest = scores == scores.max(axis=0)
            if np.count_nonzero(is_nearest) > is_nearest.shape[1]:
                is_nearest &= is_nearest.cumsum(axis=0) == 1
            scores[:] = is_nearest
            totals += (
                scores.reshape(k * num_sets, -1) @ terms[start : start + chunk_size]
            )
        results.append(
            totals.reshape(k, num_sets, -1).swapaxes(0, 1).reshape(k * num_sets, -1)
        )
    return np.concatenate(results)


def _prune_by_priority(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose ``priority`` is among the ``limit`` lowest distinct values seen so far in the partition."""
    lowest_priorities = np.array([np.inf])
    for batch in batches:
        priorities = np.asarray(batch["priority"])
        lowest_priorities = np.union1d(
            lowest_priorities, priorities[priorities < lowest_priorities[-1]]
        )[:limit]
        yield batch.filter(priorities <= lowest_priorities[-1])
