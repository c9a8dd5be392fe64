"""k-means with restarts, fitted for multiple values of k at once.

Running 25 restarts for each of nine values of k would take 225 fits of dozens of passes each, so all fits share every
pass instead. As in k-means||, each restart is initialised by clustering a fixed-size weighted summary of the points.
It then runs to convergence on the full dataset, and the result with the lowest inertia is kept for each k.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loupe.errors import ModelError
from loupe.functions.sql import literal
from loupe.ml.clustering.points import Clusters, Points, cluster_totals
from loupe.ml.features import FEATURES
from loupe.ml.stages import Stage
from loupe.runtime import collect_bounded, get_parallelism

SUMMARY_SIZE = 1024
_MAX_ITERATIONS = 400
# Convergence threshold for the sum of squared centre shifts, in standardised units.
_TOLERANCE = 1e-4
# Centres that keep moving in the same direction overshoot the mean. Any factor below two still reduces the inertia.
_OVER_RELAXATION = 1.9


@dataclass(eq=False)
class NearestCentre(Stage):
    """Adds ``cluster``, the index of the nearest centre (lowest on ties), and its ``distance``. Supports streaming."""

    centres: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sq_distances_sql = ", ".join(
            " + ".join(
                f"pow({FEATURES}[{index}] - {literal(value)}, 2)"
                for index, value in enumerate(centre)
            )
            for centre in self.centres
        )
        return dataset.selectExpr(
            "*", f"array({sq_distances_sql}) AS _squared"
        ).selectExpr(
            "* EXCEPT (_squared)",
            "int(array_position(_squared, array_min(_squared))) - 1 AS cluster",
            "sqrt(array_min(_squared)) AS distance",
        )


def kmeans(
    points: Points, k_values: Sequence[int], restarts: int = 10
) -> dict[int, Clusters]:
    """Return the best clustering found for each k, with centres sorted lexicographically by their coordinates."""
    summary = points.summarize(max(SUMMARY_SIZE, 16 * max(k_values)))
    if len(summary.sizes) < max(k_values):
        raise ModelError(
            f"{max(k_values)} clusters need as many distinct points; there are {len(summary.sizes)}."
        )
    active_runs = [
        _KMeansRun(centres)
        for centres in _init_restarts(points, summary, k_values, restarts)
    ]
    best: dict[int, Clusters] = {}
    for _ in range(_MAX_ITERATIONS):
        clusterings = points.sum_up([run.centres for run in active_runs])
        for clusters in clusterings:
            k = len(clusters.centres)
            if clusters.sizes.all() and (
                k not in best or clusters.inertia < best[k].inertia * (1 - 1e-12)
            ):
                best[k] = clusters
        active_runs = [
            run
            for run, clusters in zip(active_runs, clusterings)
            if run.advance(clusters)
        ]
        if not active_runs:
            break
    if set(best) != set(k_values):
        raise ModelError("k-means found no partition without an empty cluster.")
    best = dict(
        zip(best, points.assign([clusters.centres for clusters in best.values()]))
    )
    return {
        k: Clusters(*(field[np.lexsort(best[k].centres.T[::-1])] for field in best[k]))
        for k in k_values
    }


class _KMeansRun:
    """The state of a single k-means restart as it iterates on the full dataset."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self._shift = np.zeros_like(centres)

    def advance(self, clusters: Clusters) -> bool:
        """Move the centres towards their cluster means. Return False once they have converged."""
        shift = clusters.means - clusters.centres
        same_direction = (shift * self._shift).sum() > 0
        self.centres = (
            clusters.centres + (_OVER_RELAXATION if same_direction else 1) * shift
        )
        self._shift = shift
        return (shift * shift).sum() > _TOLERANCE


def _init_restarts(
    points: Points, summary: Clusters, k_values: Sequence[int], restarts: int
) -> list[np.ndarray]:
    """Compute the initial centres for all restarts, deduplicating identical initialisations."""
    x = summary.means
    weights = summary.sizes
    seed = points.seed
    runs = [(k, restart) for k in k_values for restart in range(restarts)]

    def init_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_runs = [runs[index] for index in batch["id"].to_pylist()]
            centre_sets = (
                _init_centres(x, weights, k, np.random.default_rng([seed, k, n]))
                for k, n in batch_runs
            )
            yield pa.record_batch(
                {
                    "centres": [
                        centres[np.lexsort(centres.T)].ravel()
                        for centres in centre_sets
                    ]
                }
            )

    run_ids = points.spark.range(
        len(runs), numPartitions=min(len(runs), get_parallelism(points.spark))
    )
    centre_rows = collect_bounded(
        run_ids.mapInArrow(init_partition, "centres array<double>"),
        len(runs),
        "restarts",
    )
    return [
        np.reshape(centres, (-1, x.shape[1]))
        for centres in sorted({tuple(row.centres) for row in centre_rows})
    ]


def _init_centres(
    x: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ seeding (Arthur and Vassilvitskii 2007), then Lloyd's algorithm, on weighted points."""
    centre_indices = []
    min_sq_distances = np.full(len(x), np.inf)
    for _ in range(k):
        sampling_weights = weights * min_sq_distances if centre_indices else weights
        candidates = rng.choice(
            len(x),
            2 + int(math.log(k)) if centre_indices else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, ((x - x[candidates, None]) ** 2).sum(axis=2)
        )
        best_candidate = (candidate_sq_distances @ weights).argmin()
        centre_indices.append(candidates[best_candidate])
        min_sq_distances = candidate_sq_distances[best_candidate]
    centres = x[centre_indices]
    for _ in range(_MAX_ITERATIONS):
        totals = cluster_totals(x, centres, weights)
        prev_centres = centres
        centres = np.divide(
            totals[:, 3:], totals[:, :1], out=centres.copy(), where=totals[:, :1] > 0
        )
        if np.array_equal(centres, prev_centres):
            break
    return centres
