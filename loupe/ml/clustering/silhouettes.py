"""The silhouette by plain Euclidean distance (Rousseeuw 1987), at a cost that is linear in the rows.

MLlib's evaluator uses squared distances, which gives another number, and the true definition compares all pairs of
rows. Here every cluster is summarised by at most :data:`CELLS` cells, each with the count, mean and variance of its
rows, and every row is scored against those. A cluster of no more rows than cells is represented exactly. Summaries are
made and used a bounded block of clusters at a time, so there may be any number of clusters.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, row_number, xxhash64

from loupe.functions.randomness import DEFAULT_SEED
from loupe.functions.sql import to_columns, quote_identifier
from loupe.ml.blocks import as_matrix, sum_arrays
from loupe.ml.clustering.points import Clusters, Points, nearest_centre, seed_priority
from loupe.ml.features import FEATURES, Scaler, fit_scaler
from loupe.operators.cleaning import complete_cases, select_features
from loupe.runtime import (
    collect_bounded,
    collect_in_blocks,
    materialize,
    get_partition_count,
    ensure_min_partitions,
)

CELLS = 128
_CELLS_PER_BLOCK = 1 << 16
_DISTANCES_PER_CHUNK = 1 << 16


def partition_silhouettes(
    points: Points, partitions: Sequence[Clusters]
) -> list[float]:
    """The mean silhouette of several nearest-centre partitions, all measured in the same passes."""
    centre_sets = [clusters.centres for clusters in partitions]
    firsts = np.cumsum([0, *map(len, centre_sets)])

    def label(x: np.ndarray) -> list[np.ndarray]:
        return [
            first + nearest_centre(x, centres)
            for first, centres in zip(firsts, centre_sets)
        ]

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest = np.full((firsts[-1], CELLS), np.inf)
        for batch in filter(len, batches):
            priorities = np.asarray(batch["priority"])
            for clusters in label(as_matrix(batch[FEATURES])):
                rows = np.flatnonzero(priorities <= lowest[clusters, -1])
                for cluster in np.unique(clusters[rows]):
                    drawn = priorities[rows[clusters[rows] == cluster]]
                    lowest[cluster] = np.sort(np.append(lowest[cluster], drawn))[:CELLS]
                rows = rows[priorities[rows] <= lowest[clusters[rows], -1]]
                yield batch.take(rows).append_column(
                    "cluster", pa.array(clusters[rows])
                )

    drawn = points.rows.select(
        FEATURES, seed_priority(points.key, seed=points.seed).alias("priority")
    )
    candidates = drawn.mapInArrow(
        leading, f"{FEATURES} array<double>, priority double, cluster bigint"
    )
    owners, centres = _seeds_to_arrays(_select_seeds(candidates).toArrow())

    def cell_totals(x: np.ndarray) -> np.ndarray:
        return sum(_cell_totals(owners, centres, clusters, x) for clusters in label(x))

    sums = points.blocks.sum(cell_totals, (len(centres), centres.shape[1] + 2))
    summaries = [
        _build_cell_summaries(owners, centres, sums, (first <= owners) & (owners < end))
        for first, end in pairwise(firsts)
    ]

    def silhouette_totals(x: np.ndarray) -> np.ndarray:
        return np.array(
            [
                _silhouette_scores(*cells.distances(x, own)).sum()
                for cells, own in zip(summaries, label(x))
            ]
        )

    means = points.blocks.sum(silhouette_totals, (len(partitions),)) / points.size
    return [
        mean if len(cells.clusters) > 1 else None
        for mean, cells in zip(means.tolist(), summaries)
    ]


def silhouette(
    df: DataFrame, cols: Sequence[str], cluster: str, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``(cluster, n, silhouette, overall_silhouette)`` for the groups of any column, on standardised rows.

    With a single group, both silhouettes are NULL.
    """
    rows = materialize(
        ensure_min_partitions(
            complete_cases(select_features(df, [key, cluster, *cols]))
        )
    )
    unfitted = Scaler(
        list(cols), np.zeros(len(cols)), np.ones(len(cols)), assemble=True
    )
    scaled = (
        unfitted if rows.isEmpty() else fit_scaler(rows, cols, assemble=True)
    ).transform(rows)
    priority = seed_priority(key, seed=seed).alias("priority")
    scored = _score_rows(
        scaled.select(
            FEATURES,
            priority,
            *to_columns("0 AS partition", f"{quote_identifier(cluster)} AS label"),
        )
    )
    groups = materialize(
        scored.groupBy("label").agg(
            *to_columns("count(*) AS n", "avg(silhouette) AS silhouette")
        )
    )
    (overall,) = groups.selectExpr("sum(n * silhouette) / sum(n)").first()
    return groups.select("*", lit(overall).cast("double")).toDF(
        cluster, "n", "silhouette", "overall_silhouette"
    )


class _CellSummaries(NamedTuple):
    """The summaries of some clusters of one partition. Cells are in order of cluster, each from its ``first``."""

    clusters: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def distances(
        self, x: np.ndarray, own: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each row's mean distance to the others of its ``own`` cluster, and the least to another; else infinity."""
        members = np.add.reduceat(self.sizes, self.firsts)
        variances = self.variances
        width = x.shape[1]
        # Slightly low norms make the rounding error of equal points negative, so that they clip to zero.
        row_norms, cell_norms = (
            (1 - 1e-14) * np.einsum("ij,ij->i", side, side) for side in (x, self.means)
        )
        x = np.column_stack([x, row_norms, np.ones(len(x))])
        planes = np.vstack(
            [-2 * self.means.T, np.ones(len(variances)), cell_norms + variances]
        )
        # The mean distance to a cell is the root of the mean square less the variance of the distance, as if the cell
        # were a round Gaussian cloud. That variance is ``scatter - correction / mean_square``.
        least = variances + 1e-300
        scatter = variances / width + 1e-300
        correction = variances**2 / (2 * width)
        found = np.empty((2, len(x)))
        step = 1 + _DISTANCES_PER_CHUNK // len(variances)
        buffers = np.empty((2, step, len(variances)))

        def summed(some: np.ndarray) -> np.ndarray:
            squares, spare = buffers[:, : len(some)]
            np.maximum(np.matmul(some, planes, out=squares), least, out=squares)
            squares += np.divide(correction, squares, out=spare)
            squares -= scatter
            np.sqrt(squares, out=squares)
            squares *= self.sizes
            return np.add.reduceat(squares, self.firsts, axis=1)

        stride = 1 + _DISTANCES_PER_CHUNK // len(members)
        for rows in (
            slice(start, start + stride) for start in range(0, len(x), stride)
        ):
            sums = np.concatenate(
                [summed(x[rows][at : at + step]) for at in range(0, len(x[rows]), step)]
            )
            sums = np.ascontiguousarray(sums.T)
            is_own = own[rows] == self.clusters[:, None]
            inside = np.where(
                is_own & (members[:, None] > 1),
                sums / np.maximum(members[:, None] - 1, 1),
                np.inf,
            )
            found[:, rows] = inside.min(axis=0), np.where(
                is_own, np.inf, sums / members[:, None]
            ).min(axis=0)
        return found[0], found[1]


def _silhouette_scores(inside: np.ndarray, outside: np.ndarray) -> np.ndarray:
    """Zero for a row that is alone in its cluster, or has no distance to any row."""
    larger = np.maximum(inside, outside)
    scored = np.isfinite(larger) & (larger > 0)
    return np.subtract(
        outside, inside, out=np.zeros(len(larger)), where=scored
    ) / np.where(scored, larger, 1)


def _select_seeds(rows: DataFrame) -> DataFrame:
    """The :data:`CELLS` rows of lowest ``priority`` in each ``cluster``, with their ``place``."""
    place = row_number().over(Window.partitionBy("cluster").orderBy("priority"))
    return rows.withColumn("place", place).filter(f"place <= {CELLS}")


def _seeds_to_arrays(seeds: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The cluster and the features of each seed, in order of cluster and place."""
    seeds = seeds.sort_by([("cluster", "ascending"), ("place", "ascending")])
    return seeds["cluster"].to_numpy(), as_matrix(seeds[FEATURES])


def _build_cell_summaries(
    owners: np.ndarray, centres: np.ndarray, sums: np.ndarray, wanted: np.ndarray
) -> _CellSummaries:
    """The non-empty cells of the ``wanted`` seeds, from their :func:`_cell_totals`."""
    used = wanted & (sums[:, 0] > 0)
    sizes = sums[used, 0]
    shifts = sums[used, 2:] / sums[used, :1]
    variances = np.maximum(sums[used, 1] / sizes - (shifts * shifts).sum(axis=1), 0)
    return _CellSummaries(
        *np.unique(owners[used], return_index=True),
        sizes,
        centres[used] + shifts,
        variances,
    )


def _score_rows(rows: DataFrame) -> DataFrame:
    """Add the ``silhouette`` of rows with ``features``, a seed ``priority`` and a ``label`` in a ``partition``."""
    rows = rows.withColumn("cluster", xxhash64("partition", "label"))
    seeds = _select_seeds(rows).select("partition", "cluster", "place", FEATURES)
    measured = rows.withColumns(dict.fromkeys(["inside", "outside"], lit(np.inf)))
    for number, block in enumerate(
        collect_in_blocks(seeds, "cluster", _CELLS_PER_BLOCK)
    ):
        measured = _update_distances(
            materialize(measured) if number else measured,
            _summarize_clusters(rows, block),
        )
    return measured.selectExpr(
        "partition",
        "label",
        """CASE WHEN outside = double('inf') THEN NULL
                WHEN inside = double('inf') OR greatest(inside, outside) = 0 THEN 0D
                ELSE (outside - inside) / greatest(inside, outside) END AS silhouette""",
    )


def _summarize_clusters(rows: DataFrame, seeds: pa.Table) -> dict[int, _CellSummaries]:
    """One pass that gives each row of the seeds' clusters to the nearest seed of its own cluster."""
    owners, centres = _seeds_to_arrays(seeds)
    shared = rows.sparkSession.sparkContext.broadcast((owners, centres))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _cell_totals(
                *shared.value, np.asarray(one["cluster"]), as_matrix(one[FEATURES])
            )
            for one in batches
        )

    shape = (len(centres), centres.shape[1] + 2)
    sums = sum_arrays(
        rows.select("cluster", FEATURES), totals, shape, get_partition_count(rows)
    )
    partitions = seeds.sort_by("cluster")["partition"].to_numpy()
    return {
        number: _build_cell_summaries(owners, centres, sums, partitions == number)
        for number in np.unique(partitions).tolist()
    }


def _cell_totals(
    owners: np.ndarray, centres: np.ndarray, clusters: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Per seed: the count, and the sums of the squared and of the plain offsets, of the rows nearest to it."""
    totals = np.zeros((len(centres), x.shape[1] + 2))
    for cluster in np.intersect1d(clusters, owners):
        first, beyond = np.searchsorted(owners, cluster), np.searchsorted(
            owners, cluster, "right"
        )
        members = x.compress(clusters == cluster, axis=0)
        cells = nearest_centre(members, centres[first:beyond])
        offsets = members - centres.take(first + cells, axis=0)
        terms = (None, np.einsum("ij,ij->i", offsets, offsets), *offsets.T)
        totals[first:beyond] = np.column_stack(
            [np.bincount(cells, term, beyond - first) for term in terms]
        )
    return totals


def _update_distances(
    rows: DataFrame, summaries: dict[int, _CellSummaries]
) -> DataFrame:
    """Lower each row's ``inside`` and ``outside`` distances by what one block of summaries shows."""
    # A broadcast would name this package's classes, which executors need not have, so it holds plain tuples.
    shared = rows.sparkSession.sparkContext.broadcast(
        {number: tuple(cells) for number, cells in summaries.items()}
    )

    @arrow_udf("inside double, outside double")
    def distances(
        partitions: pa.Array, clusters: pa.Array, features: pa.Array
    ) -> pa.Array:
        x, own = as_matrix(features), np.asarray(clusters)
        found = np.full((2, len(x)), np.inf)
        for partition, arrays in shared.value.items():
            cells = _CellSummaries(*arrays)
            members = np.flatnonzero(np.asarray(partitions) == partition)
            found[:, members] = cells.distances(x[members], own[members])
        return pa.StructArray.from_arrays(list(found), ["inside", "outside"])

    nearer = distances("partition", "cluster", FEATURES)
    return rows.withColumns(
        {name: F.least(name, nearer[name]) for name in ("inside", "outside")}
    )
