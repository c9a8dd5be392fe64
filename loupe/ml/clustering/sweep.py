"""Run k-means over a range of k to build an elbow table and select the number of clusters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loupe.ml.clustering.k_means import kmeans
from loupe.ml.clustering.points import Clusters, Points
from loupe.ml.clustering.silhouettes import partition_silhouettes
from loupe.ml.clustering.validity import davies_bouldin
from loupe.runtime import create_local_table


@dataclass(frozen=True)
class Sweep:
    """The best clustering and its mean silhouette for each k."""

    partitions: Mapping[int, Clusters]
    silhouettes: Mapping[int, float]

    @property
    def best_k(self) -> int:
        """The k with the highest silhouette. Ties go to the smallest k."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get)

    @property
    def chosen_k(self) -> int:
        """The k selected by :func:`choose_k`."""
        return choose_k(self.silhouettes)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the elbow table ``(k, inertia, davies_bouldin, silhouette, chosen)``."""
        rows = [
            (
                k,
                clusters.inertia,
                davies_bouldin(clusters),
                self.silhouettes[k],
                k == self.chosen_k,
            )
            for k, clusters in self.partitions.items()
        ]
        schema = "k int, inertia double, davies_bouldin double, silhouette double, chosen boolean"
        return create_local_table(spark, rows, schema)

    def centres(self, spark: SparkSession) -> DataFrame:
        """Return ``(k, centres)``, with the standardised centres for each k flattened into one array."""
        rows = [
            (k, clusters.centres.ravel().tolist())
            for k, clusters in self.partitions.items()
        ]
        return create_local_table(spark, rows, "k int, centres array<double>")


def k_sweep(points: Points, k_values: Sequence[int], restarts: int = 10) -> Sweep:
    """Fit and score k-means for each value of k, sharing passes over the data."""
    clusterings = kmeans(points, k_values, restarts)
    return Sweep(
        clusterings,
        dict(
            zip(clusterings, partition_silhouettes(points, list(clusterings.values())))
        ),
    )


def choose_k(
    silhouettes: Mapping[int, float], min_k: int = 3, margin: float = 0.02
) -> int:
    """Return the best k of at least ``min_k``, unless a smaller k scores higher by more than ``margin``.

    Two clusters often score best just by splitting the principal axis, which is rarely a useful segmentation.
    """
    ranked = sorted(silhouettes, key=lambda k: (-silhouettes[k], k))
    preferred_k = next((k for k in ranked if k >= min_k), ranked[0])
    return (
        ranked[0]
        if silhouettes[ranked[0]] - silhouettes[preferred_k] > margin
        else preferred_k
    )
