"""Two-phase hierarchical clustering with Ward linkage (Ward 1963).

Merging individual rows requires all pairwise distances, so Spark first reduces the rows to a bounded number of
micro-clusters (the leaves), and only those are merged. Each merge height is exact, because it depends only
on the two clusters' sizes and means. With few distinct rows the whole tree is exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from loupe.errors import ModelError
from loupe.ml.blocks import as_matrix
from loupe.ml.clustering.points import Points, nearest_centre
from loupe.ml.features import FEATURES
from loupe.ml.stages import Stage
from loupe.runtime import create_local_table

LEAVES = 256
_LEAF_REFINEMENTS = 4


@dataclass(eq=False)
class WardTree(Stage):
    """A dendrogram that adds each row's nearest ``leaf``. Leaf IDs start at 0, and each merge takes the next ID."""

    leaf_centres: np.ndarray
    merges: list[tuple[int, int, float, int]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centres = self.leaf_centres

        @arrow_udf("bigint")
        def nearest_leaf(features: pa.Array) -> pa.Array:
            x = as_matrix(features)
            return pa.array(nearest_centre(x, centres), mask=np.isnan(x).any(axis=1))

        return dataset.withColumn("leaf", nearest_leaf(FEATURES))

    def merge_table(self, spark: SparkSession) -> DataFrame:
        """Return the linkage table ``(step, left, right, height, size)``, with steps numbered from 1."""
        rows = [(step, *merge) for step, merge in enumerate(self.merges, start=1)]
        return create_local_table(
            spark, rows, "step int, left int, right int, height double, size bigint"
        )

    def clusters_at(self, height: float) -> int:
        """Return the number of clusters when the tree is cut at ``height``."""
        return 1 + sum(merge_height > height for _, _, merge_height, _ in self.merges)

    def cut(self, scaled_df: DataFrame, k_values: Sequence[int]) -> DataFrame:
        """Return one row per input row and value of ``k``, with a ``cluster`` label from 0 to ``k - 1``."""
        if max(k_values) > len(self.leaf_centres):
            raise ModelError(
                f"{max(k_values)} clusters need as many distinct points; there are {len(self.leaf_centres)}."
            )
        leaf_labels_by_k = {
            k: ", ".join(map(str, self._clusters_of_leaves(k))) for k in k_values
        }
        stack_args = ", ".join(
            f"{k}, get(array({labels}), int(leaf))"
            for k, labels in leaf_labels_by_k.items()
        )
        return self.transform(scaled_df).selectExpr(
            "* EXCEPT (leaf)", f"stack({len(k_values)}, {stack_args}) AS (k, cluster)"
        )

    def _clusters_of_leaves(self, k: int) -> np.ndarray:
        num_leaves = len(self.leaf_centres)
        roots = np.arange(num_leaves)
        for parent_id, (left, right, _, _) in enumerate(
            self.merges[: num_leaves - k], start=num_leaves
        ):
            roots[(roots == left) | (roots == right)] = parent_id
        return np.unique(roots, return_inverse=True)[1]


def ward_hierarchy(points: Points, num_leaves: int = LEAVES) -> WardTree:
    """Build a tree over about ``num_leaves`` leaves by repeatedly merging the pair with the lowest Ward height."""
    summary = points.summarize(num_leaves, _LEAF_REFINEMENTS)
    means = summary.means
    sizes = summary.sizes.copy()
    node_ids = np.arange(len(summary.sizes))

    def compute_heights(index: int) -> np.ndarray:
        distances = np.linalg.norm(means - means[index], axis=1)
        heights = np.sqrt(2 * sizes * sizes[index] / (sizes + sizes[index])) * distances
        return np.where((sizes > 0) & (np.arange(len(sizes)) != index), heights, np.inf)

    heights = np.array([compute_heights(index) for index in range(len(sizes))])
    merges = []
    for parent_id in range(len(sizes), 2 * len(sizes) - 1):
        target, source = pair = list(np.unravel_index(heights.argmin(), heights.shape))
        merges.append(
            (
                *sorted(node_ids[pair].tolist()),
                float(heights[target, source]),
                int(sizes[pair].sum()),
            )
        )
        means[target] = np.average(means[pair], axis=0, weights=sizes[pair])
        sizes[pair], node_ids[target] = (sizes[pair].sum(), 0), parent_id
        heights[source] = heights[:, source] = np.inf
        heights[target] = heights[:, target] = compute_heights(target)
    return WardTree(summary.centres, merges)
