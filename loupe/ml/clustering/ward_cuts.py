"""Ward clustering up to a height threshold, with no limit on the number of resulting clusters.

Clusters are stored as DataFrame rows and merged by tasks in tiles of bounded size. Initially the tiles are ranges of a
Z-order curve that is shifted between passes, and each pass applies only the lowest merges in a tile. Once progress
slows, tiles are paired round-robin until convergence, so no two remaining clusters are within the threshold.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, pmod

from loupe.functions.sql import to_columns, quote_identifier, quote_identifiers
from loupe.ml.blocks import as_matrix
from loupe.ml.features import FEATURES, fit_scaler
from loupe.operators.cleaning import complete_cases
from loupe.operators.joins import attach_columns
from loupe.operators.ordering import add_row_id
from loupe.runtime import resolve_output_folder, choose_task_count
from loupe.sources.sinks import write_table

# A Z-order pass reduces the cluster count by at most this factor, so that cross-tile merges are not pre-empted.
_REDUCTION_FACTOR = 4
_MERGED_SCHEMA = (
    "id bigint, size double, centre array<double>, tile bigint, parts array<bigint>"
)


def ward_cut(
    df: DataFrame, key: str, cols: Sequence[str], height: float, tile_size: int = 2048
) -> DataFrame:
    """Standardise the rows that are complete in ``cols``, merge them up to ``height`` and return ``(key, k, cluster)``.

    ``key`` must be a unique integer column. With at most ``tile_size`` distinct points the cut is exact.
    """
    complete_df = complete_cases(df.select(*quote_identifiers([key, *cols])), cols)
    if complete_df.isEmpty():
        return complete_df.selectExpr(quote_identifier(key), "0 AS k", "0 AS cluster")
    distinct_df = complete_df.groupBy(*quote_identifiers(cols)).agg(
        *to_columns(
            f"bigint(min({quote_identifier(key)})) AS _id", "double(count(*)) AS _size"
        )
    )
    points_df = _write_intermediate(
        fit_scaler(complete_df, cols, assemble=True).transform(distinct_df)
    )
    leaves_df = points_df.select("_id", "_size", FEATURES).toDF("id", "size", "centre")
    state = _MergeState(leaves_df, len(cols), height, tile_size)
    state.reduce_along_curve()
    state.settle()
    labelled_df = _write_intermediate(
        points_df.join(state.labels().toDF("_id", "_cluster"), "_id").select(
            *quote_identifiers(cols), "_cluster"
        )
    )
    return attach_columns(complete_df, labelled_df, cols).selectExpr(
        quote_identifier(key), f"{state.count} AS k", "_cluster AS cluster"
    )


class _MergeState:
    """Tracks the current clusters ``(id, size, centre)`` and, per pass, each cluster's child IDs (``parts``)."""

    def __init__(
        self, clusters_df: DataFrame, num_features: int, height: float, tile_size: int
    ):
        self._clusters = clusters_df
        self._width = num_features
        self._height = height
        self._tile_size = tile_size
        self._passes: list[DataFrame] = []
        self.count = clusters_df.count()

    def reduce_along_curve(self) -> None:
        """Merge within tiles while there are multiple tiles and each pass at least halves the cluster count."""
        previous_count = math.inf
        while self._tile_size < self.count <= previous_count / 2:
            previous_count = self.count
            self._merge(col("tile"), self._cut_tiles(), 1 / _REDUCTION_FACTOR)

    def settle(self) -> None:
        """Merge across all pairs of tiles, round-robin, until no two clusters are within the height threshold."""
        while True:
            previous_count = self.count
            num_tiles = self._cut_tiles()
            for round_index in range(num_tiles) if num_tiles > 2 else [1]:
                self._merge(
                    least("tile", pmod(round_index - col("tile"), num_tiles)),
                    num_tiles,
                    0,
                )
            if num_tiles <= 2 or self.count == previous_count:
                return

    def labels(self) -> DataFrame:
        """Return ``(id, cluster)``, mapping each initial cluster to its final label."""

        def propagate_labels(labels_df: DataFrame, merged_df: DataFrame) -> DataFrame:
            return _write_intermediate(
                merged_df.join(labels_df, "id").select(
                    explode("parts").alias("id"), "cluster"
                )
            )

        final_labels_df = add_row_id(self._clusters.select("id"), ["id"]).selectExpr(
            "id", "int(row_id - 1) AS cluster"
        )
        return reduce(propagate_labels, reversed(self._passes), final_labels_df)

    def _cut_tiles(self) -> int:
        num_tiles = math.ceil(self.count / self._tile_size)
        if num_tiles == 1:
            self._clusters = self._clusters.withColumn("tile", lit(0).cast("long"))
        else:
            keyed_df = self._clusters.withColumn(
                "place", _z_order_key(self._width, len(self._passes))
            )
            numbered_df = add_row_id(keyed_df, ["place", "id"])
            self._clusters = numbered_df.withColumn(
                "tile", expr(f"(row_id - 1) * {num_tiles} DIV {self.count}")
            )
        return num_tiles

    def _merge(self, group_key: Column, num_groups: int, min_fraction: float) -> None:
        height = self._height

        def merge_group(tile: pa.Table) -> pa.Table:
            return _merge_tile(
                tile.sort_by("id"), height, math.ceil(min_fraction * len(tile))
            )

        grouped = self._clusters.select(
            "id", "size", "centre", "tile", group_key.alias("group")
        )
        grouped = grouped.repartition(
            choose_task_count(grouped.sparkSession, num_groups), "group"
        ).groupBy("group")
        self._clusters = _write_intermediate(
            grouped.applyInArrow(merge_group, _MERGED_SCHEMA)
        )
        previous_count, self.count = self.count, self._clusters.count()
        if self.count < previous_count:
            self._passes.append(self._clusters.select("id", "parts"))


def _z_order_key(num_features: int, shift: int) -> Column:
    """Return the Z-order key of a centre's tanh-scaled coordinates. ``shift`` moves the curve's cell boundaries."""
    bits = max(min(60 // num_features, 20), 1)
    quantised_sql = f"transform(centre, x -> bigint((1 + tanh(x / 2 + {math.sin(2 * shift) / 4}D)) / 2 * {2**bits - 1}))"
    interleave_sql = " | ".join(
        f"shiftleft(shiftright(cell, {bit}) & 1, {bit * num_features} + axis)"
        for bit in range(bits)
    )
    return expr(
        f"aggregate(transform({quantised_sql}, (cell, axis) -> {interleave_sql}), 0L, (place, part) -> place | part)"
    )


def _merge_tile(tile: pa.Table, height: float, min_clusters: int) -> pa.Table:
    """Merge the closest pair while it is within ``height`` and more than ``min_clusters`` clusters remain.

    A merge never reduces another cluster's nearest-neighbour distance, so cached heights are lower bounds and only the
    smallest needs to be recomputed.
    """
    ids = tile["id"].to_numpy()
    sizes = tile["size"].to_numpy().copy()
    centres = as_matrix(tile["centre"]).T.copy()
    child_ids = [[cluster_id] for cluster_id in ids]
    lower_bounds = np.zeros(len(ids))
    remaining = len(ids)
    while (
        remaining > max(min_clusters, 1)
        and lower_bounds[current := lower_bounds.argmin()] <= height
    ):
        squared_heights = (
            2
            * sizes
            * sizes[current]
            / (sizes + sizes[current])
            * ((centres - centres[:, [current]]) ** 2).sum(axis=0)
        )
        squared_heights[current] = np.inf
        nearest = squared_heights.argmin()
        lower_bounds[current] = np.sqrt(squared_heights[nearest])
        if lower_bounds[current] <= min(lower_bounds.min(), height):
            target, source = pair = sorted((current, nearest))
            centres[:, target], centres[:, source] = (
                np.average(centres[:, pair], axis=1, weights=sizes[pair]),
                np.inf,
            )
            sizes[target], lower_bounds[source], remaining = (
                sizes[pair].sum(),
                np.inf,
                remaining - 1,
            )
            child_ids[target] += child_ids[source]
    active = np.flatnonzero(np.isfinite(centres[0]))
    merged = {
        "id": ids[active],
        "size": sizes[active],
        "centre": list(centres.T[active]),
    }
    return pa.table(
        merged
        | {
            "tile": tile["tile"].take(active),
            "parts": [child_ids[index] for index in active],
        }
    )


def _write_intermediate(df: DataFrame) -> DataFrame:
    return write_table(df, resolve_output_folder(df.sparkSession, "ward-cut"))
