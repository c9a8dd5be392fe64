"""Exact cluster validity metrics: inertia, Davies-Bouldin and Calinski-Harabasz."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, greatest, lit

from loupe.functions.sql import to_columns, quote_identifier
from loupe.ml.blocks import as_matrix
from loupe.ml.clustering.points import Clusters
from loupe.ml.features import FEATURES, fit_scaler
from loupe.operators.cleaning import complete_cases
from loupe.operators.joins import attach_columns
from loupe.runtime import collect_in_blocks, create_local_table, materialize

_CENTRES_PER_BLOCK = 1 << 16
_VALIDITY_SCHEMA = (
    "n bigint, k int, inertia double, davies_bouldin double, calinski_harabasz double"
)
# Centres closer than this, in standardised units, differ only by rounding error.
_SAME_CENTRE_TOLERANCE = 1e-12


def davies_bouldin(clusters: Clusters) -> float | None:
    """Return the Davies-Bouldin index: the mean of each cluster's maximum similarity ratio to another cluster."""
    if not 2 <= len(clusters.sizes) < clusters.sizes.sum():
        return None
    spreads = clusters.distances / clusters.sizes
    return float(
        _max_similarity_ratios(
            clusters.centres, spreads, clusters.centres, spreads
        ).mean()
    )


def calinski_harabasz(clusters: Clusters) -> float | None:
    """Return the ratio of between-cluster to within-cluster variance, or 1 if the latter is zero."""
    n = clusters.sizes.sum()
    ss_between = clusters.sizes @ (
        (clusters.means - clusters.sums.sum(axis=0) / n) ** 2
    ).sum(axis=1)
    return _variance_ratio(n, len(clusters.sizes), ss_between, clusters.inertia)


def cluster_validity(df: DataFrame, cols: Sequence[str], cluster: str) -> DataFrame:
    """Return one row ``(n, k, inertia, davies_bouldin, calinski_harabasz)`` for the labels in the ``cluster`` column.

    Complete rows are standardised, and each cluster's centre is its mean. Cluster statistics stay in a DataFrame, so
    the number of clusters is not limited. Both indices are NULL unless ``2 <= k < n``.
    """
    spark = df.sparkSession
    complete_df = complete_cases(df, [*cols, cluster])
    if complete_df.isEmpty():
        return create_local_table(spark, [(0, 0, 0.0, None, None)], _VALIDITY_SCHEMA)
    scaled_df = (
        fit_scaler(complete_df, cols, assemble=True)
        .transform(complete_df)
        .selectExpr(f"{quote_identifier(cluster)} AS label", FEATURES)
    )
    feature_exprs = [f"{FEATURES}[{index}]" for index in range(len(cols))]
    means_sql = ", ".join(
        f"IF(min({expr}) = max({expr}), min({expr}), avg({expr}))"
        for expr in feature_exprs
    )
    centres_df = materialize(
        scaled_df.groupBy("label").agg(F.expr(f"array({means_sql}) AS centre"))
    )
    squared_dist_sql = " + ".join(
        f"pow({expr} - centre[{index}], 2)" for index, expr in enumerate(feature_exprs)
    )
    aggregates = to_columns(
        "count(*) AS n",
        f"sum({squared_dist_sql}) AS inertia",
        f"avg(sqrt({squared_dist_sql})) AS spread",
    )
    spreads_df = (
        attach_columns(scaled_df, centres_df, ["label"], "inner")
        .groupBy("label")
        .agg(*aggregates)
    )
    clusters_df = ratios_df = materialize(
        spreads_df.join(centres_df, "label").withColumn("worst", lit(0.0))
    )
    for block in collect_in_blocks(clusters_df, "label", _CENTRES_PER_BLOCK):
        ratios_df = materialize(
            ratios_df.withColumn(
                "worst", greatest("worst", _max_ratio_for_block(block))
            )
        )
    ss_between = "sum(n * aggregate(centre, 0D, (sum, x) -> sum + x * x))"
    summary_df = ratios_df.selectExpr(
        "sum(n)", "count(*)", "sum(inertia)", "avg(worst)", ss_between
    )
    n, k, inertia, mean_max_ratio, ss_between = summary_df.first()
    indices = (
        mean_max_ratio if 2 <= k < n else None,
        _variance_ratio(n, k, ss_between, inertia),
    )
    return create_local_table(spark, [(n, k, inertia, *indices)], _VALIDITY_SCHEMA)


def _variance_ratio(n: int, k: int, ss_between: float, inertia: float) -> float | None:
    if not 2 <= k < n:
        return None
    return float(ss_between / (k - 1) / (inertia / (n - k))) if inertia else 1.0


def _max_ratio_for_block(block: pa.Table) -> Column:
    block_stats = as_matrix(block["centre"]), block["spread"].to_numpy()

    @arrow_udf("double")
    def compute_max_ratio(centres: pa.Array, spreads: pa.Array) -> pa.Array:
        return pa.array(
            _max_similarity_ratios(
                as_matrix(centres), np.asarray(spreads), *block_stats
            )
        )

    return compute_max_ratio("centre", "spread")


def _max_similarity_ratios(
    centres: np.ndarray,
    spreads: np.ndarray,
    other_centres: np.ndarray,
    other_spreads: np.ndarray,
) -> np.ndarray:
    max_ratios = np.zeros(len(centres))
    for index, (centre, spread) in enumerate(zip(centres, spreads)):
        distances = np.linalg.norm(other_centres - centre, axis=1)
        max_ratios[index] = (
            (spread + other_spreads)
            / np.where(distances > _SAME_CENTRE_TOLERANCE, distances, np.inf)
        ).max()
    return max_ratios
