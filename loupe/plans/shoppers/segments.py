"""Customer segmentation by age, income and spending score."""

from pyspark.sql import DataFrame, SparkSession

from loupe.ml import fit_principal_axes
from loupe.ml.clustering import (
    NearestCentre,
    Points,
    calinski_harabasz,
    davies_bouldin,
    k_sweep,
    ward_cut,
    ward_hierarchy,
)
from loupe.operators.cleaning import nullify_non_finite
from loupe.operators.quality import missing_profile
from loupe.operators.rules import not_null
from loupe.operators.statistics import cluster_profile
from loupe.plans.shoppers.records import KEY, FEATURES, load_shoppers
from loupe.runtime import run_concurrently, resolve_output_folder
from loupe.sources.sinks import write_csv, write_reports, write_summary_json

NUM_SEGMENTS = 5
SEGMENT_COUNTS = range(2, 11)
SWEEP_RESTARTS = 25
FINAL_RESTARTS = 30


def shopper_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster the customers and project them onto the first two principal components.

    Writes supporting diagnostics to the output folder: the missing-value profile, excluded incomplete rows,
    the elbow table, the Ward merge tree, validity indices and cluster profiles.
    """
    folder = resolve_output_folder(spark, "shopper_segmentation", output_dir)
    shoppers = load_shoppers(spark, data_dir)
    with build_shopper_points(shoppers) as points:
        distinct_count = points.count_distinct(up_to=max(SEGMENT_COUNTS))
        k_values = sorted(
            {segments, *(k for k in SEGMENT_COUNTS if k <= distinct_count)}
        )
        sweep, tree, pca = run_concurrently(
            spark,
            lambda: k_sweep(points, k_values, FINAL_RESTARTS),
            lambda: ward_hierarchy(points),
            lambda: fit_principal_axes(points.rows, len(FEATURES)),
        )
    clustering = sweep.partitions[segments]
    segmented_df = pca.transform(
        NearestCentre(clustering.centres).transform(points.rows)
    )
    write_reports(
        spark,
        folder,
        missing_profile=lambda: missing_profile(shoppers),
        incomplete=lambda: nullify_non_finite(shoppers).filter(
            not_null("incomplete", FEATURES).violation
        ),
        k_sweep=lambda: sweep.table(spark),
        ward_merges=lambda: tree.merge_table(spark),
        cluster_profiles=lambda: cluster_profile(segmented_df, "cluster", FEATURES),
    )
    validity_metrics = {
        "k": segments,
        "inertia": clustering.inertia,
        "silhouette": sweep.silhouettes[segments],
        "davies_bouldin": davies_bouldin(clustering),
        "calinski_harabasz": calinski_harabasz(clustering),
        "explained_ratio": pca.explained_ratio.tolist(),
    }
    write_summary_json(spark, validity_metrics, f"{folder}/validity")
    return segmented_df.select(KEY, "cluster", "pc1", "pc2")


def shopper_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the elbow table for k = 2 to 10 and flag the suggested number of segments."""
    with build_shopper_points(load_shoppers(spark, data_dir)) as points:
        sweep = k_sweep(points, SEGMENT_COUNTS, SWEEP_RESTARTS)
    return sweep.centres(spark).join(sweep.table(spark), "k").orderBy("k")


def shopper_ward_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Ward merge tree of all customers and return their cluster assignments for k = 2 to 10."""
    with build_shopper_points(load_shoppers(spark, data_dir)) as points:
        tree = ward_hierarchy(points)
    assignments_df = tree.cut(points.rows, SEGMENT_COUNTS)
    write_csv(
        tree.merge_table(spark),
        f"{resolve_output_folder(spark, 'shopper_ward_hierarchy', output_dir)}/ward_merges",
    )
    return assignments_df.select(KEY, "k", "cluster")


def shopper_ward_cut(
    spark: SparkSession, data_dir: str, height: float = 7.0
) -> DataFrame:
    """Cut the Ward dendrogram of all customers at ``height`` instead of fixing the number of segments."""
    return ward_cut(load_shoppers(spark, data_dir), KEY, FEATURES, height)


def build_shopper_points(shoppers: DataFrame) -> Points:
    """Build standardised points from the customers with no missing features."""
    return Points(shoppers.select(KEY, *FEATURES), KEY, FEATURES)
