"""Market segmentation of the cleaned diamond listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast

from loupe.functions.text import map_labels
from loupe.ml import fit_principal_axes, fit_scaler
from loupe.ml.clustering import NearestCentre, Points, k_sweep, kmeans
from loupe.operators.metrics import regression_metrics, add_residuals
from loupe.operators.statistics import cluster_profile, zscore_profile
from loupe.plans.diamonds.pricing import CANDIDATES, fit_price_model, split_stones
from loupe.plans.diamonds.stones import KEY, SEGMENT_FEATURES, load_stones
from loupe.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    resolve_output_folder,
)
from loupe.sources.sinks import write_csv, write_reports, write_summary_json

SEGMENT_COUNTS = range(2, 9)
RESTARTS = 10
_PROFILE_COLUMNS = (*SEGMENT_FEATURES, "price")


def diamond_market_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the listings and cluster them into market segments with k-means, selecting k by silhouette score.

    Returns each diamond's cluster and its first two principal component scores. Writes the cluster profiles,
    their z-scores and a summary of the k sweep to the output folder.
    """
    folder = resolve_output_folder(spark, "diamond_market_segments", output_dir)
    with Points(
        load_stones(spark, data_dir).select(KEY, *_PROFILE_COLUMNS),
        KEY,
        SEGMENT_FEATURES,
    ) as points:
        sweep, pca = run_concurrently(
            spark,
            lambda: k_sweep(points, SEGMENT_COUNTS, RESTARTS),
            lambda: fit_principal_axes(points.rows, len(SEGMENT_FEATURES)),
        )
    clustering = sweep.partitions[sweep.chosen_k]
    segmented = pca.transform(NearestCentre(clustering.centres).transform(points.rows))
    profile = materialize(cluster_profile(segmented, "cluster", _PROFILE_COLUMNS))
    write_reports(
        spark,
        folder,
        cluster_profiles=lambda: profile,
        profile_z_scores=lambda: zscore_profile(profile),
    )
    summary = {
        "sweep": sweep.table(spark).select("k", "inertia", "silhouette"),
        "best_k": sweep.best_k,
        "chosen_k": sweep.chosen_k,
        "cluster_sizes": clustering.sizes.astype(int).tolist(),
        "explained_ratio": pca.explained_ratio.tolist(),
    }
    write_summary_json(spark, summary, f"{folder}/summary")
    return segmented.selectExpr(KEY, f"{sweep.chosen_k} AS k", "cluster", "pc1", "pc2")


def diamond_principal_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the first two principal components."""
    stones = materialize(load_stones(spark, data_dir).select(*SEGMENT_FEATURES))
    scaled = fit_scaler(stones, SEGMENT_FEATURES, assemble=True).transform(stones)
    return fit_principal_axes(scaled, len(SEGMENT_FEATURES)).loadings(
        spark, list(SEGMENT_FEATURES)
    )


def diamond_segment_price_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Compute the boosted price model's test error per market segment. Segments are numbered by ascending mean price."""
    folder = resolve_output_folder(spark, "diamond_segment_price_errors", output_dir)
    stones = split_stones(spark, data_dir)
    with Points(stones.select(KEY, *SEGMENT_FEATURES), KEY, SEGMENT_FEATURES) as points:
        model, clusterings = run_concurrently(
            spark,
            lambda: fit_price_model(
                stones.filter("split = 'train'"), CANDIDATES["boosting"]
            ),
            lambda: kmeans(points, [segments], RESTARTS),
        )
    predictions = add_residuals(model.transform(stones), "price", "prediction")
    clustered = NearestCentre(clusterings[segments].centres).transform(
        points.scaler.transform(predictions)
    )
    clustered = materialize(
        clustered.select(
            KEY, *_PROFILE_COLUMNS, "split", "prediction", "residual", "cluster"
        )
    )
    mean_prices = (
        clustered.groupBy("cluster")
        .agg(avg("price").alias("mean"))
        .orderBy("mean", "cluster")
    )
    cluster_to_segment = {
        row.cluster: rank
        for rank, row in enumerate(collect_bounded(mean_prices, segments, "segments"))
    }
    segmented = clustered.withColumn(
        "segment", map_labels("cluster", cluster_to_segment)
    )
    errors = regression_metrics(
        segmented.filter("split = 'test'"), "price", "prediction", ["segment"]
    )
    errors = broadcast(
        materialize(
            errors.selectExpr("segment", "mae AS segment_mae", "rmse AS segment_rmse")
        )
    )
    profile = cluster_profile(segmented, "segment", _PROFILE_COLUMNS).groupBy(
        "segment", "n", "percentage"
    )
    profile = profile.pivot("feature", list(_PROFILE_COLUMNS)).max("mean")
    write_csv(profile.join(errors, "segment", "left"), f"{folder}/segment_profiles")
    return segmented.join(errors, "segment", "left").select(
        KEY, "price", "split", "residual", "segment", "segment_mae", "segment_rmse"
    )
