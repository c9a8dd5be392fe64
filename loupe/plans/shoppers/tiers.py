"""Evaluation of loyalty tiers as customer clusters."""

from pyspark.sql import DataFrame, SparkSession

from loupe.ml.clustering import cluster_validity, silhouette
from loupe.operators.cleaning import complete_cases
from loupe.operators.statistics import cluster_profile, zscore_profile
from loupe.plans.shoppers.records import KEY, FEATURES, load_shoppers


def shopper_tier_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tiers using inertia and the Davies-Bouldin and Calinski-Harabasz indices."""
    return cluster_validity(load_shoppers(spark, data_dir), FEATURES, "card_tier")


def shopper_tier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Euclidean silhouette score per tier and overall."""
    return silhouette(load_shoppers(spark, data_dir), FEATURES, "card_tier", KEY)


def shopper_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tier by size and rounded feature means, with z-scores for comparison across tiers."""
    return zscore_profile(
        cluster_profile(
            complete_cases(load_shoppers(spark, data_dir), FEATURES),
            "card_tier",
            FEATURES,
        )
    )
