"""Distributions of vehicle measurements before imputation."""

from pyspark.sql import DataFrame, SparkSession

from loupe.operators.distributions import histogram
from loupe.operators.outliers import boxplot_stats
from loupe.plans.vehicles.preparation import CONTINUOUS_COLUMNS, IS_BASE
from loupe.sources.tables import load_table


def vehicle_histograms(spark: SparkSession, data_dir: str, bins: int = 18) -> DataFrame:
    """Compute a histogram and median of the observed values of each continuous measurement."""
    return histogram(load_table(spark, data_dir, "vehicles"), CONTINUOUS_COLUMNS, bins)


def vehicle_base_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the base cohort, on which the outlier fences are fitted."""
    return boxplot_stats(
        load_table(spark, data_dir, "vehicles").filter(IS_BASE), CONTINUOUS_COLUMNS
    )
