"""Reproducible samples, splits and folds of the raw diamond listings."""

from pyspark.sql import DataFrame, SparkSession

from loupe.operators.quality import check_split, enforce_checks
from loupe.operators.sampling import kfold, sample_n, train_test_split
from loupe.plans.diamonds.stones import KEY, load_listings
from loupe.runtime import resolve_output_folder
from loupe.sources.sinks import write_table

PLOT_SAMPLE_SIZE = 4000


def diamond_sample(
    spark: SparkSession, data_dir: str, size: int = PLOT_SAMPLE_SIZE
) -> DataFrame:
    """Draw a uniform sample of an exact size, for a plot of price against carat."""
    return sample_n(
        load_listings(spark, data_dir).select(KEY, "carat", "cut", "price"), size, KEY
    )


def diamond_train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an 80/20 train/test split partitioned by ``split``, and check that no rows were lost or duplicated."""
    listings = load_listings(spark, data_dir)
    path = f"{resolve_output_folder(spark, 'diamond_train_test_split', output_dir)}/listings"
    written = write_table(train_test_split(listings, KEY), path, ["split"])
    enforce_checks(check_split(listings, written, KEY))
    return written.select(KEY, "split")


def diamond_folds(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign the listings to shuffled cross-validation folds of equal size."""
    return kfold(load_listings(spark, data_dir).select(KEY), KEY, folds)
