"""Evaluate human appraisals against the listings. Duplicate appraisal records are counted once."""

from pyspark.sql import DataFrame, SparkSession

from loupe.functions.sql import to_columns
from loupe.operators.cleaning import nullify_non_finite
from loupe.operators.joins import attach_columns
from loupe.operators.metrics import confusion_matrix, regression_metrics, add_residuals
from loupe.plans.diamonds.stones import KEY, load_listings
from loupe.sources.tables import load_code_lists, load_table


def diamond_appraisal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an appraised flag, the appraisal count and the mean price estimate for each listing."""
    appraisal_stats = (
        _load_appraisals(spark, data_dir, "price_estimate")
        .distinct()
        .groupBy(KEY)
        .agg(
            *to_columns(
                "count(*) AS appraisal_count", "avg(price_estimate) AS mean_estimate"
            )
        )
    )
    return (
        load_listings(spark, data_dir)
        .join(appraisal_stats, KEY, "left")
        .fillna({"appraisal_count": 0})
        .selectExpr(
            KEY, "appraisal_count > 0 AS appraised", "appraisal_count", "mean_estimate"
        )
    )


def appraisal_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price estimate's residual against the listed price. An underestimate has a positive residual."""
    joined = _deduplicate_and_join_listings(
        _load_appraisals(spark, data_dir, "price_estimate"), data_dir, "price", "left"
    )
    predictions = joined.selectExpr(
        "appraisal_id", "price AS actual", "price_estimate AS predicted"
    )
    return add_residuals(predictions, "actual", "predicted")


def appraiser_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE, MAE and R-squared of each appraiser's price estimates."""
    estimates = _load_appraisals(spark, data_dir, "appraiser_id", "price_estimate")
    joined = _deduplicate_and_join_listings(estimates, data_dir, "price", "inner")
    return regression_metrics(joined, "price", "price_estimate", ["appraiser_id"])


def appraisal_clarity_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of listed versus appraised clarity, including zero-count cells."""
    joined = _deduplicate_and_join_listings(
        _load_appraisals(spark, data_dir, "clarity_opinion"),
        data_dir,
        "clarity",
        "inner",
    )
    return confusion_matrix(
        joined,
        "clarity",
        "clarity_opinion",
        load_code_lists(spark, data_dir).levels("clarity"),
    )


def _load_appraisals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the appraisals, including duplicates, with non-finite values set to NULL."""
    return nullify_non_finite(
        load_table(spark, data_dir, "appraisals").select("appraisal_id", KEY, *columns)
    )


def _deduplicate_and_join_listings(
    appraisals: DataFrame, data_dir: str, column: str, how: str
) -> DataFrame:
    """Deduplicate the appraisals and join ``column`` from the matching listing."""
    listings = load_listings(appraisals.sparkSession, data_dir).select(KEY, column)
    return attach_columns(appraisals.distinct(), listings, [KEY], how, among=appraisals)
