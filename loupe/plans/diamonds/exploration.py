"""Exploratory statistics for diamond listings: a full report on cleaned data, and individual jobs on raw data."""

from pyspark.sql import DataFrame, SparkSession

from loupe.operators.bootstrap import group_mean_ci
from loupe.operators.cleaning import clean, complete_cases, filter_positive
from loupe.operators.correlation import pearson_matrix
from loupe.operators.derive import add_log1p, add_ratios
from loupe.operators.distributions import histogram, kde
from loupe.operators.outliers import (
    approximate_outlier_thresholds,
    flag_outliers,
    compute_iqr_fences,
    outlier_sensitivity,
)
from loupe.operators.quantiles import add_average_ranks
from loupe.operators.sampling import sample_n
from loupe.operators.statistics import (
    adjusted_means,
    approximate_profile,
    describe_all,
    level_counts,
    melt_levels,
)
from loupe.plans.diamonds.splits import PLOT_SAMPLE_SIZE
from loupe.plans.diamonds.stones import (
    CLEANING_RULES,
    GRADE_COLUMNS,
    KEY,
    NUMERIC_ATTRIBUTES,
    GradeOrders,
    load_attributes,
    load_grade_orders,
    load_listings,
)
from loupe.runtime import create_local_table, materialize, resolve_output_folder
from loupe.sources.sinks import write_reports

PRICE_BINS = 50
_OUTLIER_COLUMNS = ("carat", "depth_pct", "table_pct", "price")
_GRADE_COLUMN_RENAMES = {"feature": "attribute", "level": "grade"}


def diamond_explore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the listings, write all exploratory reports, and return the summary statistics of the cleaned data."""
    orders = load_grade_orders(spark, data_dir)
    cleaned = materialize(clean(load_attributes(spark, data_dir), KEY, CLEANING_RULES))
    reports = write_reports(
        spark,
        resolve_output_folder(spark, "diamond_explore", output_dir),
        grade_price_intervals=lambda: _price_intervals(cleaned, orders),
        summary_statistics=lambda: materialize(_describe_listings(cleaned)),
        price_histograms=lambda: _price_histograms(cleaned),
        price_density=lambda: _price_density(cleaned),
        carat_confound=lambda: _carat_adjusted_prices(cleaned, orders),
        correlations=lambda: pearson_matrix(cleaned, NUMERIC_ATTRIBUTES),
        price_by_carat_sample=lambda: sample_n(
            cleaned.select(KEY, "carat", "cut", "price"), PLOT_SAMPLE_SIZE, KEY
        ),
    )
    return reports["summary_statistics"]


def diamond_describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric and grade columns in one table."""
    return _describe_listings(load_listings(spark, data_dir))


def diamond_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric attributes in a single pass, with approximate quartiles and distinct counts."""
    profile = approximate_profile(load_listings(spark, data_dir), NUMERIC_ATTRIBUTES)
    return profile.withColumnRenamed("feature", "attribute")


def diamond_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings for each grade in the code lists, with the grade's sort order and share of all rows."""
    orders = load_grade_orders(spark, data_dir)
    grade_rows = [
        (name, level, sort_order)
        for name, order in orders.items()
        for level, sort_order in order.items()
    ]
    grade_lookup = create_local_table(
        spark, grade_rows, "feature string, level string, sort_order int"
    )
    counts = level_counts(load_listings(spark, data_dir), orders)
    return grade_lookup.join(counts, ["feature", "level"]).withColumnsRenamed(
        _GRADE_COLUMN_RENAMES
    )


def diamond_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of price and log price, with the median as a marker."""
    return _price_histograms(load_listings(spark, data_dir))


def diamond_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of price and log price."""
    return _price_density(load_listings(spark, data_dir))


def diamond_grade_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's mean price with a 95% bootstrap confidence interval."""
    return _price_intervals(
        load_listings(spark, data_dir), load_grade_orders(spark, data_dir)
    )


def diamond_carat_confound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute carat-adjusted mean prices by grade. Lower grades can appear more expensive just by being heavier."""
    return _carat_adjusted_prices(
        load_listings(spark, data_dir), load_grade_orders(spark, data_dir)
    )


def diamond_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric attributes, using pairwise-complete rows."""
    return pearson_matrix(load_listings(spark, data_dir), NUMERIC_ATTRIBUTES)


def diamond_price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank prices across all listings and within each dealer. Ties get their average rank."""
    prices = load_listings(spark, data_dir).select(KEY, "dealer_id", "price")
    dealer_ranks = add_average_ranks(prices, {"price": "dealer_rank"}, ["dealer_id"])
    return add_average_ranks(
        dealer_ranks, {"price": "market_rank"}, among=prices
    ).select(KEY, "market_rank", "dealer_rank")


def dealer_outlier_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each dealer's mean price when per-dealer outliers are excluded."""
    group_cols = ["dealer_id"]
    listings = complete_cases(
        load_listings(spark, data_dir).select(KEY, *group_cols, *_OUTLIER_COLUMNS),
        [*group_cols, *_OUTLIER_COLUMNS],
    )
    flagged = flag_outliers(
        listings,
        compute_iqr_fences(listings, _OUTLIER_COLUMNS, group_cols),
        _OUTLIER_COLUMNS,
        group_cols,
    )
    return outlier_sensitivity(flagged, _OUTLIER_COLUMNS, group_cols, "price")


def dealer_approx_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-dealer outlier thresholds for price per carat, using approximate quartiles."""
    listings = filter_positive(
        load_listings(spark, data_dir).select(KEY, "dealer_id", "price", "carat"),
        ["carat"],
    )
    unit_prices = add_ratios(listings, {"price_per_carat": ("price", "carat")})
    return approximate_outlier_thresholds(unit_prices, "price_per_carat", ["dealer_id"])


def _describe_listings(listings: DataFrame) -> DataFrame:
    return describe_all(listings, NUMERIC_ATTRIBUTES, GRADE_COLUMNS).withColumnRenamed(
        "feature", "attribute"
    )


def _select_raw_and_log_price(listings: DataFrame) -> DataFrame:
    return add_log1p(listings, ["price"]).selectExpr("price AS raw", "log_price AS log")


def _price_histograms(listings: DataFrame) -> DataFrame:
    return histogram(
        _select_raw_and_log_price(listings), ["raw", "log"], PRICE_BINS
    ).withColumnRenamed("feature", "scale")


def _price_density(listings: DataFrame) -> DataFrame:
    return kde(_select_raw_and_log_price(listings), ["raw", "log"]).withColumnRenamed(
        "feature", "scale"
    )


def _price_intervals(listings: DataFrame, orders: GradeOrders) -> DataFrame:
    intervals = group_mean_ci(
        melt_levels(listings, orders, ["price"]), ["feature", "level"], "price"
    )
    return intervals.withColumnsRenamed(_GRADE_COLUMN_RENAMES | {"mean": "mean_price"})


def _carat_adjusted_prices(listings: DataFrame, orders: GradeOrders) -> DataFrame:
    adjusted = adjusted_means(listings, orders, "price", "carat")
    return adjusted.toDF(
        "attribute", "grade", "n", "mean_carat", "mean_price", "slope", "adjusted_price"
    )
