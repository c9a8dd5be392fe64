"""Biopsy data loading, ratio features and descriptive statistics."""

from pyspark.sql import DataFrame, SparkSession

from loupe.functions.sql import is_in
from loupe.functions.text import map_labels
from loupe.ml import select_k_best
from loupe.operators import rules
from loupe.operators.cleaning import complete_cases
from loupe.operators.correlation import top_correlated
from loupe.operators.derive import add_ratios
from loupe.operators.outliers import boxplot_stats
from loupe.operators.sampling import stratified_kfold, stratified_split
from loupe.operators.statistics import describe_numeric, value_counts
from loupe.runtime import materialize, resolve_output_folder
from loupe.sources.sinks import write_csv
from loupe.sources.tables import load_table

KEY = "biopsy_id"
LABEL = "diagnosis"
DIAGNOSES = {0: "malignant", 1: "benign"}
# Ten cell nucleus measurements, each recorded as a mean, a standard error and a worst value.
BASE_MEASUREMENTS = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
MEASUREMENTS = tuple(
    pattern.format(measurement)
    for pattern in ("mean_{}", "{}_error", "worst_{}")
    for measurement in BASE_MEASUREMENTS
)
# Shape ratios as (numerator, denominator) columns. RATIO_EPSILON is added to each denominator.
RATIOS = {
    "radius_texture_ratio": ("mean_radius", "mean_texture"),
    "concavity_area_ratio": ("mean_concavity", "mean_area"),
    "perimeter_radius_ratio": ("mean_perimeter", "mean_radius"),
}
RATIO_EPSILON = 1e-6
FEATURES = (*MEASUREMENTS, *RATIOS)
NUM_SELECTED_FEATURES = 15
NUM_FOLDS = 5
VALID_DIAGNOSIS_RULE = rules.one_of(LABEL, DIAGNOSES)


def biopsy_describe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return exact descriptive statistics for all 30 measurements."""
    stats_df = materialize(
        describe_numeric(load_biopsies(spark, data_dir), MEASUREMENTS)
    )
    write_csv(
        stats_df,
        f"{resolve_output_folder(spark, 'biopsy_describe', output_dir)}/summary_statistics",
    )
    return stats_df


def biopsy_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malignant and benign biopsies, with each class's share of all biopsies."""
    return value_counts(
        add_diagnosis_label(load_biopsies(spark, data_dir)), "diagnosis_label"
    )


def biopsy_feature_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measurement by diagnosis, to show which ones separate the classes."""
    return boxplot_stats(
        add_diagnosis_label(load_biopsies(spark, data_dir)),
        MEASUREMENTS,
        ["diagnosis_label"],
    )


def biopsy_top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the 12 measurements most correlated with ``mean_radius``."""
    correlation_df = top_correlated(
        load_biopsies(spark, data_dir), "mean_radius", MEASUREMENTS, 12
    )
    return correlation_df.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


def biopsy_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis label and the three shape ratios for each biopsy."""
    return add_ratio_features(
        add_diagnosis_label(load_biopsies(spark, data_dir))
    ).select(KEY, "diagnosis_label", *RATIOS)


def biopsy_anova_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature against the diagnosis with ANOVA and select the top 15."""
    return select_k_best(
        load_cases(spark, data_dir), FEATURES, LABEL, NUM_SELECTED_FEATURES
    )


def biopsy_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the diagnosed biopsies into exact 80/20 train and test sets, preserving class proportions."""
    return stratified_split(load_diagnoses(spark, data_dir), KEY, LABEL)


def biopsy_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the diagnosed biopsies to five folds, stratified by diagnosis."""
    return stratified_kfold(load_diagnoses(spark, data_dir), KEY, LABEL, NUM_FOLDS)


def load_biopsies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``biopsies`` table."""
    return load_table(spark, data_dir, "biopsies")


def load_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(biopsy_id, diagnosis)`` for biopsies with a final diagnosis."""
    return _filter_diagnosed(load_biopsies(spark, data_dir)).select(KEY, LABEL)


def load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cases used for modelling: biopsies with a diagnosis and all 33 features."""
    complete_df = complete_cases(
        _filter_diagnosed(load_biopsies(spark, data_dir)), MEASUREMENTS
    )
    return add_ratio_features(complete_df).dropna(subset=list(RATIOS))


def add_diagnosis_label(biopsies_df: DataFrame) -> DataFrame:
    """Add a ``diagnosis_label`` column with the name of each diagnosis code."""
    return biopsies_df.withColumn("diagnosis_label", map_labels(LABEL, DIAGNOSES))


def add_ratio_features(biopsies_df: DataFrame) -> DataFrame:
    """Add the ratio columns defined in :data:`RATIOS`."""
    return add_ratios(biopsies_df, RATIOS, RATIO_EPSILON)


def _filter_diagnosed(biopsies_df: DataFrame) -> DataFrame:
    return biopsies_df.filter(is_in(LABEL, DIAGNOSES))
