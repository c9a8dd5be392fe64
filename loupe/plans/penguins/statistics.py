"""Standalone exploratory statistics on the penguin records, without applying validation rules."""

from pyspark.sql import DataFrame, SparkSession

from loupe.functions.sql import quote_identifier
from loupe.operators.cleaning import complete_cases
from loupe.operators.correlation import group_correlations, spearman_matrix
from loupe.operators.ordering import add_row_id
from loupe.operators.outliers import (
    boxplot_stats,
    flag_outliers,
    filter_flagged_rows,
    group_outlier_thresholds,
    compute_iqr_fences,
    missingness_sensitivity,
)
from loupe.operators.reshape import melt
from loupe.operators.statistics import crosstab, group_summary, level_counts
from loupe.plans.penguins.records import KEY, MASS_COLUMN, MEASUREMENTS, load_penguins
from loupe.runtime import run_concurrently, materialize, resolve_output_folder
from loupe.sources.sinks import write_csv
from loupe.sources.tables import load_code_lists

BY_SPECIES = ("species",)


def penguin_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and share of each species in the code list, including those with no records."""
    species_levels = {"species": load_code_lists(spark, data_dir).levels("species")}
    return level_counts(load_penguins(spark, data_dir), species_levels).selectExpr(
        "level AS species", "n", "share"
    )


def penguin_mass_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise body mass by species, by species and sex, and by species and year."""
    return mass_summaries(load_penguins(spark, data_dir))


def penguin_mass_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for body mass by species and sex."""
    return boxplot_stats(
        load_penguins(spark, data_dir), [MASS_COLUMN], ["species", "sex"]
    ).drop("feature")


def penguin_island_crosstab(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate island and species to show confounding. Writes wide format and returns long format."""
    species_order = load_code_lists(spark, data_dir).orders("species")
    wide_df = materialize(
        crosstab(
            load_penguins(spark, data_dir), "island", "species", list(species_order)
        )
    )
    write_csv(
        wide_df,
        f"{resolve_output_folder(spark, 'penguin_island_crosstab', output_dir)}/island_species_counts",
    )
    cell_exprs = {
        name: f"struct({order} AS species_order, {quote_identifier(name)} AS n)"
        for name, order in species_order.items()
    }
    return melt(wide_df, cell_exprs, ["island"], "species").select(
        "island", "species", "_value.*"
    )


def penguin_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation matrix of all body measurements."""
    return spearman_matrix(
        load_penguins(spark, data_dir).select(KEY, *MEASUREMENTS), MEASUREMENTS
    )


def penguin_group_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pooled and per-species correlations to detect sign reversals (Simpson's paradox)."""
    return species_correlations(
        complete_cases(load_penguins(spark, data_dir), MEASUREMENTS)
    )


def penguin_outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences and outlier counts per species and measurement."""
    complete_df = complete_cases(load_penguins(spark, data_dir), MEASUREMENTS)
    return group_outlier_thresholds(
        complete_df, MEASUREMENTS, BY_SPECIES
    ).withColumnRenamed("feature", "measurement")


def penguin_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers within each species, with their source row number and flagged measurements."""
    penguins = load_penguins(spark, data_dir).select(KEY, "species", *MEASUREMENTS)
    indexed_df, fences = run_concurrently(
        spark,
        lambda: add_row_id(penguins, [KEY], name="source_row"),
        lambda: compute_iqr_fences(complete_cases(penguins), MEASUREMENTS, BY_SPECIES),
    )
    flagged_df = flag_outliers(
        complete_cases(indexed_df), fences, MEASUREMENTS, BY_SPECIES
    )
    return filter_flagged_rows(flagged_df, MEASUREMENTS).select(
        KEY, "source_row", "species", "flagged_fields"
    )


def penguin_missingness_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each species' mean body mass changes when only complete cases are used."""
    return missingness_sensitivity(
        load_penguins(spark, data_dir), BY_SPECIES, MASS_COLUMN
    )


def mass_summaries(penguins: DataFrame) -> DataFrame:
    """Summarise body mass per species (overall, by sex and by year) in a single scan."""
    breakdowns = {"species": "'all'", "sex": "sex", "year": "string(survey_year)"}
    long_df = melt(penguins, breakdowns, ["species", MASS_COLUMN], "breakdown", "level")
    return group_summary(long_df, ["breakdown", "species", "level"], MASS_COLUMN)


def species_correlations(complete_df: DataFrame) -> DataFrame:
    """Correlate flipper length and bill depth with body mass, pooled and per species."""
    pearson = {
        "flipper_mass_r": ("flipper_length_mm", MASS_COLUMN),
        "depth_mass_r": ("bill_depth_mm", MASS_COLUMN),
    }
    spearman = {"flipper_mass_rho": ("flipper_length_mm", MASS_COLUMN)}
    return group_correlations(complete_df, "species", pearson, spearman).selectExpr(
        "IF(pooled, 'pooled', 'species') AS scope",
        "IF(pooled, 'Pooled', species) AS species",
        "n",
        *pearson,
        *spearman,
    )
