"""End-to-end exploratory analysis of the valid penguin records."""

from pyspark.sql import DataFrame, SparkSession

from loupe.operators.cleaning import (
    complete_cases,
    nullify_non_finite,
    population_sizes,
)
from loupe.operators.correlation import pearson_matrix, spearman_matrix
from loupe.operators.distributions import bin_values
from loupe.operators.ordering import add_row_id, head, order_by_levels
from loupe.operators.outliers import (
    flag_outliers,
    filter_flagged_rows,
    group_outlier_thresholds,
    missingness_sensitivity,
    outlier_sensitivity,
)
from loupe.operators.quality import (
    check_contract,
    enforce_checks,
    missing_by_group,
    missing_profile,
)
from loupe.operators.quantiles import build_frequency_table
from loupe.operators.rules import first_violation
from loupe.operators.statistics import crosstab, describe_frequency_table
from loupe.plans.penguins.records import (
    KEY,
    MASS_COLUMN,
    MEASUREMENTS,
    build_contract,
    load_penguins,
)
from loupe.plans.penguins.statistics import (
    BY_SPECIES,
    mass_summaries,
    species_correlations,
)
from loupe.runtime import run_concurrently, materialize, resolve_output_folder
from loupe.sources.sinks import write_reports, write_table
from loupe.sources.tables import load_code_lists

HISTOGRAM_BINS = 18
# The record subsets used by the reports, mapped to the columns that must be non-null in each.
REQUIRED_COLUMNS_BY_POPULATION = {
    "records": (),
    "measured": MEASUREMENTS,
    "with_sex_and_mass": ("sex", MASS_COLUMN),
}


def penguin_explore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the records, write all exploratory reports, and return a per-species sensitivity summary of mean mass.

    Invalid records are quarantined, or fail the job if ``strict``. Missing values are not imputed and outliers are
    kept; the result shows how much the mean would change if outliers or incomplete records were excluded.
    """
    folder = resolve_output_folder(spark, "penguin_explore", output_dir)
    penguins = load_penguins(spark, data_dir)
    code_lists = load_code_lists(spark, data_dir)
    contract = build_contract(code_lists)
    species = code_lists.levels("species")
    check_results = check_contract(penguins, contract)
    if strict:
        enforce_checks(check_results.filter("check_name != 'duplicates'"))

    checked_df = nullify_non_finite(penguins).withColumn(
        "broken_rule", first_violation(contract.rules)
    )
    valid_df = checked_df.filter("broken_rule IS NULL").select(*contract.kinds)
    valid_df = write_table(valid_df, resolve_output_folder(spark, "valid-penguins"))
    measured_df = complete_cases(valid_df, MEASUREMENTS)
    _, outlier_reports, reports = run_concurrently(
        spark,
        lambda: _write_distributions(valid_df, folder),
        lambda: _write_outlier_reports(penguins, measured_df, folder),
        lambda: write_reports(
            spark,
            folder,
            spearman_correlations=lambda: spearman_matrix(measured_df, MEASUREMENTS),
            species_correlations=lambda: species_correlations(measured_df),
            mass_summaries=lambda: materialize(mass_summaries(valid_df)),
            missingness_sensitivity=lambda: materialize(
                missingness_sensitivity(valid_df, BY_SPECIES, MASS_COLUMN)
            ),
            missing_sex=lambda: materialize(
                missing_by_group(valid_df, ["sex"], BY_SPECIES)
            ),
            pearson_correlations=lambda: pearson_matrix(measured_df, MEASUREMENTS),
            island_species_counts=lambda: crosstab(
                valid_df, "island", "species", species
            ),
            populations=lambda: population_sizes(
                valid_df, REQUIRED_COLUMNS_BY_POPULATION
            ),
            missing_profile=lambda: missing_profile(penguins),
            violations_and_duplicates=lambda: check_results,
            first_records=lambda: head(penguins, [KEY]),
            quarantine=lambda: checked_df.filter("broken_rule IS NOT NULL"),
        ),
    )
    return _build_species_overview(reports | outlier_reports, species)


def _write_distributions(valid_df: DataFrame, folder: str) -> None:
    frequencies = build_frequency_table(valid_df, MEASUREMENTS)
    write_reports(
        valid_df.sparkSession,
        folder,
        histograms=lambda: bin_values(frequencies, MEASUREMENTS, HISTOGRAM_BINS),
        descriptive_statistics=lambda: describe_frequency_table(
            frequencies, MEASUREMENTS
        ),
    )


def _write_outlier_reports(
    penguins: DataFrame, measured_df: DataFrame, folder: str
) -> dict[str, DataFrame]:
    spark = penguins.sparkSession
    fences, row_ids = run_concurrently(
        spark,
        lambda: materialize(
            group_outlier_thresholds(measured_df, MEASUREMENTS, BY_SPECIES)
        ),
        lambda: add_row_id(penguins.select(KEY), [KEY], name="source_row"),
    )
    flagged_df = flag_outliers(measured_df, fences, MEASUREMENTS, BY_SPECIES)
    sensitivity = outlier_sensitivity(flagged_df, MEASUREMENTS, BY_SPECIES, MASS_COLUMN)
    return write_reports(
        spark,
        folder,
        outlier_fences=lambda: fences,
        flagged_records=lambda: filter_flagged_rows(flagged_df, MEASUREMENTS).join(
            row_ids, KEY
        ),
        outlier_sensitivity=lambda: materialize(sensitivity),
    )


def _build_species_overview(
    reports: dict[str, DataFrame], species: list[str]
) -> DataFrame:
    mass_stats = reports["mass_summaries"].filter("breakdown = 'species'")
    mass_stats = mass_stats.selectExpr(
        "species", "mean AS mass_mean", "median AS mass_median", "std AS mass_std"
    )
    overview = reports["missing_sex"].selectExpr(
        "species", "n AS records", "missing AS missing_sex"
    )
    for report in (
        mass_stats,
        reports["outlier_sensitivity"].selectExpr(
            "species", "n AS measured", "flagged", "change AS outlier_change_g"
        ),
        reports["missingness_sensitivity"].selectExpr(
            "species", "change AS complete_change_g"
        ),
    ):
        overview = overview.join(report, "species", "left")
    count_cols = ["records", "measured", "missing_sex"]
    return (
        order_by_levels(overview, "species", species)
        .fillna(0, [*count_cols, "flagged"])
        .select(
            "species",
            *count_cols,
            *mass_stats.columns[1:],
            "flagged",
            "outlier_change_g",
            "complete_change_g"
        )
    )
