"""Penguin field records: validation, exploratory tables and sensitivity analysis."""

from loupe.plans.penguins.exploration import penguin_explore
from loupe.plans.penguins.records import (
    penguin_contract_check,
    penguin_csv_ingest,
    penguin_distinct_levels,
)
from loupe.plans.penguins.regression import penguin_adjusted_regression
from loupe.plans.penguins.statistics import (
    penguin_flagged_records,
    penguin_group_correlations,
    penguin_island_crosstab,
    penguin_mass_boxplots,
    penguin_mass_summary,
    penguin_missingness_sensitivity,
    penguin_outlier_thresholds,
    penguin_spearman_matrix,
    penguin_species_counts,
)

__all__ = [
    "penguin_adjusted_regression",
    "penguin_contract_check",
    "penguin_csv_ingest",
    "penguin_distinct_levels",
    "penguin_explore",
    "penguin_flagged_records",
    "penguin_group_correlations",
    "penguin_island_crosstab",
    "penguin_mass_boxplots",
    "penguin_mass_summary",
    "penguin_missingness_sensitivity",
    "penguin_outlier_thresholds",
    "penguin_spearman_matrix",
    "penguin_species_counts",
]
