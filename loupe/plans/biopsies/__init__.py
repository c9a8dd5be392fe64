"""Biopsy jobs: feature engineering, diagnostic classifiers and evaluation of external lab screenings."""

from loupe.plans.biopsies.cases import (
    biopsy_anova_selection,
    biopsy_class_balance,
    biopsy_describe,
    biopsy_feature_boxplots,
    biopsy_ratio_features,
    biopsy_stratified_folds,
    biopsy_stratified_split,
    biopsy_top_correlated,
)
from loupe.plans.biopsies.classifiers import (
    biopsy_diagnosis,
    biopsy_forest_model,
    biopsy_grid_search,
    biopsy_kernel_svm,
    biopsy_logistic_model,
    biopsy_model_comparison,
)
from loupe.plans.biopsies.screenings import (
    biopsy_review_cohort,
    screening_binary_metrics,
    screening_roc_curve,
)

__all__ = [
    "biopsy_anova_selection",
    "biopsy_class_balance",
    "biopsy_describe",
    "biopsy_diagnosis",
    "biopsy_feature_boxplots",
    "biopsy_forest_model",
    "biopsy_grid_search",
    "biopsy_kernel_svm",
    "biopsy_logistic_model",
    "biopsy_model_comparison",
    "biopsy_ratio_features",
    "biopsy_review_cohort",
    "biopsy_stratified_folds",
    "biopsy_stratified_split",
    "biopsy_top_correlated",
    "screening_binary_metrics",
    "screening_roc_curve",
]
