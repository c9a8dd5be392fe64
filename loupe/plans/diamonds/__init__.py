"""Diamond listings: cleaning, exploration, appraisals, price models and market segments."""

from loupe.plans.diamonds.appraisals import (
    appraisal_clarity_confusion,
    appraisal_residuals,
    appraiser_error_metrics,
    diamond_appraisal_coverage,
)
from loupe.plans.diamonds.bands import diamond_price_bands
from loupe.plans.diamonds.exploration import (
    dealer_approx_fences,
    dealer_outlier_sensitivity,
    diamond_approx_profile,
    diamond_carat_confound,
    diamond_describe_all,
    diamond_explore,
    diamond_grade_counts,
    diamond_grade_price_intervals,
    diamond_pearson_matrix,
    diamond_price_density,
    diamond_price_histograms,
    diamond_price_ranks,
)
from loupe.plans.diamonds.segments import (
    diamond_market_segments,
    diamond_principal_axes,
    diamond_segment_price_errors,
)
from loupe.plans.diamonds.splits import (
    diamond_folds,
    diamond_sample,
    diamond_train_test_split,
)

__all__ = [
    "appraisal_clarity_confusion",
    "appraisal_residuals",
    "appraiser_error_metrics",
    "dealer_approx_fences",
    "dealer_outlier_sensitivity",
    "diamond_appraisal_coverage",
    "diamond_approx_profile",
    "diamond_carat_confound",
    "diamond_describe_all",
    "diamond_explore",
    "diamond_folds",
    "diamond_grade_counts",
    "diamond_grade_price_intervals",
    "diamond_market_segments",
    "diamond_pearson_matrix",
    "diamond_price_bands",
    "diamond_price_density",
    "diamond_price_histograms",
    "diamond_price_ranks",
    "diamond_principal_axes",
    "diamond_sample",
    "diamond_segment_price_errors",
    "diamond_train_test_split",
]
