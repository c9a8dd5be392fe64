"""Vehicle fuel economy jobs: text ingestion, audits and leakage-free feature preparation."""

from loupe.plans.vehicles.backtest import vehicle_mpg_backtest
from loupe.plans.vehicles.exploration import vehicle_base_boxplots, vehicle_histograms
from loupe.plans.vehicles.gaps import vehicle_remaining_gaps
from loupe.plans.vehicles.ingest import vehicle_audit_summary, vehicle_text_ingest
from loupe.plans.vehicles.preparation import (
    vehicle_name_corrections,
    vehicle_outlier_summary,
    vehicle_prepare,
    vehicle_saved_preprocessor,
)

__all__ = [
    "vehicle_audit_summary",
    "vehicle_base_boxplots",
    "vehicle_histograms",
    "vehicle_mpg_backtest",
    "vehicle_name_corrections",
    "vehicle_outlier_summary",
    "vehicle_prepare",
    "vehicle_remaining_gaps",
    "vehicle_saved_preprocessor",
    "vehicle_text_ingest",
]
