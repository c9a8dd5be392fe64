"""Mall customer jobs: ingestion, segmentation and loyalty tier evaluation."""

from loupe.plans.shoppers.records import shopper_csv_ingest
from loupe.plans.shoppers.segments import (
    shopper_k_sweep,
    shopper_segmentation,
    shopper_ward_cut,
    shopper_ward_hierarchy,
)
from loupe.plans.shoppers.tiers import (
    shopper_tier_profile,
    shopper_tier_silhouette,
    shopper_tier_validity,
)

__all__ = [
    "shopper_csv_ingest",
    "shopper_k_sweep",
    "shopper_segmentation",
    "shopper_tier_profile",
    "shopper_tier_silhouette",
    "shopper_tier_validity",
    "shopper_ward_cut",
    "shopper_ward_hierarchy",
]
