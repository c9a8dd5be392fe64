"""Distributed training of image classifiers, and image scoring with saved models."""

from loupe.ml.neural.saved import evaluate_saved, score_with_saved

__all__ = [
    "evaluate_saved",
    "score_with_saved",
]
