"""Structured Streaming jobs. Each pairs a streaming flow with an entry point that replays a table through it."""

from loupe.streaming.listings import (
    stream_daily_quality,
    stream_diamond_clean,
    stream_price_estimates,
)
from loupe.streaming.screenings import stream_screening_metrics
from loupe.streaming.shoppers import stream_segment_assignment

__all__ = [
    "stream_daily_quality",
    "stream_diamond_clean",
    "stream_price_estimates",
    "stream_screening_metrics",
    "stream_segment_assignment",
]
