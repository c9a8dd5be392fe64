"""Small colour images: preprocessing, training and scoring."""

__all__ = []
