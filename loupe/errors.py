"""Exception types raised by Loupe."""


class LoupeError(Exception):
    """Base class for all Loupe errors."""


class DataQualityError(LoupeError):
    """Raised when data violates an enforced quality rule."""


class ModelError(LoupeError):
    """Raised when a model cannot be fitted to the input, or a saved model is missing or corrupt."""


class SizeLimitError(LoupeError):
    """Raised when bounded data, such as a list of class labels, exceeds its size limit."""
