"""Dataset-agnostic DataFrame transformations. Column names and limits are passed as arguments."""
