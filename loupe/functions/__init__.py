"""Column functions built from native Spark expressions, with no Python UDFs."""

from loupe.functions.numeric import finite, parse_decimal, parse_digits, round_half_even
from loupe.functions.randomness import seeded_hash, seeded_uniform

__all__ = [
    "finite",
    "parse_decimal",
    "parse_digits",
    "round_half_even",
    "seeded_hash",
    "seeded_uniform",
]
