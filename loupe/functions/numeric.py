"""Numeric parsing, rounding, and NaN and infinity handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, rint, when

from loupe.functions.sql import as_column

# Matches only if the entire string is a plain ASCII decimal, such as +8, 12., .5 or 2E3.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def finite(column: Column | str) -> Column:
    """Replace NaN and infinite values with NULL."""
    value = as_column(column)
    return when(F.abs(value) < float("inf"), value)


def parse_decimal(column: Column | str) -> Column:
    """Parse a string as a finite double, returning NULL if it is invalid.

    A plain cast is too permissive for validation: it accepts ``1d``, ``NaN``, ``0x1p3`` and padded strings.
    """
    text = as_column(column)
    number = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return nullif(nullif(number, lit(float("inf"))), lit(float("-inf")))


def parse_digits(column: Column | str, max_digits: int = 18) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a bigint, returning NULL if invalid. Leading zeros are allowed."""
    text = as_column(column)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def round_half_even(column: Column | str, digits: int) -> Column:
    """Round with NumPy semantics: scale the double, round half to even and scale back.

    Spark's ``bround`` uses the decimal representation instead, so it rounds 1.015 to 1.02 where this returns 1.01.
    """
    factor = 10.0**digits
    return rint(as_column(column) * factor) / factor
