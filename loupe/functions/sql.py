"""Helpers for quoting and building SQL expressions.

Operators build per-column expressions as SQL strings, so each expression costs one JVM call regardless of
table width. Names and values are always escaped with :func:`quote_identifier` and :func:`literal`, so column
names such as ``mean radius``, ``25%`` or ``a.b`` work everywhere.
"""

from collections.abc import Iterable
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, FloatType

Scalar = str | int | float | bool | None


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def as_column(column: Column | str) -> Column:
    """Convert an exact column name to a Column. Column inputs are returned unchanged."""
    return col(quote_identifier(column)) if isinstance(column, str) else column


def literal(value: Scalar) -> str:
    """Format a Python scalar as a SQL literal, preserving full float precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, Integral):
        return str(value)
    return f"double('{float(value)!r}')"


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expr) for expr in exprs]


def any_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with OR. Evaluates to false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with AND. Evaluates to true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def is_in(value: str, allowed_values: Iterable[Scalar]) -> str:
    """Build a SQL IN predicate. Evaluates to false if ``allowed_values`` is empty."""
    in_list = ", ".join(literal(item) for item in allowed_values)
    return f"({value} IN ({in_list}))" if in_list else "false"


def is_finite(value: str) -> str:
    """Build a SQL predicate for finite values. Spark sorts NaN above infinity, so the range check excludes it too."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_null(value: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with NULL."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def is_floating(df: DataFrame, name: str) -> bool:
    """Return whether a column has a floating-point type, and so can hold NaN and infinity."""
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def value_or_null(df: DataFrame, name: str) -> str:
    """Build a SQL expression for a column of any type, replacing NaN and infinite values with NULL."""
    return (
        finite_or_null(quote_identifier(name))
        if is_floating(df, name)
        else quote_identifier(name)
    )


def is_present(df: DataFrame, name: str) -> str:
    """Build a null-safe SQL predicate checking that a column of any type is not NULL, NaN or infinite."""
    not_null = f"{quote_identifier(name)} IS NOT NULL"
    return all_of(
        [not_null, is_finite(quote_identifier(name))]
        if is_floating(df, name)
        else [not_null]
    )
