"""Row-wise derived columns. These operators also work on streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loupe.functions.numeric import round_half_even
from loupe.functions.sql import (
    Scalar,
    finite_or_null,
    is_finite,
    is_floating,
    literal,
    value_or_null,
    quote_identifier,
)

# A categorical column's levels, as an ordered sequence or a mapping from level to code.
LevelOrder = Sequence[Scalar] | Mapping[Scalar, int]


def add_ratios(
    df: DataFrame, ratios: Mapping[str, tuple[str, str]], eps: float = 0.0
) -> DataFrame:
    """Add ``a / (b + eps)`` for each named pair. The ratio is NULL if an input or the result is not finite."""
    ratio_cols = {}
    for name, (numerator, denominator) in ratios.items():
        ratio = f"try_divide({quote_identifier(numerator)}, {quote_identifier(denominator)} + {literal(float(eps))})"
        ratio_cols[name] = expr(
            f"IF({is_finite(quote_identifier(denominator))}, {finite_or_null(ratio)}, NULL)"
        )
    return df.withColumns(ratio_cols)


def add_product(df: DataFrame, name: str, cols: Sequence[str]) -> DataFrame:
    """Add the product of the columns, which is NULL if any of them is missing."""
    return df.withColumn(name, expr(" * ".join(value_or_null(df, col) for col in cols)))


def add_log1p(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``log_<col>`` as ``ln(1 + x)``, for skewed non-negative measures. Negative values give NULL."""
    return df.withColumns(
        {
            f"log_{name}": expr(
                f"IF({quote_identifier(name)} >= 0, log1p({value_or_null(df, name)}), NULL)"
            )
            for name in cols
        }
    )


def round_columns(df: DataFrame, digits: int | Mapping[str, int]) -> DataFrame:
    """Round half to even. ``digits`` is one precision for all floating-point columns, or a per-column mapping."""
    if isinstance(digits, int):
        digits = {name: digits for name in df.columns if is_floating(df, name)}
    return df.withColumns(
        {name: round_half_even(name, places) for name, places in digits.items()}
    )


def ordinal_encode(
    df: DataFrame, orders: Mapping[str, LevelOrder], strict: bool = True
) -> DataFrame:
    """Add ``<col>_enc``, the level's zero-based position in its order, or its explicitly mapped code.

    An unknown level is never encoded: it fails the job if ``strict``, and gives NULL otherwise.
    """
    encoded_cols = {}
    for name, order in orders.items():
        codes = (
            order
            if isinstance(order, Mapping)
            else {level: index for index, level in enumerate(order)}
        )
        quoted_name = quote_identifier(name)
        when_clauses = " ".join(
            f"WHEN {quoted_name} = {literal(level)} THEN {code}"
            for level, code in codes.items()
        )
        else_expr = (
            f"raise_error(concat({literal(f'Unlisted level of {name}: ')}, {quoted_name}))"
            if strict
            else "NULL"
        )
        encoded_cols[f"{name}_enc"] = expr(
            f"CASE WHEN {quoted_name} IS NULL THEN int(NULL) {when_clauses} ELSE {else_expr} END"
        )
    return df.withColumns(encoded_cols)
