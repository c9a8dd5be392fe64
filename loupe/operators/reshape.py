"""Wide-to-long reshaping, so that a single aggregation can cover any number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from loupe.functions.sql import (
    to_columns,
    is_finite,
    literal,
    quote_identifier,
    quote_identifiers,
)
from loupe.runtime import create_local_table


def melt(
    df: DataFrame,
    exprs: Mapping[str, str],
    id_cols: Sequence[str] = (),
    name: str = "feature",
    value: str = "_value",
) -> DataFrame:
    """Unpivot to one row per input row and named SQL expression, retaining ``id_cols``."""
    value_cols = to_columns(
        *(f"{expr} AS {quote_identifier(alias)}" for alias, expr in exprs.items())
    )
    return df.unpivot(quote_identifiers(id_cols), value_cols, name, value)


def melt_numeric(
    df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to one ``(id_cols..., feature, _value)`` row per finite value."""
    cast_exprs = {name: f"double({quote_identifier(name)})" for name in cols}
    return melt(df, cast_exprs, id_cols).filter(is_finite("_value"))


def aggregate_to_long(
    df: DataFrame,
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
    name: str = "feature",
) -> DataFrame:
    """Compute named SQL aggregates in one pass and return them in long format as ``(by..., name, _value)``.

    Without ``by``, the result has one row per aggregate even if the input is empty.
    """
    struct_exprs = (
        f"struct({literal(alias)} AS {quote_identifier(name)}, {expr} AS _value)"
        for alias, expr in aggregates.items()
    )
    aggregated_df = df.groupBy(*quote_identifiers(by)).agg(
        F.expr(f"array({', '.join(struct_exprs)}) AS _rows")
    )
    return aggregated_df.selectExpr(*quote_identifiers(by), "inline(_rows)")


def add_missing_features(
    per_feature_df: DataFrame, cols: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each absent feature, zero-filling ``count_cols``. Expects at most one row per ``feature``."""
    features_df = create_local_table(
        per_feature_df.sparkSession, [(name,) for name in cols], "feature string"
    )
    joined_df = features_df.join(broadcast(per_feature_df), "feature", "left")
    return joined_df.fillna(0, list(count_cols)) if count_cols else joined_df
