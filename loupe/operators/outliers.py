"""Flag IQR outliers without dropping them, and measure how outliers and missing values affect a mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loupe.functions.sql import (
    all_of,
    any_of,
    to_columns,
    is_present,
    literal,
    value_or_null,
    quote_identifier,
    quote_identifiers,
)
from loupe.operators.cleaning import complete_cases
from loupe.operators.joins import attach_columns
from loupe.operators.quantiles import (
    QUARTILES,
    quantiles,
    summarize,
    build_frequency_table,
)
from loupe.operators.reshape import aggregate_to_long, melt_numeric
from loupe.runtime import collect_bounded, materialize

IQR_FACTOR = 1.5
# Values within this tolerance of a fence are not flagged, so rounding error in the quartiles cannot flip a flag.
FENCE_TOLERANCE = 1e-9


def compute_iqr_fences(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), k: float = IQR_FACTOR
) -> DataFrame:
    """Compute ``(by..., feature, n, q1, median, q3, lower_fence, upper_fence)`` from the non-missing values."""
    return materialize(
        _add_fences(quantiles(complete_cases(df, by), cols, QUARTILES, by), k)
    )


def flag_outliers(
    df: DataFrame, fences: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<col>_outlier`` to every row. Missing values, and values without fences, are not flagged."""
    if by:
        prefixes = {name: f"_fence_{index}" for index, name in enumerate(cols)}
        pivot_exprs = [
            f"max(IF(feature = {literal(name)}, {side}_fence, NULL)) AS {prefix}_{side}"
            for name, prefix in prefixes.items()
            for side in ("lower", "upper")
        ]
        base_df = attach_columns(
            df,
            fences.groupBy(*quote_identifiers(by)).agg(*to_columns(*pivot_exprs)),
            by,
        )
        bounds = {
            name: (f"{prefix}_lower", f"{prefix}_upper")
            for name, prefix in prefixes.items()
        }
    else:
        base_df = df
        fence_rows = collect_bounded(
            fences.filter(F.col("feature").isin(*cols)), len(cols), "ungrouped fences"
        )
        bounds = {
            row.feature: (literal(row.lower_fence), literal(row.upper_fence))
            for row in fence_rows
        }
    flag_exprs = (
        f"{_is_outside(value_or_null(df, name), *bounds[name]) if name in bounds else 'false'} AS {_flag_column(name)}"
        for name in cols
    )
    return base_df.selectExpr(*quote_identifiers(df.columns), *flag_exprs)


def any_outlier_condition(cols: Sequence[str]) -> str:
    """Build a SQL condition matching rows that :func:`flag_outliers` flagged in at least one of ``cols``."""
    return any_of(map(_flag_column, cols))


def outlier_summary(
    flagged_df: DataFrame, fences: DataFrame, cols: Sequence[str], is_train: str
) -> DataFrame:
    """Return ungrouped fences with their ``train_flagged``, ``test_flagged`` and ``total_flagged`` counts.

    ``is_train`` is a SQL condition. An extra ``any`` row counts the rows with at least one flag.
    """
    conditions = {name: _flag_column(name) for name in cols} | {
        "any": any_outlier_condition(cols)
    }
    count_exprs = {
        name: f"struct(count_if({condition} AND ({is_train})) AS train, count_if({condition}) AS total)"
        for name, condition in conditions.items()
    }
    return (
        aggregate_to_long(flagged_df, count_exprs)
        .join(fences, "feature", "left")
        .selectExpr(
            "feature",
            "lower_fence",
            "upper_fence",
            "_value.train AS train_flagged",
            "_value.total - _value.train AS test_flagged",
            "_value.total AS total_flagged",
        )
    )


def group_outlier_thresholds(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], k: float = IQR_FACTOR
) -> DataFrame:
    """Compute ``(by..., feature, lower_fence, upper_fence, flagged)`` in a single scan of the input."""
    is_outlier = _is_outside("_value", "lower_fence", "upper_fence")
    return (
        _values_with_fences(df, cols, by, k)
        .groupBy(*quote_identifiers(by), "feature", "lower_fence", "upper_fence")
        .agg(expr(f"sum(IF({is_outlier}, _copies, 0)) AS flagged"))
    )


def approximate_outlier_thresholds(
    df: DataFrame,
    col: str,
    by: Sequence[str],
    k: float = IQR_FACTOR,
    rank_error: float = 1e-3,
) -> DataFrame:
    """Compute ``(by..., n, q1, q3, lower_fence, upper_fence, flagged)`` from quantile sketches, avoiding a sort.

    The quartiles are within ``rank_error * n`` ranks of the exact ones. ``flagged`` is the exact
    number of values strictly outside the returned fences.
    """
    complete_df = complete_cases(df, [*by, col])
    sketch = f"percentile_approx(_value, array(0.25, 0.75), {round(1 / rank_error)})"
    quartile_exprs = to_columns(
        "count(*) AS n", f"{sketch}[0] AS q1", f"{sketch}[1] AS q3"
    )
    fences = materialize(
        _add_fences(
            melt_numeric(complete_df, [col], by)
            .groupBy(*quote_identifiers(by))
            .agg(*quartile_exprs),
            k,
        )
    )
    outlier_count = expr(
        f"count_if({quote_identifier(col)} < lower_fence OR {quote_identifier(col)} > upper_fence) AS flagged"
    )
    return (
        attach_columns(complete_df, fences, by, "inner")
        .groupBy(*quote_identifiers(fences.columns))
        .agg(outlier_count)
    )


def boxplot_stats(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), k: float = IQR_FACTOR
) -> DataFrame:
    """Compute ``(by..., feature, n, q1, median, q3, whisker_low, whisker_high, below, above)`` for box plots.

    Each whisker extends to the most extreme value within its fence, and never ends inside the box.
    ``below`` and ``above`` count the values beyond the whiskers.
    """
    is_low_outlier = f"lower_fence - _value > {literal(FENCE_TOLERANCE)}"
    is_high_outlier = f"_value - upper_fence > {literal(FENCE_TOLERANCE)}"
    whisker_exprs = to_columns(
        f"least(q1, min(IF({is_low_outlier}, NULL, _value))) AS whisker_low",
        f"greatest(q3, max(IF({is_high_outlier}, NULL, _value))) AS whisker_high",
        f"sum(IF({is_low_outlier}, _copies, 0)) AS below",
        f"sum(IF({is_high_outlier}, _copies, 0)) AS above",
    )
    grouped = _values_with_fences(df, cols, by, k).groupBy(
        *quote_identifiers(by), "feature", "n", "q1", "median", "q3"
    )
    return grouped.agg(*whisker_exprs)


def filter_flagged_rows(flagged_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return flagged rows, replacing the flag columns with ``flagged_fields``, a comma-separated list of names."""
    name_exprs = ", ".join(
        f"IF({_flag_column(name)}, {literal(name)}, NULL)" for name in cols
    )
    return flagged_df.filter(any_outlier_condition(cols)).selectExpr(
        f"* EXCEPT ({', '.join(map(_flag_column, cols))})",
        f"concat_ws(', ', {name_exprs}) AS flagged_fields",
    )


def outlier_sensitivity(
    flagged_df: DataFrame, cols: Sequence[str], by: Sequence[str], value_col: str
) -> DataFrame:
    """Compare the mean with and without outliers, returning ``(by..., n, flagged, all_mean, unflagged_mean, change)``."""
    comparison_df = _compare_filtered_mean(
        flagged_df, by, value_col, any_outlier_condition(cols)
    )
    return comparison_df.withColumnsRenamed(
        {"left_out": "flagged", "kept_mean": "unflagged_mean"}
    )


def missingness_sensitivity(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compare the mean of all available values with the mean over rows that have no missing value in any column.

    Returns ``(by..., n, incomplete, available_mean, complete_mean, change)``.
    """
    comparison_df = _compare_filtered_mean(
        df, by, value_col, f"NOT {all_of(is_present(df, name) for name in df.columns)}"
    )
    return comparison_df.withColumnsRenamed(
        {
            "left_out": "incomplete",
            "all_mean": "available_mean",
            "kept_mean": "complete_mean",
        }
    )


def _flag_column(name: str) -> str:
    return quote_identifier(f"{name}_outlier")


def _is_outside(value: str, lower: str, upper: str) -> str:
    return f"coalesce(greatest({lower} - {value}, {value} - {upper}) > {literal(FENCE_TOLERANCE)}, false)"


def _add_fences(quartiles: DataFrame, k: float) -> DataFrame:
    margin = f"{literal(float(k))} * (q3 - q1)"
    return quartiles.selectExpr(
        "*", f"q1 - {margin} AS lower_fence", f"q3 + {margin} AS upper_fence"
    )


def _values_with_fences(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], k: float
) -> DataFrame:
    frequency_df = build_frequency_table(complete_cases(df, by), cols, by)
    value_counts = frequency_df.select(
        *quote_identifiers(by), "feature", "_value", "_copies"
    )
    fences = materialize(_add_fences(summarize(frequency_df, ["n", *QUARTILES], by), k))
    return attach_columns(value_counts, fences, [*by, "feature"], "inner")


def _compare_filtered_mean(
    df: DataFrame, by: Sequence[str], value_col: str, is_excluded: str
) -> DataFrame:
    value_expr = value_or_null(df, value_col)
    agg_exprs = to_columns(
        "count(*) AS n",
        f"count_if({is_excluded}) AS left_out",
        f"avg({value_expr}) AS all_mean",
        f"avg(IF({is_excluded}, NULL, {value_expr})) AS kept_mean",
    )
    return (
        complete_cases(df, by)
        .groupBy(*quote_identifiers(by))
        .agg(*agg_exprs)
        .selectExpr("*", "kept_mean - all_mean AS change")
    )
