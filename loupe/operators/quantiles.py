"""Scalable exact quantiles and ranks.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory, and
``percentile_approx`` does not interpolate. This module pre-aggregates value counts before the shuffle and
computes each distinct value's sorted position with :func:`~loupe.operators.ordering.running_totals`. The
resulting *frequency table* provides quantiles, moments, ranks and threshold counts from a single scan.

Pre-aggregation does not help a long tail of small groups, which have few duplicate values. Grouped quantiles
and ranks therefore compute group sizes first, and directly sort groups of at most :data:`SMALL_GROUP_ROWS` rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from loupe.functions.sql import (
    all_of,
    to_columns,
    is_present,
    literal,
    value_or_null,
    quote_identifier,
    quote_identifiers,
)
from loupe.operators.joins import attach_columns, fits_broadcast
from loupe.operators.ordering import running_totals
from loupe.operators.reshape import aggregate_to_long, melt, melt_numeric
from loupe.runtime import ROWS_PER_TASK, materialize, get_setting

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SMALL_GROUP_ROWS = 10_000

DataFrameTransform = Callable[[DataFrame], DataFrame]


def build_frequency_table(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build a frequency table with one row per group, ``feature`` and distinct finite ``_value``.

    ``_copies`` is the value's row count, ``_copies_before`` the count of smaller values in the group, and
    ``_copies_total`` the group's total count. ``_sum_total`` is the sum of the group's values.
    """
    counts_df = _count_values(melt_numeric(df, cols, by), by).selectExpr(
        "*", "_value * _copies AS _sum"
    )
    return running_totals(counts_df, ["_value"], ["_copies", "_sum"], [*by, "feature"])


def quantile_expr(probability: float) -> str:
    """Return a SQL aggregate over a frequency table for the quantile interpolated at position ``p * (n - 1)``."""
    p = literal(float(probability))
    lower = f"max(IF(_copies_before <= floor({p} * (_copies_total - 1)), _value, NULL))"
    upper = f"max(IF(_copies_before <= ceil({p} * (_copies_total - 1)), _value, NULL))"
    return f"({lower} + ({p} * (max(_copies_total) - 1) % 1) * ({upper} - {lower}))"


_IS_CONSTANT = "min(_value) = max(_value)"
_SQUARED_DEVIATIONS = "sum(_copies * pow(_value - _sum_total / _copies_total, 2))"

# SQL aggregates over a frequency table, keyed by output column. ``std`` is the sample standard deviation.
STATISTICS = {
    "n": "sum(_copies)",
    "mean": f"IF({_IS_CONSTANT}, min(_value), sum(_sum) / sum(_copies))",
    "std": f"sqrt(try_divide(IF({_IS_CONSTANT}, 0, {_SQUARED_DEVIATIONS}), sum(_copies) - 1))",
    "minimum": "min(_value)",
    **{name: quantile_expr(probability) for name, probability in QUARTILES.items()},
    "maximum": "max(_value)",
}


def summarize(
    frequency_df: DataFrame, statistics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the requested :data:`STATISTICS` per group and ``feature`` from a frequency table."""
    aggregates = to_columns(*(f"{STATISTICS[name]} AS {name}" for name in statistics))
    return frequency_df.groupBy(*quote_identifiers(by), "feature").agg(*aggregates)


def quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return exact quantiles of the finite values as ``(by..., feature, n, ...)``, one column per probability."""
    return _dispatch_by_group_size(
        df,
        by,
        small=lambda subset_df: _quantiles_by_sorting(
            subset_df, cols, probabilities, by
        ),
        large=lambda subset_df: _quantiles_by_counting(
            subset_df, cols, probabilities, by
        ),
    )


def add_average_ranks(
    df: DataFrame,
    rank_cols: Mapping[str, str],
    by: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add one-based ascending ranks, assigning tied values their average rank.

    ``rank_cols`` maps each input column to its output rank column. A missing value or a NULL group key gives
    a NULL rank. When ungrouped, ``among`` can supply a cheaper source of the values, such as the scan behind ``df``.
    """
    if not by:
        return _ranks_by_counting(df, rank_cols, by, df if among is None else among)
    return _dispatch_by_group_size(
        df,
        by,
        small=lambda subset_df: _ranks_by_sorting(subset_df, rank_cols, by),
        large=lambda subset_df: _ranks_by_counting(subset_df, rank_cols, by, subset_df),
    )


def _dispatch_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    small: DataFrameTransform,
    large: DataFrameTransform,
) -> DataFrame:
    """Apply ``small`` to the rows of small groups and ``large`` to the rest, then union the results."""
    if not by:
        return large(df)
    size_threshold = min(SMALL_GROUP_ROWS, get_setting(df.sparkSession, ROWS_PER_TASK))
    keyed_df = df.withColumn("_sized", struct(*quote_identifiers(by)))
    large_keys_df = materialize(
        keyed_df.groupBy("_sized")
        .count()
        .filter(f"count > {size_threshold}")
        .select("_sized")
    )
    if large_keys_df.isEmpty():
        return small(df)
    can_broadcast = fits_broadcast(large_keys_df)
    small_groups_df, large_groups_df = (
        attach_columns(keyed_df, large_keys_df, ["_sized"], how, can_broadcast).drop(
            "_sized"
        )
        for how in ("left_anti", "left_semi")
    )
    return small(small_groups_df).union(large(large_groups_df))


def _quantiles_by_counting(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    quantile_exprs = (
        f"{quantile_expr(p)} AS {quote_identifier(name)}"
        for name, p in probabilities.items()
    )
    return (
        build_frequency_table(df, cols, by)
        .groupBy(*quote_identifiers(by), "feature")
        .agg(*to_columns("sum(_copies) AS n", *quantile_exprs))
    )


def _quantiles_by_sorting(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    def interpolation_expr(probability: float) -> str:
        position = f"({literal(float(probability))} * (size(_value) - 1))"
        lower = f"_value[int(floor({position}))]"
        upper = f"_value[int(ceil({position}))]"
        return f"{lower} + {position} % 1 * ({upper} - {lower})"

    array_exprs = {
        name: f"sort_array(collect_list(double({value_or_null(df, name)})))"
        for name in cols
    }
    # Partial aggregation does not reduce shuffle size for collect_list, so repartition the raw rows first.
    sorted_values_df = aggregate_to_long(
        df.repartition(*quote_identifiers(by)), array_exprs, by
    ).filter("size(_value) > 0")
    quantile_exprs = (
        f"{interpolation_expr(p)} AS {quote_identifier(name)}"
        for name, p in probabilities.items()
    )
    return sorted_values_df.selectExpr(
        *quote_identifiers(by), "feature", "bigint(size(_value)) AS n", *quantile_exprs
    )


def _ranks_by_counting(
    df: DataFrame, rank_cols: Mapping[str, str], by: Sequence[str], source_df: DataFrame
) -> DataFrame:
    long_df = melt(
        source_df, {name: value_or_null(source_df, name) for name in rank_cols}, by
    ).filter("_value IS NOT NULL")
    positions_df = running_totals(
        _count_values(long_df, by), ["_value"], ["_copies"], [*by, "feature"]
    )
    ranks_df = positions_df.selectExpr(
        *quote_identifiers(by),
        "feature",
        "_value",
        "_copies_before + (_copies + 1) / 2 AS _rank",
    )
    can_broadcast = fits_broadcast(ranks_df)
    result_df = df
    for name, rank_col in rank_cols.items():
        lookup_df = (
            ranks_df.filter(f"feature = {literal(name)}")
            .drop("feature")
            .withColumnRenamed("_rank", rank_col)
        )
        join_key = col(quote_identifier(name)).cast(ranks_df.schema["_value"].dataType)
        keyed_df = result_df.withColumn("_value", join_key)
        keyed_source_df = source_df.withColumn("_value", join_key)
        result_df = attach_columns(
            keyed_df,
            lookup_df,
            [*by, "_value"],
            small=can_broadcast,
            among=keyed_source_df,
        )
    return result_df.select(*quote_identifiers([*df.columns, *rank_cols.values()]))


def _ranks_by_sorting(
    df: DataFrame, rank_cols: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    rank_exprs = []
    for name, rank_col in rank_cols.items():
        # Over this window, rank() and count(*) give the first and last positions of the tied values.
        window = f"OVER (PARTITION BY {', '.join(quote_identifiers(by))} ORDER BY {value_or_null(df, name)} NULLS LAST)"
        average_rank = f"(rank() {window} + count(*) {window}) / 2"
        is_rankable = all_of(
            [
                is_present(df, name),
                *(f"{key} IS NOT NULL" for key in quote_identifiers(by)),
            ]
        )
        rank_exprs.append(
            f"IF({is_rankable}, {average_rank}, NULL) AS {quote_identifier(rank_col)}"
        )
    return df.selectExpr("*", *rank_exprs)


def _count_values(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return long_df.groupBy(*quote_identifiers(by), "feature", "_value").agg(
        expr("count(*) AS _copies")
    )
