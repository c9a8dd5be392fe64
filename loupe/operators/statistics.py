"""Descriptive statistics and counts. NULL, NaN and infinity are all treated as missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from loupe.functions.sql import (
    to_columns,
    is_in,
    literal,
    value_or_null,
    quote_identifier,
    quote_identifiers,
)
from loupe.operators.cleaning import complete_cases
from loupe.operators.derive import round_columns
from loupe.operators.quality import distinct_values
from loupe.operators.quantiles import STATISTICS, summarize, build_frequency_table
from loupe.operators.reshape import aggregate_to_long, melt, add_missing_features

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute exact ``(feature, n, mean, std, minimum, q1, median, q3, maximum, iqr)`` for each column."""
    return describe_frequency_table(build_frequency_table(df, cols), cols)


def describe_frequency_table(frequency_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the :func:`describe_numeric` statistics from a frequency table shared with other reports."""
    stats_df = add_missing_features(
        summarize(frequency_df, list(STATISTICS)), cols, ["n"]
    )
    return stats_df.selectExpr("*", "q3 - q1 AS iqr")


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``(feature, n, distinct_values, top_value, top_count)``, breaking ties by ascending code point order."""
    aggregates = to_columns(
        "sum(n) AS n",
        "count(*) AS distinct_values",
        "min(struct(-n, level)).level AS top_value",
        "max(n) AS top_count",
    )
    stats_df = distinct_values(df, cols).groupBy("feature").agg(*aggregates)
    return add_missing_features(stats_df, cols, ["n", "distinct_values"])


def describe_all(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Combine numeric and categorical summaries in one table. Statistics that do not apply to a column are NULL."""
    numeric_stats_df = describe_numeric(df, numeric_cols).drop("iqr")
    return describe_categorical(df, categorical_cols).unionByName(
        numeric_stats_df, allowMissingColumns=True
    )


def approximate_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Profile the columns in one pass, shuffling only fixed-size sketches.

    ``n``, ``mean``, ``minimum`` and ``maximum`` are exact. ``q1``, ``median`` and ``q3`` are observed
    values with a rank error well below ``n / 1000``, and ``distinct_values`` is estimated.
    """
    profile_exprs = {}
    for name in cols:
        value = f"double({value_or_null(df, name)})"
        sketch = f"kll_sketch_agg_double({value}, {_QUANTILE_SKETCH_SIZE})"
        value_hash = f"IF({value} IS NULL, NULL, xxhash64({value}))"
        profile_exprs[
            name
        ] = f"""struct(
            count({value}) AS n, avg({value}) AS mean, min({value}) AS minimum, max({value}) AS maximum,
            IF(count({value}) > 0, kll_sketch_get_quantile_double({sketch}, array(.25D, .5D, .75D)), NULL) AS quartiles,
            hll_sketch_estimate(hll_sketch_agg({value_hash}, {_DISTINCT_SKETCH_BITS})) AS distinct_values)"""
    return (
        aggregate_to_long(df, profile_exprs)
        .select("feature", "_value.*")
        .selectExpr(
            "* EXCEPT (quartiles, distinct_values)",
            "quartiles[0] AS q1",
            "quartiles[1] AS median",
            "quartiles[2] AS q3",
            "least(distinct_values, n) AS distinct_values",
        )
    )


def group_summary(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    statistics: Sequence[str] = ("n", "mean", "median", "std", "minimum", "maximum"),
) -> DataFrame:
    """Compute exact statistics of ``value_col`` per group, excluding rows with a missing key or value."""
    return summarize(
        build_frequency_table(complete_cases(df, by), [value_col], by), statistics, by
    ).drop("feature")


def melt_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to ``(id_cols..., feature, level)``. Values not in ``levels`` become NULL."""
    level_exprs = {
        name: f"IF({is_in(quote_identifier(name), allowed)}, {quote_identifier(name)}, NULL)"
        for name, allowed in levels.items()
    }
    return melt(df, level_exprs, id_cols, value="level")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Return ``(col, n, share)`` per distinct value. The ``share`` denominator includes rows with missing values."""
    counts_df = df.groupBy(quote_identifier(col)).agg(expr("count(*) AS n"))
    shares_df = counts_df.withColumn(
        "share", F.col("n") / counts_df.agg(F.sum("n")).scalar()
    )
    return complete_cases(shares_df, [col])


def level_counts(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return ``(feature, level, n, share)`` for each column and level in ``levels``, including zero counts.

    Shares are relative to all rows, so they sum to less than one when values are missing or not in ``levels``.
    """
    count_exprs = (
        f"""struct({literal(name)} AS feature, {literal(level)} AS level,
                   count_if({quote_identifier(name)} = {literal(level)}) AS n)"""
        for name, allowed in levels.items()
        for level in allowed
    )
    array_expr = f"CAST(array({', '.join(count_exprs)}) AS array<struct<feature: string, level: string, n: bigint>>)"
    counts_df = df.selectExpr(f"{array_expr} AS cells", "count(*) AS total").selectExpr(
        "inline(cells)", "total"
    )
    return counts_df.selectExpr(
        "feature", "level", "n", "try_divide(n, total) AS share"
    )


def crosstab(df: DataFrame, row: str, col: str, levels: Sequence[str]) -> DataFrame:
    """Build a contingency table with a row per value of ``row`` and a zero-filled column per given level of ``col``.

    Rows missing either value are excluded.
    """
    count_cols = to_columns(
        *(
            f"count_if({quote_identifier(col)} = {literal(level)}) AS {quote_identifier(str(level))}"
            for level in levels
        )
    )
    complete_df = complete_cases(df, [row, col])
    return (
        complete_df.groupBy(quote_identifier(row)).agg(*count_cols)
        if count_cols
        else complete_df.select(quote_identifier(row)).distinct()
    )


def adjusted_means(
    df: DataFrame, levels: Mapping[str, Sequence[str]], value_col: str, covariate: str
) -> DataFrame:
    """Compute the mean of ``value_col`` for each column and level in ``levels``, adjusted for ``covariate``.

    Uses analysis of covariance (ANCOVA), with one ``slope`` per column and one intercept per level. Returns
    ``(feature, level, n, mean_covariate, mean_value, slope, adjusted_value)``. The last two are NULL
    if the covariate is constant within every level.
    """
    x = quote_identifier(covariate)
    y = quote_identifier(value_col)
    long_df = melt_levels(
        complete_cases(df, [value_col, covariate]), levels, [value_col, covariate]
    )
    per_level = long_df.filter("level IS NOT NULL").groupBy("feature", "level")
    per_level = per_level.agg(
        *to_columns(
            "count(*) AS n",
            f"avg({x}) AS mean_covariate",
            f"avg({y}) AS mean_value",
            f"IF(min({x}) < max({x}), count(*) * covar_pop({x}, {y}), 0) AS xy",
            f"IF(min({x}) < max({x}), count(*) * var_pop({x}), 0) AS xx",
        )
    )
    feature_window = "OVER (PARTITION BY feature)"
    return per_level.selectExpr(
        "* EXCEPT (xy, xx)",
        f"try_divide(sum(xy) {feature_window}, sum(xx) {feature_window}) AS slope",
        f"sum(n * mean_covariate) {feature_window} / sum(n) {feature_window} AS centre",
    ).selectExpr(
        "* EXCEPT (centre)",
        "mean_value - slope * (mean_covariate - centre) AS adjusted_value",
    )


def cluster_profile(df: DataFrame, cluster_col: str, cols: Sequence[str]) -> DataFrame:
    """Return ``(cluster_col, feature, n, percentage, mean)``, rounding percentages to one decimal and means to two."""
    stats_exprs = {
        name: f"struct(count({quote_identifier(cluster_col)}) AS n, double(avg({value_or_null(df, name)})) AS mean)"
        for name in cols
    }
    profile_df = (
        aggregate_to_long(df, stats_exprs, [cluster_col])
        .select(quote_identifier(cluster_col), "feature", "_value.*")
        .filter("n > 0")
    )
    shares_df = _add_feature_aggregates(profile_df, "sum(n) AS _all")
    shares_df = shares_df.selectExpr(
        quote_identifier(cluster_col),
        "feature",
        "n",
        "100D * n / _all AS percentage",
        "mean",
    )
    return round_columns(shares_df, {"percentage": 1, "mean": 2})


def zscore_profile(profile_df: DataFrame) -> DataFrame:
    """Add ``z_score`` to a :func:`cluster_profile`, standardising each feature's means across clusters, unweighted.

    The score uses the sample standard deviation and is NULL when all clusters have the same mean.
    """
    stddev_expr = "IF(min(mean) < max(mean), stddev_samp(mean), NULL) AS _deviation"
    stats_df = _add_feature_aggregates(profile_df, "avg(mean) AS _centre", stddev_expr)
    return stats_df.selectExpr(
        *quote_identifiers(profile_df.columns),
        "try_divide(mean - _centre, _deviation) AS z_score",
    )


def _add_feature_aggregates(profile_df: DataFrame, *aggregates: str) -> DataFrame:
    """Add per-feature aggregates with a broadcast join, since a window would shuffle a feature's rows to one task."""
    return profile_df.join(
        broadcast(profile_df.groupBy("feature").agg(*to_columns(*aggregates))),
        "feature",
    )
