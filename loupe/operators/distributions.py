"""Histograms and kernel density estimates for distribution plots."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loupe.functions.sql import to_columns, literal
from loupe.operators.quantiles import summarize, build_frequency_table
from loupe.operators.reshape import melt_numeric
from loupe.runtime import collect_bounded, create_local_table

# Values are binned into cells 1/128 of a bandwidth wide and replaced by the cell mean, and kernels are
# truncated at nine bandwidths. The combined approximation error is below 0.1% of the peak density.
_CELLS_PER_BANDWIDTH = 128
_KERNEL_RADIUS = 9


def histogram(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """Compute an equal-width histogram of each column between its minimum and maximum.

    Returns ``(feature, bin, bin_start, bin_end, n, median)``. The last bin includes the maximum, and empty
    bins are kept. The range of a constant column is widened by 0.5 on each side. A column with no values
    produces no rows.
    """
    return bin_values(build_frequency_table(df, cols), cols, bins)


def bin_values(frequency_df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """Compute :func:`histogram` from a precomputed frequency table, which can be shared with other reports."""
    ranges = summarize(frequency_df, ["minimum", "maximum", "median"]).selectExpr(
        "feature",
        "minimum - IF(minimum = maximum, 0.5D, 0D) AS low",
        "maximum + IF(minimum = maximum, 0.5D, 0D) AS high",
        "median",
    )
    ranges = _collect_feature_stats(ranges, cols)
    binned_df = frequency_df.join(ranges, "feature").selectExpr(
        *ranges.columns,
        f"int(least(floor({bins} * (_value - low) / (high - low)), {bins - 1})) AS bin",
        "_copies",
    )
    all_bins_df = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin", "0L AS _copies"
    )
    return (
        binned_df.union(all_bins_df)
        .groupBy(*ranges.columns, "bin")
        .agg(expr("sum(_copies) AS n"))
        .selectExpr(
            "feature",
            "bin",
            f"low + bin * (high - low) / {bins} AS bin_start",
            f"IF(bin = {bins - 1}, high, low + (bin + 1) * (high - low) / {bins}) AS bin_end",
            "n",
            "median",
        )
    )


def kde(df: DataFrame, cols: Sequence[str], grid_size: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each column on a grid from its minimum to its maximum.

    Returns ``(feature, point, position, density)``. The bandwidth follows Scott's rule, ``std * n ** -0.2``.
    Values are pre-aggregated into narrow cells before kernels are evaluated, so the cost per row does not
    depend on the grid size. A column with fewer than two distinct values produces no rows.
    """
    long_df = melt_numeric(df, cols)
    stat_exprs = to_columns(
        "count(*) AS n",
        "min(_value) AS low",
        "max(_value) AS high",
        f"(max(_value) - min(_value)) / {grid_size - 1} AS step",
        "stddev_samp(_value) * pow(count(*), -0.2D) AS bandwidth",
    )
    stats_df = _collect_feature_stats(
        long_df.groupBy("feature").agg(*stat_exprs).filter("low < high"), cols
    )
    cells = (
        long_df.join(stats_df, "feature")
        .groupBy(
            "feature",
            expr(f"floor((_value - low) / bandwidth * {_CELLS_PER_BANDWIDTH}) AS cell"),
        )
        .agg(*to_columns("avg(_value - low) AS centre", "count(*) AS weight"))
    )
    first_point = f"greatest(0, floor((centre - {_KERNEL_RADIUS} * bandwidth) / step))"
    last_point = (
        f"least({grid_size - 1}, ceil((centre + {_KERNEL_RADIUS} * bandwidth) / step))"
    )
    contributions_df = (
        cells.join(stats_df, "feature")
        .selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point"
        )
        .selectExpr(
            "feature",
            "point",
            "weight * exp(-0.5D * pow((point * step - centre) / bandwidth, 2)) AS mass",
        )
    )
    grid_df = stats_df.selectExpr(
        "feature", f"explode(sequence(0, {grid_size - 1})) AS point", "0D AS mass"
    )
    return (
        contributions_df.union(grid_df)
        .groupBy("feature", "point")
        .agg(expr("sum(mass) AS mass"))
        .join(stats_df, "feature")
        .selectExpr(
            "feature",
            "point",
            f"IF(point = {grid_size - 1}, high, low + point * step) AS position",
            f"mass / (n * bandwidth * {literal(math.sqrt(math.tau))}) AS density",
        )
    )


def _collect_feature_stats(stats_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Collect one row of statistics per column into a local table, so they are computed only once."""
    rows = collect_bounded(stats_df, len(cols), "statistics per column")
    return create_local_table(stats_df.sparkSession, rows, stats_df.schema)
