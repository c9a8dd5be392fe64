"""Pearson and Spearman correlations in long format.

A correlation is NULL if it has fewer than two rows or a constant column, where Spark's ``corr`` fails.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loupe.functions.sql import (
    to_columns,
    literal,
    value_or_null,
    quote_identifier,
    quote_identifiers,
)
from loupe.functions.text import map_labels
from loupe.operators.cleaning import complete_cases
from loupe.operators.quantiles import add_average_ranks
from loupe.runtime import collect_bounded, materialize

Pair = tuple[str, str]

# Correlations that are equal to this many decimal places are ranked as ties.
_RANKING_DIGITS = 12
# A sum of squared deviations below this fraction of the underlying sum of squares is treated as rounding noise.
_NOISE_TOLERANCE = 1e-11
_MOMENT_COLUMNS = ("n", "x", "y", "xx", "yy", "xy", "x_noise", "y_noise")
_PAIR_WINDOW = "OVER (PARTITION BY a, b)"
_PEARSON_EXPR = """CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
                   WHEN count(x) > 0 AND a = b THEN 1D
                   WHEN count(x) > 0 THEN
                       greatest(-1D, least(1D, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))
              END"""


def pair_correlations(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Return Pearson's r for each pair, over pairwise complete rows, as ``(by..., column_a, column_b, n, r)``.

    One scan covers all pairs, and only a few partial aggregates per pair and group are shuffled.
    """
    cols = list(dict.fromkeys(name for pair in pairs for name in pair))
    index_structs = ", ".join(
        f"struct({cols.index(a)} AS a, {cols.index(b)} AS b)"
        for a, b in dict.fromkeys(pairs)
    )
    names_array = f"array({', '.join(map(literal, cols))})"
    values_array = (
        f"array({', '.join(f'double({value_or_null(df, name)})' for name in cols)})"
    )
    group_keys = [f"key_{index}" for index in range(len(by))]
    values_df = df.selectExpr(*quote_identifiers(by), values_array).toDF(
        *group_keys, "numbers"
    )
    if not by:
        # Append an all-NULL row so that every pair gets a result even if the input is empty.
        values_df = values_df.union(
            df.sparkSession.sql(f"SELECT array_repeat(double(NULL), {len(cols)})")
        )
    return (
        values_df.selectExpr("*", f"inline(array({index_structs}))")
        .selectExpr(
            "*",
            "nvl2(numbers[b], numbers[a], NULL) AS x",
            "nvl2(numbers[a], numbers[b], NULL) AS y",
        )
        .groupBy(*group_keys, "a", "b")
        .agg(*to_columns("count(x) AS n", f"{_PEARSON_EXPR} AS r"))
        .selectExpr(*group_keys, f"{names_array}[a]", f"{names_array}[b]", "n", "r")
        .toDF(*by, "column_a", "column_b", "n", "r")
    )


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, n, r)`` for every ordered pair of columns, over pairwise complete rows.

    Each partition is reduced by matrix products to one set of moments per pair, and only those are shuffled.
    """
    values_df = df.selectExpr(
        *(
            f"double({name}) AS c{index}"
            for index, name in enumerate(quote_identifiers(cols))
        )
    )
    # Append an all-NULL row so that every pair gets a result even if the input is empty.
    values_df = values_df.union(
        df.sparkSession.sql(f"SELECT {', '.join(['double(NULL)'] * len(cols))}")
    )
    partial_moments_df = values_df.mapInArrow(
        _pair_moments,
        "a bigint, b bigint, "
        + ", ".join(f"{name} double" for name in _MOMENT_COLUMNS),
    )
    centred_means = (
        f"{v} - try_divide(sum(n * {v}) {_PAIR_WINDOW}, sum(n) {_PAIR_WINDOW}) AS {v}"
        for v in "xy"
    )
    merge_aggs = to_columns(
        "bigint(sum(n)) AS n",
        *(f"sum({u}{v} + n * ({u} * {v})) AS {u}{v}" for u, v in ("xx", "yy", "xy")),
        *(f"sum({v}_noise) AS {v}_noise" for v in "xy"),
    )
    names_array = f"array({', '.join(map(literal, cols))})"
    r_expr = "IF(a = b, 1D, greatest(-1D, least(1D, xy / (sqrt(xx) * sqrt(yy)))))"
    moments_df = (
        partial_moments_df.selectExpr("* EXCEPT (x, y)", *centred_means)
        .groupBy("a", "b")
        .agg(*merge_aggs)
    )
    return moments_df.selectExpr(
        f"{names_array}[a] AS column_a",
        f"{names_array}[b] AS column_b",
        "n",
        f"IF(xx > x_noise AND yy > y_noise, {r_expr}, NULL) AS r",
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's count, means, and centred sums of squares and cross products for every column pair.

    For numerical stability, each column is shifted by its median in the first batch where it has finite values.
    """
    offset_by_column, totals = {}, None
    for batch in batches:
        x = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        finite_mask = np.isfinite(x)
        for column in set(np.flatnonzero(finite_mask.any(axis=0))) - set(
            offset_by_column
        ):
            offset_by_column[column] = np.median(x[finite_mask[:, column], column])
        offsets = np.array(
            [offset_by_column.get(column, 0.0) for column in range(x.shape[1])]
        )
        x, finite_mask = np.where(finite_mask, x - offsets, 0), finite_mask.astype(
            float
        )
        products = np.stack(
            [
                finite_mask.T @ finite_mask,
                x.T @ finite_mask,
                (x * x).T @ finite_mask,
                x.T @ x,
            ]
        )
        totals = products if totals is None else totals + products
    if totals is not None:
        n, sums, squares, cross_products = totals
        shifted_means = sums / np.maximum(n, 1)
        means = offsets[:, None] + shifted_means
        squared_deviations = squares - sums * shifted_means
        noise = _NOISE_TOLERANCE * squares + n * (1e-14 * means) ** 2
        moments = (
            n,
            means,
            means.T,
            squared_deviations,
            squared_deviations.T,
            cross_products - n * (shifted_means * shifted_means.T),
            noise,
            noise.T,
        )
        yield pa.record_batch(
            [matrix.ravel() for matrix in (*np.indices(n.shape), *moments)],
            ["a", "b", *_MOMENT_COLUMNS],
        )


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, n, rho)``: Pearson's r of average ranks, over rows complete in all ``cols``."""
    rank_cols = {name: f"_rank_{index}" for index, name in enumerate(cols)}
    ranks_df = (
        add_average_ranks(complete_cases(df, cols), rank_cols)
        .select(*rank_cols.values())
        .toDF(*cols)
    )
    return pearson_matrix(ranks_df, cols).withColumnRenamed("r", "rho")


def group_correlations(
    df: DataFrame, by: str, pearson: dict[str, Pair], spearman: dict[str, Pair]
) -> DataFrame:
    """Return the named correlations, pooled over all rows and within each group, as ``(pooled, by, n, ...)``.

    Opposite pooled and per-group signs indicate Simpson's paradox. Only rows that are complete in the paired
    columns are used. Rows with a NULL group key contribute only to the pooled row, whose ``by`` is NULL.
    """
    paired_cols = {
        name for pair in [*pearson.values(), *spearman.values()] for name in pair
    }
    # Explode each row into the pooled scope (the empty string) and a scope named after its group.
    scope_expr = (
        f"explode(array('', concat(':', string({quote_identifier(by)})))) AS _scope"
    )
    scoped_df = (
        complete_cases(df, sorted(paired_cols))
        .selectExpr("*", scope_expr)
        .filter("_scope IS NOT NULL")
    )
    rank_cols = {name: f"_rank_{name}" for pair in spearman.values() for name in pair}
    pairs = pearson | {
        label: (rank_cols[a], rank_cols[b]) for label, (a, b) in spearman.items()
    }
    ranked_df = (
        add_average_ranks(scoped_df, rank_cols, ["_scope"]) if rank_cols else scoped_df
    )
    pivot_exprs = (
        f"max(IF(column_a = {literal(a)} AND column_b = {literal(b)}, r, NULL)) AS {quote_identifier(label)}"
        for label, (a, b) in pairs.items()
    )
    # Append a row of NULL values so that the pooled result exists even if no row is complete.
    padded_df = ranked_df.unionByName(
        df.sparkSession.sql("SELECT '' AS _scope"), allowMissingColumns=True
    )
    grouped_by_scope = pair_correlations(
        padded_df, list(pairs.values()), ["_scope"]
    ).groupBy("_scope")
    group_col = (
        expr("IF(_scope = '', NULL, substr(_scope, 2))")
        .cast(df.schema[by].dataType)
        .alias(by)
    )
    return grouped_by_scope.agg(*to_columns("max(n) AS n", *pivot_exprs)).select(
        expr("_scope = '' AS pooled"), group_col, "n", *quote_identifiers(pairs)
    )


def top_correlated(
    df: DataFrame, anchor: str, cols: Sequence[str], k: int = 12
) -> DataFrame:
    """Return the matrix of the ``k`` columns most correlated with ``anchor``, with ``rank_a`` and ``rank_b``.

    Columns are ranked by absolute correlation. Undefined correlations sort last, and ties are broken by name.
    """
    sort_order = F.round(F.abs("r"), _RANKING_DIGITS).desc_nulls_last()
    matrix_df = materialize(pearson_matrix(df, list(dict.fromkeys([anchor, *cols]))))
    anchor_pairs_df = matrix_df.filter(
        (col("column_a") == anchor) & col("column_b").isin(*cols)
    )
    top_k_df = anchor_pairs_df.orderBy(sort_order, "column_b").limit(k)
    ranks = {
        row.column_b: rank
        for rank, row in enumerate(collect_bounded(top_k_df, k, "columns"), start=1)
    }
    return matrix_df.filter(
        col("column_a").isin(*ranks) & col("column_b").isin(*ranks)
    ).select(
        "column_a",
        "column_b",
        map_labels("column_a", ranks).alias("rank_a"),
        map_labels("column_b", ranks).alias("rank_b"),
        "r",
    )
