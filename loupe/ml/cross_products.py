"""Per-group cross-product (Gram) matrices, sufficient to fit linear models on any union of the groups."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from loupe.errors import SizeLimitError
from loupe.functions.sql import literal
from loupe.ml.blocks import sum_arrays
from loupe.runtime import get_partition_count

MAX_CELLS = 1 << 22


def cross_products(
    df: DataFrame, exprs: Sequence[str], group: Column, num_groups: int
) -> np.ndarray:
    """Compute ``X'X`` of the SQL expressions for each ``group`` from 0 to ``num_groups - 1``.

    Runs in one pass without shuffling rows. ``df`` should be a scan or a materialized table, and no expression may
    evaluate to NULL.
    """
    shape = (num_groups, len(exprs), len(exprs))
    if np.prod(shape) > MAX_CELLS:
        raise SizeLimitError(
            f"{num_groups:,} groups of {len(exprs):,} terms have too many cross products."
        )

    def accumulate_products(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        totals = np.zeros(shape)
        for batch in batches:
            group_ids = np.asarray(batch[0])
            x = np.column_stack(batch.columns[1:])
            for group_id in np.unique(group_ids):
                totals[group_id] += (
                    x[group_ids == group_id].T @ x[group_ids == group_id]
                )
        yield totals

    terms_df = df.select(
        group,
        *(F.expr(f"double({expr}) AS t{index}") for index, expr in enumerate(exprs)),
    )
    return sum_arrays(
        terms_df, accumulate_products, shape, get_partition_count(terms_df)
    )


def ridge_weights(gram: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the intercept and weights that minimise the squared error plus ``penalties`` times the squared weights.

    ``gram`` holds the cross products of the constant 1, the features and the target, in that order.
    """
    return np.linalg.solve(gram[:-1, :-1] + np.diag([0, *penalties]), gram[:-1, -1])


def linear_by_group(
    exprs: Sequence[str], weights: Sequence[Sequence[float] | None], group: Column
) -> Column:
    """Return the sum of the SQL expressions weighted by the row's group weights, or NULL if those are ``None``."""
    weight_arrays = (
        "NULL" if values is None else f"array({', '.join(map(literal, values))})"
        for values in weights
    )
    group_weights = get(
        F.expr(f"CAST(array({', '.join(weight_arrays)}) AS array<array<double>>)"),
        group.cast("int"),
    )
    return sum(
        group_weights[index] * F.expr(f"double({expr})")
        for index, expr in enumerate(exprs)
    )
