"""Bootstrap confidence intervals for group means, computed over all rows.

Each resample draws exactly ``n`` of a group's ``n`` values with replacement, without loading the whole group
into one task. The group's distinct values are sorted and partitioned into blocks. Each block derives its share
of a resample's draws from the shared seed alone, and then samples its own values independently.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from loupe.functions.randomness import DEFAULT_SEED, seeded_hash
from loupe.functions.sql import to_columns, literal, quote_identifier, quote_identifiers
from loupe.operators.cleaning import complete_cases
from loupe.operators.ordering import running_totals
from loupe.runtime import get_shuffle_partitions

_VALUES_PER_BLOCK = 2048
# Up to this many rows per distinct value, sampling rows directly is faster than drawing multinomial counts.
_DIRECT_SAMPLING_THRESHOLD = 20
_BLOCK_RESULT_SCHEMA = (
    "_rows bigint, _total double, _low double, _high double, _sums array<double>"
)


def group_mean_ci(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each group's mean and percentile bootstrap interval as ``(by..., n, mean, ci_low, ci_high)``."""
    group_keys = quote_identifiers(by)
    value_counts_df = (
        complete_cases(df, [*by, value])
        .groupBy(*group_keys, expr(f"double({quote_identifier(value)}) AS _value"))
        .agg(*to_columns("count(*) AS _copies", "1L AS _values"))
    )
    blocks_df = running_totals(
        value_counts_df, ["_value"], ["_copies", "_values"], by
    ).withColumns(
        {
            "_block": expr(f"_values_before DIV {_VALUES_PER_BLOCK}"),
            "_seed": seeded_hash("bootstrap", *by, seed=seed),
        }
    )

    def resample_block(block: pa.Table) -> pa.Table:
        result = _resample_block(block.sort_by("_value"), resamples)
        return pa.table(
            {name: block[name][:1] for name in by}
            | {name: [cell] for name, cell in result.items()}
        )

    schema = StructType(
        [
            *(blocks_df.schema[name] for name in by),
            *StructType.fromDDL(_BLOCK_RESULT_SCHEMA),
        ]
    )
    resample_means_df = (
        blocks_df.repartition(
            get_shuffle_partitions(df.sparkSession), *group_keys, "_block"
        )
        .groupBy(*group_keys, "_block")
        .applyInArrow(resample_block, schema)
        .selectExpr("* EXCEPT (_sums)", "posexplode(_sums) AS (_resample, _sum)")
        .groupBy(*group_keys, "_resample")
        .agg(
            *to_columns(
                "sum(_rows) AS n",
                "sum(_total) / sum(_rows) AS mean",
                "greatest(min(_low), least(max(_high), sum(_sum) / sum(_rows))) AS _resampled",
            )
        )
    )
    tail_probability = (1 - confidence) / 2
    return resample_means_df.groupBy(*group_keys).agg(
        *to_columns(
            "max(n) AS n",
            "max(mean) AS mean",
            f"percentile(_resampled, {literal(tail_probability)}) AS ci_low",
            f"percentile(_resampled, {literal(1 - tail_probability)}) AS ci_high",
        )
    )


def _resample_block(block: pa.Table, resamples: int) -> dict:
    """Return one block's summary statistics and its partial sum for every resample."""
    values = block["_value"].to_numpy()
    counts = block["_copies"].to_numpy()
    seed = block["_seed"][0].as_py() % 2**64
    start = block["_copies_before"][0].as_py()
    n = block["_copies_total"][0].as_py()
    row_count = int(counts.sum())
    draws = _count_draws_below(
        start + row_count, n, resamples, seed
    ) - _count_draws_below(start, n, resamples, seed)
    rng = np.random.default_rng([seed, start, start])
    if row_count <= _DIRECT_SAMPLING_THRESHOLD * len(values):
        expanded_values = np.repeat(values, counts)
        sums = np.array(
            [
                expanded_values.take(rng.integers(row_count, size=draw_count)).sum()
                for draw_count in draws
            ]
        )
    else:
        sums = rng.multinomial(draws, counts / row_count) @ values
    return {
        "_rows": row_count,
        "_total": values @ counts,
        "_low": values[0],
        "_high": values[-1],
        "_sums": sums,
    }


def _count_draws_below(position: int, n: int, resamples: int, seed: int) -> np.ndarray:
    """Count how many of each resample's ``n`` draws select one of the ``position`` smallest rows.

    The row range is repeatedly bisected. Each step splits the range's draws binomially with a generator
    seeded by the range bounds, so every caller that visits that range gets the same split.
    """
    low, high = 0, n
    draws_below = np.zeros(resamples, np.int64)
    draws_in_range = np.full(resamples, n)
    while low < position < high:
        middle = (low + high) // 2
        left_draws = np.random.default_rng([seed, low, high]).binomial(
            draws_in_range, (middle - low) / (high - low)
        )
        if position < middle:
            high, draws_in_range = middle, left_draws
        else:
            low = middle
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_below + draws_in_range if position == high else draws_below
