"""Deterministic, exact-size samples, splits and folds that do not shuffle the rows.

Each row gets a seeded hash of its key. The ``t`` smallest hashes form a uniform sample of exactly ``t``
rows, defined by a single cut point: the ``t``-th smallest hash. It is found by radix selection, which counts
hashes by prefix and resolves ten bits per pass over the key column. Rows are assigned by a simple comparison,
so the result is independent of row order and partitioning and is stable across retries. Keys must be unique.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from loupe.errors import SizeLimitError
from loupe.functions.randomness import DEFAULT_SEED, seeded_hash
from loupe.functions.sql import Scalar, any_of, literal, value_or_null
from loupe.runtime import collect_bounded

MAX_STRATA = 1000
_BITS_PER_PASS = 10
_LISTED_DRAWS = 8192

# Maps each stratum's row count to the sizes of the consecutive parts to split it into. Any remaining rows
# form one additional part.
Allocator = Callable[[dict[Scalar, int]], Mapping[Scalar, list[int]]]


def sample_n(
    df: DataFrame, n: int, key: str, seed: int = DEFAULT_SEED, purpose: str = "sample"
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer."""
    assigned_df = assign_stratified_parts(
        df,
        key,
        None,
        lambda sizes: {None: [min(n, sum(sizes.values()))]},
        purpose,
        seed,
    )
    return assigned_df.filter("_part = 0").drop("_part")


def train_test_split(
    df: DataFrame, key: str, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``ceil(n * test_size)`` rows and ``train`` for the rest."""
    return stratified_split(df, key, None, test_size, seed)


def stratified_split(
    df: DataFrame,
    key: str,
    label: str | None,
    test_size: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split like :func:`train_test_split`, allocating test rows to each class in proportion to its size.

    Quotas are rounded down, then adjusted by the largest remainder method. Ties go to the lowest class label.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1.")

    def allocate_test_rows(sizes: dict[Scalar, int]) -> dict[Scalar, list[int]]:
        total = sum(sizes.values())
        num_test_rows = math.ceil(total * Fraction(str(test_size)))
        quotas = {
            stratum: num_test_rows * size // total for stratum, size in sizes.items()
        }
        strata_by_remainder = sorted(
            sizes, key=lambda stratum: -(num_test_rows * sizes[stratum] % total)
        )
        rounded_up_strata = strata_by_remainder[: num_test_rows - sum(quotas.values())]
        return {
            stratum: [quota + (stratum in rounded_up_strata)]
            for stratum, quota in quotas.items()
        }

    assigned_df = assign_stratified_parts(
        df, key, label, allocate_test_rows, "split", seed
    )
    return assigned_df.withColumn("split", expr("IF(_part = 0, 'test', 'train')")).drop(
        "_part"
    )


def kfold(df: DataFrame, key: str, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a random ``fold`` column from 0 to ``k - 1``. Fold sizes differ by at most one."""
    return stratified_kfold(df, key, None, k, seed)


def stratified_kfold(
    df: DataFrame, key: str, label: str | None, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign folds like :func:`kfold`, with fold sizes also differing by at most one within each class."""
    if k < 2:
        raise ValueError("Cross-validation needs at least two folds.")

    def allocate_folds(sizes: dict[Scalar, int]) -> dict[Scalar, list[int]]:
        # Distribute each class's remainder rows round-robin, continuing from where the previous class stopped.
        offsets = accumulate(sizes.values(), initial=0)
        return {
            stratum: [
                size // k + ((fold - offset) % k < size % k) for fold in range(k - 1)
            ]
            for (stratum, size), offset in zip(sizes.items(), offsets)
        }

    assigned_df = assign_stratified_parts(df, key, label, allocate_folds, "fold", seed)
    return assigned_df.withColumn("fold", col("_part")).drop("_part")


def assign_stratified_parts(
    df: DataFrame,
    key: str,
    label: str | None,
    allocate: Allocator,
    purpose: str,
    seed: int,
) -> DataFrame:
    """Add a ``_part`` column that randomly splits each stratum of ``label`` into parts of the allocated sizes."""
    stratum_expr = "int(NULL)" if label is None else value_or_null(df, label)
    hashed_df = df.withColumn("_draw", seeded_hash(purpose, key, seed=seed))
    indicator_exprs = defaultdict(list)
    for cut_point in _find_cut_points(
        hashed_df.selectExpr(f"{stratum_expr} AS stratum", "_draw"), allocate
    ):
        indicator_exprs[cut_point.stratum].append(
            f"int(_draw > {cut_point.prefix}L)" if cut_point.rank else "1"
        )
    when_clauses = " ".join(
        f"WHEN {stratum_expr} <=> {literal(stratum)} THEN {' + '.join(indicator_exprs[stratum])}"
        for stratum in indicator_exprs
    )
    return hashed_df.withColumn(
        "_part", expr(f"CASE {when_clauses} ELSE 0 END" if when_clauses else "0")
    ).drop("_draw")


@dataclass
class _CutPoint:
    """Radix selection state: the target is the ``rank``-th smallest of the ``rows`` hashes starting with ``prefix``."""

    stratum: Scalar
    rank: int
    prefix: int | None = None
    rows: int = 0

    def narrow(self, prefix_counts: list[tuple[int, int]], bits: int) -> None:
        """Extend the prefix by ``bits`` bits, using the stratum's sorted row counts per extended prefix."""
        for prefix, row_count in prefix_counts:
            if self.prefix is not None and prefix >> bits != self.prefix:
                continue
            if self.rank <= row_count:
                self.prefix, self.rows = prefix, row_count
                return
            self.rank -= row_count


def _find_cut_points(hashes_df: DataFrame, allocate: Allocator) -> list[_CutPoint]:
    """Find the largest hash in each allocated part. A cut point with no preceding rows has rank 0."""
    shift = 64 - _BITS_PER_PASS
    prefix_counts = _count_prefixes(hashes_df, shift, MAX_STRATA << _BITS_PER_PASS)
    if len(prefix_counts) > MAX_STRATA:
        raise SizeLimitError(f"Expected at most {MAX_STRATA:,} classes to stratify by.")
    strata = sorted(prefix_counts, key=lambda stratum: (stratum is None, stratum))
    part_sizes = allocate(
        {
            stratum: sum(row_count for _, row_count in prefix_counts[stratum])
            for stratum in strata
        }
    )
    cut_points = [
        _CutPoint(stratum, rank)
        for stratum, sizes in part_sizes.items()
        for rank in accumulate(sizes)
    ]
    active_cut_points = [cut_point for cut_point in cut_points if cut_point.rank]
    bits = _BITS_PER_PASS
    while active_cut_points:
        for cut_point in active_cut_points:
            cut_point.narrow(prefix_counts[cut_point.stratum], bits)
        if shift == 0:
            break
        prefix_filter = any_of(
            f"stratum <=> {literal(cut_point.stratum)} AND shiftright(_draw, {shift}) = {cut_point.prefix}"
            for cut_point in active_cut_points
        )
        can_collect_hashes = all(
            cut_point.rows <= _LISTED_DRAWS for cut_point in active_cut_points
        )
        bits = shift if can_collect_hashes else min(shift, _BITS_PER_PASS)
        shift -= bits
        prefix_counts = _count_prefixes(
            hashes_df.filter(prefix_filter),
            shift,
            len(active_cut_points) * _LISTED_DRAWS,
        )
    return cut_points


def _count_prefixes(
    hashes_df: DataFrame, shift: int, limit: int
) -> dict[Scalar, list[tuple[int, int]]]:
    counts_df = hashes_df.groupBy(
        "stratum", expr(f"shiftright(_draw, {shift}) AS prefix")
    ).count()
    prefix_counts = defaultdict(list)
    for stratum, prefix, row_count in collect_bounded(
        counts_df, limit, "draw counts per class"
    ):
        prefix_counts[stratum].append((prefix, row_count))
    return {stratum: sorted(pairs) for stratum, pairs in prefix_counts.items()}
