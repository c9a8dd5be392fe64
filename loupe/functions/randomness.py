"""Deterministic pseudo-random numbers derived from a row's key.

Unlike ``rand`` and ``randomSplit``, these do not depend on partitioning or row order, so results are
reproducible across reruns, task retries and cluster sizes. ``salt`` keeps unrelated draws on the same
key, such as a train/test split and its folds, independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from loupe.functions.sql import as_column

DEFAULT_SEED = 42


def seeded_hash(salt: str, *key_cols: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key columns to a uniform 64-bit integer. Collision-free for a single bigint key."""
    return xxhash64(lit(f"{seed}:{salt}"), *map(as_column, key_cols))


def seeded_uniform(
    salt: str, *key_cols: Column | str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash the key columns to a uniform double in ``[0, 1)``."""
    return shiftrightunsigned(seeded_hash(salt, *key_cols, seed=seed), 11) / 2.0**53
