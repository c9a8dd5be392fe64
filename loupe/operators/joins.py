"""Skew-aware joins that broadcast small tables and salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from loupe.functions.sql import quote_identifier, quote_identifiers
from loupe.runtime import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    estimate_size_bytes,
    materialize,
    get_setting,
)

_FIXED_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 16
# Hot key detection samples about this many rows for each full task's worth of input.
_SAMPLED_ROWS_PER_TASK = 100
# Salt counts are stored per hash slot, which caps the lookup table at a few megabytes however many keys are hot.
_SALT_SLOTS = 1 << 18
# Spark's size estimates ignore filters, so an estimate above this multiple of the limit only triggers a row count check.
_SIZE_ESTIMATE_FACTOR = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within ``spark.loupe.broadcastBytes``.

    If the estimated size is large, the scan stops early once it finds more rows than could fit in the limit.
    """
    max_bytes = get_setting(df.sparkSession, BROADCAST_BYTES)
    max_rows = max_bytes // (_ROW_OVERHEAD_BYTES + _FIXED_FIELD_BYTES * len(df.columns))
    if estimate_size_bytes(
        df
    ) > _SIZE_ESTIMATE_FACTOR * max_bytes and df.select().offset(max_rows).head(1):
        return False
    row_bytes = " + ".join(
        [str(_ROW_OVERHEAD_BYTES), *map(_field_size_expr, df.schema)]
    )
    (total_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return total_bytes <= max_bytes


def attach_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    small: bool | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one join of ``df`` to ``lookup_df``, which must be unique on the join key.

    ``lookup_df`` is measured before the join, so pass a scan or a materialized table. If it is small it is
    broadcast. Otherwise both sides are shuffled, and each hot key is salted across as many tasks as it
    needs. The salt is a hash of the whole row, so rows should have an ID or be pre-aggregated.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``small`` accepts a precomputed
    :func:`fits_broadcast` result. ``among`` is a cheaper DataFrame to sample for hot keys than ``df``, such
    as its underlying scan.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(broadcast(lookup_df), list(on), how)
    key_schema = df.select(*quote_identifiers(on)).schema.toNullable()
    hot_keys = _find_hot_keys(df if among is None else among, key_schema)
    if hot_keys.isEmpty():
        return df.join(lookup_df, list(on), how)
    salted_df = _attach_salt_counts(df, hot_keys, key_schema).withColumn(
        "_salt", row_salt(df, "_salts")
    )
    replicated_df = _attach_salt_counts(lookup_df, hot_keys, key_schema).selectExpr(
        "*", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def row_salt(df: DataFrame, salt_count_expr: str) -> Column:
    """Hash each row to a salt below the SQL expression ``salt_count_expr``. It is stable across task retries."""
    hashable_cols = quote_identifiers(
        field.name for field in df.schema if "map<" not in field.dataType.simpleString()
    )
    return expr(f"int(pmod(xxhash64({', '.join(hashable_cols)}), {salt_count_expr}))")


def select_by_keys(df: DataFrame, keys: DataFrame, members: bool = True) -> DataFrame:
    """Semi-join ``df`` to ``keys``, a table of key columns, or anti-join if ``members`` is false."""
    how = "left_semi" if members else "left_anti"
    return attach_columns(df, materialize(keys.distinct()), keys.columns, how).select(
        *quote_identifiers(df.columns)
    )


def label_by_keys(
    df: DataFrame,
    keys: DataFrame,
    name: str = "split",
    matched_label: str = "train",
    unmatched_label: str = "test",
) -> DataFrame:
    """Label every row by whether its key is in ``keys``."""
    labeled_keys = materialize(keys.distinct()).withColumn("_label", lit(matched_label))
    label = coalesce("_label", lit(unmatched_label)).alias(name)
    return attach_columns(df, labeled_keys, keys.columns).select(
        *quote_identifiers(df.columns), label
    )


def _field_size_expr(field: StructField) -> str:
    column = quote_identifier(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # A nested number takes eight bytes in a row and at least two characters as JSON, hence the factor of 4.
        return (
            f"{_FIXED_FIELD_BYTES} + 4L * coalesce(octet_length(to_json({column})), 0)"
        )
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"{_FIXED_FIELD_BYTES}L + coalesce(octet_length({column}), 0)"
    return str(_FIXED_FIELD_BYTES)


def _find_hot_keys(df: DataFrame, key_schema: StructType) -> DataFrame:
    """Return the hash slots of keys that exceed the per-task row target, with each slot's ``_salts`` count.

    Sampling only affects how work is distributed. The result is materialized so that both sides of the
    join, and any retries, use the same salt counts.
    """
    rows_per_task = get_setting(df.sparkSession, ROWS_PER_TASK)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    salt_count = (
        ceil(count("*") / (fraction * rows_per_task)).cast("int").alias("_salts")
    )
    salts_per_key = (
        df.select(_key_hash(key_schema).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg(salt_count)
    )
    hot_slots = salts_per_key.filter("_salts > 1").groupBy(
        pmod("key", _SALT_SLOTS).alias("_salt_slot")
    )
    return materialize(hot_slots.agg(F.max("_salts").alias("_salts")))


def _attach_salt_counts(
    df: DataFrame, hot_keys: DataFrame, key_schema: StructType
) -> DataFrame:
    with_slot_df = df.withColumn("_salt_slot", pmod(_key_hash(key_schema), _SALT_SLOTS))
    joined_df = with_slot_df.join(broadcast(hot_keys), "_salt_slot", "left")
    return joined_df.selectExpr(
        *quote_identifiers(df.columns), "coalesce(_salts, 1) AS _salts"
    )


def _key_hash(key_schema: StructType) -> Column:
    """Hash the join key, including NULL, which is often the hottest key. Both sides cast to the same types first."""
    return xxhash64(
        *(
            col(quote_identifier(field.name)).try_cast(field.dataType)
            for field in key_schema
        )
    )
