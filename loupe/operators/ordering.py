"""Distributed row numbers and running totals that avoid single-task window bottlenecks.

A standard window processes a whole group, or a whole table, in one task. Here rows are range-partitioned
on both the group and sort keys, which spreads a large group over many partitions. Each partition computes
local results, and only the per-partition subtotals are combined into offsets. The partitioned rows are
materialized first, because range boundaries are sampled and would differ between evaluations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc_nulls_last,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from loupe.functions.sql import (
    Scalar,
    as_column,
    to_columns,
    quote_identifier,
    quote_identifiers,
)
from loupe.operators.joins import attach_columns
from loupe.runtime import create_local_table, materialize, get_partition_count

# Windows over a group's subtotals. Each group has at most one subtotal row per partition.
_GROUP_WINDOW = "OVER (PARTITION BY _group)"
_CUMULATIVE_WINDOW = "OVER (PARTITION BY _group ORDER BY _range)"


def add_row_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "row_id",
) -> DataFrame:
    """Number the rows of each group 1 to n. Columns given by name sort ascending with nulls last.

    ``order_by`` should end in a unique key; otherwise ties are numbered arbitrarily.
    """
    sort_keys = [*quote_identifiers(by), *_sort_order(order_by)]
    partitioned_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_range", spark_partition_id())
    )
    return _add_presorted_row_ids(partitioned_df, by, name).drop("_range")


class RangeWindow:
    """Window functions over range-partitioned groups. ``order_by`` must be unique within a group.

    Start from ``rows``, the range-partitioned DataFrame, and pass it through any of the methods. They share
    one sort and add no shuffle of their own.
    """

    def __init__(
        self, df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
    ):
        self._by, self._order = by, _sort_order(order_by)
        partitioned_df = df.repartitionByRange(
            *quote_identifiers(by), *self._order
        ).withColumn("_range", spark_partition_id())
        self._table = materialize(partitioned_df)
        self._ranges = max(get_partition_count(self._table), 1)
        self._local = Window.partitionBy("_range", *quote_identifiers(by)).orderBy(
            *self._order
        )
        self.rows = self._table.repartitionById(self._ranges, "_range")

    def with_totals(self, df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        """Add ``<col>_before``, the sum over the group's preceding rows, and ``<col>_total``, the group total.

        ``sum_cols`` must be columns of the original DataFrame and must not contain NULLs.
        """
        preceding_frame = self._local.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = self._local.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        local_sums, carry_exprs = {}, {}
        for col in sum_cols:
            sum_expr = f"sum({quote_identifier(col)})"
            for suffix, frame, over_clause in (
                ("before", preceding_frame, _CUMULATIVE_WINDOW),
                ("total", full_frame, _GROUP_WINDOW),
            ):
                local_sums[f"{col}_{suffix}"] = coalesce(
                    F.expr(sum_expr).over(frame), lit(0)
                )
                carry_exprs[f"{col}_{suffix}"] = (
                    f"{sum_expr} {over_clause} - {quote_identifier(col)}"
                )
        if self._ranges == 1:
            return df.withColumns(local_sums)
        subtotal_exprs = to_columns(
            *(f"sum({col}) AS {col}" for col in quote_identifiers(sum_cols))
        )
        subtotals_df = self._table.groupBy("_range", _group_key(self._by)).agg(
            *subtotal_exprs
        )
        return self._carry(
            df.withColumns(local_sums),
            subtotals_df,
            carry_exprs,
            "{own} + coalesce({carried}, 0)",
        )

    def with_next(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Add ``<col>_next``, the value in the group's next row. ``cols`` must be non-NULL original columns."""
        lead_df = df.withColumns(
            {
                f"{name}_next": lead(quote_identifier(name)).over(self._local)
                for name in cols
            }
        )
        if self._ranges == 1:
            return lead_df
        ranked_df = self._table.select(
            "*", _group_key(self._by), row_number().over(self._local).alias("_place")
        )
        carry_exprs = {
            f"{name}_next": f"lead({quote_identifier(name)}) {_CUMULATIVE_WINDOW}"
            for name in cols
        }
        return self._carry(
            lead_df,
            ranked_df.filter("_place = 1"),
            carry_exprs,
            "coalesce({own}, {carried})",
        )

    def with_row_id(self, df: DataFrame, name: str) -> DataFrame:
        """Number the rows of each group 1 to n. Unlike the other methods, this can be called after a filter."""
        return _add_presorted_row_ids(
            df.sortWithinPartitions(
                "_range", *quote_identifiers(self._by), *self._order
            ),
            self._by,
            name,
        )

    def _carry(
        self,
        df: DataFrame,
        summary_df: DataFrame,
        carry_exprs: Mapping[str, str],
        merge_template: str,
    ) -> DataFrame:
        """Merge partition-local results with values carried over from other partitions.

        ``summary_df`` has one row per partition and group. Only a partition's first and last group can span
        other partitions, so at most two rows per partition are broadcast.
        """
        struct_fields = ", ".join(
            f"{expr} AS {quote_identifier(name)}" for name, expr in carry_exprs.items()
        )
        carry_df = summary_df.selectExpr(
            "_range",
            "_group",
            f"struct({struct_fields}) AS _carried",
            f"count(*) {_GROUP_WINDOW} AS _n",
        )
        keyed_df = df.select("*", _group_key(self._by))
        merged_exprs = {
            name: merge_template.format(
                own=quote_identifier(name), carried=f"_carried.{quote_identifier(name)}"
            )
            for name in carry_exprs
        }
        return keyed_df.join(
            broadcast(carry_df.filter("_n > 1")), ["_range", "_group"], "left"
        ).selectExpr(
            *(
                (
                    f"{merged_exprs[name]} AS {quote_identifier(name)}"
                    if name in merged_exprs
                    else quote_identifier(name)
                )
                for name in df.columns
            )
        )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running and group totals to ``df`` using :meth:`RangeWindow.with_totals`."""
    window = RangeWindow(df, order_by, by)
    return window.with_totals(window.rows, sum_cols).drop("_range")


def head(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order."""
    return df.orderBy(*_sort_order(order_by)).limit(n)


def select_best_row(scores: DataFrame, metric: str, tiebreaker: str) -> DataFrame:
    """Return the row with the highest ``metric``, breaking ties by the lowest ``tiebreaker``."""
    return head(scores, [desc_nulls_last(quote_identifier(metric)), tiebreaker], 1)


def order_by_levels(df: DataFrame, col: str, levels: Sequence[Scalar]) -> DataFrame:
    """Sort ``col`` in the order of ``levels``. Absent levels get a NULL-filled row, and unlisted ones are dropped."""
    schema = StructType().add(col, df.schema[col].dataType).add("_position", "integer")
    levels_df = create_local_table(
        df.sparkSession, [(level, index) for index, level in enumerate(levels)], schema
    )
    return (
        levels_df.join(df, [col], "left")
        .orderBy("_position")
        .select(*quote_identifiers(df.columns))
    )


def _sort_order(order_by: Sequence[Column | str]) -> list[Column]:
    return [
        as_column(key).asc_nulls_last() if isinstance(key, str) else key
        for key in order_by
    ]


def _group_key(by: Sequence[str]) -> Column:
    """Pack the grouping columns into a ``_group`` struct, which serves as a null-safe join key."""
    return F.expr(f"struct({', '.join(quote_identifiers(by)) or 0}) AS _group")


def _add_presorted_row_ids(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Number already sorted rows without reshuffling them. Each ``_range`` must be in a single partition."""
    indexed_df = materialize(
        df.select("*", monotonically_increasing_id().alias("_slot"), _group_key(by))
    )
    offsets_df = (
        indexed_df.groupBy("_range", "_group")
        .agg(*to_columns("count(*) AS size", "min(_slot) AS first_slot"))
        .selectExpr(
            "_range",
            "_group",
            f"sum(size) {_CUMULATIVE_WINDOW} - size - first_slot + 1 AS _shift",
        )
    )
    if by:
        joined_df = attach_columns(
            indexed_df, materialize(offsets_df), ["_range", "_group"], "inner"
        )
    else:
        joined_df = indexed_df.join(
            broadcast(offsets_df), ["_range", "_group"]
        )  # Safe to broadcast: one row per partition.
    return joined_df.selectExpr(
        *quote_identifiers(df.columns), f"_slot + _shift AS {quote_identifier(name)}"
    )
