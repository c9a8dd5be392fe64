import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from loupe.operators.joins import (
    attach_columns,
    fits_broadcast,
    label_by_keys,
    select_by_keys,
)
from loupe.operators.ordering import (
    add_row_id,
    select_best_row,
    head,
    order_by_levels,
    running_totals,
)
from loupe.runtime import BROADCAST_BYTES, ROWS_PER_TASK
from tests.helpers import from_pandas, collect_sorted_rows, table, to_pandas


@pytest.fixture(scope="module")
def skewed():
    rng = np.random.default_rng(1)
    groups = rng.choice(["hot", "hot", "hot", "a", "b", None], 600)
    return pd.DataFrame(
        {"id": rng.permutation(600), "group": groups, "amount": rng.integers(0, 9, 600)}
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_ids_and_running_totals_continue_across_partitions(
    spark, as_if_large, skewed, by
):
    df = from_pandas(spark, skewed)
    expected = (
        skewed.sort_values("id", ignore_index=True)
        .assign(all=0)
        .groupby(by or "all", dropna=False)["amount"]
    )
    assert (
        to_pandas(add_row_id(df, ["id"], by), "id")["row_id"].tolist()
        == (expected.cumcount() + 1).tolist()
    )
    totals = to_pandas(running_totals(df, ["id"], ["amount"], by), "id")
    assert (
        totals["amount_before"] + totals["amount"]
    ).tolist() == expected.cumsum().tolist()
    assert totals["amount_total"].tolist() == expected.transform("sum").tolist()


def test_add_row_id_sorts_nulls_last_and_handles_empty_input(spark):
    df = table(spark, "id int, `a.b` string", (1, None), (2, "z"), (3, "a"), (4, "a"))
    assert collect_sorted_rows(
        add_row_id(df, ["a.b", "id"]).select("id", "row_id")
    ) == [(1, 4), (2, 3), (3, 1), (4, 2)]
    assert add_row_id(df.limit(0), ["id"]).count() == 0


def test_head_select_best_row_and_order_by_levels(spark):
    scores_df = table(
        spark,
        "name string, score double, place int",
        ("c", 0.9, 3),
        ("a", None, 1),
        ("b", 0.9, 2),
    )
    assert [row.name for row in head(scores_df, ["place"], 2).collect()] == ["a", "b"]
    assert select_best_row(scores_df, "score", "place").first().name == "b"
    ordered_rows = order_by_levels(scores_df, "name", ["c", "unseen", "b"]).collect()
    assert [(row.name, row.place) for row in ordered_rows] == [
        ("c", 3),
        ("unseen", None),
        ("b", 2),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    df = from_pandas(spark, skewed)
    lookup_df = table(
        spark, "group string, note int", ("hot", 1), ("a", 2), ("unused", 3), (None, 4)
    )
    assert collect_sorted_rows(
        attach_columns(df, lookup_df, ["group"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "group", how))


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_skewed_join_key_is_spread_across_partitions(
    spark, as_if_large, configured, hot
):
    df = spark.range(30_000).selectExpr("id", f"int(IF(id % 2 = 0, {hot}, id)) AS key")
    with configured({ROWS_PER_TASK: "200"}):
        joined_df = attach_columns(df, spark.range(30_000).toDF("key"), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 9000


def test_fits_broadcast_accounts_for_string_and_array_sizes(spark, configured):
    with configured({BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(table(spark, "text string", "short", None))
        assert not fits_broadcast(table(spark, "text string", "long" * 300))
        assert not fits_broadcast(table(spark, "numbers array<bigint>", [1] * 200))


def test_fits_broadcast_avoids_full_scan_of_large_table(spark, configured):
    guarded_df = spark.range(10**6, numPartitions=100).where(
        "IF(id < 10000, true, raise_error('read too far'))"
    )
    with configured({BROADCAST_BYTES: "1000"}):
        assert not fits_broadcast(guarded_df)
        assert fits_broadcast(spark.range(10**6).where("id % 100000 = 0"))


def test_select_and_label_by_keys_handle_duplicate_keys(spark):
    df = spark.range(4)
    keys_df = table(spark, "id bigint", 1, 1, 3, 9, None)
    assert collect_sorted_rows(select_by_keys(df, keys_df)) == [(1,), (3,)]
    assert collect_sorted_rows(select_by_keys(df, keys_df, members=False)) == [
        (0,),
        (2,),
    ]
    assert collect_sorted_rows(label_by_keys(df, keys_df)) == [
        (0, "test"),
        (1, "train"),
        (2, "test"),
        (3, "train"),
    ]


def test_recomputation_is_deterministic_after_shuffle_output_loss(
    spark, as_if_large, skewed
):
    df = running_totals(
        add_row_id(from_pandas(spark, skewed), ["id"]), ["id"], ["amount"], ["group"]
    )
    joined_df = attach_columns(
        df, table(spark, "group string, note int", ("hot", 1)), ["group"]
    )
    expected = collect_sorted_rows(joined_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(joined_df) == expected
