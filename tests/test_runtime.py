from types import SimpleNamespace

import pytest

from loupe.__main__ import main
from loupe.errors import LoupeError, SizeLimitError
from loupe.runtime import (
    collect_bounded,
    run_concurrently,
    resolve_output_folder,
    get_partition_count,
    get_shared_folder,
    ensure_min_partitions,
)


def test_output_folder_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_path = resolve_output_folder(spark, "job")
    second_path = resolve_output_folder(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_folder(spark, "job", "/somewhere/") == "/somewhere"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(LoupeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "ids")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_ensure_min_partitions_repartitions_only_when_below_minimum(spark):
    many_partitions_df = spark.range(1000, numPartitions=500)
    assert ensure_min_partitions(many_partitions_df) is many_partitions_df
    assert (
        get_partition_count(ensure_min_partitions(spark.range(1000, numPartitions=1)))
        == spark.sparkContext.defaultParallelism
    )


def test_cli_writes_results_and_reports_failures(spark, data_dir, tmp_path):
    main(
        [
            "diamond_sample",
            data_dir,
            "--size",
            "7",
            "--result",
            str(tmp_path / "sample"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "sample")).count() == 7
    with pytest.raises(SystemExit, match="Failed checks"):
        main(["penguin_contract_check", data_dir, "--strict"])
