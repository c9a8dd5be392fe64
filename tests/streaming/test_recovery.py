"""Test that streaming results are independent of arrival order and of where a query is interrupted."""

import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from loupe.errors import DataQualityError, ModelError
from loupe.sources.upserts import UpsertTable
from loupe.streaming import listings, screenings, shoppers
from loupe.streaming.replay import process_new_files
from tests.helpers import NAN, collect_sorted_rows, table

JANUARY = datetime.datetime(2025, 1, 31, 23, 59)
DECEMBER = datetime.datetime(2025, 12, 1)


def make_listing_row(stone_id, listed_at, depth=60.0, x_mm=4.0):
    return (
        stone_id,
        listed_at,
        0.5,
        "Ideal",
        "E",
        None,
        depth,
        55.0,
        900,
        x_mm,
        4.0,
        2.5,
    )


@pytest.fixture(params=["before", "after"])
def deliver_with_a_stop(request, spark, configured, tmp_path, monkeypatch):
    """Yield a function that runs two batches. The second fails just before or after its upsert commits, then reruns."""
    original_upsert = UpsertTable.upsert

    def failing_upsert(self, df, version):
        if request.param == "after":
            original_upsert(self, df, version)
        raise InterruptedError

    def run_batches(schema, flow, first_batch, second_batch):
        landing_dir = f"{tmp_path}/landing"
        flow = partial(flow, folder=str(tmp_path))
        table(spark, schema, *first_batch).write.parquet(landing_dir)
        process_new_files(spark, landing_dir, schema, flow)
        table(spark, schema, *second_batch).write.parquet(landing_dir, mode="append")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(UpsertTable, "upsert", failing_upsert)
            process_new_files(spark, landing_dir, schema, flow)
        process_new_files(spark, landing_dir, schema, flow)

    with configured({"spark.sql.shuffle.partitions": "2"}):
        yield run_batches


def test_late_duplicate_is_merged_and_lowest_id_is_kept(
    spark, tmp_path, deliver_with_a_stop
):
    first_batch = [
        make_listing_row(9, DECEMBER, depth=None),
        make_listing_row(8, DECEMBER),
        make_listing_row(7, DECEMBER, x_mm=0.0),
    ]
    second_batch = [
        make_listing_row(2, JANUARY, depth=NAN),
        make_listing_row(3, JANUARY, depth=99.0),
    ]
    deliver_with_a_stop(
        listings.LISTING_SCHEMA, listings.keep_stones_clean, first_batch, second_batch
    )
    assert collect_sorted_rows(
        listings.get_stone_table(spark, str(tmp_path))
        .read()
        .select("stone_id", "copies")
    ) == [(2, 2), (8, 1)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "stone_id", "broken_rule"
    )
    assert collect_sorted_rows(quarantined_df) == [(3, "outliers"), (7, "bad_size")]


def test_late_listing_is_aggregated_by_event_date(spark, tmp_path, deliver_with_a_stop):
    first_batch = [
        make_listing_row(1, JANUARY),
        make_listing_row(2, DECEMBER),
        make_listing_row(3, None),
    ]
    second_batch = [make_listing_row(4, JANUARY, 99.0, NAN)]
    deliver_with_a_stop(
        listings.LISTING_SCHEMA, listings.monitor_quality, first_batch, second_batch
    )
    expected = [(JANUARY.date(), 2, 2, 1, 1), (DECEMBER.date(), 1, 1, 0, 0)]
    assert (
        collect_sorted_rows(listings.get_quality_table(spark, str(tmp_path)).read())
        == expected
    )


def test_rerun_ingests_new_files_and_rejects_modified_files(
    spark, configured, tmp_path
):
    source_path = f"{tmp_path}/my data/diamonds.parquet"
    output_dir = f"{tmp_path}/out"
    run_stream = partial(
        listings.stream_daily_quality, spark, f"{tmp_path}/my data", output_dir
    )
    with configured({"spark.sql.shuffle.partitions": "2"}):
        table(
            spark, listings.LISTING_SCHEMA, make_listing_row(1, JANUARY)
        ).write.parquet(source_path)
        assert collect_sorted_rows(run_stream()) == [(JANUARY.date(), 1, 1, 0, 0)]
        table(
            spark,
            listings.LISTING_SCHEMA,
            make_listing_row(2, JANUARY),
            make_listing_row(3, DECEMBER),
        ).write.parquet(source_path, "append")
        assert collect_sorted_rows(run_stream()) == [
            (JANUARY.date(), 2, 2, 0, 0),
            (DECEMBER.date(), 1, 1, 0, 0),
        ]
    assert list(tmp_path.glob("out/progress/daily_quality/state/0/*/*.changelog"))
    table(spark, listings.LISTING_SCHEMA, make_listing_row(4, JANUARY)).write.parquet(
        source_path, "overwrite"
    )
    with pytest.raises(DataQualityError, match="changed or gone"):
        run_stream()


def test_screenings_are_deduplicated_regardless_of_lateness(
    spark, tmp_path, deliver_with_a_stop
):
    flow = partial(
        screenings.count_verdicts,
        diagnoses=table(spark, "biopsy_id bigint, diagnosis int", (1, 1), (2, 0)),
    )
    first_batch = [
        (10, 1, "lab", JANUARY, 1),
        (11, 2, "lab", DECEMBER, 1),
        (12, 404, "lab", JANUARY, 1),
    ]
    second_batch = [
        first_batch[0],
        (13, 2, "lab", JANUARY, 0),
        (13, 2, "lab", JANUARY, 0),
        (14, 1, "lab", JANUARY, -1),
    ]
    deliver_with_a_stop(screenings.SCREENING_SCHEMA, flow, first_batch, second_batch)
    expected = [
        ("lab", datetime.date(2025, 1, 1), 1, 0, 0, 1),
        ("lab", DECEMBER.date(), 0, 1, 0, 0),
    ]
    assert (
        collect_sorted_rows(screenings.get_counts_table(spark, str(tmp_path)).read())
        == expected
    )


@pytest.mark.parametrize(
    "schema, flow",
    [
        (shoppers.SHOPPER_SCHEMA, shoppers.assign_segments),
        (listings.LISTING_SCHEMA, partial(listings.estimate_prices, orders={})),
    ],
)
def test_stream_fails_to_start_when_model_is_missing(spark, tmp_path, schema, flow):
    with pytest.raises(ModelError, match="no saved model"):
        process_new_files(
            spark,
            str(tmp_path),
            schema,
            partial(flow, model_path=f"{tmp_path}/absent", folder=str(tmp_path)),
        )
