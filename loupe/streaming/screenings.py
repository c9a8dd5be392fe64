"""Streaming monthly confusion counts per lab, with support for late and duplicate screenings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loupe.functions.sql import to_columns
from loupe.operators.joins import attach_columns, fits_broadcast, select_by_keys
from loupe.operators.metrics import add_binary_rates, binary_counts
from loupe.plans.biopsies.cases import KEY, LABEL, load_diagnoses
from loupe.runtime import materialize, resolve_output_folder
from loupe.sources.tables import load_table
from loupe.sources.upserts import UpsertTable
from loupe.streaming.replay import (
    deduplicate_stream,
    build_foreach_batch_writer,
    replay,
)

SCREENING_SCHEMA = "screening_id bigint, biopsy_id bigint, lab string, screened_at timestamp_ntz, verdict int"
_GROUP_KEYS = ["lab", "month_start"]
_COUNT_COLUMNS = ("tp", "fp", "fn", "tn")


def stream_screening_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the screenings as a stream and return each lab's monthly confusion counts and F1 score."""
    folder = resolve_output_folder(spark, "stream_screening_metrics", output_dir)
    flow = partial(
        count_verdicts, diagnoses=load_diagnoses(spark, data_dir), folder=folder
    )
    replay(load_table(spark, data_dir, "screenings"), SCREENING_SCHEMA, folder, flow)
    return add_binary_rates(get_counts_table(spark, folder).read()).drop(
        "precision", "recall"
    )


def count_verdicts(
    screenings: DataFrame, diagnoses: DataFrame, folder: str
) -> list[DataStreamWriter]:
    """Count each screening exactly once in :func:`get_counts_table`.

    Deduplication state is never evicted, because a duplicate may arrive at any time. Each micro-batch adds its
    counts to the table version that preceded it, so retrying a batch after a failure is idempotent.
    """
    table = get_counts_table(screenings.sparkSession, folder)
    can_broadcast = fits_broadcast(diagnoses)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        # Filter a large diagnoses table to this batch's join keys, to avoid shuffling all of it for every batch.
        batch_diagnoses = (
            diagnoses
            if can_broadcast
            else materialize(select_by_keys(diagnoses, batch_df.select(KEY)))
        )
        labeled = attach_columns(
            batch_df, batch_diagnoses, [KEY], "inner", can_broadcast or None
        )
        counts = binary_counts(labeled, LABEL, "verdict", _GROUP_KEYS).selectExpr(
            "*", "true AS changed"
        )
        totals = (
            counts.union(table.read(before=batch_id).selectExpr("*", "false"))
            .groupBy(*_GROUP_KEYS)
            .agg(
                *to_columns(
                    *(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS),
                    "max(changed) AS changed",
                )
            )
        )
        table.upsert(totals.filter("changed"), batch_id)

    valid_df = screenings.filter(
        "lab IS NOT NULL AND screened_at IS NOT NULL AND verdict IN (0, 1)"
    ).selectExpr(
        "screening_id",
        KEY,
        "lab",
        "trunc(date(screened_at), 'month') AS month_start",
        "verdict",
    )
    return [
        build_foreach_batch_writer(
            deduplicate_stream(valid_df), folder, "counts", upsert_batch
        )
    ]


def get_counts_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of confusion counts per lab and month."""
    schema = StructType.fromDDL(
        "lab string, month_start date, tp bigint, fp bigint, fn bigint, tn bigint"
    )
    return UpsertTable(spark, f"{folder}/counts", _GROUP_KEYS, schema, compact_every=20)
