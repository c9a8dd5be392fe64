"""Validate downloaded source files and store the latest valid copies."""

from pyspark.sql import DataFrame, SparkSession

from loupe.runtime import resolve_output_folder
from loupe.sources.file_store import FileStore
from loupe.sources.fingerprints import EMPTY_FILE_FINGERPRINT, fingerprint_lines
from loupe.sources.sinks import write_csv
from loupe.sources.tables import load_table


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each download and check its line count against the publisher's expected count."""
    fingerprints = fingerprint_lines(load_table(spark, data_dir, "source_lines"))
    return (
        load_table(spark, data_dir, "downloads")
        .join(fingerprints, "download_id", "left")
        .fillna(EMPTY_FILE_FINGERPRINT)
        .selectExpr(*fingerprints.columns, "line_count <=> expected_lines AS count_ok")
    )


def source_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloads into the file store in ``output_dir``, and return the metadata of each stored file.

    A stored file is replaced only by the latest download that has the expected line count.
    """
    folder = resolve_output_folder(spark, "source_refresh", output_dir)
    store = FileStore(spark, f"{folder}/store")
    store.apply(
        load_table(spark, data_dir, "downloads"),
        load_table(spark, data_dir, "source_lines"),
    )
    write_csv(store.rejected(), f"{folder}/rejected_downloads")
    return store.files()
