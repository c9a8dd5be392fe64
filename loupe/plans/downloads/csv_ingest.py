"""Shared helpers for jobs that ingest downloaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from loupe.functions.sql import literal
from loupe.runtime import run_concurrently, materialize
from loupe.sources.sinks import write_table
from loupe.sources.tables import load_table
from loupe.sources.text import parse_csv_lines


def load_csv_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Load ``(line_id, line_text)`` for a dataset's downloads, excluding header lines."""
    lines = load_table(spark, data_dir, "source_lines")
    return lines.filter(f"dataset = {literal(dataset)} AND line_no != 1").select(
        "line_id", "line_text"
    )


def ingest_csv(lines: DataFrame, schema: str, folder: str) -> DataFrame:
    """Parse CSV lines, write valid rows to ``records`` and the rest to ``quarantine``, and return all with a status."""
    parsed = materialize(parse_csv_lines(lines, "line_text", schema))
    rejected = parsed.filter("status != 'ok'").select("line_id", "status", "line_text")
    run_concurrently(
        lines.sparkSession,
        lambda: write_table(
            parsed.filter("status = 'ok'").drop("status", "line_text"),
            f"{folder}/records",
        ),
        lambda: write_table(rejected, f"{folder}/quarantine"),
    )
    return parsed.drop("line_text")
