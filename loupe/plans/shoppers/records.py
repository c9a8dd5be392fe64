"""Ingestion and loading of mall customer records."""

from pyspark.sql import DataFrame, SparkSession

from loupe.operators.quality import missing_profile
from loupe.plans.downloads.csv_ingest import ingest_csv, load_csv_lines
from loupe.runtime import resolve_output_folder
from loupe.sources.sinks import write_csv
from loupe.sources.tables import load_table

KEY = "shopper_id"
FEATURES = ("age", "annual_income_k", "spending_score")
CSV_SCHEMA = "customer_no bigint, gender string, age int, annual_income_k double, spending_score double"


def shopper_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse customer CSV files by column position, ignoring header names, and report missing values per column."""
    folder = resolve_output_folder(spark, "shopper_csv_ingest", output_dir)
    parsed_df = ingest_csv(
        load_csv_lines(spark, data_dir, "shoppers"), CSV_SCHEMA, folder
    )
    valid_df = parsed_df.filter("status = 'ok'").drop("status")
    write_csv(missing_profile(valid_df.drop("line_id")), f"{folder}/missing_profile")
    return valid_df


def load_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed customer table."""
    return load_table(spark, data_dir, "shoppers")
