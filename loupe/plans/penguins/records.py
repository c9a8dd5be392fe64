"""Load and validate penguin field records."""

from pyspark.sql import DataFrame, SparkSession

from loupe.operators import rules
from loupe.operators.quality import TableContract, check_contract, distinct_values
from loupe.plans.downloads.csv_ingest import ingest_csv, load_csv_lines
from loupe.runtime import resolve_output_folder
from loupe.sources.tables import CodeLists, load_code_lists, load_table

KEY = "record_id"
MASS_COLUMN = "body_mass_g"
MEASUREMENTS = ("bill_length_mm", "bill_depth_mm", "flipper_length_mm", MASS_COLUMN)
SEXES = ("female", "male")
YEARS = (2007, 2008, 2009)
CSV_SCHEMA = """species string, island string, bill_length_mm double, bill_depth_mm double,
                flipper_length_mm double, body_mass_g double, sex string, survey_year int"""


def penguin_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse penguin CSV lines into a typed table, and return every non-empty line with its status."""
    lines = load_csv_lines(spark, data_dir, "penguins").filter("line_text != ''")
    return ingest_csv(
        lines,
        CSV_SCHEMA,
        resolve_output_folder(spark, "penguin_csv_ingest", output_dir),
    )


def penguin_contract_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the violations of each data contract rule. If ``strict``, any violation fails the job."""
    return check_contract(
        load_penguins(spark, data_dir),
        build_contract(load_code_lists(spark, data_dir)),
        strict,
    )


def penguin_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each categorical column, to help detect misspellings."""
    levels = distinct_values(
        load_penguins(spark, data_dir), ["species", "island", "sex", "survey_year"]
    )
    return levels.withColumnRenamed("feature", "column_name")


def load_penguins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed penguin field records."""
    return load_table(spark, data_dir, "penguins")


def build_contract(code_lists: CodeLists) -> TableContract:
    """Build the data contract for field records: expected column types and allowed values."""
    column_types = {
        KEY: "integer",
        "species": "text",
        "island": "text",
        "sex": "text",
        "survey_year": "integer",
    }
    domain_rules = [
        rules.one_of("species", code_lists.levels("species")),
        rules.one_of("island", code_lists.levels("island")),
        rules.one_of("sex", SEXES, nullable=True),
        rules.one_of("survey_year", YEARS),
        *(rules.positive(name, [name], nullable=True) for name in MEASUREMENTS),
    ]
    return TableContract(
        column_types | dict.fromkeys(MEASUREMENTS, "float"), domain_rules, KEY
    )
