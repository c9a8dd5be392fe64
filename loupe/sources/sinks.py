"""Writers for tables, reports and summaries. Every writer overwrites existing output."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, parse_json
from pyspark.sql.types import StructType

from loupe.functions.sql import is_floating, quote_identifier, quote_identifiers
from loupe.operators.rules import Rule, combine_rules, first_violation
from loupe.runtime import collect_bounded, run_concurrently, map_concurrently

MAX_SUMMARY_ROWS = 10_000

# RFC 4180 quoting, preserved whitespace and microsecond timestamps.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable (each is read by a single task), so cap the file size.
_CSV_ROWS_PER_FILE = 1_000_000
# The CSV reader replaces an empty field with ``nullValue``, then converts every field equal to ``nullValue``
# to NULL. With the default, that includes quoted empty strings, so a sentinel is needed to preserve them.
_NULL_SENTINEL = "\x00null:8d1c2f4e-6b7a-4c39-9e05-f3a1d27b60c8\x00"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*quote_identifiers(df.columns))
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers. NULL and NaN are written as empty fields, and the empty string as ``""``."""
    select_exprs = (
        (
            f"IF(isnan({quote_identifier(name)}), NULL, {quote_identifier(name)}) AS {quote_identifier(name)}"
            if is_floating(df, name)
            else quote_identifier(name)
        )
        for name in df.columns
    )
    # Write a local relation, such as a training history, to a single file to preserve row order.
    output_df = df.coalesce(1) if df.isLocal() else df
    writer = output_df.selectExpr(*select_exprs).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly. Malformed records fail the job."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=_NULL_SENTINEL)
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def write_reports(
    spark: SparkSession, folder: str, **report_builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build the named reports concurrently, write each as CSV to its own subfolder, and return them by name."""

    def build_and_write(name: str) -> DataFrame:
        report = report_builders[name]()
        write_csv(report, f"{folder}/{name}")
        return report

    return dict(
        zip(report_builders, map_concurrently(spark, build_and_write, report_builders))
    )


def set_aside(
    df: DataFrame, rules: Sequence[Rule], folder: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Write the invalid rows and their counts by group and first violated rule, and return the valid rows."""
    violation = combine_rules("any", rules).broken
    rejected = write_table(
        df.filter(violation).withColumn("broken_rule", first_violation(rules)),
        f"{folder}/set_aside",
    )
    write_csv(
        rejected.groupBy(*quote_identifiers(group_by), "broken_rule").count(),
        f"{folder}/set_aside_counts",
    )
    return df.filter(f"NOT {violation}")


def export_features(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    split: str,
    folder: str,
) -> None:
    """Write ``features`` and ``target`` tables, each keyed by ``key`` and partitioned by ``split``."""
    run_concurrently(
        df.sparkSession,
        lambda: write_table(
            df.select(*quote_identifiers([key, *features, split])),
            f"{folder}/features",
            [split],
        ),
        lambda: write_table(
            df.select(*quote_identifiers([key, target, split])),
            f"{folder}/target",
            [split],
        ),
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dictionaries, for use in a summary."""
    return [
        row.asDict(recursive=True)
        for row in collect_bounded(df, MAX_SUMMARY_ROWS, "a summary section")
    ]


def collect_single_record(df: DataFrame) -> dict:
    """Collect a single-row DataFrame as a dictionary, for use in a summary."""
    (record,) = collect_records(df)
    return record


def write_summary_json(
    spark: SparkSession, sections: Mapping[str, object], path: str
) -> None:
    """Write one nested JSON record. Each section is a JSON value, or a small DataFrame written as a list."""
    fields = [
        parse_json(
            lit(
                json.dumps(
                    collect_records(value) if isinstance(value, DataFrame) else value
                )
            )
        ).alias(name)
        for name, value in sections.items()
    ]
    spark.range(1, numPartitions=1).select(*fields).write.json(path, mode="overwrite")
