"""A store of source files in which a download replaces a file only if it has the expected line count.

The store has two parts. The *ledger* records each download once with its validation result, and determines
the current download for each file. The *lines* of newly current downloads are written first and become
visible only when the matching ledger version is committed. Updates are therefore atomic and idempotent: a
failure never exposes a partial file, and downloads can be applied in any order, across runs or repeatedly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loupe.functions.sql import to_columns
from loupe.operators.joins import attach_columns
from loupe.runtime import materialize
from loupe.sources.upserts import UpsertTable, read_versions

_LEDGER_SCHEMA = """download_id bigint, file_name string, fetched_at timestamp_ntz, expected_lines bigint,
             line_count bigint, valid boolean"""
_LINES_SCHEMA = "file_name string, download_id bigint, line_no bigint, line_text string"


class FileStore:
    """A versioned file store rooted at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._lines_folder = f"{path}/lines"
        self.ledger = UpsertTable(
            spark, f"{path}/ledger", ["download_id"], StructType.fromDDL(_LEDGER_SCHEMA)
        )

    def apply(self, downloads: DataFrame, lines: DataFrame) -> None:
        """Validate and record new downloads, storing the lines of those that are their file's latest valid download."""
        version = max(self.ledger.versions(), default=-1) + 1
        existing_df = self.ledger.read()
        line_counts_df = lines.groupBy("download_id").count()
        validated_df = materialize(
            downloads.join(existing_df, "download_id", "left_anti")
            .join(line_counts_df, "download_id", "left")
            .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS line_count")
            .selectExpr("*", "line_count <=> expected_lines AS valid")
            .select(*self.ledger.schema.names)
        )
        current_df = _get_current_downloads(existing_df.union(validated_df)).select(
            "download_id", "file_name"
        )
        new_current_df = materialize(
            current_df.join(validated_df, "download_id", "left_semi")
        )
        new_lines_df = attach_columns(
            lines.select("download_id", "line_no", "line_text"),
            new_current_df,
            ["download_id"],
            "inner",
        )
        new_lines_df.write.parquet(
            f"{self._lines_folder}/version={version}", mode="overwrite"
        )
        self.ledger.upsert(validated_df, version)

    def files(self) -> DataFrame:
        """Return ``(file_name, attempts, rejected, download_id, line_count)`` for each file.

        The last two columns describe the file's current download.
        """
        return _get_current_downloads(self.ledger.read())

    def rejected(self) -> DataFrame:
        """Return the downloads that failed the line-count check."""
        return self.ledger.read().filter("NOT valid").drop("valid")

    def lines(self) -> DataFrame:
        """Return ``(file_name, download_id, line_no, line_text)`` for each file's current download."""
        schema = StructType.fromDDL(_LINES_SCHEMA)
        committed_lines_df = read_versions(
            self._spark, self._lines_folder, self.ledger.versions(), schema
        )
        current_ids_df = materialize(self.files().select("download_id").dropna())
        return attach_columns(
            committed_lines_df, current_ids_df, ["download_id"], "left_semi"
        ).select(*schema.names)


def _get_current_downloads(ledger_df: DataFrame) -> DataFrame:
    latest_valid_expr = (
        "max(IF(valid, struct(fetched_at, download_id, line_count), NULL)) AS kept"
    )
    count_exprs = ("count(*) AS attempts", "count_if(NOT valid) AS rejected")
    per_file_df = ledger_df.groupBy("file_name").agg(
        *to_columns(*count_exprs, latest_valid_expr)
    )
    return per_file_df.select(
        "file_name", "attempts", "rejected", "kept.download_id", "kept.line_count"
    )
