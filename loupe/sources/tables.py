"""Loaders for the input tables: one Parquet file or folder per table, in a caller-supplied data directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from loupe.runtime import collect_bounded

MAX_CODES = 10_000


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class CodeLists:
    """Manually maintained reference lists of allowed levels and aliases, inlined as literals in query plans."""

    entries: Sequence[Row]

    def orders(self, list_name: str) -> dict[str, int]:
        """Map each code in a list to its sort order, in ascending order."""
        return {entry.code: entry.sort_order for entry in self._of(list_name)}

    def levels(self, list_name: str) -> list[str]:
        """Return the codes in a list, in sort order."""
        return list(self.orders(list_name))

    def aliases(self, list_name: str) -> dict[str, str]:
        """Map each code in a list to its canonical spelling."""
        return {entry.code: entry.canonical for entry in self._of(list_name)}

    def _of(self, list_name: str) -> list[Row]:
        matching_entries = (
            entry for entry in self.entries if entry.list_name == list_name
        )
        return sorted(
            matching_entries, key=lambda entry: (entry.sort_order, entry.code)
        )


def load_code_lists(spark: SparkSession, data_dir: str) -> CodeLists:
    """Read the ``code_lists`` table, which may have at most :data:`MAX_CODES` rows."""
    schema = "list_name string, code string, sort_order int, canonical string"
    df = spark.read.schema(schema).parquet(f"{data_dir}/code_lists.parquet")
    return CodeLists(collect_bounded(df, MAX_CODES, "code lists"))
