"""A merge-on-read Parquet table that supports upserts by key.

Each upsert is written to its own version folder and then committed with a marker file. Readers see only
committed versions and take the latest row for each key. As a result, the cost of an upsert scales with its
rows rather than the table size, commits are atomic, and retrying a version is idempotent.
Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from loupe.functions.sql import quote_identifiers
from loupe.runtime import create_local_table
from loupe.sources import filesystem


@dataclass(frozen=True)
class UpsertTable:
    """A versioned table stored at ``path``. If set, ``compact_every`` is the number of versions between snapshots."""

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: StructType
    compact_every: int | None = None

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._committed("changes")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Commit ``df``, which must have one row per key, as ``version``. Usable as a ``foreachBatch`` callback."""
        if version in self.versions():
            # A replayed batch must still be consumed, because a stateful query commits its state as the batch is read.
            df.write.format("noop").mode("append").save()
            return
        self._commit("changes", df, version)
        if self.compact_every and (version + 1) % self.compact_every == 0:
            self.compact()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, considering only versions earlier than ``before`` if given."""
        snapshots, changes = (
            [
                version
                for version in self._committed(subdir)
                if before is None or version < before
            ]
            for subdir in ("snapshots", "changes")
        )
        changes = [
            version for version in changes if not snapshots or version > snapshots[-1]
        ]
        history = self._scan("snapshots", snapshots[-1:]).union(
            self._scan("changes", changes)
        )
        version_rank = expr(
            f"row_number() OVER (PARTITION BY {', '.join(quote_identifiers(self.key))} ORDER BY version DESC)"
        )
        return (
            history.withColumn("_age", version_rank)
            .filter("_age = 1")
            .select(*quote_identifiers(self.schema.names))
        )

    def compact(self) -> None:
        """Write the current rows as a snapshot, so that readers can skip all earlier versions."""
        versions = self.versions()
        if versions and versions[-1] not in self._committed("snapshots"):
            self._commit("snapshots", self.read(), versions[-1])

    def _committed(self, subdir: str) -> list[int]:
        return sorted(
            map(
                int,
                filesystem.list_names(self.spark, f"{self.path}/committed/{subdir}"),
            )
        )

    def _commit(self, subdir: str, df: DataFrame, version: int) -> None:
        df.select(*quote_identifiers(self.schema.names)).write.parquet(
            f"{self.path}/{subdir}/version={version}", "overwrite"
        )
        filesystem.write_bytes(
            self.spark, f"{self.path}/committed/{subdir}/{version}", b""
        )

    def _scan(self, subdir: str, versions: Sequence[int]) -> DataFrame:
        return read_versions(self.spark, f"{self.path}/{subdir}", versions, self.schema)


def read_versions(
    spark: SparkSession, folder: str, versions: Sequence[int], schema: StructType
) -> DataFrame:
    """Read the given ``version=<n>`` partitions, with a ``version`` column. ``versions`` may be empty."""
    versioned_schema = StructType(list(schema)).add("version", "long").toNullable()
    if not versions:
        return create_local_table(spark, [], versioned_schema)
    paths = [f"{folder}/version={version}" for version in versions]
    return (
        spark.read.schema(versioned_schema).option("basePath", folder).parquet(*paths)
    )
