"""Intermediate tables in the shared folder."""

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loupe.runtime import resolve_output_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting_lock = threading.Lock()
_saved_settings: dict[SparkSession, list[str]] = defaultdict(list)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder, where it survives executor loss, and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics. The
    upstream shuffle files are no longer needed, so they are cleaned up immediately instead of on garbage collection.
    """
    return _materialize_to(df, resolve_output_folder(df.sparkSession, name))


@contextmanager
def stored_briefly(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Context manager version of :func:`stored` that deletes the newly written folder on exit."""
    spark = df.sparkSession
    folder = resolve_output_folder(spark, name)
    materialized_df = _materialize_to(df, folder)
    try:
        yield materialized_df
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize_to(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. With concurrent threads, the last to exit restores the original value."""
    with _setting_lock:
        _saved_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _setting_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_settings[spark].pop())
