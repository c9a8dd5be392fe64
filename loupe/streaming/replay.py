"""Helpers for running a stream over a landing folder and replaying a stored table through it."""

import json
from collections.abc import Callable, Iterable
from itertools import product
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loupe.errors import DataQualityError
from loupe.functions.sql import to_columns, quote_identifiers
from loupe.operators.joins import row_salt
from loupe.runtime import collect_bounded
from loupe.sources import filesystem

NUM_DELIVERIES = 3
# Process a backlog in micro-batches of this size, to limit the work lost on failure.
MAX_BATCH_BYTES = 256 << 30
MAX_SOURCE_FILES = 2_000_000
# State grows with the number of distinct keys, so it is kept on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A streaming job: maps the input stream to its writers, each with its own checkpoint location.
StreamingFlow = Callable[[DataFrame], Iterable[DataStreamWriter]]


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Use with :func:`build_foreach_batch_writer`.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation combines them map-side.
    In a streaming query, ``now()`` is the batch timestamp, which stays the same when the batch is retried.
    """
    seen = df.groupBy(*quote_identifiers(df.columns)).agg(
        *to_columns("min(now()) AS _first", "max(now()) AS _last")
    )
    return seen.filter("_first = _last").drop("_first", "_last")


def build_append_writer(df: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to the Parquet table ``<folder>/<name>``."""
    return (
        _build_checkpointed_writer(df, folder, name)
        .format("parquet")
        .option("path", f"{folder}/{name}")
    )


def build_foreach_batch_writer(
    df: DataFrame,
    folder: str,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``batch_handler`` with each micro-batch's new and updated rows and its batch id."""
    return (
        _build_checkpointed_writer(df, folder, name)
        .outputMode("update")
        .foreachBatch(batch_handler)
    )


def process_new_files(
    spark: SparkSession, landing_dir: str, schema: str, flow: StreamingFlow
) -> None:
    """Process the Parquet files that have arrived in ``landing_dir`` since the last call, then stop.

    Uses the RocksDB state store unless the session has configured another provider.
    """
    for name, value in _ROCKSDB_STATE_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    stream_df = reader.parquet(landing_dir)
    queries = []
    try:
        for writer in flow(stream_df):
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    source_df: DataFrame,
    schema: str,
    folder: str,
    flow: StreamingFlow,
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Backfill a streaming job from a stored table, split into several deliveries.

    Rows are hash-partitioned into deliveries, so they arrive out of event-time order. The stream stops after each
    delivery and resumes from its checkpoint. Rerunning with the same folder processes pending deliveries and any
    new source files. Raises if a previously replayed file has been modified or deleted.
    """
    spark = source_df.sparkSession
    landing_dir = f"{folder}/landing"
    num_loads = _stage_new_files(source_df, schema, folder, num_deliveries)
    delivery_ids = product(range(num_loads), range(num_deliveries))
    staged = {
        f"{folder}/staging/{load}/delivery={delivery}": f"{load}-{delivery}"
        for load, delivery in delivery_ids
    }
    pending = {
        path: name for path, name in staged.items() if filesystem.exists(spark, path)
    }
    for path, name in pending.items():
        filesystem.commit_staged_path(spark, path, f"{landing_dir}/delivery-{name}")
        process_new_files(spark, landing_dir, schema, flow)
    if not pending:
        filesystem.make_folder(spark, landing_dir)
        process_new_files(spark, landing_dir, schema, flow)


def _stage_new_files(
    source_df: DataFrame, schema: str, folder: str, num_deliveries: int
) -> int:
    """Stage previously unseen source files as a new load, partitioned by delivery. Return the total number of loads.

    A load is committed once its manifest, which records each file's size and modification time, is written.
    """
    spark = source_df.sparkSession
    manifest_dir = f"{folder}/loads"
    file_versions = source_df.selectExpr(
        "_metadata.file_path",
        "concat_ws(' ', _metadata.file_size, unix_millis(_metadata.file_modification_time))",
    )
    files = dict(
        collect_bounded(file_versions.distinct(), MAX_SOURCE_FILES, "source files")
    )
    manifests = filesystem.list_names(spark, manifest_dir)
    for name in manifests:
        for path, version in json.loads(
            filesystem.read_bytes(spark, f"{manifest_dir}/{name}")
        ).items():
            if files.pop(path, None) != version:
                raise DataQualityError(
                    f"{path} has changed or gone since it was replayed into {folder}."
                )
    if not files:
        return len(manifests)
    new_rows = (
        spark.read.schema(source_df.schema)
        .parquet(*map(unquote, files))
        .to(StructType.fromDDL(schema))
    )
    with_delivery = new_rows.withColumn(
        "delivery", row_salt(new_rows, str(num_deliveries))
    )
    with_delivery.write.partitionBy("delivery").parquet(
        f"{folder}/staging/{len(manifests)}", mode="overwrite"
    )
    filesystem.write_bytes(
        spark, f"{manifest_dir}/{len(manifests)}.json", json.dumps(files).encode()
    )
    return len(manifests) + 1


def _build_checkpointed_writer(
    df: DataFrame, folder: str, name: str
) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/progress/{name}")
