"""Runtime utilities shared by all jobs: session setup, the shared folder, checkpointing and size limits."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from loupe.errors import LoupeError, SizeLimitError

# Spark config keys that tune the library, and their defaults.
BROADCAST_BYTES = "spark.loupe.broadcastBytes"
ROWS_PER_TASK = "spark.loupe.rowsPerTask"
ROWS_PER_BRANCH = "spark.loupe.rowsPerBranch"
_DEFAULTS = {
    BROADCAST_BYTES: 32 << 20,
    ROWS_PER_TASK: 250_000,
    ROWS_PER_BRANCH: 500_000,
}

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across queries and avoid remote class lookups during compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # MLlib's tree learners shuffle large arrays and allocate many short-lived objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=256m",
}
_MAX_CONCURRENT_JOBS = 8
_BYTES_PER_TASK = 128 << 20
_HEAVY_TASK_WAVES = 8
_folder_lock = threading.Lock()


def build_session(
    name: str = "loupe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings for Loupe jobs.

    These override ``spark-submit`` settings and are in turn overridden by ``settings``. Jobs also run on any
    other session.
    """
    conf = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the value of a ``spark.loupe.*`` setting, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise LoupeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="loupe-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions of a scan or a materialized DataFrame."""
    return df.rdd.getNumPartitions()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that feeds compute-heavy work and must not be coalesced by size."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def choose_task_count(spark: SparkSession, work_units: int) -> int:
    """Choose one partition per compute-heavy work unit, capped to limit shuffle overhead."""
    return min(work_units, _HEAVY_TASK_WAVES * get_shuffle_partitions(spark))


def choose_partition_count(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose the partition count for an iterative fit.

    Uses a multiple of the core count, provided each partition holds about ``min_rows`` to ``max_rows`` rows.
    """
    cores = get_parallelism(spark)
    return min(
        math.ceil(num_rows / min_rows), cores * math.ceil(num_rows / (cores * max_rows))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on files and plan only. It ignores filters, so it overestimates."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to one partition per core if it has fewer. Large inputs are unchanged."""
    cores = get_parallelism(df.sparkSession)
    # Check the size estimate first, because counting the partitions of a join triggers its shuffles.
    is_small = estimate_size_bytes(df) < cores * _BYTES_PER_TASK
    return df.repartition(cores) if is_small and get_partition_count(df) < cores else df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``SizeLimitError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"Expected at most {limit:,} rows of {description}.")
    return rows


def collect_in_blocks(
    df: DataFrame, key: str, rows_per_block: int
) -> Iterator[pa.Table]:
    """Lazily collect a statistics table in Arrow blocks of about ``rows_per_block`` rows.

    Rows are hash-partitioned by ``key``, so no single key may have many rows.
    """
    materialized_df = materialize(df)
    num_blocks = math.ceil(materialized_df.count() / rows_per_block)
    blocks = (
        materialized_df.filter(pmod(xxhash64(key), num_blocks) == block_id).toArrow()
        for block_id in range(num_blocks)
    )
    return filter(len, blocks)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of constants or fitted statistics whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(values) for values in columns], struct_type.names),
        struct_type,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run a Spark action for each item concurrently and return the results in order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
