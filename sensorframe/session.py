"""SparkSession setup and the configuration that controls task and batch sizes."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.sensorframe.maxGroupRows"
MAX_BATCH_BYTES = "spark.sensorframe.maxBatchBytes"
WHOLE_FILE_BYTES = "spark.sensorframe.wholeFileBytes"
CSV_COMPRESSION = "spark.sensorframe.csvCompression"

# Below this row count, task overhead outweighs the gain from parallelism.
_MIN_ROWS_PER_TASK = 2_000
# Number of samples, or rows to be expanded into samples, that fit comfortably in one task's memory.
SAMPLES_PER_TASK = 200_000

# These settings affect only performance and verbosity, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("sensorframe").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task processes; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "50000"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. A single larger file can exceed this limit."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(256 * 1024**3)))


def get_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a CSV shard read whole by one task; larger shards are read in splits."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(32 * 1024 * 1024)))


def get_csv_compression(spark: SparkSession) -> str:
    """Return the codec for compressed CSV output, or ``none`` for plain text."""
    return spark.conf.get(CSV_COMPRESSION, "gzip")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use when splitting a large group."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def compute_num_tasks(
    spark: SparkSession, n_rows: int, max_rows_per_task: int = SAMPLES_PER_TASK
) -> int:
    """Return the task count: one per core given enough rows, or more to stay within ``max_rows_per_task``."""
    n_cores = spark.sparkContext.defaultParallelism
    # Use at least two: a single partition satisfies any downstream grouping, so the rest of the plan would run serially.
    return max(
        2,
        min(n_cores, n_rows // _MIN_ROWS_PER_TASK),
        math.ceil(n_rows / max_rows_per_task),
    )
