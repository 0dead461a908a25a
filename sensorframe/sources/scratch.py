"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sensorframe.sources import files

# Disable Parquet dictionary encoding and statistics for sample arrays, where they only add per-value overhead. No query
# filters on these values, and page compression already handles the overlapping history of adjacent samples.
PLAIN_ARRAY_PARQUET_OPTIONS = {
    f"parquet.{option}#{column_path}": "false"
    for option in (
        "enable.dictionary",
        "column.statistics.enabled",
        "size.statistics.enabled",
    )
    for column_path in ("x_time.list.element.list.element", "x_env.list.element")
}
# Snappy, the default codec, limits each back-reference to 64 bytes. zstd can match an entire history window at once.
SAMPLE_WRITE_OPTIONS = {**PLAIN_ARRAY_PARQUET_OPTIONS, "compression": "zstd"}

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root_dir = tempfile.mkdtemp(prefix="sensorframe-")
        atexit.register(shutil.rmtree, root_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory, deleted when the enclosing scratch scope ends or, without one, on application exit."""
    scope_dir = _current_scope.get()
    scratch_dir = (
        f"{scope_dir or get_scratch_root(spark)}/sensorframe-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if scope_dir is None:
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so they do not accumulate in long-running streams."""
    scope_dir = create_scratch_dir(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return the reloaded DataFrame.

    Besides truncating the lineage, this enables column pruning and gives the planner accurate size statistics, so the
    table is broadcast in a join only if it is actually small. Otherwise, adaptive query execution can split the join's
    skewed partitions, which it cannot do when one side is an aggregate over the join key.

    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    options = (
        SAMPLE_WRITE_OPTIONS
        if "x_time" in rows.columns
        else PLAIN_ARRAY_PARQUET_OPTIONS
    )
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
