"""Cluster utilities for the corpus operators: code distribution, shared file access and materialization."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.sources import files
from sensorframe.sources.scratch import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_scratch_root,
)

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that ``--py-files`` already shipped.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_path = files.qualify_path(
            spark, f"{get_scratch_root(spark)}/sensorframe-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, zip_path, buffer.getvalue())
        fs, hadoop_path = files.resolve_hadoop_path(spark, zip_path)
        fs.deleteOnExit(hadoop_path)
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to an Arrow filesystem and a path within it, for use inside tasks."""
    return FileSystem.from_uri(files.to_arrow_uri(uri))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a mapping of column names to lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values := columns[field.name], pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema_ddl: str
) -> DataFrame:
    """Ship this library to the executors and run ``mapInArrow`` with a function that yields column mappings."""
    ship_library(df.sparkSession)
    schema = arrow_schema(schema_ddl)
    return df.mapInArrow(
        lambda batches: (to_record_batch(columns, schema) for columns in func(batches)),
        schema_ddl,
    )


def map_groups(
    func: Callable[..., Columns],
    schema_ddl: str,
    grouped: GroupedData,
    other_grouped: GroupedData | None = None,
) -> DataFrame:
    """Ship this library to the executors and run ``applyInArrow`` with a function that returns a column mapping.

    Cogroups with ``other_grouped`` if it is given. Groups must be bounded in size.
    """
    ship_library(grouped.session)
    schema = arrow_schema(schema_ddl)
    if other_grouped is None:
        return grouped.applyInArrow(
            lambda group: pa.table(to_record_batch(func(group), schema)), schema_ddl
        )
    cogrouped = grouped.cogroup(other_grouped)
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(to_record_batch(func(left, right), schema)),
        schema_ddl,
    )


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining on its key. Otherwise it would prevent AQE from splitting a hot key."""
    return aggregated_df.hint("rebalance", *map(col, aggregated_df.columns))


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each write in the block when it finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, so it is computed once and survives executor loss."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_fn`` and delete the intermediate tables it created."""
    path = f"{create_scratch_dir(spark, label)}/rows"
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
