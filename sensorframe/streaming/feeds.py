"""Update incremental tables from a Structured Streaming source or from increments of a stored table."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    percentile_approx,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sensorframe.functions.clock import day_key, microseconds_since
from sensorframe.schemas import LONG, TIMESTAMP, build_schema
from sensorframe.session import (
    get_max_batch_bytes,
    get_shuffle_partitions,
    compute_num_tasks,
)
from sensorframe.sources import files
from sensorframe.sources.output import OutputWriter
from sensorframe.sources.scratch import materialize, scratch_scope
from sensorframe.sources.snapshots import SnapshotTable
from sensorframe.sources.tables import enforce_schema, read_table, resolve_table_path

_REPLAY_FILES_PER_BATCH = 4
_REPLAY_FILE_ROWS = 10_000_000
_IDS_PER_BLOCK = 100_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class IncrementalTable(Protocol):
    """A materialized result that is updated in batches and accepts out-of-order and arbitrarily late data."""

    def apply(self, batch: DataFrame, position: int) -> object:
        """Apply the batch at ``position``. Positions increase monotonically, and retrying the last one is a no-op."""

    def read(self) -> DataFrame:
        """Return the result of all batches applied so far."""


def build_stream_writer(
    stream: DataFrame,
    table: IncrementalTable,
    checkpoint_dir: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to ``table``. The caller sets the trigger and starts it.

    Spark records each batch's input in ``checkpoint_dir`` and redelivers the last batch after an interruption. The
    table skips batches it has already applied, which gives exactly-once semantics.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            table.apply(batch, batch_id)

    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


def process_available_batches(
    stream: DataFrame,
    table: IncrementalTable,
    checkpoint_dir: str,
    mode: str = "append",
) -> DataFrame:
    """Process all input that has arrived since the last run, then stop and return the table's contents."""
    with _limit_listing_parallelism(stream.sparkSession):
        build_stream_writer(stream, table, checkpoint_dir, mode).trigger(
            availableNow=True
        ).start().awaitTermination()
    return table.read()


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap file listing parallelism unless already configured. Spark would otherwise run one task per batch file."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, get_shuffle_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def stream_table(
    out: OutputWriter,
    folder: str,
    name: str,
    schema: StructType,
    arrival_col: str,
    n_batches: int,
) -> DataFrame:
    """Stream a raw table with the declared ``schema`` in about ``n_batches`` batches, or more if they are too large.

    A folder of Parquet files is streamed in place and must be append-only. Other tables can grow in ways that a file
    stream cannot track, so their new rows are written to replay files in ``out``, range-partitioned by ``arrival_col``.
    """
    spark, source = out.spark, resolve_table_path(out.spark, folder, name)
    if not (source.endswith(".parquet") and files.is_directory(spark, source)):
        source_state, source = files.list_data_files(spark, source), out.path(
            f"replay/{name}"
        )

        def replay() -> None:
            _append_replay_files(
                read_table(spark, folder, name, schema).select(*schema.names),
                source,
                arrival_col,
                n_batches,
            )

        out.once(f"replay/{name}", replay, source_state)

    listing = files.list_data_files(spark, source)
    max_bytes = get_max_batch_bytes(spark)
    file_limit = {"maxFilesPerTrigger": max(1, math.ceil(listing.n_files / n_batches))}
    rate_limit = (
        file_limit
        if listing.n_bytes <= max_bytes
        else {
            "maxBytesPerTrigger": min(max_bytes, math.ceil(listing.n_bytes / n_batches))
        }
    )
    reader = spark.readStream.schema(spark.read.parquet(source).schema).options(
        **rate_limit, maxFileAge=files.UNLIMITED_FILE_AGE
    )
    return enforce_schema(reader.parquet(source), schema, source).select(*schema.names)


def find_new_rows(df: DataFrame, existing_df: DataFrame, arrival_col: str) -> DataFrame:
    """Return the multiset difference of ``df`` and ``existing_df``, including late-arriving rows.

    Both sides are bucketed by day or ID range of ``arrival_col`` and compared by row count and checksum. Only rows in
    buckets that differ are shuffled.
    """
    is_timestamp = df.schema[arrival_col].dataType == TIMESTAMP
    bucket = coalesce(
        (
            day_key(arrival_col, "offset")
            if is_timestamp
            else floor(col(arrival_col) / _IDS_PER_BLOCK)
        ),
        lit(0),
    )
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).alias("digest")
    # Sum the 32-bit halves separately to fit in a long. Summing full hashes would need slow decimal arithmetic.
    checksums = [F.sum(shiftright(shiftleft("digest", bits), 32)) for bits in (0, 32)]
    sides = [
        side.select(*df.columns, bucket.alias("_slice")) for side in (df, existing_df)
    ]
    current, previous = (
        side.select("_slice", row_hash).groupBy("_slice").agg(count("*"), *checksums)
        for side in sides
    )
    changed_buckets = materialize(current.subtract(previous).select("_slice"), "slices")
    current, previous = (
        side.join(changed_buckets, "_slice", "left_semi") for side in sides
    )
    return materialize(current.exceptAll(previous), "gained").select(*df.columns)


def _append_replay_files(
    df: DataFrame, folder: str, arrival_col: str, n_batches: int
) -> None:
    """Append the rows missing from ``folder``. If the write is interrupted, the next call appends the rest."""
    spark = df.sparkSession
    with scratch_scope(spark):
        if files.list_names(spark, folder):
            df = find_new_rows(
                df, spark.read.schema(df.schema).parquet(folder), arrival_col
            )
        n_files = max(
            n_batches * _REPLAY_FILES_PER_BATCH,
            compute_num_tasks(spark, df.count(), _REPLAY_FILE_ROWS),
        )
        df.repartitionByRange(n_files, arrival_col).write.mode("append").parquet(folder)


class IncrementLog:
    """An append-only log that stores a growing table's rows as numbered, immutable increments.

    A single high-water mark would miss rows that tie with it or arrive out of order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, arrival_col: str
    ) -> None:
        self.stored = SnapshotTable(
            spark,
            f"{folder}/instalments",
            build_schema(schema, _number=LONG),
            col("_number"),
        )
        self._names = schema.names
        self._arrival = arrival_col
        self._order = (
            microseconds_since(arrival_col)
            if schema[arrival_col].dataType == TIMESTAMP
            else col(arrival_col)
        )

    def record(self, df: DataFrame, n_increments: int) -> None:
        """Append the new rows of ``df`` to the log, split into about ``n_increments`` increments in arrival order."""
        df = df.select(*self._names)
        existing_ids = self.stored.partitions()
        with scratch_scope(df.sparkSession):
            if existing_ids:
                df = find_new_rows(df, self.stored.read(), self._arrival)
            first_id = max(existing_ids, default=-1) + 1
            if n_increments == 1:
                if not df.isEmpty():
                    self.stored.add_partition(
                        first_id, df.withColumn("_number", lit(first_id))
                    )
                return
            quantiles = [i / n_increments for i in range(1, n_increments + 1)]
            boundaries, n_rows = df.agg(
                percentile_approx(self._order, quantiles, 100), count("*")
            ).first()
            if n_rows:
                self.stored.append(
                    df.withColumn("_number", self._number(boundaries or [], first_id))
                )

    def feed(self, table: IncrementalTable, last_position: int | None) -> DataFrame:
        """Apply the increments after ``last_position`` to ``table`` in order, and return the table's contents."""
        for increment_id in sorted(self.stored.partitions()):
            if last_position is None or increment_id > last_position:
                with scratch_scope(self.stored.spark):
                    table.apply(
                        self.stored.read({increment_id}).drop("_number"), increment_id
                    )
        return table.read()

    def _number(self, boundaries: list[int], first_id: int) -> Column:
        return sum(
            (
                when(self._order > bound, 1).otherwise(0)
                for bound in set(boundaries[:-1])
            ),
            lit(first_id),
        )
