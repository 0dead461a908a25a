"""Read and write smartwatch exports: unquoted CSV files, each with its own header.

Spark's CSV reader matches columns across files by position, which would misalign values when layouts differ. These
readers instead return one row per line, together with the header of its file:

    file_id, file_name, header (array of column names), place (increasing position within the file), line

A row with a null ``line`` is a placeholder that preserves the header of a file that may have no data rows.
"""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from sensorframe.operators.cleaning import add_columns_with_pushdown_barrier
from sensorframe.session import get_whole_file_bytes
from sensorframe.sources import files
from sensorframe.sources.scratch import materialize

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_LINES_PER_CHUNK = 5000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def explode_upload_lines(uploads_df: DataFrame) -> DataFrame:
    """Explode the whole-file ``content`` column into one row per line, without a shuffle."""
    return _explode_chunks(_split_into_chunks(uploads_df))


def explode_upload_lines_parallel(uploads_df: DataFrame) -> DataFrame:
    """Like ``explode_upload_lines``, but use all cores even if a stored table has few splits or skewed file sizes."""
    n_cores = uploads_df.sparkSession.sparkContext.defaultParallelism
    chunks_df = _split_into_chunks(uploads_df)
    needs_repartition = uploads_df.rdd.getNumPartitions() <= n_cores
    return _explode_chunks(
        chunks_df.repartition(n_cores, "file_id", "_number")
        if needs_repartition
        else chunks_df
    )


def read_shard_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read lines from the given files, or recursively from the given directories.

    Small files are read whole, header included. Large files are read in parallel splits and joined to their
    headers. ``file_id`` is the number after ``file_id=`` in the file path, falling back to a hash of the path.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    is_small = col("_metadata.file_size") <= get_whole_file_bytes(spark)
    small_files_df = spark.read.text(
        paths, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    large_files_df = spark.read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    ).filter(~is_small)
    lines_df = explode_upload_lines(
        small_files_df.select(
            *_build_file_metadata_columns(), col("value").alias("content")
        )
    )
    return (
        lines_df.unionByName(_index_split_lines(large_files_df))
        if large_files_df.rdd.getNumPartitions()
        else lines_df
    )


def stream_shards(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the files that arrive under ``folder``. Pass each micro-batch to ``read_batch_lines``.

    Rows for small files include the content. Rows for large files hold only the path, so they can be read in splits.
    """

    def create_reader() -> DataStreamReader:
        source_options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": files.UNLIMITED_FILE_AGE,
        }
        return spark.readStream.options(**source_options, recursiveFileLookup=True)

    is_small = col("_metadata.file_size") <= get_whole_file_bytes(spark)
    small_files_df = (
        create_reader()
        .text(folder, wholetext=True)
        .filter(is_small)
        .select(*_build_file_metadata_columns(), col("value").alias("content"))
    )
    large_files_df = (
        create_reader()
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder)
        .filter(~is_small)
        .select("path")
    )
    return small_files_df.unionByName(large_files_df, allowMissingColumns=True)


def read_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Read the lines of a ``stream_shards`` micro-batch, collecting at most ``files_per_batch`` paths to the driver."""
    lines_df = explode_upload_lines(batch_df.filter(col("path").isNull()))
    large_file_paths = [
        files.escape_glob(row.path)
        for row in batch_df.select("path").dropna().collect()
    ]
    return (
        lines_df.unionByName(read_shard_lines(batch_df.sparkSession, large_file_paths))
        if large_file_paths
        else lines_df
    )


def write_uploads_as_files(uploads_df: DataFrame, folder: str) -> None:
    """Write each upload from the executors to a file in the shared ``folder``, to be read by ``read_shard_lines``.

    Files are named by ``file_id`` and written atomically, so rewriting the same uploads is idempotent.
    """
    spark = uploads_df.sparkSession
    uri = files.to_arrow_uri(files.qualify_path(spark, folder))

    # Spark's built-in writer would need one directory per upload, which is many times slower to write and list.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_dir = FileSystem.from_uri(uri)
        temp_path = f"{root_dir}/.attempt-{uuid.uuid4().hex}"
        for batch in batches:
            for file_id, content in zip(*batch.columns, strict=True):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root_dir}/file_id={file_id}.csv")
        return iter(())

    # Create the directory only on the driver, so tasks fail if it is not on shared storage.
    files.make_directory(spark, folder)
    uploads_df.select("file_id", "content").mapInArrow(
        write_partition, "file_id long"
    ).write.format("noop").mode("append").save()


def _split_into_chunks(uploads_df: DataFrame) -> DataFrame:
    """Split each file's data lines into numbered chunks. A header-only file produces one empty chunk."""
    lines = array_remove(
        split(regexp_replace("content", _BYTE_ORDER_MARK, ""), r"\r?\n"), ""
    )
    lines_df = add_columns_with_pushdown_barrier(uploads_df, {"_lines": lines}).filter(
        size("_lines") > 0
    )
    chunk_starts = sequence(lit(2), size("_lines") + 1, lit(_LINES_PER_CHUNK))
    chunks = transform(
        chunk_starts, lambda start: F.slice("_lines", start, _LINES_PER_CHUNK)
    )
    with_header_df = lines_df.select(
        "file_id",
        "file_name",
        _parse_header(col("_lines")[0]).alias("header"),
        "_lines",
    )
    return with_header_df.select(
        "file_id", "file_name", "header", posexplode(chunks).alias("_number", "_piece")
    )


def _explode_chunks(chunks_df: DataFrame) -> DataFrame:
    lines_df = chunks_df.select("*", posexplode_outer("_piece").alias("_row", "line"))
    return lines_df.select(
        "file_id",
        "file_name",
        "header",
        _build_line_position(col("_number"), col("_row")),
        "line",
    )


def _parse_header(line: Column) -> Column:
    """Parse a header line into column names, stripping the surrounding quotes that some tools add."""
    return split(
        trim(regexp_replace(line, r'(?<=\A|,) *"([^",]*)" *(?=,|\z)', "$1")), " *, *"
    )


def _build_line_position(block: Column, row: Column) -> Column:
    return struct(
        block.cast("long").alias("block"), row.cast("long").alias("row")
    ).alias("place")


def _build_file_metadata_columns() -> list[Column]:
    path = col("_metadata.file_path")
    parsed_id = regexp_extract(path, r".*/file_id=(-?[0-9]+)", 1).try_cast("long")
    return [
        coalesce(parsed_id, xxhash64(path)).alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
    ]


def _index_split_lines(text_df: DataFrame) -> DataFrame:
    """Assign a position to each line and join each input split to its file's header."""
    indexed_df = (
        text_df.select(
            *_build_file_metadata_columns(),
            col("_metadata.file_block_start").alias("_block"),
            "value",
        )
        .withColumn(
            "place", _build_line_position(col("_block"), monotonically_increasing_id())
        )
        .withColumn("line", regexp_replace("value", r"\r\z", ""))
    )
    # Materialize because split sizes depend on the active executor count, so a rescan could assign different positions.
    lines_df = materialize(indexed_df.filter(col("line") != "").drop("value"), "lines")
    split_keys = ["file_id", "_block"]
    first_lines_df = lines_df.groupBy(*split_keys).agg(
        F.min(struct("place", "line")).alias("_top")
    )
    header_lines_df = first_lines_df.withColumn(
        "_top", F.min("_top").over(Window.partitionBy("file_id"))
    )
    headers_df = header_lines_df.select(
        *split_keys,
        col("_top.place").alias("_top"),
        _parse_header(col("_top.line")).alias("header"),
    )
    data_line = when(col("place") != col("_top"), col("line")).alias("line")
    return lines_df.join(materialize(headers_df, "headers"), split_keys).select(
        "file_id", "file_name", "header", "place", data_line
    )
