"""Helpers for small files such as markers, reports and commit records on any Hadoop-compatible file system."""

import json
import posixpath
import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

# Value for ``maxFileAge``. By default, a stream ignores new files over a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


class FileListing(NamedTuple):
    """Summary of the data files at or under a path. ``stamp`` fingerprints their names, sizes and modification times."""

    n_files: int
    n_bytes: int
    stamp: str


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(uri: str) -> str:
    """Convert a URI from ``qualify_path`` for Arrow's file systems, which tasks use to access shared storage."""
    scheme, _, location = uri.partition(":")
    return {"file": location, "s3a": f"s3:{location}"}.get(scheme, uri)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, path: str) -> FileListing:
    """Return the file count, total size and fingerprint of a file or directory, using only file metadata."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return FileListing(
            1, status.getLen(), f"{status.getPath()}@{status.getModificationTime()}"
        )
    files_df = spark.read.format("binaryFile").load(
        escape_glob(path), recursiveFileLookup=True
    )
    fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
    n_files, n_bytes, fingerprint = files_df.agg(
        count("*"), F.sum("length"), fingerprint
    ).first()
    return FileListing(n_files, n_bytes or 0, str(fingerprint))


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding those Spark treats as hidden, or ``[]`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a small JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=2, default=str).encode())


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically, so it can serve as a commit marker."""
    parent_dir, name = posixpath.split(path)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    write_json(spark, temp_path, value)
    fs, target_path = resolve_hadoop_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(f"{path} has already been published")
