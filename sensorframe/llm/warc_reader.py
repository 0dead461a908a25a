"""Read ZIP-packaged web archives (WACZ) without extracting them.

``read_index`` parses the packages' ZIP directories and CDXJ indexes into a DataFrame of byte ranges, which can be
filtered as usual. ``read_records`` fetches only those ranges, so many tasks can read a large package in parallel.
"""

import gzip
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit

from sensorframe.llm import zip_ranges
from sensorframe.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    resolve_filesystem,
    stored,
)
from sensorframe.llm.warc_records import parse_record, sha1_base32
from sensorframe.llm.zip_ranges import CorruptArchiveError
from sensorframe.session import get_shuffle_partitions
from sensorframe.sources.files import qualify_path

PAGE_ID_HEADER = "WARC-Page-ID"

_INDEX_SCHEMA = "package string, url string, timestamp string, mime string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_id string, date string, "
    "payload binary, payload_digest string"
)
_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
# Records in the same split of a package go to one task, which coalesces nearby records into a single read.
_SPLIT_BYTES = 16 * 1024 * 1024
_READ_BYTES = 1024 * 1024


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` path and ``n_records`` of each package that ``write_packages`` wrote to ``folder``."""
    manifest_df = spark.read.schema("name string, n_records long").parquet(
        f"{folder}/manifest"
    )
    path = concat(lit(f"{qualify_path(spark, folder)}/packages/"), "name")
    return manifest_df.select(path.alias("package"), "n_records")


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return the ``url``, ``timestamp``, ``mime`` and byte range of every indexed record in each ``package``.

    Null paths are skipped. Raises ``CorruptArchiveError`` if a package has no index, or if its archive members are
    ZIP-compressed and therefore do not support range reads.
    """
    paths_df = (
        packages_df.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(packages_df.sparkSession), "package")
    )
    return map_batches(paths_df, _read_indexes, _INDEX_SCHEMA)


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the WARC record for each row returned by ``read_index``.

    The columns are ``page_id`` (null if the header is missing), ``url``, ``record_type``, ``record_id``,
    ``refers_to_id``, ``date``, ``payload`` and ``payload_digest``. The digest is computed from the payload; both are
    null for revisits. A corrupt record raises ``CorruptArchiveError`` with the package path in the message.
    """
    split_id = floor(col("offset") / _SPLIT_BYTES)
    n_partitions = get_shuffle_partitions(index_df.sparkSession)
    ranges_df = index_df.select("package", "offset", "length").repartition(
        n_partitions, "package", split_id
    )
    return map_batches(
        ranges_df.sortWithinPartitions("package", "offset"),
        _read_ranges,
        _RECORD_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Iterable[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Join each revisit to its response, copying ``inherited_cols`` and the response's ``page_id`` as ``refers_to``.

    These columns are null if the response is not in ``records``.
    """
    records = stored(records.drop("refers_to"), "records")
    inherited_cols = list(inherited_cols)
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses_df = records.filter(~is_revisit)
    lookup_df = responses_df.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *inherited_cols
    )
    revisits_df = (
        records.filter(is_revisit)
        .drop(*inherited_cols)
        .join(lookup_df, "refers_to_id", "left")
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_filesystem(package)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise CorruptArchiveError(f"{package}: {error}") from error


def _read_indexes(batches: Batches) -> Iterator[Columns]:
    for package in (
        package for batch in batches for package in batch["package"].to_pylist()
    ):
        with _open_package(package) as file:
            entries = _iter_index_entries(file)
            while rows := list(islice(entries, 10_000)):
                yield {"package": [package] * len(rows)} | {
                    name: [row[name] for row in rows] for name in rows[0]
                }


def _iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = zip_ranges.list_members(file)
    archive_ranges = {
        posixpath.basename(member.name): (
            zip_ranges.data_offset(file, member),
            member.stored_size,
        )
        for member in members
        if member.name.startswith("archive/") and member.method == zip_ranges.STORED
    }
    indexes = [
        m
        for m in members
        if m.name.startswith("indexes/") and m.name.endswith(_INDEX_SUFFIXES)
    ]
    if not indexes:
        raise CorruptArchiveError("there is no index")
    for index in indexes:
        chunks = zip_ranges.stream_member(file, index)
        for line in _iter_lines(
            _gunzip(chunks) if index.name.endswith(".gz") else chunks
        ):
            if line.strip() and not line.startswith(b"!"):
                yield _parse_index_entry(line.decode(), archive_ranges)


def _parse_index_entry(line: str, archive_ranges: dict[str, tuple[int, int]]) -> dict:
    _, timestamp, fields = line.split(" ", 2)
    fields = json.loads(fields)
    name = posixpath.basename(fields["filename"])
    offset = int(fields["offset"])
    length = int(fields["length"])
    if name not in archive_ranges:
        raise CorruptArchiveError(f"{name} is not among the stored archive members")
    start, size = archive_ranges[name]
    if not 0 <= offset <= offset + length <= size:
        raise CorruptArchiveError(f"the index points outside {name}")
    entry = {
        "url": fields.get("url"),
        "timestamp": timestamp,
        "mime": fields.get("mime"),
    }
    return entry | {"offset": start + offset, "length": length}


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a multi-member gzip stream. Compressed indexes have one member per block of lines."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_ranges(batches: Batches) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for package, package_rows in groupby(rows, itemgetter(0)):
        with _open_package(package) as file:
            for _, read_group in groupby(
                package_rows, lambda row: row[1] // _READ_BYTES
            ):
                ranges = [(offset, offset + length) for _, offset, length in read_group]
                base_offset = ranges[0][0]
                content = zip_ranges.read_range(
                    file, base_offset, max(end for _, end in ranges) - base_offset
                )
                records = [
                    _parse_record_row(content[start - base_offset : end - base_offset])
                    for start, end in ranges
                ]
                yield {
                    name: [record[name] for record in records] for name in records[0]
                }


def _parse_record_row(content: bytes) -> dict:
    headers, payload = parse_record(content)
    page_id = headers.get(PAGE_ID_HEADER.lower(), "")
    is_revisit = headers.get("warc-type") == "revisit"
    return {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_id": headers.get("warc-refers-to"),
        "date": headers.get("warc-date"),
        "payload": None if is_revisit else payload,
        "payload_digest": None if is_revisit else sha1_base32(payload),
    }
