"""Write web pages as ZIP-packaged web archives (WACZ) with deduplicated payloads."""

import base64
import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, lit, sha1, sha2, struct

from sensorframe.llm.arrays import CHUNK_BYTES, byte_lengths, slice_by_size
from sensorframe.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    resolve_filesystem,
    eager_shuffle_cleanup,
    stored,
)
from sensorframe.llm.warc_reader import PAGE_ID_HEADER, list_packages
from sensorframe.llm.warc_records import format_record
from sensorframe.sources.files import qualify_path
from sensorframe.sources.scratch import scratch_scope

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    package_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``folder`` and return ``list_packages`` for it.

    Among pages with the same payload, the one with the highest ``page_id`` (nulls last) is written as a response. The
    rest, including exact duplicates of that row, are written as revisits of it. A null ``html`` becomes an empty
    payload, a null or empty ``url`` becomes ``about:blank``, and other columns are ignored. Empty input produces no
    packages.

    Each task attempt writes its own files, and only files from successful attempts are added to the manifest.
    """
    spark = pages_df.sparkSession
    folder = qualify_path(pages_df.sparkSession, folder)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest that the format records is vulnerable to collision attacks.
    hashed_df = pages_df.select(
        sha2(payload, 256).alias("content"),
        page.alias("page"),
        payload.alias("payload"),
    )

    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        metadata_cols = [
            sha1("payload").alias("sha1"),
            F.length("payload").alias("size"),
        ]
        captures_df = stored(
            hashed_df.select("content", "page", *metadata_cols), "captures"
        )
        originals_df = stored(
            captures_df.groupBy("content", "sha1", "size").agg(
                F.max("page").alias("page")
            ),
            "originals",
        )
        duplicates_df = stored(
            captures_df.exceptAll(originals_df.select(*captures_df.columns)), "repeats"
        )
        revisits_df = duplicates_df.join(
            originals_df.select("content", col("page").alias("original")), "content"
        )
        responses_df = hashed_df.groupBy("content").agg(
            F.max("page").alias("page"), any_value("payload").alias("payload")
        )
        records = responses_df.select("*", *metadata_cols).unionByName(
            revisits_df, allowMissingColumns=True
        )

        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        write_fn = partial(
            _write_partition,
            folder=folder,
            moment=capture_time,
            package_bytes=package_bytes,
            level=level,
        )
        map_batches(records, write_fn, "name string, n_records long").write.parquet(
            f"{folder}/manifest"
        )
    return list_packages(spark, folder)


def _write_partition(
    batches: Batches, folder: str, moment: datetime, package_bytes: int, level: int
) -> Iterator[Columns]:
    fs, path = resolve_filesystem(f"{folder}/packages")
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    chunks = (
        batch[span]
        for batch in batches
        for span in slice_by_size(byte_lengths(batch["payload"]), CHUNK_BYTES)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())

    def serialize_records(first_row: dict, index_lines: list[str]) -> Iterator[bytes]:
        offset = 0
        for row in chain([first_row], rows):
            headers = _build_warc_headers(row, folder, date)
            record = format_record(
                headers,
                _HTTP_HEADER_TEMPLATE % row["size"] + (row["payload"] or b""),
                level,
            )
            index_lines.append(
                _format_cdxj_line(headers, timestamp, offset, len(record))
            )
            yield record
            if (offset := offset + len(record)) >= package_bytes:
                return

    for first_row in rows:
        name, index_lines = f"{uuid.uuid4().hex}.wacz", []
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}") as stream, zipfile.ZipFile(
            stream, "w"
        ) as package:
            resources = [
                _add_member(
                    package,
                    "archive/data.warc.gz",
                    serialize_records(first_row, index_lines),
                    zipfile.ZIP_STORED,
                )
            ]
            sorted_lines = (line.encode() for line in sorted(index_lines))
            resources.append(
                _add_member(
                    package, "indexes/index.cdxj", sorted_lines, zipfile.ZIP_DEFLATED
                )
            )
            descriptor = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "created": date,
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(descriptor))
        yield {"name": [name], "n_records": [len(index_lines)]}


def _add_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes], compression: int
) -> dict:
    """Stream a member into the package, and describe it for ``datapackage.json``."""
    info = zipfile.ZipInfo(path)
    digest = hashlib.sha256()
    info.compress_type = compression
    with package.open(info, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": info.file_size,
    }


def _build_warc_headers(row: dict, folder: str, date: str) -> dict[str, object]:
    # A revisit and its response are written by different tasks, so both derive the response ID from the content hash.
    response_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, folder + '#' + row['content']).urn}>"
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": response_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(row["page"]["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        PAGE_ID_HEADER: row["page"]["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if row["original"] is None:
        return headers
    return headers | {
        "WARC-Type": "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": response_id,
        "WARC-Refers-To-Target-URI": _escape_target_uri(row["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that the URL is safe to use in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _format_cdxj_line(
    headers: dict[str, object], timestamp: str, offset: int, length: int
) -> str:
    """Format a CDXJ index line. The SURT-style key reverses the host labels so that a domain's pages sort together."""
    url = headers["WARC-Target-URI"]
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    fields = {
        "url": url,
        "mime": "warc/revisit" if headers["WARC-Type"] == "revisit" else "text/html",
        "status": 200,
        "digest": headers["WARC-Payload-Digest"],
        "offset": offset,
        "length": length,
        "filename": "data.warc.gz",
    }
    return f"{','.join(reversed(host.split('.')))})/{path} {timestamp} {json.dumps(fields)}\n"
