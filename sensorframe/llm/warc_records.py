"""Serialize and parse individual WARC 1.1 records."""

import base64
import gzip
import hashlib
from collections.abc import Mapping
from typing import NamedTuple

from sensorframe.llm.zip_ranges import CorruptArchiveError

GZIP_MAGIC = b"\x1f\x8b"
_HEADER_TERMINATOR = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed record: WARC headers with lowercase names, and the payload without any HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def sha1_base32(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Headers set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        b"".join([header_bytes, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        level,
        mtime=0,
    )


def parse_record(content: bytes) -> WarcRecord:
    """Parse a single record, decompressing it first if it is gzipped."""
    content = gzip.decompress(content) if content.startswith(GZIP_MAGIC) else content
    header_bytes, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError("not a whole WARC record")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return WarcRecord(
        headers, block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    )
