import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sensorframe.llm import zip_ranges
from sensorframe.llm.warc_reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from sensorframe.llm.warc_records import format_record, parse_record
from sensorframe.llm.warc_writer import write_packages
from tests.helpers import create_df
from tests.llm.corpora import sort_rows, generate_text, collect_sorted_tuples

# Synthetic pages, some of which contain text that mimics WARC headers and ZIP signatures.
PAGES = [
    (1, "https://a.example/one", "<p>same é</p>"),
    (9, "https://b.example/two", "<p>same é</p>"),
    (9, "https://b.example/two", "<p>same é</p>"),
    (None, "https://c.example/", "<p>same é</p>"),
    (2, None, None),
    (3, "", ""),
    (
        -4,
        "https://d.example/ü x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06",
    ),
    (5, "https://e.example/long", generate_text(1, 200_000)),
    (None, "https://f.example/", "nameless"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives") / "with space")
    pages_df = create_df(
        spark, PAGES, "page_id long, url string, html string"
    ).withColumn("payload", lit("extra"))
    write_packages(pages_df.repartition(3), folder, package_bytes=600)
    Path(folder, "packages", "lost-attempt.wacz").write_bytes(b"cut short")
    return folder


def test_pages_round_trip(spark, folder):
    records_df = resolve_revisits(
        read_records(read_index(list_packages(spark, folder)))
    )
    refers_to = [9, None, 9, 9, 3, None, None, None, None]
    expected = [
        (
            page_id,
            (html or "").encode(),
            "response" if target is None else "revisit",
            target,
        )
        for (page_id, _, html), target in zip(PAGES, refers_to, strict=True)
    ]
    assert collect_sorted_tuples(
        records_df, "page_id", "payload", "record_type", "refers_to"
    ) == sort_rows(expected)


def test_filtered_index_reads_only_matching_records(spark, folder):
    filtered_index_df = read_index(list_packages(spark, folder)).filter(
        "url = 'https://f.example/'"
    )
    assert collect_sorted_tuples(read_records(filtered_index_df), "payload") == [
        (b"nameless",)
    ]


def test_packages_are_readable_by_standard_tools(spark, folder):
    packages = list_packages(spark, folder).collect()
    assert len(packages) > 2
    for path, n_records in packages:
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            assert package.testzip() is None
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC-Record-ID"
                )
                == n_records
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                content = package.read(resource["path"])
                assert (resource["bytes"], resource["hash"][7:]) == (
                    len(content),
                    hashlib.sha256(content).hexdigest(),
                )


def build_third_party_archive(compression: int = zipfile.ZIP_STORED) -> bytes:
    """Build a WACZ with one plain and one gzipped WARC, a multi-member gzip index and a comment mimicking an EOCD record."""
    buffer = io.BytesIO()
    index_lines = [b'!meta 0 {"format": "cdxj-gzip-1.0"}\n']
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + b"\x00" * 30
        for name in ("é.warc", "b.warc.gz"):
            record = format_record(
                {"WARC-Type": "resource", "WARC-Target-URI": name}, name.encode(), 1
            )
            record = record if name.endswith(".gz") else gzip.decompress(record)
            package.writestr(f"archive/{name}", b"skipped" + record, compression)
            fields = {
                "url": name,
                "filename": name,
                "offset": "7",
                "length": str(len(record)),
            }
            index_lines.append(f"key 2024 {json.dumps(fields)}\n".encode())
        package.writestr(
            "indexes/index.cdx.gz", b"".join(map(gzip.compress, index_lines))
        )
    return buffer.getvalue()


def test_reads_third_party_zip_and_zip64_packages(spark, tmp_path, monkeypatch):
    (tmp_path / "plain.wacz").write_bytes(build_third_party_archive())
    with monkeypatch.context() as patch:
        patch.setattr(zipfile, "ZIP64_LIMIT", 10)
        (tmp_path / "wide.wacz").write_bytes(build_third_party_archive())
    assert b"PK\x06\x06" in (tmp_path / "wide.wacz").read_bytes()
    paths_df = create_df(
        spark,
        [(None,), *[(str(path),) for path in tmp_path.iterdir()]],
        "package string",
    )
    expected = [(name, name.encode(), None) for name in ("é.warc", "b.warc.gz")] * 2
    assert collect_sorted_tuples(
        read_records(read_index(paths_df)), "url", "payload", "page_id"
    ) == sort_rows(expected)


def test_package_without_range_read_support_raises_error_with_filename(spark, tmp_path):
    (tmp_path / "deflated.wacz").write_bytes(
        build_third_party_archive(zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(Exception, match="deflated.wacz: .* not among the stored"):
        read_index(
            create_df(spark, [(str(tmp_path / "deflated.wacz"),)], "package string")
        ).count()


def test_detects_corrupt_archives_and_records():
    for corrupt_bytes in (
        b"",
        build_third_party_archive()[:-40],
        build_third_party_archive()[50:],
    ):
        with pytest.raises(zip_ranges.CorruptArchiveError):
            zip_ranges.list_members(pa.BufferReader(corrupt_bytes))
    with pytest.raises(zip_ranges.CorruptArchiveError):
        parse_record(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
