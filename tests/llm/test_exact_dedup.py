import hashlib
import re
from collections import defaultdict

import numpy as np

from sensorframe.llm.exact_dedup import (
    BucketDirectory,
    HashIndex,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups, result = defaultdict(list), []
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        ids, digest = [member[2] for member in sorted(members)], hashlib.sha256(
            normalized_text.encode()
        ).hexdigest()
        result += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return sort_rows(result)


def test_deduplicates_edge_case_rows_and_hot_key(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + i, "much copied" + " " * (i % 3)) for i in range(400)
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(create_documents_df(spark, rows)), *COLUMNS
    ) == reference_duplicate_groups(rows)


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    rows = [(i, generate_text(i % 90, 12)) for i in range(200)]
    index = HashIndex(spark, str(tmp_path / "with space"), bucket_bytes=500, key_bits=2)
    index.add(create_documents_df(spark, rows))
    assert collect_sorted_tuples(
        index.resolve(), *COLUMNS
    ) == reference_duplicate_groups(rows)


def test_reopened_index_grows_and_ignores_uncommitted_generation(spark, tmp_path):
    first_batch = [(i, generate_text(i, 20)) for i in range(40)]
    second_batch = [
        (1000 + i, generate_text(i, 20) + " " * (i % 2)) for i in range(20, 200)
    ]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=1500)
    index.add(create_documents_df(spark, first_batch))
    (tmp_path / "generation=unfinished" / "bucket=8").mkdir(parents=True)
    (tmp_path / "generation=unfinished" / "bucket=8" / "part.parquet").write_bytes(
        b"cut short"
    )

    reopened = HashIndex(spark, str(tmp_path), bucket_bytes=1500)
    reopened.add(create_documents_df(spark, second_batch))
    assert reopened.directory.depth > index.directory.depth
    assert collect_sorted_tuples(
        reopened.resolve(), *COLUMNS
    ) == reference_duplicate_groups(first_batch + second_batch)


def test_directory_splits_only_overfull_buckets_and_doubles_as_needed():
    loads = np.array([6, 6, 1, 1, 2, 2, 2, 2])
    directory = BucketDirectory(np.array([1, 1])).split_overfull(loads, capacity=10)
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets().tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]
    assert directory.split_overfull(loads, capacity=7).local_depths.tolist() == [
        3,
        3,
        2,
        2,
        2,
        2,
        2,
        2,
    ]
