"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash key select a directory slot, which points to a bucket: a set of Parquet files holding
the texts of one key range. A bucket that would overflow is split on the next bit, and the directory doubles when a
bucket's local depth would exceed the global depth. Adding documents rewrites only the buckets that split.

Equality never relies on hashes alone. The task for each key range chains texts by key and compares their bytes.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from sensorframe.llm.arrays import iter_text_chunks
from sensorframe.llm.documents import text_hash, select_text_columns
from sensorframe.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    resolve_filesystem,
    eager_shuffle_cleanup,
    stored,
    materialize_with_cleanup,
)
from sensorframe.session import get_shuffle_partitions
from sensorframe.sources import files
from sensorframe.sources.scratch import create_scratch_dir
from sensorframe.sources.tables import empty_table

# ASCII whitespace (space, and tab through carriage return), which is ignored when comparing texts.
WHITESPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
BUCKET_BYTES = 16 * 1024 * 1024

_INITIAL_DEPTH = 3
# Caps the broadcast directory at four million slots. At this depth, buckets grow instead of splitting.
_MAX_DEPTH = 22
_KEY_BITS = 63
# Splitting cannot separate duplicates of one text, so a hot key is salted across overflow files in its bucket.
# A hot key must account for at least 1 / _HOT_SHARE of the rows, which bounds the number of hot keys.
_HOT_SHARE, _FEWEST_HOT_ROWS = 1000, 100

_MEMBER_TYPE = "struct<n_chars: long, doc_id: long, text_key: long>"
_ENTRY_SCHEMA = f"key long, size long, body binary, n_members long, best {_MEMBER_TYPE}, members array<{_MEMBER_TYPE}>"
_STORED_ENTRY_SCHEMA = f"{_ENTRY_SCHEMA}, entry long, generation string, bucket long"
_DECISION_SCHEMA = "generation string, entry long, keep_id long, group_size long, holds_keeper boolean, text_sha256 string"


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Run ``HashIndex.resolve`` on ``docs`` alone, using a temporary index that is deleted afterwards."""

    def build_and_resolve() -> DataFrame:
        index = HashIndex(
            docs.sparkSession,
            create_scratch_dir(docs.sparkSession, "index"),
            bucket_bytes,
        )
        index.add(docs)
        return index.resolve()

    return materialize_with_cleanup(
        docs.sparkSession, "exact-duplicates", build_and_resolve
    )


@dataclass(frozen=True)
class BucketDirectory:
    """Hash directory holding each slot's local depth: the number of leading bits shared by its bucket's keys."""

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits that select a slot."""
        return len(self.local_depths).bit_length() - 1

    def buckets(self) -> np.ndarray:
        """Return each slot's bucket id, encoded as a 1 bit followed by the bucket's key prefix."""
        return (np.arange(1 << self.depth) + (1 << self.depth)) >> (
            self.depth - self.local_depths
        )

    def split_overfull(self, loads: np.ndarray, capacity: int) -> BucketDirectory:
        """Split buckets until each fits ``capacity`` or covers just one of the equal-width key ranges in ``loads``."""
        histogram_depth = len(loads).bit_length() - 1
        cumulative_loads = np.append(0, np.cumsum(loads))
        directory = self
        while True:
            remaining_bits = histogram_depth - directory.local_depths
            starts = (directory.buckets() << remaining_bits) - len(loads)
            overfull = (
                cumulative_loads[starts + (1 << remaining_bits)]
                - cumulative_loads[starts]
                > capacity
            ) & (remaining_bits > 0)
            if not overfull.any():
                return directory
            depths = directory.local_depths + overfull
            directory = BucketDirectory(
                np.repeat(depths, 2) if depths.max() > directory.depth else depths
            )


class HashIndex:
    """Persistent index in ``folder``, which must be accessible to every executor. Resumes from any earlier runs.

    ``key_bits`` sets the hash key length of a new index; shorter keys only make the collision chains longer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = _KEY_BITS,
    ):
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._bucket_bytes = bucket_bytes
        state = {
            "key_bits": key_bits,
            "generations": [],
            "local_depths": [_INITIAL_DEPTH] * (1 << _INITIAL_DEPTH),
        }
        if versions := files.list_names(spark, f"{folder}/directory"):
            state = files.read_json(spark, f"{folder}/directory/{versions[-1]}")
        self._key_bits = state["key_bits"]
        self._generations = state["generations"]
        self.directory = BucketDirectory(np.array(state["local_depths"]))

    def add(self, docs: DataFrame) -> None:
        """Add all rows of ``docs`` atomically. They become visible only once the new directory is committed."""
        texts = select_text_columns(docs, text_key=text_hash())
        combine_fn = partial(_combine_entries, key_bits=self._key_bits)
        sizes = map_batches(texts, combine_fn, "key long, size long, n_members long")
        loads, hot_keys = self._measure(
            sizes.union(self._entries().select(*sizes.columns))
        )
        directory = self.directory.split_overfull(loads, self._bucket_bytes)

        split_buckets = np.setdiff1d(self.directory.buckets(), directory.buckets())
        new_entries = map_batches(texts, combine_fn, _ENTRY_SCHEMA)
        entries = new_entries.unionByName(
            self._entries(split_buckets).select(*new_entries.columns)
        )
        entries = entries.withColumn(
            "overflow", when(col("key").isin(hot_keys), spark_partition_id())
        )
        slots = self._table(
            slot=np.arange(1 << directory.depth), bucket=directory.buckets()
        )
        bucketed = entries.withColumn("slot", _key_prefix(directory.depth)).join(
            broadcast(slots), "slot"
        )

        n_partitions = max(
            get_shuffle_partitions(self._spark),
            len(np.unique(directory.buckets())) // 4,
        )
        partitioned = bucketed.repartition(n_partitions, "bucket", "overflow").drop(
            "slot", "overflow"
        )
        generations = [*self._generations, f"g{uuid.uuid4().hex}"]
        with eager_shuffle_cleanup(self._spark):
            partitioned.withColumn(
                "entry", monotonically_increasing_id()
            ).write.parquet(
                f"{self._folder}/generation={generations[-1]}", partitionBy="bucket"
            )
        depths = directory.local_depths.tolist()
        state = {
            "key_bits": self._key_bits,
            "generations": generations,
            "local_depths": depths,
        }
        files.write_json_atomic(
            self._spark, f"{self._folder}/directory/{len(generations):08d}.json", state
        )
        self._generations, self.directory = generations, directory

    def resolve(self) -> DataFrame:
        """Return a deduplication decision for every row ever added, identifying the survivor of its duplicate group.

        Texts are duplicates if they are identical after removing ``WHITESPACE_BYTES``; null is treated as empty. The
        survivor is the text with the most code points, with ties broken by lowest ``doc_id``, nulls last. The columns are
        ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalized text) and ``text_key``.
        Repeated rows count as duplicates, and exactly one row per group is ``kept``. Other input columns are ignored.
        """
        buckets, first_slots = np.unique(self.directory.buckets(), return_index=True)
        n_partitions = max(
            min(get_shuffle_partitions(self._spark), len(buckets)), len(buckets) // 8
        )
        ranges = self._table(slot=first_slots, bucket=buckets).repartitionByRange(
            n_partitions, "slot"
        )
        resolve_fn = partial(
            _resolve_buckets, folder=self._folder, generations=self._generations
        )
        decisions = stored(
            map_batches(ranges, resolve_fn, _DECISION_SCHEMA), "verdicts"
        )
        entries = (
            self._entries()
            .select("generation", "entry", "members")
            .join(decisions, ["generation", "entry"])
        )
        return entries.select(
            "*", posexplode("members").alias("place", "member")
        ).select(
            "member.doc_id",
            "keep_id",
            "group_size",
            (col("holds_keeper") & (col("place") == 0)).alias("kept"),
            "text_sha256",
            "member.text_key",
        )

    def _entries(self, buckets: np.ndarray | None = None) -> DataFrame:
        """Read the entries of ``buckets``, defaulting to all buckets in the current directory."""
        buckets = np.unique(self.directory.buckets()) if buckets is None else buckets
        if not self._generations or not len(buckets):
            return empty_table(self._spark, StructType.fromDDL(_STORED_ENTRY_SCHEMA))
        reader = self._spark.read.schema(_STORED_ENTRY_SCHEMA).option(
            "basePath", self._folder
        )
        entries = reader.parquet(
            *[f"{self._folder}/generation={name}" for name in self._generations]
        )
        return entries.join(
            broadcast(self._table(bucket=buckets)), "bucket", "left_semi"
        )

    def _measure(self, sizes: DataFrame) -> tuple[np.ndarray, list[int]]:
        """Return the bytes of distinct text per equal-width key range (a fraction of a bucket), and the hot keys."""
        sizes = stored(
            sizes.groupBy("key", "size").agg(F.sum("n_members").alias("n_rows")),
            "sizes",
        )
        n_bytes, n_rows = (
            total or 0 for total in sizes.agg(F.sum("size"), F.sum("n_rows")).first()
        )
        hot_key_rows = (
            sizes.filter(col("n_rows") > max(_FEWEST_HOT_ROWS, n_rows // _HOT_SHARE))
            .select("key")
            .collect()
        )
        n_buckets = n_bytes / self._bucket_bytes
        histogram_depth = max(
            self.directory.depth, min(math.ceil(n_buckets).bit_length() + 3, _MAX_DEPTH)
        )
        ranges = (
            sizes.groupBy(_key_prefix(histogram_depth).alias("range"))
            .agg(F.sum("size").alias("load"))
            .toArrow()
        )
        loads = np.zeros(1 << histogram_depth, np.int64)
        loads[ranges["range"].to_numpy()] = ranges["load"].to_numpy()
        return loads, [row.key for row in hot_key_rows]

    def _table(self, **columns: np.ndarray) -> DataFrame:
        return self._spark.createDataFrame(pa.table(columns))


def _key_prefix(depth: int) -> Column:
    return shiftright("key", _KEY_BITS - depth)


def _survivor_sort_key(member: dict) -> tuple:
    """Return a sort key that orders the survivor of a duplicate group first."""
    return (
        -member["n_chars"],
        member["doc_id"] is None,
        member["doc_id"],
        member["text_key"],
    )


def _combine_entries(batches: Batches, key_bits: int) -> Iterator[Columns]:
    """Emit one entry per distinct text in each chunk, combining duplicates map-side before the shuffle."""
    for chunk in iter_text_chunks(batches, BUCKET_BYTES // 2):
        groups: dict[bytes, list[dict]] = {}
        for doc_id, text, text_key in zip(*chunk.to_pydict().values(), strict=True):
            member = {"n_chars": len(text), "doc_id": doc_id, "text_key": text_key}
            groups.setdefault(
                text.encode().translate(None, WHITESPACE_BYTES), []
            ).append(member)
        members = [sorted(group, key=_survivor_sort_key) for group in groups.values()]
        yield {
            "key": [
                xxhash.xxh3_64_intdigest(body)
                >> (64 - key_bits)
                << (_KEY_BITS - key_bits)
                for body in groups
            ],
            "size": [len(body) for body in groups],
            "body": list(groups),
            "n_members": [len(group) for group in members],
            "best": [group[0] for group in members],
            "members": members,
        }


@dataclass(slots=True)
class _DuplicateGroup:
    """One distinct text in a collision chain, with its current survivor entry."""

    body: bytes
    best: dict
    best_entry: tuple[str, int]
    size: int = 0
    sha256: str = field(init=False)

    def __post_init__(self) -> None:
        self.sha256 = hashlib.sha256(self.body).hexdigest()


def _resolve_buckets(
    batches: Batches, folder: str, generations: list[str]
) -> Iterator[Columns]:
    for bucket in (
        bucket for batch in batches for bucket in batch["bucket"].to_pylist()
    ):
        chains: dict[int, list[_DuplicateGroup]] = {}
        pages = [
            (
                generation,
                page["entry"].to_numpy().copy(),
                [_add_to_chain(chains, generation, row) for row in page.to_pylist()],
            )
            for generation in generations
            for page in _read_bucket_pages(
                f"{folder}/generation={generation}/bucket={bucket}"
            )
        ]
        for generation, entry_ids, groups in pages:
            yield {
                "generation": [generation] * len(groups),
                "entry": entry_ids,
                "keep_id": [group.best["doc_id"] for group in groups],
                "group_size": [group.size for group in groups],
                "holds_keeper": [
                    g.best_entry == (generation, entry_id)
                    for g, entry_id in zip(groups, entry_ids, strict=True)
                ],
                "text_sha256": [group.sha256 for group in groups],
            }


def _add_to_chain(
    chains: dict[int, list[_DuplicateGroup]], generation: str, entry: dict
) -> _DuplicateGroup:
    """Add an entry to the group with identical bytes in its key's collision chain, creating the group if needed."""
    chain = chains.setdefault(entry["key"], [])
    entry_ref = (generation, entry["entry"])
    group = next((group for group in chain if group.body == entry["body"]), None)
    if group is None:
        chain.append(group := _DuplicateGroup(entry["body"], entry["best"], entry_ref))
    elif (_survivor_sort_key(entry["best"]), entry_ref) < (
        _survivor_sort_key(group.best),
        group.best_entry,
    ):
        group.best, group.best_entry = entry["best"], entry_ref
    group.size += entry["n_members"]
    return group


def _read_bucket_pages(uri: str) -> Batches:
    """Read a bucket's entries, skipping the ``members`` column, which is large for heavily duplicated texts."""
    filesystem, folder = resolve_filesystem(uri)
    for info in filesystem.get_file_info(FileSelector(folder, allow_not_found=True)):
        if info.base_name.endswith(".parquet"):
            with pq.ParquetFile(info.path, filesystem=filesystem) as parquet_file:
                columns = ["key", "body", "n_members", "best", "entry"]
                yield from parquet_file.iter_batches(
                    256, columns=columns, use_threads=False
                )
