"""Range-partition records into shards of near-equal size using sampled splitters.

Splitters are the quantiles of a size-weighted sample of the keys. They divide the key space into ranges, whose exact
loads (total record size) are then measured. Oversized ranges are resampled and split again. A shard consists of
consecutive ranges. Only splitters and loads are collected to the driver, and no task handles more than a range,
regardless of shard size.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorframe.functions.columns import ColumnOrName, to_column
from sensorframe.llm.documents import expand_struct, row_to_struct
from sensorframe.llm.runtime import ship_library, stored
from sensorframe.operators.skew import number_duplicates
from sensorframe.sources.tables import create_local_df

# Maximum number of splits per range in one sampling pass, and the number of samples drawn per split.
_MAX_SPLITS = 256
_SAMPLES_PER_SPLIT = 16
# Bounds the size of the broadcast splitters and shard assignments. On larger inputs the ranges grow instead.
_MAX_FULL_RANGES = 250_000


class _KeyRange(NamedTuple):
    number: int
    n_rows: int
    load: int


def assign_shards(
    records: DataFrame,
    n_shards: int,
    size: ColumnOrName,
    key: ColumnOrName | None = None,
    tolerance: float = 0.005,
    range_load: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Assign each record a ``shard`` and a contiguous ``slot`` within it, both zero-based and ordered by ``key``.

    ``key`` is an integer, string, binary or date column; nulls sort first. If omitted, records are shuffled by content
    hash. The same hash breaks ties within a key, so hot keys and duplicate rows can span several shards, and the
    result is independent of input partitioning. A ``size`` that is null or below 1 is treated as 1.

    A shard's load deviates from the mean by at most ``tolerance`` times the mean or the size of the largest record,
    whichever is greater, so some shards may be empty when records are few or very large. Existing ``shard`` and
    ``slot`` columns are replaced; all others are preserved. ``range_load`` caps the load that one task assigns slots to.
    """
    weight = greatest(to_column(size).cast("long"), lit(1)).alias("weight")
    keyed_df = records.select(
        row_to_struct(records).alias("record"),
        weight,
        to_column(lit(0) if key is None else key),
    )
    numbered_df = number_duplicates(keyed_df.toDF("record", "weight", "key"), "copy")
    sort_key = struct(
        col("key").isNotNull().alias("known"),
        "key",
        xxhash64("record").alias("lot"),
        "copy",
    )
    weighted_df = stored(
        numbered_df.select("record", "weight", sort_key.alias("position")), "records"
    )

    splitters: list[tuple] = []
    for seed in count():
        ranged_df = _with_range_id(weighted_df, splitters)
        ranges = sorted(
            _KeyRange(*row)
            for row in ranged_df.groupBy("range")
            .agg(F.count("*"), F.sum("weight"))
            .collect()
        )
        if not (
            oversized := list(
                _find_oversized_ranges(ranges, n_shards, tolerance, range_load)
            )
        ):
            break
        splitters = sorted({*splitters, *_sample_splitters(ranged_df, oversized, seed)})

    schema = StructType.fromDDL("range int, shard int, first_slot long")
    assigned_df = ranged_df.join(
        broadcast(
            create_local_df(
                records.sparkSession, _assign_ranges_to_shards(ranges, n_shards), schema
            )
        ),
        "range",
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("range").orderBy("position"))
        - 1
    )
    return expand_struct(assigned_df, "record", {"shard": col("shard"), "slot": slot})


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(folder, partitionBy="shard")


def _with_range_id(df: DataFrame, splitters: list[tuple]) -> DataFrame:
    """Add a ``range`` column with each row's range ID. Each splitter is the inclusive lower bound of its range."""
    if not splitters:
        return df.withColumn("range", lit(0))
    ship_library(df.sparkSession)
    splitters_bc = df.sparkSession.sparkContext.broadcast(splitters)

    def find_range_ids(sort_keys: pa.Array) -> pa.Array:
        fields = (field.to_pylist() for field in sort_keys.flatten())
        return pa.array(
            [
                bisect_right(splitters_bc.value, key)
                for key in zip(*fields, strict=True)
            ],
            pa.int32(),
        )

    # Mark the UDF nondeterministic so that the null check on the join key does not evaluate it a second time.
    return df.withColumn(
        "range", arrow_udf(find_range_ids, "int").asNondeterministic()("position")
    )


def _find_oversized_ranges(
    ranges: list[_KeyRange], n_shards: int, tolerance: float, range_load: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (range ID, load, split count) for each range too large for one task or for the rest of its shard."""
    total_load = sum(load for _, _, load in ranges)
    cumulative_load = 0
    range_load = max(range_load, total_load // _MAX_FULL_RANGES)
    for range_id, n_rows, load in ranges:
        crosses_shards = (
            cumulative_load * n_shards // total_load
            != ((cumulative_load + load) * n_shards - 1) // total_load
        )
        max_load = (
            max(1, min(range_load, tolerance * total_load / n_shards))
            if crosses_shards
            else range_load
        )
        if load > max_load and n_rows > 1:
            yield range_id, load, min(_MAX_SPLITS, math.ceil(2 * load / max_load))
        cumulative_load += load


def _sample_splitters(
    ranged_df: DataFrame, oversized: list[tuple[int, int, int]], seed: int
) -> Iterator[tuple]:
    """Take a size-weighted sample of each oversized range and yield its quantiles as new splitters."""
    oversized_df = create_local_df(
        ranged_df.sparkSession,
        oversized,
        StructType.fromDDL("range int, load long, n_parts int"),
    )
    sample_interval = col("load") / (col("n_parts") * _SAMPLES_PER_SPLIT)
    uniform = xxhash64(lit(seed), "position") / 2.0**64 + 0.5
    sample_df = ranged_df.join(broadcast(oversized_df), "range").filter(
        uniform * sample_interval <= col("weight")
    )

    # Inverse probability weighting: a small sampled record also represents unsampled ones, a large one only itself.
    sample_weight = greatest("weight", sample_interval)
    window = Window.partitionBy("range")
    sample_df = sample_df.withColumn(
        "parts", sample_weight * col("n_parts") / F.sum(sample_weight).over(window)
    )
    sample_df = sample_df.withColumn(
        "reached", F.sum("parts").over(window.orderBy("position"))
    )
    for sort_key, parts in (
        sample_df.filter("floor(reached) > floor(reached - parts)")
        .select("position", "parts")
        .collect()
    ):
        yield tuple(sort_key)
        if parts >= 1:
            yield *sort_key[:-1], sort_key[-1] + 1


def _assign_ranges_to_shards(
    ranges: list[_KeyRange], n_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Assign each range to the shard that contains its midpoint, yielding (range ID, shard, first slot)."""
    total_load = sum(load for _, _, load in ranges)
    cumulative_load = 0
    shard_row_counts = [0] * n_shards
    for range_id, n_rows, load in ranges:
        shard_id = (2 * cumulative_load + load) * n_shards // (2 * total_load)
        yield range_id, shard_id, shard_row_counts[shard_id]
        shard_row_counts[shard_id] += n_rows
        cumulative_load += load
