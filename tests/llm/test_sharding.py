import random
from itertools import groupby

import pyarrow.parquet as pq

from sensorframe.llm.sharding import assign_shards, write_shards
from tests.helpers import create_df
from tests.llm.corpora import sort_rows, collect_sorted_tuples

COLUMNS = "key string, weight long, slot string"


def assert_balanced(assignments: list[tuple], n_shards: int) -> None:
    """Assert that the ``(shard, slot, size)`` assignments have contiguous slots and balanced shard loads."""
    sizes = [max(size or 1, 1) for *_, size in assignments]
    loads = [0] * n_shards
    for shard_id, shard_rows in groupby(
        sorted(assignments, key=lambda row: row[:2]), lambda row: row[0]
    ):
        shard_rows = list(shard_rows)
        assert [slot for _, slot, _ in shard_rows] == list(range(len(shard_rows)))
        loads[shard_id] = sum(max(size or 1, 1) for *_, size in shard_rows)
    mean_load = sum(sizes) / n_shards
    assert max(abs(load - mean_load) for load in loads) <= max(
        0.005 * mean_load, *sizes
    )


def test_hot_key_and_duplicate_rows_are_balanced_in_key_order(spark):
    rng = random.Random(1)
    rows = [
        (f"k{rng.randrange(500):03d}é", rng.randint(1, 60), "old") for _ in range(2000)
    ]
    rows += [("k250", rng.randint(1, 60), "old") for _ in range(2000)] + [
        ("same", 30, "old")
    ] * 2000
    rows += [(None, 5, None), (None, None, None), ("", 0, None), ("😀", -3, None)]
    sharded_df = assign_shards(
        create_df(spark, rows, COLUMNS), 12, "weight", "key", range_load=900
    )
    assignments = sorted(
        collect_sorted_tuples(sharded_df, "shard", "slot", "weight", "key")
    )
    assert sort_rows((key, size) for *_, size, key in assignments) == sort_rows(
        row[:2] for row in rows
    )
    assert_balanced([row[:3] for row in assignments], 12)
    keys = [(key is not None, key) for *_, key in assignments]
    assert keys == sorted(keys)


def test_sharding_with_oversized_records_is_independent_of_partitioning(spark):
    rows = [(str(i), 10**9 if i % 97 == 0 else i + 1, None) for i in range(300)]
    records_df = create_df(spark, rows, COLUMNS)
    single_partition, multi_partition = (
        collect_sorted_tuples(
            assign_shards(records_df.repartition(n), 40, "weight"),
            "shard",
            "slot",
            "weight",
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert_balanced(single_partition, 40)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(1, 200), 3, "id"), str(tmp_path / "shards"))
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    slots_by_shard = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        for shard_dir in shard_dirs
    ]
    assert (
        len(slots_by_shard) == 3
        and sum(map(len, slots_by_shard)) == 199
        and all(slots == list(range(len(slots))) for slots in slots_by_shard)
    )
