"""Cache samples as blocks of arrays for iterative training.

A cached DataFrame would be converted row by row on every pass. Blocks are converted once and passed to tasks as is.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

# Maximum number of partial sums combined at one node of the tree reduction.
_FAN_IN = 64


def build_blocks(
    df: DataFrame,
    to_block: Callable[[pa.RecordBatch], dict],
    n_partitions: int | None = None,
) -> RDD:
    """Convert each Arrow batch with ``to_block``, then repartition the blocks if ``n_partitions`` is set."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (pickle.dumps(to_block(batch)) for batch in batches if len(batch)):
            # Use zstd: the default shuffle codec compresses repeated sequences, but not low-cardinality bytes.
            payload = (
                pa.compress(block, "zstd", asbytes=True) if n_partitions else block
            )
            yield pa.record_batch({"block": [payload], "size": [len(block)]})

    blocks_df = df.mapInArrow(serialize_blocks, "block binary, size long")
    if not n_partitions:
        return blocks_df.rdd.map(lambda row: pickle.loads(row.block))
    return blocks_df.repartition(n_partitions).rdd.map(
        lambda row: pickle.loads(pa.decompress(*row, codec="zstd"))
    )


def cache_blocks(blocks: RDD) -> RDD:
    """Cache ``blocks`` uncompressed. Lost blocks are recomputed from lineage."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


@contextmanager
def cached_blocks(blocks: RDD) -> Iterator[RDD]:
    """Cache ``blocks`` within the context, then unpersist them and remove their upstream shuffle files."""
    try:
        yield cache_blocks(blocks)
    finally:
        blocks.unpersist()
        blocks.cleanShuffleDependencies(blocking=True)


def tree_sum(
    blocks: RDD, partition_fn: Callable[[Iterator[dict]], np.ndarray]
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the results, using a tree reduction if there are many."""
    depth = max(1, math.ceil(math.log(max(2, blocks.getNumPartitions()), _FAN_IN)))
    return blocks.mapPartitions(lambda partition: [partition_fn(partition)]).treeReduce(
        np.add, depth
    )
