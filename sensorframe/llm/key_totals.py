"""Sum counts by hashed key across many sources, and return to each source the global totals for its own keys.

This is an aggregation by key joined back to its input, but on compressed cells of thousands of sorted keys, which are
much cheaper than one row per key. Each source partitions its keys by their leading bits and sends each cell to a
reducer. The reducer sums its cells and responds to each with the totals, in that cell's key order. A key appears once
per cell regardless of its frequency, so hot keys do not skew the reducers.

With very many sources, cells would shrink to single keys. The fan-out per source is therefore capped and aggregation
runs in levels: each reducer serves a subset of the sources and acts as a source for the reducers of the next bits.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from sensorframe.llm.arrays import unique_hashes
from sensorframe.llm.runtime import Batches, Columns, map_batches, map_groups, stored

# A cell holds one source's keys whose leading bits equal ``prefix``.
_CELL_SCHEMA = "source long, prefix long, keys binary, counts binary"
_RESPONSE_SCHEMA = "source long, prefix long, counts binary, n_counted long"
_N_COUNT_ROWS = 2
_MIN_PREFIX_BITS = 3


class KeyCounts(NamedTuple):
    """Sorted distinct 64-bit hashes, and two rows of counts for them."""

    keys: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Exchange:
    """Multi-level aggregation with up to about ``merger_keys`` keys per reducer and ``step_bits`` bits per level."""

    merger_keys: int = 2_000_000
    step_bits: int = 9

    def totals(
        self,
        sources: DataFrame,
        tally: Callable[[pa.RecordBatch], KeyCounts],
        n_keys: int,
    ) -> DataFrame:
        """Apply ``tally`` to each row of ``sources`` and return the materialized responses holding the global totals.

        ``n_keys`` is an upper bound on the total number of keys. Each row must have a unique ``source`` id; read its
        responses with ``unpack_totals``. Across all responses, ``n_counted`` sums to the number of distinct keys whose
        first total is nonzero.
        """
        total_bits = max(
            _MIN_PREFIX_BITS, math.ceil(math.log2(max(1, n_keys / self.merger_keys)))
        )
        n_levels = math.ceil(total_bits / self.step_bits)
        depths = [total_bits * level // n_levels for level in range(1, n_levels + 1)]
        return _aggregate_cells(
            map_batches(
                sources,
                partial(_build_leaf_cells, tally=tally, depth=depths[0]),
                _CELL_SCHEMA,
            ),
            depths,
        )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode one source's responses into the two rows of totals for its keys."""
    cells = responses.sort_by("prefix")["counts"].to_pylist()
    return np.hstack(
        [unpack(cell).reshape(_N_COUNT_ROWS, -1) for cell in cells]
    ).astype(np.int64)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes first because the high bytes rarely vary."""
    downcast = np.ascontiguousarray(
        values, np.min_scalar_type(values.max()).newbyteorder("<")
    )
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(
        np.ascontiguousarray(byte_planes), 1
    )


def unpack(compressed: bytes) -> np.ndarray:
    """Decompress the output of ``compress_integers`` into a flat array of the narrowest unsigned type."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    return np.stack(byte_planes, axis=1).view(f"<u{compressed[0]}").ravel()


def _aggregate_cells(cells: DataFrame, depths: list[int]) -> DataFrame:
    """Recursively aggregate cells whose prefixes have ``depths[0]`` bits, returning one response per cell."""
    depth, *next_depths = depths
    if not next_depths:
        return stored(
            map_groups(_sum_cells, _RESPONSE_SCHEMA, cells.groupBy("prefix")), "totals"
        )
    source_group = pmod(xxhash64("source"), lit(1 << (depths[-1] - depth)))
    grouped_cells = stored(cells.withColumn("team", source_group), "cells").groupBy(
        "team", "prefix"
    )
    from_above = _aggregate_cells(
        map_groups(
            partial(_merge_and_split_cells, depth=next_depths[0]),
            _CELL_SCHEMA,
            grouped_cells,
        ),
        next_depths,
    )
    grouped_responses = from_above.withColumn(
        "merger", shiftright("prefix", next_depths[0] - depth)
    ).groupBy("source", "merger")
    return stored(
        map_groups(
            _propagate_totals, _RESPONSE_SCHEMA, grouped_cells, grouped_responses
        ),
        "totals",
    )


def _build_leaf_cells(
    batches: Batches, tally: Callable[[pa.RecordBatch], KeyCounts], depth: int
) -> Iterator[Columns]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        yield _split_by_prefix(row["source"][0].as_py(), tally(row), depth)


def _split_by_prefix(source: int, tally: KeyCounts, depth: int) -> Columns:
    prefixes = (tally.keys >> (64 - depth)).view(np.int64)
    starts = np.flatnonzero(prefixes[1:] != prefixes[:-1]) + 1
    return {
        "source": [source] * (len(starts) + 1),
        "prefix": prefixes[np.append(0, starts)],
        "keys": [compress_integers(keys) for keys in np.split(tally.keys, starts)],
        "counts": [
            compress_integers(counts)
            for counts in np.split(tally.counts, starts, axis=1)
        ],
    }


def _merge(cells: pa.Table) -> tuple[KeyCounts, list[np.ndarray]]:
    """Return the cells' counts summed by key, and for each cell the indices of its keys in that result."""
    keys = [unpack(cell) for cell in cells["keys"].to_pylist()]
    distinct_keys, key_indices = unique_hashes(np.concatenate(keys, dtype=np.uint64))
    counts = np.hstack(
        [
            unpack(cell).reshape(_N_COUNT_ROWS, -1)
            for cell in cells["counts"].to_pylist()
        ]
    )
    sums = np.stack([np.bincount(key_indices, row) for row in counts]).astype(np.int64)
    return KeyCounts(distinct_keys, sums), np.split(
        key_indices, np.cumsum([len(cell_keys) for cell_keys in keys])[:-1]
    )


def _sum_cells(cells: pa.Table) -> Columns:
    merged, key_indices = _merge(cells)
    return _build_responses(
        cells, key_indices, merged.counts, np.count_nonzero(merged.counts[0])
    )


def _merge_and_split_cells(cells: pa.Table, depth: int) -> Columns:
    return _split_by_prefix(cells["team"][0].as_py(), _merge(cells)[0], depth)


def _propagate_totals(cells: pa.Table, from_above: pa.Table) -> Columns:
    return _build_responses(
        cells,
        _merge(cells)[1],
        unpack_totals(from_above),
        sum(from_above["n_counted"].to_pylist()),
    )


def _build_responses(
    cells: pa.Table, key_indices: list[np.ndarray], totals: np.ndarray, n_counted: int
) -> Columns:
    return {
        "source": cells["source"].combine_chunks(),
        "prefix": cells["prefix"].combine_chunks(),
        "counts": [
            compress_integers(totals.take(indices, axis=1)) for indices in key_indices
        ],
        "n_counted": [n_counted] + [0] * (len(key_indices) - 1),
    }
