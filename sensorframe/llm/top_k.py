"""Exact top-k inner-product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Candidates are hash-partitioned into blocks, each with one sorted list per dimension. A query scans a list in descending
order where its own component is positive and in ascending order where it is negative. The scanned entries give lower
and upper bounds on each candidate's score, and the scan stops once no other candidate can enter the top k. Exact scores
are then computed for the top k only, and the per-block results are merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from sensorframe.functions.columns import ColumnOrName, to_column
from sensorframe.llm.arrays import segment_ids, segment_positions
from sensorframe.llm.runtime import Columns, map_groups, stored

_TOP_K_SCHEMA = "query_id long, query_key long, vec_id long, score long"
_BOUND_CELLS = 1_000_000
# Cumulative fraction of each list scanned before each comparison of the bounds.
_SCAN_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 7 / 8, 1)


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component as doubles, or null if any component is null or non-finite."""
    scaled = transform(to_column(vector), lambda x: x.cast("double") * scale)
    all_finite = forall(scaled, lambda x: F.abs(x) < math.inf)
    # Doubles of magnitude 2**53 or more are already integral, and may overflow the long that ``floor`` returns.
    return when(
        all_finite,
        transform(scaled, lambda x: when(F.abs(x) < 2**53, floor(x)).otherwise(x)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_rows: int = 4096,
    query_block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer-valued ``vector``; other columns are ignored. A query never matches
    its own ID. Ties are broken by ascending ``vec_id``, and all candidates are returned if there are fewer than ``k``.
    Rows with a null ID, vector or vector component are dropped. Shorter vectors are zero-padded. Queries are
    deduplicated, but duplicate candidates can occupy several ranks. Arithmetic is exact at any magnitude, but a
    top-k score that does not fit in 64 bits raises ``OverflowError``.
    """
    queries = stored(_filter_valid_vectors(queries).distinct(), "queries")
    candidates = _filter_valid_vectors(candidates)
    # At most k copies of a row can affect the result, so cap duplicates at k before shuffling.
    counts_df = candidates.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).alias("copies")
    )
    candidates = stored(
        counts_df.withColumn("copies", explode(sequence(lit(1), "copies"))),
        "candidates",
    )
    n_blocks = max(2, math.ceil(candidates.count() / block_rows))
    n_query_blocks = max(1, math.ceil(queries.count() / query_block_rows))

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        key = xxhash64("vec_id", "vector")
        block_cols = pmod(key, lit(n_buckets)).alias(bucket_col), explode(
            sequence(lit(0), lit(n_replicas - 1))
        ).alias(replica_col)
        replicated_df = df.select("vec_id", "vector", key.alias("key"), *block_cols)
        return replicated_df.withColumn(replica_col, col(replica_col).cast("long"))

    query_groups = assign_tiles(
        queries, "query_block", n_query_blocks, "block", n_blocks
    ).groupBy("query_block", "block")
    candidate_groups = assign_tiles(
        candidates, "block", n_blocks, "query_block", n_query_blocks
    ).groupBy("query_block", "block")
    tile_top_k_df = map_groups(
        partial(_search_tile, k=k), _TOP_K_SCHEMA, query_groups, candidate_groups
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class SortedLists:
    """Per-dimension sorted lists for one block, accessed only sequentially from either end."""

    def __init__(self, vectors: np.ndarray):
        # An ascending scan of a list is equivalent to a descending scan of its negation.
        signed_vectors = np.hstack([vectors, -vectors])
        self._rows = np.argsort(-signed_vectors, axis=0)
        self._values = np.take_along_axis(signed_vectors, self._rows, axis=0)

    def read(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper bounds on every candidate's value in every list after each scan round."""
        n_rows, n_lists = self._rows.shape
        lower = np.tile(self._values[-1], (n_rows, 1))
        seen = np.zeros(self._rows.shape, bool)
        depth = 0
        for stop in sorted(
            {math.ceil(fraction * n_rows) for fraction in _SCAN_FRACTIONS}
        ):
            indices = self._rows[depth:stop], np.arange(n_lists)
            lower[indices], seen[indices], depth = self._values[depth:stop], True, stop
            yield lower, np.where(seen, lower, self._values[depth - 1])


def find_top_k_rows(
    queries: np.ndarray, lists: SortedLists, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` row indices, unordered, and the number of scan rounds needed to determine them.

    Ties are broken by ascending row index. Rows that are ``excluded`` for a query rank last.
    """
    n_queries, n_rows = excluded.shape
    # Scale the scores by the row count to make room for a row-order tie-breaker, so that no two bounds are equal.
    weights = np.maximum(np.hstack([queries, -queries]), 0) * n_rows
    tie_breaker = np.arange(n_rows)[::-1]
    top_rows = np.empty((n_queries, k), np.int64)
    n_rounds = np.zeros(n_queries, np.int64)
    active = np.arange(n_queries)
    for min_values, max_values in lists.read():
        lower, upper = (
            weights[active] @ values.T + tie_breaker
            for values in (min_values, max_values)
        )
        lower[excluded[active]] = upper[excluded[active]] = -np.inf
        current_top = np.argpartition(lower, n_rows - k, axis=1)[:, n_rows - k :]
        np.put_along_axis(upper, current_top, -np.inf, axis=1)
        top_rows[active] = current_top
        n_rounds[active] += 1
        active = active[
            upper.max(axis=1)
            > np.take_along_axis(lower, current_top, axis=1).min(axis=1)
        ]
        if not len(active):
            break
    return top_rows, n_rounds


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<double>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> Columns:
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        query_keys = queries["key"].to_numpy()
        vec_ids = candidates["vec_id"].to_numpy()
        query_matrix, candidate_matrix = _to_matrices(
            queries["vector"].combine_chunks(), candidates["vector"].combine_chunks()
        )
        lists = SortedLists(candidate_matrix)
        k = min(k, len(vec_ids))
        for batch in np.array_split(
            np.arange(len(query_matrix)),
            math.ceil(len(query_matrix) / max(1, _BOUND_CELLS // len(vec_ids))),
        ):
            top_rows, _ = find_top_k_rows(
                query_matrix[batch], lists, query_ids[batch, None] == vec_ids, k
            )
            query_rows, candidate_rows = np.repeat(batch, k), top_rows.ravel()
            query_rows, candidate_rows = (
                rows[query_ids[query_rows] != vec_ids[candidate_rows]]
                for rows in (query_rows, candidate_rows)
            )
            scores = (
                (query_matrix[query_rows] * candidate_matrix[candidate_rows])
                .sum(axis=1)
                .astype(np.int64)
            )
            results.append(
                np.stack(
                    [
                        query_ids[query_rows],
                        query_keys[query_rows],
                        vec_ids[candidate_rows],
                        scores,
                    ]
                )
            )
    return dict(
        zip(
            ["query_id", "query_key", "vec_id", "score"],
            np.hstack(results),
            strict=True,
        )
    )


def _to_matrices(queries: pa.ListArray, candidates: pa.ListArray) -> list[np.ndarray]:
    """Convert both inputs to matrices of equal width, using doubles if all bounds stay exact, otherwise Python ints."""
    lengths = [vectors.value_lengths().to_numpy() for vectors in (queries, candidates)]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = [np.zeros((len(row_lengths), width)) for row_lengths in lengths]
    for matrix, vectors, row_lengths in zip(
        matrices, (queries, candidates), lengths, strict=True
    ):
        matrix[segment_ids(row_lengths), segment_positions(row_lengths)] = (
            vectors.flatten().to_numpy()
        )
    if (
        width * math.prod(int(np.abs(matrix).max()) + 1 for matrix in matrices) + 1
    ) * len(candidates) < 2**53:
        return matrices
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]
