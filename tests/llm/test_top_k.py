import numpy as np
import pytest
from pyspark.sql.functions import lit

from sensorframe.llm.top_k import SortedLists, find_top_k_rows, quantize, top_k
from tests.helpers import create_df, values
from tests.llm.corpora import sort_rows, collect_sorted_tuples


def reference_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def get_valid_rows(rows):
        return [
            (i, tuple(map(int, v)))
            for i, v in rows
            if i is not None and v is not None and None not in v
        ]

    results = []
    for query_id, query in set(get_valid_rows(queries)):
        negated_scores = [
            (-sum(map(int.__mul__, query, vector)), i)
            for i, vector in get_valid_rows(candidates)
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(negated_scores)[:k], 1)
        ]
    return sort_rows(results)


def run_top_k_search(spark, queries, candidates, k, **sizes):
    input_dfs = [
        create_df(spark, rows, "vec_id long, vector array<double>")
        for rows in (queries, candidates)
    ]
    result_df = top_k(
        *[df.withColumn("score", lit("extra")) for df in input_dfs], k, **sizes
    )
    return collect_sorted_tuples(result_df, "query_id", "rank", "vec_id", "score")


def test_blockwise_search_matches_reference_with_ties_and_edge_cases(spark):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-2, 3, (300, 6)).astype(float).tolist()
        )
    )
    rows += [(1000, [2.0] * 6)] * 100 + [
        (1001, None),
        (1002, [1.0, None]),
        (None, [9.0] * 6),
        (1003, []),
        (-5, [2.0]),
    ]
    queries = rows[::10] + rows[-5:]
    assert run_top_k_search(
        spark, queries, rows, 5, block_rows=40, query_block_rows=16
    ) == reference_top_k(queries, rows, 5)


def test_search_is_exact_with_large_values_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [2.0**31, 1.0]),
        (2, [2.0**31, 2.0]),
        (3, [2.0**31, 3.0]),
        (4, [-(2.0**31), 0.0]),
    ]
    assert run_top_k_search(spark, rows, rows, 5) == reference_top_k(rows, rows, 5)


@pytest.mark.parametrize("k", [1, 5])
def test_search_terminates_early_when_top_scores_dominate(k):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-10, 10, (640, 4)).astype(float)
    vectors[100:105] = np.arange(500, 505)[:, None] * [1, -1, 1, 1]
    queries = np.array([[3.0, -2, 1, 0], *rng.integers(-9, 9, (30, 4))])
    top_indices, chunks_read = find_top_k_rows(
        queries, SortedLists(vectors), np.zeros((len(queries), 640), bool), k
    )
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :k]
    assert np.array_equal(np.sort(top_indices), np.sort(expected))
    assert chunks_read[0] == 1 < chunks_read.max()


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 2.0**70],),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        (None,),
        ([],),
    ]
    quantized_df = create_df(spark, rows, "v array<float>").select(
        quantize("v").alias("q")
    )
    assert values(quantized_df, "q") == [[128, -1, 2.0**78], None, None, None, None, []]
