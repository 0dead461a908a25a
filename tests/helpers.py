"""DataFrame assertions and other shared test utilities."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorframe.sources.tables import create_local_df


def create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def make_noisy_samples(spark: SparkSession, n_samples: int) -> DataFrame:
    """Generate samples with six small integer-valued features and a label derived from two of them plus noise."""
    random_exprs = [f"double(pmod(xxhash64(id, {seed}), 10) - 5)" for seed in range(7)]
    return spark.range(0, n_samples, 1, 3).selectExpr(
        "id % 5 AS user_key",
        "id AS anchor_no",
        "array(array({}, {}), array({}, {})) AS x_time".format(*random_exprs),
        f"array({random_exprs[4]}, {random_exprs[5]}) AS x_env",
        f"int({random_exprs[2]} + {random_exprs[4]} + {random_exprs[6]} > 2) AS y",
    )


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement with the folder's Parquet files as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Null and NaN are treated as distinct."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        while pa.types.is_list(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        c
        for c in table.columns
        if not (pa.types.is_floating(c.type) or pa.types.is_nested(c.type))
    ]
    rounded_cols = [
        pc.round(c, 5) for c in table.columns if pa.types.is_floating(c.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as a list, or several as a list of tuples, preserving row order."""
    rows = df.select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(margins) + 1).mean() / 2) if margins.size else None


@contextmanager
def run_concurrently(
    run: Callable[[str], object], cases: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Run the cases in a thread pool. On small tables, query planning dominates and would leave cores idle."""
    pool = ThreadPoolExecutor(7)
    try:
        yield {case: pool.submit(run, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def capture_spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs this thread started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the on-disk shuffle data files of a local session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path for folder in local_dirs for path in Path(folder).rglob("shuffle_*.data")
    }


def read_report(folder: Path, name: str):
    """Load a JSON report from a job's output folder."""
    return json.loads((folder / "reports" / f"{name}.json").read_text())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string, without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()
