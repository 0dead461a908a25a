"""Connected components, computed on a distributed edge DataFrame or in memory within a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from sensorframe.llm.runtime import Columns, allow_skew_join, stored

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``root``) edges to stars rooted at each component's minimum node. Roots get no row of their own.

    In each iteration a node keeps only its minimum neighbour as its parent, relinks its other smaller neighbours to
    that parent, and then moves to its grandparent (pointer jumping). Path lengths halve, so few iterations are needed.
    Each uses pre-aggregated minima and joins that adaptive query execution can split when a high-degree node causes skew.
    """
    edges = _build_edges_with_parents(edges, col("node"), col("root"))
    while True:
        parents = edges.filter("root = parent").select(
            col("node").alias("root"), col("parent").alias("onward")
        )
        joined = edges.join(parents, "root", "left")
        if joined.filter("root <> parent OR onward IS NOT NULL").isEmpty():
            return edges.drop("parent")
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        edges = _build_edges_with_parents(joined, src, coalesce("onward", "root"))


def with_component_root(
    nodes: DataFrame, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the minimum node of each ``node``'s component as ``output_col``, given the ``connected_components`` result."""
    return (
        nodes.join(components, "node", "left")
        .withColumn(output_col, coalesce("root", "node"))
        .drop("root")
    )


def _build_edges_with_parents(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return distinct edges from the larger to the smaller node, with the larger's minimum neighbour as ``parent``."""
    edges = df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = edges.distinct()
    return stored(
        edges.join(
            allow_skew_join(edges.groupBy("node").agg(F.min("root").alias("parent"))),
            "node",
        ),
        "edges",
    )


class Forest:
    """Union-find over the nodes of one batch. The same node may appear in multiple rows."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def apart(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that are not yet connected."""
        return (
            self._roots[self._numbers[left_rows]]
            != self._roots[self._numbers[right_rows]]
        )

    def connect(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        while (is_disconnected := self.apart(left_rows, right_rows)).any():
            left_rows = left_rows[is_disconnected]
            right_rows = right_rows[is_disconnected]
            left_roots = self._roots[self._numbers[left_rows]]
            right_roots = self._roots[self._numbers[right_rows]]
            np.minimum.at(
                self._roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def edges(self) -> Columns:
        """Return one edge from each non-root node to its root, which preserves the components exactly."""
        is_non_root = self._roots != np.arange(len(self._roots))
        return {
            "node": self._nodes[is_non_root],
            "root": self._nodes[self._roots[is_non_root]],
        }
