"""Connected components: distributed for large graphs, and in memory for small graphs within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarcast.llm.tables import broadcast_or_salted_join, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to `root`, the smallest node in its component.

    Each iteration hooks every node to its smallest neighbour, shortcuts parent pointers by one step
    and rewires the remaining edges to their endpoints' parents (Liu and Tarjan, 2019). Long chains
    shrink geometrically, and no task has to collect a node's adjacency list.
    """
    src_col, dst_col = edges.columns
    edges = materialize(
        _canonicalize_edges(edges, F.col(src_col), F.col(dst_col)), edges
    )
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("lower").alias("root")), edges
        )
        edges_with_parents = broadcast_or_salted_join(
            broadcast_or_salted_join(edges, parents, "node"),
            parents.toDF("lower", "above"),
            "lower",
            "left",
        )
        is_parent_edge = F.col("lower") == F.col("root")
        if edges_with_parents.where(
            ~is_parent_edge | F.col("above").isNotNull()
        ).isEmpty():
            return parents
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("root"))
        edges = materialize(
            _canonicalize_edges(
                edges_with_parents, new_src, F.coalesce("above", "lower")
            ),
            edges,
        )


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Drop self-loops and duplicates, orienting each edge from the larger `node` to the smaller `lower`."""
    edges = df.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
    return edges.distinct()


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges from `src` to `dst`."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
