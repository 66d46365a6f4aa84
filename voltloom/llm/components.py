"""Distributed connected components for graphs that may be as large as the corpus."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from voltloom.llm.stages import materialize_and_count, summary


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. Each iteration redirects a node's edge to its smallest neighbour
    to that neighbour's own smallest neighbour (pointer jumping), and reattaches the node's other
    edges to its smallest neighbour. Long chains shrink geometrically, and the edges of high-degree
    nodes are only aggregated or joined, never collected.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    initial_edges = _orient_edges(
        edge_list, *map(col, edge_list.columns), moved=lit(True)
    )
    edges, num_changed = materialize_and_count(initial_edges, "edges", col("moved"))
    while num_changed:
        min_parents = summary(edges, "node", [F.min(parent).alias("lowest")])
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        src = when(parent == min_parent, node).otherwise(min_parent)
        dst = coalesce("above", parent)
        updated_edges = _orient_edges(
            joined, src, dst, moved=(src != node) | (dst != parent)
        )
        distinct_edges = updated_edges.groupBy(node, parent).agg(
            bool_or("moved").alias("moved")
        )
        edges, num_changed = materialize_and_count(
            distinct_edges, "edges", col("moved")
        )
    return edges.select(node, parent.alias("root"))


def replace_with_roots(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with the root of its component."""
    joined = df.join(components.toDF(column, "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).drop("root")


def compute_spanning_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce a task's edges to at most one (node, root) edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Direct each edge from the larger `node` to the smaller `parent`, dropping self-loops."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return df.where(src != dst).select(*endpoints, moved.alias("moved"))
