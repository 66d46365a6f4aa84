"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree built from a bounded sample partitions the space into cells with roughly equal point
counts. Searching a point's own cell gives an upper bound on the distance to its true neighbours.
The point is then replicated only to the cells within that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, row_number, when, xxhash64
from pyspark.sql.types import StructType

from voltloom.operators.staging import pin, materialize_with_metrics

_SAMPLES_PER_CELL = 16
# Together with _SAMPLES_PER_CELL, caps the sample collected to the driver at about a million points.
_MAX_TREE_DEPTH = 16
_MAX_DISTANCES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class _Tree:
    """A complete k-d tree stored in heap order. `tie` breaks ties between equal coordinates."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray
    tie: np.ndarray

    @classmethod
    def over(
        cls, positions: np.ndarray, tiebreakers: np.ndarray, depth: int
    ) -> "_Tree":
        num_nodes = 1 << depth
        tree = cls(
            depth,
            np.zeros(num_nodes, int),
            np.zeros(num_nodes),
            np.zeros(num_nodes, np.int64),
        )
        indices_by_node = {1: np.arange(len(positions))}
        for node in range(1, num_nodes):
            indices = indices_by_node.pop(node)
            if len(indices):
                axis = tree.axis[node] = positions[indices].std(axis=0).argmax()
                indices = indices[
                    np.lexsort((tiebreakers[indices], positions[indices, axis]))
                ]
                median_idx = indices[len(indices) // 2]
                tree.cut[node], tree.tie[node] = (
                    positions[median_idx, axis],
                    tiebreakers[median_idx],
                )
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = np.split(
                indices, [len(indices) // 2]
            )
        return tree

    def cells(
        self, positions: np.ndarray, tiebreakers: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices paired with cell IDs: each point's own cell and any within its radius."""
        point_idx = np.arange(len(positions))
        node = np.ones(len(positions), np.int64)
        cell_offsets = np.zeros_like(positions)
        for _ in range(self.depth):
            split_offset = positions[point_idx, self.axis[node]] - self.cut[node]
            is_right = (split_offset > 0) | (
                (split_offset == 0) & (tiebreakers[point_idx] >= self.tie[node])
            )
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axis[node]] = split_offset
            visit_far = np.linalg.norm(far_offsets, axis=1) < radii[point_idx]
            node = np.concatenate(
                [2 * node + is_right, (2 * node + ~is_right)[visit_far]]
            )
            point_idx = np.append(point_idx, point_idx[visit_far])
            cell_offsets = np.vstack([cell_offsets, far_offsets[visit_far]])
        return point_idx, node


def nearest_neighbours(points: DataFrame, k: int, cell_size: int = 256) -> DataFrame:
    """Return each point's `k` nearest neighbours from other groups, or all if there are fewer.

    `points` must have a unique `id`, an integer `group` and a `position` array. The result has
    `id`, `rank`, `neighbour` and `distance`. Ties at the k-th distance are broken arbitrarily.
    """
    points, metrics = materialize_with_metrics(
        points.withColumn("tie", xxhash64("id")), n=count("*")
    )
    tree = _build_tree_from_sample(points, metrics["n"], cell_size)
    indexed_df = pin(_assign_to_cells(points.withColumn("radius", lit(0.0)), tree))
    kth_distance = when(count("*") == k, F.max("distance"))
    radii_df = (
        _search_cells(indexed_df, indexed_df, k)
        .groupBy("id")
        .agg(kth_distance.alias("radius"))
    )
    query_df = _assign_to_cells(
        points.join(radii_df, "id", "left").fillna(math.inf, ["radius"]), tree
    )
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    candidates_df = _search_cells(query_df, indexed_df, k)
    ranked_df = candidates_df.select("id", rank.alias("rank"), "neighbour", "distance")
    return ranked_df.where(F.col("rank") <= k)


def _build_tree_from_sample(
    points: DataFrame, num_points: int, cell_size: int
) -> _Tree:
    depth = min(math.ceil(math.log2(max(num_points / cell_size, 1))), _MAX_TREE_DEPTH)
    fraction = min(1.0, (_SAMPLES_PER_CELL << depth) / max(num_points, 1))
    sample = points.sample(fraction, seed=0).select("position", "tie").toArrow()
    return _Tree.over(_to_position_matrix(sample), sample["tie"].to_numpy(), depth)


def _to_position_matrix(table: pa.Table) -> np.ndarray:
    flat = table["position"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), len(flat) // max(len(table), 1))


def _assign_to_cells(points: DataFrame, tree: _Tree) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiebreakers = batch["tie"].to_numpy()
            radii = batch["radius"].to_numpy()
            point_idx, cell_ids = tree.cells(
                _to_position_matrix(pa.table(batch)), tiebreakers, radii
            )
            yield batch.take(point_idx).append_column("cell", pa.array(cell_ids))

    return points.mapInArrow(
        assign_batches, StructType([*points.schema]).add("cell", "long")
    )


def _search_cells(query_df: DataFrame, indexed_df: DataFrame, k: int) -> DataFrame:
    """Find each query point's `k` nearest indexed points in every cell it is assigned to."""

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx, neighbour_idx, distances = _find_nearest(queries, candidates, k)
        columns = [
            queries["id"].take(query_idx),
            candidates["id"].take(neighbour_idx),
            distances,
        ]
        return pa.table(columns, names=["id", "neighbour", "distance"])

    schema = indexed_df.select(
        "id", F.col("id").alias("neighbour"), lit(0.0).alias("distance")
    ).schema
    # Re-alias the columns to avoid ambiguous references when both sides are the same DataFrame.
    candidates_by_cell = indexed_df.toDF(*indexed_df.columns).groupBy("cell")
    return (
        query_df.groupBy("cell")
        .cogroup(candidates_by_cell)
        .applyInArrow(search_cell, schema)
    )


def _find_nearest(queries: pa.Table, candidates: pa.Table, k: int) -> list[np.ndarray]:
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(candidates):
        query_coords = _to_position_matrix(queries)
        candidate_coords = _to_position_matrix(candidates)
        query_groups = queries["group"].to_numpy()
        candidate_groups = candidates["group"].to_numpy()
        num_chunks = math.ceil(
            len(queries) * len(candidates) / _MAX_DISTANCES_PER_BATCH
        )
        for query_idx in np.array_split(np.arange(len(queries)), num_chunks):
            sq_distances = sum(
                (a[query_idx, None] - b) ** 2
                for a, b in zip(query_coords.T, candidate_coords.T.copy())
            )
            sq_distances[query_groups[query_idx, None] == candidate_groups] = np.inf
            nearest_idx = np.argpartition(
                sq_distances, min(k, len(candidates)) - 1, axis=1
            )[:, :k]
            distances = np.sqrt(np.take_along_axis(sq_distances, nearest_idx, axis=1))
            row, col = np.nonzero(np.isfinite(distances))
            results.append((query_idx[row], nearest_idx[row, col], distances[row, col]))
    return [np.concatenate(parts) for parts in zip(*results)]
