"""Theil-Sen estimator: the exact median of all pairwise slopes.

Pairs are never materialized for long curves. The number of slopes below a value equals the number
of inversions of `y - value * x`, which can be counted by sorting, so bisection finds the k-th
smallest slope in linear memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Up to this many points, computing all pairwise slopes in one small array is faster than bisection.
_MAX_BRUTE_FORCE_POINTS = 64
_BISECTION_ITERATIONS = 80


def median_slope(curve: Column) -> Column:
    """Return the Theil-Sen slope of an array of two or more (x, y) structs with strictly increasing x."""

    @arrow_udf("double")
    def compute_slopes(curves: pa.Array) -> pa.Array:
        x, y = (field.to_numpy() for field in curves.flatten().flatten())
        end_offsets = np.cumsum(curves.value_lengths().to_numpy())
        xy_arrays = zip(np.split(x, end_offsets)[:-1], np.split(y, end_offsets)[:-1])
        return pa.array([theil_sen_slope(*xy) for xy in xy_arrays], pa.float64())

    return compute_slopes(curve)


def theil_sen_slope(x: np.ndarray, y: np.ndarray) -> float:
    x = (x - x[0]).astype(float)
    if len(x) <= _MAX_BRUTE_FORCE_POINTS:
        left, right = np.triu_indices(len(x), 1)
        return float(np.median((y[right] - y[left]) / (x[right] - x[left])))
    num_pairs = len(x) * (len(x) - 1) // 2
    return float(
        np.mean(
            [
                _select_kth_slope(x, y, rank)
                for rank in {(num_pairs - 1) // 2, num_pairs // 2}
            ]
        )
    )


def _select_kth_slope(x: np.ndarray, y: np.ndarray, rank: int) -> float:
    adjacent_slopes = np.diff(y) / np.diff(x)
    low = adjacent_slopes.min()
    high = adjacent_slopes.max()
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _count_inversions(y - mid * x) <= rank else (low, mid)
        )
    # The two points defining the target slope have equal residuals, so they are adjacent once sorted.
    order = np.argsort(y - low * x)
    candidates = np.diff(y[order]) / np.diff(x[order])
    return candidates[np.argmin(np.abs(candidates - low))]


def _count_inversions(values: np.ndarray) -> int:
    """Count the pairs in strictly decreasing order, level by level as in bottom-up merge sort."""
    padded_size = 1 << (len(values) - 1).bit_length()
    merged = np.append(values, np.full(padded_size - len(values), np.inf))
    count, half_width = 0, 1
    while half_width < padded_size:
        blocks = merged.reshape(-1, 2 * half_width)
        sort_indices = np.argsort(blocks, axis=1, kind="stable")
        # A value in the right half moves left by one position for each greater value before it.
        count += int(np.maximum(sort_indices - np.arange(2 * half_width), 0).sum())
        merged = np.take_along_axis(blocks, sort_indices, axis=1)
        half_width *= 2
    return count
