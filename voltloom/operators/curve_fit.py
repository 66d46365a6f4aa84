"""Least-squares fits of `y = offset + scale * basis(x, shape)` to groups of any size.

Spark compresses each group to a bounded number of weighted points. For a given shape the optimal
offset and scale have a closed form, so NumPy only searches one dimension: a grid search over the
full range, then a golden-section search around the best value. Spark then computes each fit's
RMSE on all the original points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    flatten,
    floor,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    zeroifnull,
)

from voltloom.operators.lookups import Lookup
from voltloom.operators.staging import materialize_as_parquet

_PARAMETERS = ["offset", "scale", "shape"]
_SHAPE_GRID_SIZE = 80
_GOLDEN_SECTION_ITERATIONS = 36
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2


@dataclass(frozen=True)
class CurveFamily:
    """A parametric family of curves to fit."""

    # NumPy and Spark Column implementations of `basis(x, shape)`.
    on_arrays: Callable[[np.ndarray, np.ndarray], np.ndarray]
    on_columns: Callable[[Column, Column], Column]
    # Lower and upper bounds of the shape parameter. Both must be positive.
    shapes: tuple[float, float]
    has_offset: bool
    # Maps x to a scale on which every curve is nearly linear between consecutive integers.
    bins: Callable[[Column], Column]


def fit_curves(
    points: DataFrame, keys: Sequence[str], family: CurveFamily, min_points: int
) -> DataFrame:
    """Fit `y` against `x` per group, returning `n_points`, `offset`, `scale`, `shape` and `rmse`."""

    @arrow_udf(", ".join(f"{name} double" for name in _PARAMETERS))
    def fit(curves: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(_fit_batch(curves, family), _PARAMETERS)

    points = materialize_as_parquet(points.select(*keys, "x", "y"), "points")
    curves = _compress_to_bins(points, keys, family).where(
        col("n_points") >= min_points
    )
    fits = curves.withColumn("fit", fit("curve")).select(*keys, "n_points", "fit.*")
    predicted = col("offset") + col("scale") * family.on_columns(col("x"), col("shape"))
    return (
        Lookup.of(fits)
        .join(points, keys, spread="x")
        .groupBy(*fits.columns)
        .agg(sqrt(avg((col("y") - predicted) ** 2)).alias("rmse"))
    )


def _compress_to_bins(
    points: DataFrame, keys: Sequence[str], family: CurveFamily
) -> DataFrame:
    """Compress each group to a `curve` of two weighted points per bin, preserving the best fit.

    The two points match the bin's count, means, x variance and covariance, which are sufficient
    statistics for least squares on a linear segment.
    """
    x_stddev = stddev_pop("x")
    y_delta = zeroifnull(try_divide(covar_pop("x", "y"), x_stddev))
    pair = [
        struct(
            (avg("x") + sign * x_stddev).alias("x"),
            (avg("y") + sign * y_delta).alias("y"),
            (count("*") / 2).alias("weight"),
        )
        for sign in (-1, 1)
    ]
    return (
        points.groupBy(*keys, floor(family.bins(col("x"))))
        .agg(count("*").alias("n_points"), array(*pair).alias("pair"))
        .groupBy(*keys)
        .agg(
            F.sum("n_points").alias("n_points"),
            flatten(collect_list("pair")).alias("curve"),
        )
    )


def _fit_batch(curves: pa.ListArray, family: CurveFamily) -> list[np.ndarray]:
    """Fit a batch of curves in one vectorized search and return their parameters."""
    x, y, weight = (
        curves.flatten().field(name).to_numpy() for name in ("x", "y", "weight")
    )
    curve_idx = np.repeat(np.arange(len(curves)), curves.value_lengths().to_numpy())

    def weighted_sum(values: np.ndarray) -> np.ndarray:
        return np.bincount(curve_idx, weight * values, len(curves))

    def mean_or_zero(values: np.ndarray) -> np.ndarray:
        return (
            weighted_sum(values) / total_weight
            if family.has_offset
            else np.zeros(len(curves))
        )

    def solve(log_shape: np.ndarray) -> list[np.ndarray]:
        shape = np.clip(np.exp(log_shape), *family.shapes)
        basis = family.on_arrays(x, shape[curve_idx])
        basis_centre = mean_or_zero(basis)
        basis = basis - basis_centre[curve_idx]
        sum_squares = weighted_sum(basis * basis)
        scale = weighted_sum(basis * target) / np.where(sum_squares > 0, sum_squares, 1)
        squared_error = weighted_sum((target - scale[curve_idx] * basis) ** 2)
        return [y_centre - scale * basis_centre, scale, shape, squared_error]

    total_weight = weighted_sum(np.ones_like(y))
    y_centre = mean_or_zero(y)
    target = y - y_centre[curve_idx]
    best_log_shape = _minimize(
        lambda log_shape: solve(log_shape)[-1], *np.log(family.shapes), len(curves)
    )
    return solve(best_log_shape)[:-1]


def _minimize(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    low: float,
    high: float,
    batch_size: int,
) -> np.ndarray:
    """Return the argmin on [low, high] for each of `batch_size` functions, evaluated together."""
    grid, step = np.linspace(low, high, _SHAPE_GRID_SIZE, retstep=True)
    grid_best = grid[
        np.argmin([loss_fn(np.full(batch_size, value)) for value in grid], axis=0)
    ]
    near = np.maximum(grid_best - step, low)
    far = np.minimum(grid_best + step, high)
    inner = far + _INVERSE_GOLDEN_RATIO * (near - far)
    inner_loss = loss_fn(inner)
    for _ in range(_GOLDEN_SECTION_ITERATIONS):
        probe = near + _INVERSE_GOLDEN_RATIO * (far - near)
        probe_loss = loss_fn(probe)
        is_better = probe_loss < inner_loss
        near, far = np.where(is_better, inner, probe), np.where(is_better, far, near)
        inner = np.where(is_better, probe, inner)
        inner_loss = np.where(is_better, probe_loss, inner_loss)
    return np.where(inner_loss <= loss_fn(grid_best), inner, grid_best)
