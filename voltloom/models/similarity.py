"""Nearest-neighbour search over cells and k-means clustering of discharge curves."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    desc,
    forall,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from voltloom.keys import CYCLE_KEY, UNIT_KEY
from voltloom.operators.neighbours import nearest_neighbours
from voltloom.operators.staging import pin, materialize_with_metrics
from voltloom.plans.ageing.early import value_at_cycle

log = logging.getLogger(__name__)

_PROFILE_CYCLES = range(2, 7)
# A discharge's shape is its voltage at each of these fractions of the total delivered charge.
_SHAPE_FRACTIONS = {"v10": 0.1, "v30": 0.3, "v50": 0.5, "v70": 0.7, "v90": 0.9}
_KMEANS_SEEDS = range(10)


def find_similar_cells(fade: DataFrame, k: int) -> DataFrame:
    """Find each cell's `k` nearest neighbours in other tests, by retention over cycles 2 to 6."""
    profile = array(*(value_at_cycle(cycle, "retention") for cycle in _PROFILE_CYCLES))
    profiles = (
        fade.groupBy(*UNIT_KEY)
        .agg(profile.alias("position"))
        .where(forall("position", isnotnull))
        .select(
            struct(*UNIT_KEY).alias("id"), col("test_id").alias("group"), "position"
        )
    )
    neighbour_cols = [
        col("neighbour")[name].alias(f"other_{name}") for name in UNIT_KEY
    ]
    return nearest_neighbours(profiles, k).select(
        "id.*", "rank", *neighbour_cols, "distance"
    )


def extract_discharge_shapes(incremental_capacity: DataFrame) -> DataFrame:
    """Extract five voltage features per discharge, independent of the cell's capacity."""
    cycle_window = Window.partitionBy(*CYCLE_KEY)
    voltages = [
        (F.max(when(col("so_far") >= fraction * col("in_all"), col("bin_mv"))) / 1000)
        for fraction in _SHAPE_FRACTIONS.values()
    ]
    return (
        incremental_capacity.withColumns(
            {
                "so_far": F.sum("discharged_ah").over(
                    cycle_window.orderBy(desc("bin_mv"))
                ),
                "in_all": F.sum("discharged_ah").over(cycle_window),
            }
        )
        .groupBy(*CYCLE_KEY)
        .agg(
            *(voltage.alias(name) for name, voltage in zip(_SHAPE_FRACTIONS, voltages))
        )
    )


def cluster_shapes(shapes: DataFrame, k: int) -> DataFrame:
    """Add each shape's k-means `cluster` and its `distance` from that cluster's centroid."""
    shapes = pin(shapes)
    centroids = _fit_centroids(shapes, k) or [np.zeros(len(_SHAPE_FRACTIONS))]
    candidates = [
        struct(
            _distance_to(centroid).alias("distance"), lit(cluster_id).alias("cluster")
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    nearest = array_min(array(*candidates))
    return shapes.withColumns({name: nearest[name] for name in ("cluster", "distance")})


def _fit_centroids(shapes: DataFrame, k: int) -> list[np.ndarray]:
    """Return the converged k-means centroids in ascending order of voltage.

    Shapes lie on a 50 mV grid, so k-means runs on the few distinct shapes, weighted by count.
    """
    weighted = shapes.groupBy(*_SHAPE_FRACTIONS).agg(count("*").alias("weight"))
    distinct_shapes, metrics = materialize_with_metrics(weighted, n=count("*"))
    if metrics["n"] <= k:
        return sorted(
            (np.array(row[:-1]) for row in distinct_shapes.take(k)), key=np.sum
        )
    vectors = distinct_shapes.withColumn(
        "features", array_to_vector(array(*_SHAPE_FRACTIONS))
    )
    # With fewer initialization steps, small inputs can yield too few centroids and fail the fit.
    kmeans = KMeans(k=k, weightCol="weight", initSteps=k + 1, maxIter=500, tol=1e-9)
    for seed in _KMEANS_SEEDS:
        model = kmeans.setSeed(seed).fit(vectors)
        if all(model.summary.clusterSizes):
            break
    else:
        log.warning(
            "k-means left a cluster empty from all %d starts", len(_KMEANS_SEEDS)
        )
    return sorted(model.clusterCenters(), key=np.sum)


def _distance_to(centroid: np.ndarray) -> Column:
    return sqrt(
        sum(
            (col(name) - volts) ** 2
            for name, volts in zip(_SHAPE_FRACTIONS, centroid.tolist())
        )
    )
