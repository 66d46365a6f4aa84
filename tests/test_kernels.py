"""Check the numerical operators against brute-force results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from voltloom.models.trends import POWER_LAW
from voltloom.operators.curve_fit import fit_curves
from voltloom.operators.median_slope import theil_sen_slope
from voltloom.operators.neighbours import nearest_neighbours


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.integers(2, 200), st.sampled_from([1, 3, 10**9]), st.integers(0, 1000))
def test_theil_sen_slope_equals_median_of_pairwise_slopes(length, levels, seed):
    rng = np.random.default_rng(seed)
    x = np.cumsum(rng.integers(1, 4, length))
    y = rng.integers(0, levels, length) / levels + rng.choice([0, 0.001]) * x
    slopes = [(y[j] - y[i]) / (x[j] - x[i]) for j in range(length) for i in range(j)]
    assert theil_sen_slope(x, y) == pytest.approx(
        np.median(slopes), rel=1e-12, abs=1e-15
    )


def test_fit_recovers_parameters_of_short_and_long_curves(spark):
    true_params = [
        (9, 0.3, 2.5),
        (5, -0.1, 0.2),
        (200_000, 0.2, 0.7),
        (7, 1.0, 9.0),
        (4, 1.0, 1.0),
    ]
    points_df = (
        spark.createDataFrame(true_params, ["length", "loss", "power"])
        .selectExpr("*", "explode(sequence(0, length - 1)) AS place")
        .selectExpr("length", "place / (length - 1) AS x", "loss * pow(x, power) AS y")
    )
    fits = {
        row.length: row
        for row in fit_curves(points_df, ["length"], POWER_LAW, 5).collect()
    }
    for length, loss, power in true_params[:3]:
        assert fits[length][1:] == pytest.approx((length, 0, loss, power, 0), abs=1e-8)
    assert fits[7].shape == pytest.approx(6)
    assert 4 not in fits


@pytest.mark.parametrize("groups", [150, 3, 1])
def test_nearest_neighbours_are_exact_with_duplicate_points(spark, groups):
    rng = np.random.default_rng(groups)
    positions = rng.normal(size=(600, 3)) * [1, 0.1, 5]
    positions[:200] = positions[0]
    group_ids = np.sort(rng.integers(0, groups, 600))
    rows = [(i, int(group_ids[i]), positions[i].tolist()) for i in range(600)]
    points_df = spark.createDataFrame(
        rows, "id long, group long, position array<double>"
    )
    actual = (
        nearest_neighbours(points_df, 4, cell_size=20).orderBy("id", "rank").collect()
    )

    distances = np.linalg.norm(positions[:, None] - positions, axis=2)
    distances[group_ids[:, None] == group_ids] = np.inf
    nearest_distances = np.sort(distances)[:, :4]
    assert [row.distance for row in actual] == pytest.approx(
        nearest_distances[np.isfinite(nearest_distances)]
    )
    assert all(
        row.distance == pytest.approx(distances[row.id, row.neighbour])
        for row in actual
    )
    assert len({(row.id, row.neighbour) for row in actual}) == len(actual)
