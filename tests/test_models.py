"""Test curve fits against grid searches and known parameters, and ML models on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, run_named_sql
from tests.labs import LabBuilder, build_cycling_lab, tick_at
from tests.sessions import simulate_large_input
from voltloom.functions.ticks import SECOND
from voltloom.keys import CHANNEL_KEY, CYCLE_KEY, UNIT_KEY
from voltloom.models import queries, wear
from voltloom.models.regression import Regression
from voltloom.models.similarity import cluster_shapes
from voltloom.models.trends import fit_life_regression
from voltloom.operators.staging import pin
from voltloom.plans.ageing.fade import compute_fade_curves
from voltloom.plans.lab import Lab

CURVE_SHAPE_COLUMNS = ["v10", "v30", "v50", "v70", "v90"]


@pytest.fixture(params=["lab", "messy"])
def data_dir(request, lab_dir, messy_dir):
    return lab_dir if request.param == "lab" else messy_dir


@pytest.fixture(scope="module")
def fade(spark, lab_dir):
    return pin(compute_fade_curves(Lab.open(spark, lab_dir).cycles))


def table(df):
    return df.toArrow().to_pandas()


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors), axis=-1))


def compute_min_fit_error(terms, y):
    """Return the lowest RMSE of the least-squares fit `y = scale * term` over all `terms`."""
    scale = terms @ y / np.maximum((terms * terms).sum(axis=1), 1e-300)
    return root_mean_square(y - scale[:, None] * terms).min()


def assert_rests_are_fitted(spark, data_dir):
    points = (
        run_named_sql("operating_points", data_dir).to_pandas().query("date_time > 0")
    )
    points = points.sort_values([*CHANNEL_KEY, "date_time"])
    points["loads_so_far"] = (points.amperes != 0).cumsum()
    rests = points[points.amperes == 0].groupby([*CHANNEL_KEY, "loads_so_far"])
    expected = {
        (*key[:2], rest.date_time.min()): rest for key, rest in rests if len(rest) >= 5
    }
    actual = queries.relaxation_fit(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected) != []
    for row in actual:
        rest = expected[row[:3]]
        t = (rest.date_time.to_numpy() - row.first_tick) / SECOND
        volts = rest.volts.to_numpy()
        fitted = row.settled_voltage + row.amplitude * np.exp(-t / row.tau_seconds)
        terms = np.exp(-t / np.geomspace(10, 10_000, 1000)[:, None])
        min_rmse = compute_min_fit_error(
            terms - terms.mean(axis=1, keepdims=True), volts - volts.mean()
        )
        assert row.n_points == len(rest) and 10 <= row.tau_seconds <= 10_000
        assert row.rmse == pytest.approx(root_mean_square(volts - fitted), abs=1e-12)
        assert row.rmse <= 1.001 * min_rmse + 1e-7


def test_relaxation_fit_matches_grid_search_accuracy(spark, data_dir):
    assert_rests_are_fitted(spark, data_dir)


def test_downsampling_dense_rest_preserves_fit_accuracy(spark, tmp_path):
    lab, rng = LabBuilder(), np.random.default_rng(0)
    for channel, noise in enumerate([0, 0.002]):
        for t in np.arange(0, 2000, 0.25):
            volts = 3.6 - 0.4 * np.exp(-t / 130) + rng.normal(0, noise)
            lab.read("a", t, {22: 0.0, 21: volts}, channel)
    with simulate_large_input(spark, long_from=4000):
        assert_rests_are_fitted(spark, lab.write(tmp_path))


@pytest.mark.parametrize(
    "units, cold", [(9, "3 + id % 2"), (20, "3.3d"), (20, "3 + 0.1d * id")], ids=str
)
def test_stress_model_is_null_with_few_units_or_no_unique_solution(spark, units, cold):
    cells_df = spark.range(units).selectExpr(
        "ln(id + 2) log_life", "id / 7 rate", f"{cold} cold"
    )
    assert fit_life_regression(cells_df).collect() == [(units, None, None, None, None)]


def test_each_shape_gets_own_cluster_when_k_exceeds_distinct_shapes(spark):
    shapes_df = spark.range(9).select(
        *((col("id") % 2 + 3.0).alias(name) for name in CURVE_SHAPE_COLUMNS)
    )
    clusters_df = (
        cluster_shapes(shapes_df, 4).select("v10", "cluster", "distance").distinct()
    )
    assert sorted(clusters_df.collect()) == [
        (3, 0, pytest.approx(0)),
        (4, 1, pytest.approx(0)),
    ]


def test_circuit_fit_recovers_known_parameters(spark, tmp_path, either_scale):
    lab = build_cycling_lab(cycles=3, r0=lambda cycle: 0.01 * cycle)
    fits = queries.equivalent_circuit_fit(spark, lab.write(tmp_path)).orderBy(
        "Cycle_Index"
    )
    fits = table(fits)
    assert [*fits.r0_ohm] == pytest.approx([0.01, 0.02, 0.03], rel=0.01)
    assert [*fits.r1_ohm] == pytest.approx([0.015] * 3, rel=0.01)
    assert [*fits.tau_seconds] == pytest.approx([100] * 3)


@pytest.mark.parametrize("tau", [37, 112, 850])
def test_circuit_fit_recovers_any_time_constant(spark, tmp_path, tau):
    lab = build_cycling_lab(cycles=2, r0=lambda cycle: 0.01, tau=tau)
    for fit in queries.equivalent_circuit_fit(spark, lab.write(tmp_path)).collect():
        actual = (fit.r0_ohm, fit.r1_ohm, fit.tau_seconds)
        assert actual == pytest.approx((0.01, 0.015, tau), rel=0.02)


def test_polarization_resistance_is_null_when_load_falls_in_logging_gap(
    spark, tmp_path
):
    lab = build_cycling_lab(cycles=1, r0=lambda cycle: 0.01)
    lab.rows["readings"] = [
        row for row in lab.rows["readings"] if row[2] > tick_at(1800)
    ]
    (fit,) = queries.equivalent_circuit_fit(spark, lab.write(tmp_path)).collect()
    assert fit.r0_ohm == pytest.approx(0.01, rel=0.01)
    assert fit.r1_ohm is None


def test_anomaly_scores_flag_injected_faults_with_cause(spark, tmp_path):
    lab = build_cycling_lab(
        cycles=30,
        r0=lambda cycle: 0.02 * 1.01**cycle * (1.3 if cycle == 8 else 1),
        efficiency=lambda cycle: {1: 0.93, 15: 0.9}.get(cycle, 0.995),
        warming=lambda cycle: 25 if cycle == 22 else 3,
    )
    scores = queries.cycle_anomaly_scores(spark, lab.write(tmp_path)).collect()
    assert len(scores) == 30
    flagged = {row.Cycle_Index: row.cause for row in scores if row.is_anomaly}
    assert flagged == {8: "resistance", 15: "efficiency", 22: "heat"}


def test_later_held_out_cycles_do_not_leak_into_predictions(fade):
    truncated_fade = fade.where((col("test_id") % 4 != 0) | (col("Cycle_Index") <= 5))
    expected, actual = (
        wear.train_life_model(df)[0].drop("life") for df in (fade, truncated_fade)
    )
    assert_same_rows(expected, actual)


def test_predictions_are_null_without_training_rows(fade):
    predictions, model = wear.train_life_model(fade.where(col("test_id") % 4 == 0))
    assert model.pipeline is None
    assert {row.predicted_life for row in predictions.collect()} == {None}


def test_regression_trains_on_single_row(spark):
    examples_df = spark.createDataFrame(
        [(1, 2.0, 5.0), (4, 3.0, 9.0)], ["test_id", "x", "label"]
    )
    prediction = Regression.train(examples_df, ["x"]).prediction()
    assert examples_df.select(prediction).collect() == [(5.0,), (5.0,)]


def test_forecast_beats_persistence_baseline_on_held_out_tests(fade):
    forecasts = (
        table(wear.forecast_retention(fade, horizon=3))
        .set_index(CYCLE_KEY)
        .sort_index()
    )
    curves = table(fade).set_index(CYCLE_KEY).sort_index().retention
    assert forecasts.index.equals(
        curves[curves.groupby(UNIT_KEY).cumcount() >= 2].index
    )
    expected = curves.rename(lambda cycle: cycle - 3, level="Cycle_Index").reindex(
        forecasts.index
    )
    np.testing.assert_array_equal(forecasts.future_retention, expected)
    held_out = forecasts[forecasts.held_out]
    error = (held_out.forecast - held_out.future_retention).abs().median()
    assert (
        error <= 0.3 * (held_out.retention - held_out.future_retention).abs().median()
    )


def test_health_estimate_beats_mean_baseline_on_held_out_tests(fade):
    estimates = table(wear.estimate_health(fade))
    assert len(estimates) == fade.where("Discharge_IR > 0").count()
    held_out = estimates[estimates.held_out]
    train = estimates[~estimates.held_out]
    error = (held_out.estimated_retention - held_out.retention).abs().mean()
    assert error <= 0.3 * (train.retention.mean() - held_out.retention).abs().mean()


def test_expected_temperature_beats_constant_rise_baseline_on_held_out_tests(
    spark, lab_dir
):
    result = queries.expected_temperature(spark, lab_dir).toArrow()
    measured = result.drop_columns(["held_out", "expected"])
    assert_same_rows(measured, run_named_sql("plausible_temperatures", lab_dir))
    result = result.to_pandas().eval("rise = Temperature - ambient")
    held_out = result[result.held_out]
    train = result[~result.held_out]
    error = (held_out.expected - held_out.Temperature).abs().median()
    assert error <= 0.5 * (train.rise.median() - held_out.rise).abs().median()


@pytest.mark.parametrize(
    "query, column",
    [
        (queries.cycle_life_prediction, "predicted_life"),
        (queries.capacity_forecast, "forecast"),
        (queries.health_from_resistance, "estimated_retention"),
        (queries.expected_temperature, "expected"),
        (queries.cycle_anomaly_scores, "score"),
        (queries.discharge_shape_clusters, "distance"),
        (queries.equivalent_circuit_fit, "n_steps"),
    ],
)
def test_estimates_are_finite_on_messy_data(spark, messy_dir, query, column):
    estimates = table(query(spark, messy_dir))[column]
    assert len(estimates) > 0 and np.isfinite(estimates).all()


def test_short_cycle_fit_avoids_explode_and_matches_large_input_path(
    spark, tmp_path, capsys
):
    data_dir = build_cycling_lab(cycles=2, r0=lambda cycle: 0.01, tau=850).write(
        tmp_path
    )
    fits_df = queries.equivalent_circuit_fit(spark, data_dir)
    fits_df.explain()
    assert "explode" not in capsys.readouterr().out
    short_fits = fits_df.toArrow().sort_by("Cycle_Index").to_pylist()
    with simulate_large_input(spark):
        long_fits = (
            queries.equivalent_circuit_fit(spark, data_dir)
            .toArrow()
            .sort_by("Cycle_Index")
        )
    assert len(short_fits) == 2 and long_fits["r1_ohm"].null_count == 0
    assert short_fits == [
        pytest.approx(fit, rel=1e-6, abs=1e-9) for fit in long_fits.to_pylist()
    ]
