"""Query entry points that fit curves and train models on a lab data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.models import (
    anomalies,
    circuit,
    relaxation,
    similarity,
    thermal,
    trends,
    wear,
)
from voltloom.operators.staging import new_scratch_path
from voltloom.plans.ageing.fade import compute_fade_curves
from voltloom.plans.cycles.curves import incremental_capacity
from voltloom.plans.lab import DEFAULT_AS_OF, Lab
from voltloom.sources.tables import read_table


def resistance_growth(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each cell's internal resistance growth per cycle, robust to outlier cycles."""
    return trends.estimate_resistance_growth(Lab.open(spark, data_dir, now).cycles)


def fade_power_law_fit(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a power law to each cell's capacity loss. An exponent above 1 means ageing accelerates."""
    return trends.fit_fade_power_law(_load_fade_curves(spark, data_dir, now))


def ageing_stress_model(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Model the effect of charge rate and temperature on cycle life across the whole lab."""
    lab = Lab.open(spark, data_dir, now)
    return trends.fit_stress_model(lab.cycles, lab.cells)


def relaxation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the open-circuit voltage and relaxation time constant for each rest."""
    return relaxation.fit_relaxation_curves(read_table(spark, data_dir, "readings"))


def equivalent_circuit_fit(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Fit an RC model per cell and cycle to separate ohmic from polarization losses."""
    return circuit.fit_circuits(Lab.open(spark, data_dir, now).frame)


def similar_cells(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF, count: int = 5
) -> DataFrame:
    """For each cell, find the cells from other tests with the most similar early capacity fade."""
    return similarity.find_similar_cells(_load_fade_curves(spark, data_dir, now), count)


def discharge_shape_clusters(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF, count: int = 4
) -> DataFrame:
    """Cluster all discharges by the shape of their voltage curve."""
    curves = incremental_capacity(Lab.open(spark, data_dir, now).frame)
    return similarity.cluster_shapes(similarity.extract_discharge_shapes(curves), count)


def cycle_life_prediction(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each cell's cycle life from its first five cycles and save the model to `model_dir`."""
    predictions, model = wear.train_life_model(_load_fade_curves(spark, data_dir, now))
    model.save(model_dir or new_scratch_path(spark, "life-model"))
    return predictions


def capacity_forecast(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF, horizon: int = 3
) -> DataFrame:
    """Forecast each cell's capacity retention `horizon` cycles ahead from its history."""
    return wear.forecast_retention(_load_fade_curves(spark, data_dir, now), horizon)


def health_from_resistance(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate remaining capacity from resistance and temperature, without a full discharge."""
    return wear.estimate_health(_load_fade_curves(spark, data_dir, now))


def expected_temperature(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Predict each cell's expected temperature from its load and shelf temperature."""
    return thermal.predict_temperatures(Lab.open(spark, data_dir, now))


def cycle_anomaly_scores(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF, threshold: float = 6.0
) -> DataFrame:
    """Compute anomaly scores for each cycle's efficiency, resistance, heating and voltage."""
    return anomalies.score_cycles(Lab.open(spark, data_dir, now).frame.rows, threshold)


def _load_fade_curves(spark: SparkSession, data_dir: str, now: int) -> DataFrame:
    return compute_fade_curves(Lab.open(spark, data_dir, now).cycles)
