"""Predict cell temperature from load and shelf temperature, to help detect abnormal heating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnotnull, isnull, log1p, when, zeroifnull

from voltloom.functions import signals, ticks
from voltloom.functions.numbers import clamp
from voltloom.keys import SEGMENT_KEY, UNIT_KEY
from voltloom.models.regression import held_out, train_regression
from voltloom.operators import running
from voltloom.operators.lookups import Lookup
from voltloom.plans.lab import Lab
from voltloom.plans.signals import temperature
from voltloom.plans.signals.readings import join_to_segments

_LOAD_SIGNALS = {signals.CURRENT: "amperes", signals.RESISTANCE: "ohms"}
# Cell temperature lags the load. The model combines a fast and a slow time constant, in seconds.
_THERMAL_TIME_CONSTANTS = (200, 800)
_MAX_C_RATE = 10
_MAX_WATTS = 20


def predict_temperatures(lab: Lab) -> DataFrame:
    """Return each plausible cell temperature with its prediction from load and shelf temperature."""
    capacity_lookup = Lookup.of(lab.cells.select(*UNIT_KEY, "nominal_capacity"))
    samples = capacity_lookup.join(
        _samples_with_load(lab), UNIT_KEY, "left", spread="date_time"
    )
    output_cols = [*SEGMENT_KEY, "date_time", held_out(), "Temperature", "ambient"]
    examples, model = train_regression(
        samples, output_cols, _build_features(), col("Temperature") - col("ambient")
    )
    return examples.select(
        *output_cols, (col("ambient") + model.prediction()).alias("expected")
    )


def _samples_with_load(lab: Lab) -> DataFrame:
    """Return cell temperatures with the shelf and load values as of each tick, with no lookahead."""
    load = join_to_segments(
        lab["readings"].where(col("data_type").isin(*_LOAD_SIGNALS)), lab.segments
    )
    sensors = temperature.get_sensor_samples(lab["aux_readings"], lab.segments)
    tick = col("date_time")
    is_loaded = col("amperes") != 0
    timeline = temperature.with_prior_shelf_values(
        sensors.unionByName(load, allowMissingColumns=True),
        *signals.first_ingested_per_signal(_LOAD_SIGNALS),
    ).scan(
        amperes=running.last_non_null("amperes"),
        ohms=running.last_non_null("ohms"),
        last_load=running.last_non_null(when(is_loaded, col("amperes"))),
        loaded_at=running.last_non_null(when(is_loaded, tick)),
        rested_at=running.last_non_null(when(~is_loaded, tick)),
    )
    valid_samples = timeline.rows.where(temperature.all_sensors_plausible())
    return valid_samples.withColumn("ambient", temperature.ambient_temperature())


def _build_features() -> dict[str, Column]:
    """Build features from the latest load, scaled by the thermal response for each time constant."""
    amperes = F.abs("last_load")
    c_rate = clamp(amperes / col("nominal_capacity"), 0, _MAX_C_RATE)
    heat_sources = {
        "any": isnotnull("last_load").cast("double"),
        "rate": c_rate,
        "charge_rate": when(col("last_load") > 0, c_rate).otherwise(0.0),
        "unrated": when(isnull("nominal_capacity"), log1p(amperes)),
        "watts": clamp(amperes * amperes * col("ohms"), 0, _MAX_WATTS),
    }
    return {
        f"{name}_{tau}": zeroifnull(source * _thermal_response(tau))
        for name, source in heat_sources.items()
        for tau in _THERMAL_TIME_CONSTANTS
    }


def _thermal_response(tau: int) -> Column:
    def decay_since(tick_col: str) -> Column:
        return zeroifnull(
            exp(-ticks.to_seconds(col("date_time") - col(tick_col)) / tau)
        )

    heating_response = 1 - decay_since("rested_at")
    return when(col("amperes") != 0, heating_response).otherwise(
        decay_since("loaded_at")
    )
