"""Exponential fits of cell voltage relaxation during rests."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log1p

from voltloom.functions import ticks
from voltloom.keys import CHANNEL_KEY
from voltloom.operators.curve_fit import CurveFamily, fit_curves
from voltloom.plans.cycles.pulses import operating_points

TAU_BOUNDS_SECONDS = (10.0, 10_000.0)

EXPONENTIAL_DECAY = CurveFamily(
    on_arrays=lambda seconds, tau: np.exp(-seconds / tau),
    on_columns=lambda seconds, tau: exp(-seconds / tau),
    shapes=TAU_BOUNDS_SECONDS,
    has_offset=True,
    # Bins widen with time, so a year-long rest has about 3,000 bins at any logging rate.
    bins=lambda seconds: 200 * log1p(seconds / TAU_BOUNDS_SECONDS[0]),
)

_MIN_POINTS = 5


def fit_relaxation_curves(readings: DataFrame) -> DataFrame:
    """Fit `voltage = settled_voltage + amplitude * exp(-t / tau_seconds)` to every rest."""
    is_resting = col("current") == 0
    series = operating_points(readings.where(col("date_time") > 0))
    rests = series.label_runs("first_tick", [is_resting]).rows.where(is_resting)
    elapsed = ticks.to_seconds(col("date_time") - col("first_tick"))
    points = rests.withColumns({"x": elapsed, "y": col("voltage")})
    return fit_curves(
        points, [*CHANNEL_KEY, "first_tick"], EXPONENTIAL_DECAY, _MIN_POINTS
    ).withColumnsRenamed(
        {"offset": "settled_voltage", "scale": "amplitude", "shape": "tau_seconds"}
    )
