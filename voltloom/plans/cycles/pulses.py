"""Pulse resistance computed from raw readings, without the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from voltloom.functions import signals, ticks
from voltloom.keys import CHANNEL_KEY
from voltloom.operators import running
from voltloom.operators.series import Series

# A pulse is a current change of at least PULSE_MIN_AMPERES within PULSE_MAX_TICKS.
PULSE_MIN_AMPERES = 0.1
PULSE_MAX_TICKS = 2 * ticks.SECOND


def operating_points(readings: DataFrame) -> Series:
    """Return a per-channel series of the ticks that have both a `current` and a `voltage`."""
    signal_columns = {signals.CURRENT: "current", signals.VOLTAGE: "voltage"}
    return (
        Series.of(
            readings.where(col("data_type").isin(*signal_columns)),
            CHANNEL_KEY,
            source="db",
        )
        .per_position(*signals.first_ingested_per_signal(signal_columns))
        .where(isnotnull("current") & isnotnull("voltage"))
    )


def pulse_resistance(readings: DataFrame) -> DataFrame:
    """Compute the resistance at each current pulse using Ohm's law (dV/dI)."""
    previous_point = running.previous_row("date_time", "current", "voltage")
    points = operating_points(readings).scan(before=previous_point).rows
    current_delta = col("current") - col("before.current")
    within_max_gap = col("date_time") - col("before.date_time") <= PULSE_MAX_TICKS
    return points.where(
        within_max_gap & (F.abs(current_delta) >= PULSE_MIN_AMPERES)
    ).select(
        *CHANNEL_KEY,
        "date_time",
        col("before.current").alias("current_before"),
        col("current").alias("current_after"),
        ((col("voltage") - col("before.voltage")) / current_delta).alias(
            "resistance_ohm"
        ),
    )
