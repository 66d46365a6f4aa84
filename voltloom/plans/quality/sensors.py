"""Temperature sensor checks that use only raw readings, without the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    regr_slope,
    struct,
    when,
)

from voltloom.functions import signals, ticks
from voltloom.functions.numbers import floor_div
from voltloom.keys import SENSOR_KEY
from voltloom.operators import running
from voltloom.operators.series import Series
from voltloom.operators.trailing import rolling_aggregate


def summarize_sensor_health(aux_readings: DataFrame) -> DataFrame:
    """Count each sensor's missing and implausible samples and find its longest constant-value run."""
    value, tick = col("value"), col("date_time")
    temperature_readings = aux_readings.where(
        (col("data_type") == signals.TEMPERATURE) & (tick > 0)
    )
    has_changed = value.isNotNull() & ~value.eqNullSafe(col("before"))
    samples = (
        Series.of(temperature_readings, SENSOR_KEY, source="db")
        .per_position(signals.first_ingested().alias("value"))
        .scan(before=running.last_non_null(value, strictly=True))
        .scan(changed_at=running.last_non_null(when(has_changed, tick)))
    )
    # Each sensor's missing samples form a separate group with a null start.
    run_start = when(value.isNotNull(), col("changed_at")).alias("start")
    runs = samples.rows.groupBy(*SENSOR_KEY, run_start).agg(
        count("*").alias("n_samples"),
        count(value).alias("length"),
        count_if(~signals.is_plausible_temperature(value)).alias("n_implausible"),
    )
    return runs.groupBy(*SENSOR_KEY).agg(
        F.sum("n_samples").alias("n_samples"),
        F.sum(col("n_samples") - col("length")).alias("n_missing"),
        F.sum("n_implausible").alias("n_implausible"),
        F.max("length").alias("longest_stuck"),
        min_by("start", struct(-col("length"), "start")).alias("stuck_from"),
    )


def estimate_shelf_drift(aux_readings: DataFrame) -> DataFrame:
    """Estimate the mean offset and drift rate of each shelf's second sensor relative to its first.

    The sensors are co-located, so a growing difference indicates drift, not ambient change. They
    report on different ticks, so hourly means are compared wherever both have plausible values.
    """
    celsius = col("celsius")
    pair_index = (col("auxch_id") - signals.FIRST_SHELF_SENSOR) % 2
    is_shelf_temperature = (
        col("data_type") == signals.TEMPERATURE
    ) & signals.is_shelf_sensor()
    difference = avg(when(pair_index == 1, celsius)) - avg(
        when(pair_index == 0, celsius)
    )
    first_sensor_id = (col("auxch_id") - pair_index).alias("shelf_sensor")
    return (
        aux_readings.where(is_shelf_temperature & (col("date_time") > 0))
        .groupBy(*SENSOR_KEY, "date_time")
        .agg(signals.first_ingested().alias("celsius"))
        .where(signals.is_plausible_temperature(celsius))
        .groupBy(
            "db", first_sensor_id, floor_div("date_time", ticks.HOUR).alias("hour")
        )
        .agg(difference.alias("difference"))
        .where(isnotnull("difference"))
        .groupBy("db", "shelf_sensor")
        .agg(
            count("*").alias("n_hours"),
            avg("difference").alias("mean_difference"),
            F.round(24 * regr_slope("difference", "hour"), 4).alias("degrees_per_day"),
        )
    )


def detect_temperature_rises(
    aux_readings: DataFrame, degrees: float, lookback: int
) -> DataFrame:
    """Find samples at least `degrees` above their sensor's minimum over the last `lookback` ticks."""
    raw_value = signals.first_ingested()
    samples = rolling_aggregate(
        aux_readings.where(col("data_type") == signals.TEMPERATURE),
        SENSOR_KEY,
        lookback,
        per_tick=[
            when(signals.is_plausible_temperature(raw_value), raw_value).alias(
                "temperature"
            )
        ],
        baseline=(running.lowest, col("temperature")),
    )
    rise = col("temperature") - col("baseline")
    return samples.withColumn("rise", rise).where(col("rise") >= degrees)
