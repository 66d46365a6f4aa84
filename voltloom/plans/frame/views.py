"""Derived views of the time series: resampling, downsampling for charts and fill provenance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from voltloom.functions.numbers import floor_to, truncating_div
from voltloom.keys import SEGMENT_KEY, UNIT_KEY
from voltloom.operators import running
from voltloom.operators.series import Series
from voltloom.plans.frame import assembly
from voltloom.plans.frame.assembly import SECTION_KEYS
from voltloom.plans.signals import seeds

# These columns are piecewise constant, so they are forward-filled rather than interpolated.
_FORWARD_FILLED_COLUMNS = ["Step_Index", "Cycle_Index", "Current"]
_INTERPOLATED_COLUMNS = ["Voltage", "Temperature"]


def resample(timeline: Series, period: int) -> DataFrame:
    """Resample each segment at every multiple of `period` ticks, using only measured values.

    Each measured row is exploded into the grid ticks from its own tick up to the next row's, which
    avoids building and joining a separate time grid.
    """
    tick = col("date_time")
    scans = {name: running.last_non_null(name) for name in _FORWARD_FILLED_COLUMNS}
    for name in _INTERPOLATED_COLUMNS:
        measured_tick = when(isnotnull(name), tick)
        scans |= {
            f"{name}_before": running.last_non_null(name),
            f"{name}_from": running.last_non_null(measured_tick),
            f"{name}_after": running.next_non_null(name, strictly=True),
            f"{name}_until": running.next_non_null(measured_tick, strictly=True),
        }
    scans["following"] = running.next_row(tick)
    # Use the same partitioning as the timeline's own scans to reuse its sort.
    scanned = timeline.scan(
        **{name: agg.per(*SECTION_KEYS) for name, agg in scans.items()}
    )
    grid_start = floor_to(tick + (period - 1), period)
    grid_end = coalesce(col("following.date_time") - 1, tick)
    return (
        scanned.rows.where(grid_start <= grid_end)
        .withColumn("clock", explode(sequence(grid_start, grid_end, lit(period))))
        .select(
            *SEGMENT_KEY,
            col("clock").alias("date_time"),
            *_FORWARD_FILLED_COLUMNS,
            *(
                _interpolate(name, col("clock")).alias(name)
                for name in _INTERPOLATED_COLUMNS
            ),
        )
    )


def _interpolate(name: str, tick: Column) -> Column:
    prev_value = col(f"{name}_before")
    next_value = col(f"{name}_after")
    prev_tick = col(f"{name}_from")
    next_tick = col(f"{name}_until")
    interpolated = prev_value + (next_value - prev_value) * (
        (tick - prev_tick) / (next_tick - prev_tick)
    )
    return when(tick == prev_tick, prev_value).otherwise(interpolated)


def downsample_voltage(frame: Series, buckets: int) -> DataFrame:
    """Keep the first, last, minimum and maximum voltage in each of `buckets` equal time intervals.

    This is M4 downsampling: with one bucket per pixel column, the line chart matches the full data.
    """
    tick = col("date_time")
    voltage = col("Voltage")
    with_bounds = frame.where(voltage.isNotNull()).scan(
        first_tick=running.final_value(running.lowest(tick)),
        last_tick=running.final_value(running.highest(tick)),
    )
    elapsed = (tick - col("first_tick")).cast("decimal(20,0)")
    bucket = truncating_div(elapsed * buckets, col("last_tick") - col("first_tick") + 1)
    point = struct("Data_Point", "DateTime", "Voltage")
    extremes = [
        min_by(point, struct(sort_key, "Data_Point"))
        for sort_key in (tick, -tick, voltage, -voltage)
    ]
    return (
        with_bounds.rows.groupBy(*UNIT_KEY, bucket.cast("int").alias("bucket"))
        .agg(array_distinct(array(*extremes)).alias("points"))
        .select(*UNIT_KEY, "bucket", inline("points"))
        .select(*UNIT_KEY, "Data_Point", "bucket", "DateTime", "Voltage")
    )


def summarize_provenance(frame: DataFrame, signals: list[str]) -> DataFrame:
    """Count the null, zero-seeded, measured and filled export values per unit and signal."""
    stage_cols = [
        [assembly.measured_column_name(name), assembly.carried(name), name]
        for name in signals
    ]
    non_null_counts = frame.groupBy(*UNIT_KEY, "logged").agg(
        F.count("*").alias("n_rows"),
        *(
            F.count(column).alias(column)
            for columns in stage_cols
            for column in columns
        ),
    )
    provenance = non_null_counts.select(
        *UNIT_KEY, inline(array(*map(_provenance_counts, signals)))
    )
    count_cols = [name for name in provenance.columns if name.startswith("n_")]
    return provenance.groupBy(*UNIT_KEY, "signal").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _provenance_counts(signal: str) -> Column:
    """Derive a signal's row counts by provenance from its non-null counts after each fill stage."""
    is_seeded = seeds.is_seeded(signal)
    measured_count = col(assembly.measured_column_name(signal))
    ffill_count = col(assembly.carried(signal))

    def zero_if_seeded(count: Column) -> Column:
        return when(is_seeded, 0).otherwise(count)

    return struct(
        lit(signal).alias("signal"),
        (col("n_rows") - col(signal)).alias("n_null"),
        when(is_seeded, col("n_rows")).otherwise(0).alias("n_zeroed"),
        zero_if_seeded(measured_count).alias("n_measured"),
        zero_if_seeded(ffill_count - measured_count).alias("n_forward"),
        zero_if_seeded(col(signal) - ffill_count).alias("n_backward"),
    )
