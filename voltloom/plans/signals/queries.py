"""Queries for a lab folder's measurements by test run, before gap filling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voltloom.functions import signals, ticks
from voltloom.functions.numbers import nan_as_null
from voltloom.keys import CHANNEL_KEY, SEGMENT_KEY
from voltloom.plans.lab import DEFAULT_AS_OF, Lab
from voltloom.plans.signals import markers, readings, seeds, temperature
from voltloom.sources.tables import read_table


def signal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a known signal code, labelled with the signal name."""
    known_readings = read_table(spark, data_dir, "readings").where(
        signals.is_known_signal()
    )
    return known_readings.select(
        *CHANNEL_KEY,
        "date_time",
        signals.signal_label().alias("signal"),
        nan_as_null("data_value").alias("data_value"),
    )


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step events with their tick converted to epoch seconds and a UTC date."""
    return read_table(spark, data_dir, "step_events").withColumns(
        {
            "epoch_seconds": ticks.to_seconds("date_time"),
            "day": ticks.to_date("date_time"),
        }
    )


def run_segments(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return every segment with its raw row count from each measurement table."""
    lab = Lab.open(spark, data_dir, now)
    measurement_tables = (lab["readings"], lab["aux_readings"], lab["step_events"])
    return readings.compute_segment_stats(lab.segments, *measurement_tables).drop(
        "first_reading", "logged"
    )


def nonempty_segments(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the segments that contain readings. Only these are exported."""
    lab = Lab.open(spark, data_dir, now)
    segment_stats = readings.compute_segment_stats(lab.segments, lab["readings"])
    return segment_stats.where(seeds.has_readings()).drop("logged")


def readings_scan(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each segment's raw readings, including unknown codes and duplicates."""
    lab = Lab.open(spark, data_dir, now)
    return readings.join_to_segments(lab["readings"], lab.segments).select(
        *SEGMENT_KEY,
        "data_type",
        "date_time",
        nan_as_null("data_value").alias("data_value"),
        "src_seq",
    )


def step_events_scan(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each segment's raw step events, including duplicates."""
    lab = Lab.open(spark, data_dir, now)
    return markers.join_events_to_segments(lab["step_events"], lab.segments).select(
        *SEGMENT_KEY,
        "date_time",
        col("new_step_id").alias("Step_Index"),
        col("new_cycle_id").alias("Cycle_Index"),
    )


def signal_scan(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_AS_OF,
    code: int = signals.RESISTANCE,
    name: str = "Unknown",
) -> DataFrame:
    """Return the raw series of one signal code for every run, for ad hoc inspection."""
    lab = Lab.open(spark, data_dir, now)
    return readings.select_raw_signal(lab["readings"], lab.segments, code, name)


def distinct_signal_codes(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the signal codes each unit logged, including those that the export ignores."""
    lab = Lab.open(spark, data_dir, now)
    return readings.summarize_logged_codes(lab["readings"], lab.segments)


def dedup_readings(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Deduplicate readings, keeping the first ingested value per segment, code and tick."""
    lab = Lab.open(spark, data_dir, now)
    return readings.deduplicate_readings(lab["readings"], lab.segments)


def time_order(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the distinct ticks of each segment's readings, numbered chronologically."""
    lab = Lab.open(spark, data_dir, now)
    return readings.number_ticks(lab["readings"], lab.segments)


def named_samples(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each run's readings in long format, with signal names and sample numbers."""
    lab = Lab.open(spark, data_dir, now)
    return readings.number_samples(lab["readings"], lab.segments)


def zero_seeds(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the placeholder zeros for signals that a segment never logged."""
    lab = Lab.open(spark, data_dir, now)
    return seeds.build_seed_rows(
        readings.compute_segment_stats(lab.segments, lab["readings"])
    )


def pivot_signals(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Pivot readings to one row per segment and tick, seeding missing signals with one zero."""
    lab = Lab.open(spark, data_dir, now)
    return readings.pivot_with_zero_seeds(lab["readings"], lab.segments)


def pivot_signals_unseeded(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Pivot readings to one row per segment and tick, with measured values only."""
    lab = Lab.open(spark, data_dir, now)
    return readings.pivot(lab["readings"], lab.segments)


def step_markers(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the markers that label the time series: the first start of each step per cycle."""
    lab = Lab.open(spark, data_dir, now)
    return markers.build_step_markers(lab["step_events"], lab.segments).drop("db")


def lost_step_markers(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the step changes that the export drops, such as repeated pulses."""
    lab = Lab.open(spark, data_dir, now)
    return markers.find_dropped_markers(lab["step_events"], lab.segments)


def aux_temperature(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the measured cell temperatures of every run."""
    lab = Lab.open(spark, data_dir, now)
    return temperature.get_cell_temperatures(lab["aux_readings"], lab.segments)


def shelf_temperatures(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ambient temperatures of every run, from the two sensors on its shelf."""
    lab = Lab.open(spark, data_dir, now)
    return temperature.get_shelf_temperatures(lab["aux_readings"], lab.segments)


def shelf_exact_join(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Join each cell temperature to both shelf temperatures with the same tick."""
    lab = Lab.open(spark, data_dir, now)
    return temperature.get_simultaneous_samples(lab["aux_readings"], lab.segments).drop(
        "db"
    )


def shelf_asof_join(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """As-of join each cell temperature to the latest prior value of both shelf sensors."""
    lab = Lab.open(spark, data_dir, now)
    return temperature.join_shelf_as_of(lab["aux_readings"], lab.segments)


def self_heating(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each cell's temperature rise above its shelf temperature, per cycle."""
    lab = Lab.open(spark, data_dir, now)
    return temperature.compute_self_heating(
        lab["aux_readings"], lab["step_events"], lab.segments
    )


def approx_export_sizes(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the row count of each unit's export without building it."""
    lab = Lab.open(spark, data_dir, now)
    return readings.estimate_export_sizes(
        lab.units, lab["readings"], lab["aux_readings"], lab.segments
    )
