"""Data-quality and safety reports on a lab folder."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.functions import ticks
from voltloom.plans.catalog.windows import split_into_segments
from voltloom.plans.lab import DEFAULT_AS_OF, Lab
from voltloom.plans.quality import delivery, sensors, values
from voltloom.plans.quality.values import SafetyLimits
from voltloom.sources.tables import read_table


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dead, open-circuit and stuck temperature sensors across all cyclers."""
    return sensors.summarize_sensor_health(read_table(spark, data_dir, "aux_readings"))


def shelf_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the offset and drift rate between the two sensors on each shelf."""
    return sensors.estimate_shelf_drift(read_table(spark, data_dir, "aux_readings"))


def temperature_rise_alerts(
    spark: SparkSession,
    data_dir: str,
    degrees: float = 10.0,
    within_seconds: int = 3600,
) -> DataFrame:
    """Detect rapid rises in cell or shelf temperature, an early sign of thermal runaway."""
    aux_readings = read_table(spark, data_dir, "aux_readings")
    return sensors.detect_temperature_rises(
        aux_readings, degrees, within_seconds * ticks.SECOND
    )


def limit_excursions(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_AS_OF,
    limits: SafetyLimits = SafetyLimits(),
) -> DataFrame:
    """Find periods when a cell under test was outside its safe voltage or temperature range."""
    return values.find_limit_excursions(Lab.open(spark, data_dir, now).frame, limits)


def voltage_spikes(spark: SparkSession, data_dir: str, volts: float = 0.5) -> DataFrame:
    """Detect isolated voltage spikes in the raw readings and give a replacement value for each."""
    return values.detect_voltage_spikes(read_table(spark, data_dir, "readings"), volts)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signals logged with conflicting values on the same tick."""
    lab = Lab.open(spark, data_dir)
    return values.find_conflicting_duplicates(lab["readings"], lab["aux_readings"])


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per signal and database to help detect miscalibration."""
    return values.signal_quantiles(read_table(spark, data_dir, "readings"))


def logging_gaps(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_AS_OF,
    silence_seconds: int = 7200,
) -> DataFrame:
    """Find logging outages within runs, which gap filling would hide."""
    lab = Lab.open(spark, data_dir, now)
    gap_threshold = silence_seconds * ticks.SECOND
    return delivery.find_gaps(
        lab["readings"], lab["step_events"], lab.segments, gap_threshold
    )


def abandoned_runs(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF, idle_days: int = 14
) -> DataFrame:
    """List runs that are still open in the catalog, flagging those idle for more than `idle_days`."""
    lab = Lab.open(spark, data_dir, now)
    return delivery.flag_idle_runs(
        lab["readings"], lab.units, lab.windows, idle_days * ticks.DAY
    )


def orphan_readings(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Report readings that are not exported because they match no current run window."""
    lab = Lab.open(spark, data_dir, now)
    return delivery.find_orphan_readings(
        lab["readings"], split_into_segments(lab.windows)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and lateness of out-of-order readings on each channel."""
    return delivery.summarize_late_arrivals(read_table(spark, data_dir, "readings"))
