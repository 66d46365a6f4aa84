"""Value checks: safety limit violations, spikes, conflicting duplicates and miscalibration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    sort_array,
    when,
    xxhash64,
)

from voltloom.functions import signals
from voltloom.functions.numbers import nan_as_null
from voltloom.keys import CHANNEL_KEY, SAMPLE_KEY, UNIT_KEY
from voltloom.operators import running
from voltloom.operators.lookups import Lookup
from voltloom.operators.series import Series
from voltloom.plans.cycles.summary import duration_seconds
from voltloom.plans.frame.assembly import SECTION_KEYS
from voltloom.plans.signals.readings import aux_to_readings_schema

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


@dataclass(frozen=True)
class SafetyLimits:
    """The safe range of a cell under test, in volts and degrees Celsius."""

    max_voltage: float = 4.25
    min_voltage: float = 2.4
    max_temperature: float = 50.0


def find_limit_excursions(frame: Series, limits: SafetyLimits) -> DataFrame:
    """Return one row per excursion: consecutive rows of a segment that violate the same limit."""
    voltage = col("Voltage")
    temperature = col("Temperature")
    data_point = col("Data_Point")
    violations = array(
        when(voltage > limits.max_voltage, "over_voltage"),
        when(voltage < limits.min_voltage, "under_voltage"),
        when(temperature > limits.max_temperature, "over_temperature"),
    )
    is_excursion_start = ~col("before.Data_Point").eqNullSafe(data_point - 1)
    excursions = (
        frame.with_columns(kind=explode(violations))
        .where(isnotnull("kind"))
        .subdivide("kind", *SECTION_KEYS)
        .scan(before=running.previous_row(data_point))
        .scan(first_point=running.last_non_null(when(is_excursion_start, data_point)))
    )
    extreme_value = (
        when(col("kind") == "over_voltage", F.max(voltage))
        .when(col("kind") == "under_voltage", F.min(voltage))
        .otherwise(F.max(temperature))
    )
    return excursions.rows.groupBy(*UNIT_KEY, "kind", "first_point").agg(
        min_by("Cycle_Index", data_point).alias("Cycle_Index"),
        count("*").alias("n_rows"),
        duration_seconds().alias("seconds"),
        extreme_value.alias("worst"),
    )


def voltage_series(readings: DataFrame) -> Series:
    """Return the first ingested `voltage` per channel and tick, dropping missing values."""
    voltages = readings.where(
        (col("data_type") == signals.VOLTAGE) & (col("date_time") > 0)
    )
    return (
        Series.of(voltages, CHANNEL_KEY, source="db")
        .per_position(signals.first_ingested().alias("voltage"))
        .where(isnotnull("voltage"))
    )


def detect_voltage_spikes(readings: DataFrame, threshold_volts: float) -> DataFrame:
    """Return samples more than `threshold_volts` from their centered five-sample rolling median."""
    with_neighbors = (
        voltage_series(readings)
        .scan(before=running.previous_row("voltage"), after=running.next_row("voltage"))
        .scan(
            far_before=running.previous_row("before.voltage"),
            far_after=running.next_row("after.voltage"),
        )
    )
    window = array(
        "far_before.voltage",
        "before.voltage",
        "voltage",
        "after.voltage",
        "far_after.voltage",
    )
    return (
        with_neighbors.rows.where(
            isnotnull("far_before.voltage") & isnotnull("far_after.voltage")
        )
        .select(
            *CHANNEL_KEY,
            "date_time",
            "voltage",
            sort_array(window)[2].alias("median_voltage"),
        )
        .where(F.abs(col("voltage") - col("median_voltage")) > threshold_volts)
    )


def find_conflicting_duplicates(
    readings: DataFrame, aux_readings: DataFrame
) -> DataFrame:
    """Return samples whose duplicates have different values, with the value that exports keep.

    Counting distinct versions needs a second shuffle, so it is only done for conflicting keys.
    """
    key_columns = ["source_table", *SAMPLE_KEY]
    all_readings = readings.withColumn("source_table", lit("readings")).unionByName(
        aux_to_readings_schema(aux_readings).withColumn(
            "source_table", lit("aux_readings")
        )
    )
    value = nan_as_null("data_value")
    min_value, max_value = F.min(value), F.max(value)
    has_conflict = (
        (min_value < max_value) | (bool_or(value.isNull()) & min_value.isNotNull())
    ).alias("disagree")
    # Hashing the key keeps the lookup small. The check below removes any hash collisions.
    key_hash = xxhash64(*key_columns).alias("digest")
    conflicts = Lookup.of(
        all_readings.groupBy(*key_columns)
        .agg(has_conflict)
        .where("disagree")
        .select(key_hash)
    )
    return (
        conflicts.join(
            all_readings.select("*", key_hash),
            ["digest"],
            "left_semi",
            spread="src_seq",
        )
        .groupBy(*key_columns)
        .agg(
            count_distinct("src_seq").alias("n_versions"),
            signals.first_ingested().alias("kept_value"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            has_conflict,
        )
        .where("disagree")
        .drop("disagree")
    )


def signal_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate p01, p50 and p99 per database and signal code, using mergeable sketches."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = percentile_approx(
        "data_value", [*probabilities.values()], _QUANTILE_ACCURACY
    )
    return (
        readings.where(nan_as_null("data_value").isNotNull())
        .groupBy("db", "data_type")
        .agg(
            count("*").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )
