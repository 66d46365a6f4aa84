"""Cell temperatures and ambient (shelf) temperatures by segment."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, isnotnull, lit, when

from voltloom.functions import signals
from voltloom.keys import CYCLE_KEY, SEGMENT_KEY
from voltloom.operators import running
from voltloom.operators.intervals import IntervalIndex
from voltloom.operators.series import Series
from voltloom.plans.signals.markers import build_step_markers
from voltloom.plans.signals.readings import aux_to_readings_schema, join_to_segments

# Column name by `sensor_no`: the cell probe, then the two shelf sensors.
SENSOR_COLUMNS = {0: "Temperature", 1: "Shelf_Temp", 2: "Shelf_Temp2"}
_CELL_SENSOR_NO = 0


def get_cell_temperatures(
    aux_readings: DataFrame, segments: IntervalIndex
) -> DataFrame:
    """Return the first ingested cell temperature per segment and tick."""
    grouped = _get_cell_samples(aux_readings, segments).groupBy(
        *SEGMENT_KEY, "date_time"
    )
    return grouped.agg(signals.first_ingested().alias("Temperature"))


def get_shelf_temperatures(
    aux_readings: DataFrame, segments: IntervalIndex
) -> DataFrame:
    """Return the first ingested value per shelf sensor and tick, for every unit on the shelf."""
    return (
        _get_shelf_samples(aux_readings, segments)
        .groupBy(*SEGMENT_KEY, "sensor_no", "date_time", "auxch_id")
        .agg(signals.first_ingested().alias("shelf_temperature"))
    )


def get_simultaneous_samples(
    aux_readings: DataFrame, segments: IntervalIndex
) -> DataFrame:
    """Return the ticks on which the cell probe and both shelf sensors all reported."""
    sensor_reported = [
        bool_or(col("sensor_no") == sensor_no) for sensor_no in SENSOR_COLUMNS
    ]
    return (
        get_sensor_samples(aux_readings, segments)
        .groupBy(*SEGMENT_KEY, "db", "date_time")
        .agg(
            *signals.first_ingested_per_signal(SENSOR_COLUMNS, "sensor_no"),
            reduce(and_, sensor_reported).alias("complete"),
        )
        .where("complete")
        .drop("complete")
    )


def get_sensor_samples(aux_readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    """Return each segment's raw samples from all three sensors in `SENSOR_COLUMNS`."""
    columns = [*SEGMENT_KEY, "db", "date_time", "sensor_no", "data_value", "src_seq"]
    cell_samples = _get_cell_samples(aux_readings, segments).select(*columns)
    return cell_samples.unionByName(
        _get_shelf_samples(aux_readings, segments).select(*columns)
    )


def with_prior_shelf_values(samples: DataFrame, *extra_aggregates: Column) -> Series:
    """Return one row per tick, with each shelf sensor's latest value from strictly before it.

    This as-of join is implemented as a union and one ordered scan. `samples` comes from
    `get_sensor_samples`. Callers may union in their own rows and aggregate them per tick with
    `extra_aggregates`.
    """
    prior_values = {}
    for value_column, tick_column in (
        ("Shelf_Temp", "shelf_tick"),
        ("Shelf_Temp2", "shelf_tick2"),
    ):
        measured_at = when(col(value_column).isNotNull(), col("date_time"))
        prior_values[value_column] = running.last_non_null(value_column, strictly=True)
        prior_values[tick_column] = running.last_non_null(measured_at, strictly=True)
    return (
        Series.of(samples, SEGMENT_KEY, source="db")
        .per_position(
            *signals.first_ingested_per_signal(SENSOR_COLUMNS, "sensor_no"),
            bool_or(col("sensor_no") == _CELL_SENSOR_NO).alias("cell_reported"),
            *extra_aggregates,
        )
        .scan(**prior_values)
    )


def has_shelf_match() -> Column:
    """Return whether a `with_prior_shelf_values` row is a cell sample with both shelf values."""
    return col("cell_reported") & isnotnull("shelf_tick") & isnotnull("shelf_tick2")


def all_sensors_plausible() -> Column:
    return reduce(
        and_,
        (signals.is_plausible_temperature(name) for name in SENSOR_COLUMNS.values()),
    )


def ambient_temperature() -> Column:
    return (col("Shelf_Temp") + col("Shelf_Temp2")) / 2


def join_shelf_as_of(aux_readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    """As-of join cell temperatures to both shelf sensors' latest prior values, of any age."""
    matched = with_prior_shelf_values(
        get_sensor_samples(aux_readings, segments)
    ).rows.where(has_shelf_match())
    shelf_columns = ["Shelf_Temp", "shelf_tick", "Shelf_Temp2", "shelf_tick2"]
    return matched.select(*SEGMENT_KEY, "date_time", "Temperature", *shelf_columns)


def compute_self_heating(
    aux_readings: DataFrame, step_events: DataFrame, segments: IntervalIndex
) -> DataFrame:
    """Compute each cell's temperature rise above its shelf temperature, per cycle."""
    samples = get_sensor_samples(aux_readings, segments).unionByName(
        build_step_markers(step_events, segments), allowMissingColumns=True
    )
    labelled = with_prior_shelf_values(
        samples, F.max("Cycle_Index").alias("Cycle_Index")
    ).scan(Cycle_Index=running.last_non_null("Cycle_Index"))
    temperature_rise = col("Temperature") - ambient_temperature()
    return (
        labelled.rows.where(all_sensors_plausible() & isnotnull("Cycle_Index"))
        .groupBy(*CYCLE_KEY)
        .agg(
            count("*").alias("n_samples"),
            avg(ambient_temperature()).alias("mean_ambient"),
            avg(temperature_rise).alias("mean_rise"),
            F.max(temperature_rise).alias("max_rise"),
        )
    )


def _filter_temperatures(aux_readings: DataFrame) -> DataFrame:
    return aux_readings.where(col("data_type") == signals.TEMPERATURE)


def _get_cell_samples(aux_readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    probe_readings = aux_to_readings_schema(_filter_temperatures(aux_readings))
    return join_to_segments(probe_readings, segments).withColumn(
        "sensor_no", lit(_CELL_SENSOR_NO)
    )


def _get_shelf_samples(aux_readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    offset = (col("auxch_id") - signals.FIRST_SHELF_SENSOR) % 2
    shelf_readings = (
        _filter_temperatures(aux_readings)
        .where(signals.is_shelf_sensor())
        .withColumns(
            {"shelf": col("auxch_id") - offset, "sensor_no": (offset + 1).cast("int")}
        )
    )
    derived_keys = {"shelf": signals.first_shelf_sensor()}
    return segments.match(
        shelf_readings, on=["db", "shelf"], bring=SEGMENT_KEY, derived=derived_keys
    )
