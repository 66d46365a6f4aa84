"""Cycler signal codes, sensor IDs and related column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, min_by, when

from voltloom.functions.numbers import (
    ColumnOrName,
    as_column,
    clamp,
    floor_div,
    nan_as_null,
)

CURRENT = 22
VOLTAGE = 21
RESISTANCE = 30

# Maps reading `data_type` codes to column names, in export column order.
READING_SIGNALS = {
    22: "Current",
    21: "Voltage",
    23: "Charge_Capacity",
    24: "Discharge_Capacity",
    25: "Charge_Energy",
    26: "Discharge_Energy",
    27: "dV_dt",
    30: "Internal_Resistance",
}

# `data_type` codes of auxiliary readings.
AUX_VOLTAGE = 0
TEMPERATURE = 1

_LABELS = {"dV_dt": "dV/dt"}

# There are six shelves, each with eight channels and two sensors. Sensor IDs run from 49 to 60.
FIRST_SHELF_SENSOR = 49
LAST_SHELF_SENSOR = 60
_SHELVES = 6
_CHANNELS_PER_SHELF = 8

# Valid range for a working temperature probe, in degrees Celsius.
_COLDEST, _HOTTEST = -50, 200


def label(column: str) -> str:
    """Return a column's display name, as used in CSV headers."""
    return _LABELS.get(column, column)


def is_known_signal(code: ColumnOrName = "data_type") -> Column:
    return as_column(code).isin(*READING_SIGNALS)


def signal_label(code: ColumnOrName = "data_type") -> Column:
    """Map a signal code to its display name, or null if the code is unknown."""
    code = as_column(code)
    cases = (
        when(code == signal_code, label(name))
        for signal_code, name in READING_SIGNALS.items()
    )
    return coalesce(*cases)


def first_ingested(condition: Column | None = None) -> Column:
    """Build an aggregate that returns the first ingested value, even if it is null.

    Cyclers resend samples, sometimes with a different value. `condition` filters the input rows.
    """
    order_key = col("src_seq") if condition is None else when(condition, col("src_seq"))
    return nan_as_null(min_by("data_value", order_key))


def first_ingested_per_signal(
    signals: Mapping[int, str], code_col: str = "data_type"
) -> list[Column]:
    """Build aggregates that deduplicate samples and pivot codes to columns in a single pass."""
    return [
        first_ingested(col(code_col) == code).alias(name)
        for code, name in signals.items()
    ]


def phase(current: ColumnOrName) -> Column:
    """Classify the current as 'charge', 'discharge' or 'rest' by its sign. Null stays null."""
    current = as_column(current)
    return (
        when(current > 0, "charge")
        .when(current < 0, "discharge")
        .when(current == 0, "rest")
    )


def is_plausible_temperature(temperature: ColumnOrName) -> Column:
    return as_column(temperature).between(_COLDEST, _HOTTEST)


def is_shelf_sensor(sensor: ColumnOrName = "auxch_id") -> Column:
    return as_column(sensor).between(FIRST_SHELF_SENSOR, LAST_SHELF_SENSOR)


def first_shelf_sensor(channel: ColumnOrName = "channel_id") -> Column:
    """Return the ID of the first sensor on a channel's shelf. The second sensor has the next ID.

    Channels up to 8 map to the first shelf, 9 to 16 to the second, and all above 40 to the last.
    """
    shelf_index = clamp(
        floor_div(as_column(channel) - 1, _CHANNELS_PER_SHELF), 0, _SHELVES - 1
    )
    return FIRST_SHELF_SENSOR + 2 * shelf_index
