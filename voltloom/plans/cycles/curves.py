"""Discharge curves and state of charge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    min_by,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from voltloom.functions import ticks
from voltloom.functions.numbers import clamp
from voltloom.keys import CYCLE_KEY, UNIT_KEY
from voltloom.operators.lookups import Lookup
from voltloom.operators.saturating import saturating_sum
from voltloom.operators.series import Series
from voltloom.plans.frame.assembly import with_previous_row

# The common voltage grid, in millivolts.
_GRID_LOW, _GRID_HIGH, _GRID_STEP = 2000, 4200, 50
_STEPS_PER_VOLT = 1000 // _GRID_STEP


def with_previous_sample(frame: Series) -> DataFrame:
    """Add the previous-row values required by `is_discharging` and `capacity_at`."""
    return with_previous_row(
        frame, "Cycle_Index", "Current", "Voltage", "Discharge_Capacity"
    ).rows


def is_discharging() -> Column:
    """Return whether this row and the previous are complete discharge samples of the same cycle."""
    return (
        (col("previous.Cycle_Index") == col("Cycle_Index"))
        & (col("previous.Current") < 0)
        & (col("Current") < 0)
        & isnotnull(col("previous.Voltage") + col("Voltage"))
        & isnotnull(_discharge_capacity_delta())
    )


def _discharge_capacity_delta() -> Column:
    return col("Discharge_Capacity") - col("previous.Discharge_Capacity")


def incremental_capacity(frame: Series) -> DataFrame:
    """Compute the dQ/dV curve of each discharge from the charge delivered per 50 mV bin."""
    midpoint_steps = (col("previous.Voltage") + col("Voltage")) * (_STEPS_PER_VOLT // 2)
    return (
        with_previous_sample(frame)
        .where(is_discharging() & (_discharge_capacity_delta() > 0))
        .groupBy(*CYCLE_KEY, (floor(midpoint_steps) * _GRID_STEP).alias("bin_mv"))
        .agg(
            count("*").alias("n_pairs"),
            F.sum(_discharge_capacity_delta()).alias("discharged_ah"),
        )
        .withColumn("dq_dv", col("discharged_ah") / (_GRID_STEP / 1000))
    )


def crossed_millivolts() -> Column:
    """Return the grid voltages reached or crossed while discharging since the previous row."""
    prev_voltage = col("previous.Voltage")
    voltage = col("Voltage")

    def floor_to_grid(volts: Column) -> Column:
        grid_steps = clamp(volts * 1000, _GRID_LOW, _GRID_HIGH) / _GRID_STEP
        return floor(grid_steps).cast("int") * _GRID_STEP

    margin = _GRID_STEP / 1000
    candidates = sequence(
        floor_to_grid(voltage), floor_to_grid(prev_voltage + margin), lit(_GRID_STEP)
    )
    crossed = F.filter(
        candidates, lambda mv: (prev_voltage > mv / 1000) & (mv / 1000 >= voltage)
    )
    return when(is_discharging() & (prev_voltage > voltage), crossed)


def capacity_at(voltage_mv_col: str) -> Column:
    """Return an aggregate that interpolates discharge capacity at a grid voltage's first crossing."""
    prev_voltage = col("previous.Voltage")
    voltage = col("Voltage")
    fraction = try_divide(
        prev_voltage - col(voltage_mv_col) / 1000, prev_voltage - voltage
    )
    return min_by(
        col("previous.Discharge_Capacity") + _discharge_capacity_delta() * fraction,
        "Data_Point",
    )


def interpolate_discharge_grid(frame: Series) -> DataFrame:
    """Interpolate each discharge's capacity onto the common voltage grid, without extrapolation."""
    return (
        with_previous_sample(frame)
        .withColumn("voltage_mv", explode(crossed_millivolts()))
        .groupBy(*CYCLE_KEY, "voltage_mv")
        .agg(capacity_at("voltage_mv").alias("capacity_ah"))
    )


def state_of_charge(frame: Series, cells: DataFrame) -> DataFrame:
    """Compute cumulative charge as a fraction of nominal capacity, clamped to [0, 1] at each row."""
    capacities = cells.where(isnotnull("nominal_capacity")).select(
        *UNIT_KEY, "nominal_capacity"
    )
    capacity_lookup = Lookup.of(capacities)
    samples = with_previous_row(frame, "Current").transform(
        lambda df: capacity_lookup.join(df, UNIT_KEY, spread="date_time")
    )
    elapsed_hours = ticks.to_hours(col("date_time") - col("previous.date_time"))
    soc_delta = zeroifnull(
        col("previous.Current") * elapsed_hours / col("nominal_capacity")
    )
    return saturating_sum(samples, soc_delta, 0, 1, "soc", keep=["Data_Point"])
