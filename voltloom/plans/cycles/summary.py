"""Aggregations of the frame by cycle, phase and step."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType, StructType

from voltloom.functions import signals, ticks
from voltloom.functions.numbers import safe_divide
from voltloom.keys import CYCLE_KEY, UNIT_KEY, WINDOW_KEY
from voltloom.operators import running
from voltloom.operators.series import Series
from voltloom.plans.frame.assembly import SECTION_KEYS, with_previous_row
from voltloom.sources.schemas import build_schema

MEASURE_COLUMNS = [
    "Test_Time",
    "DateTime",
    "Mean_Charge_Current",
    "Mean_Discharge_Current",
    "Max_Voltage",
    "Min_Voltage",
    "Charge_Capacity",
    "Discharge_Capacity",
    "Charge_IR",
    "Discharge_IR",
    "Mean_Charge_Temperature",
    "Mean_Discharge_Temperature",
]

# A charge counts as constant-voltage once it is within this many volts of its peak voltage.
_CONSTANT_VOLTAGE_TOLERANCE = 0.005


def summary_schema(*keys: str) -> StructType:
    """Return the schema of the given key columns followed by `MEASURE_COLUMNS`."""
    return build_schema(
        **dict.fromkeys(keys, LongType()),
        **dict.fromkeys(MEASURE_COLUMNS, DoubleType())
    )


def cycle_measures() -> list[Column]:
    """Return the aggregate expressions for `MEASURE_COLUMNS`. Means are not time-weighted."""

    def charge_mean(name: str) -> Column:
        return avg(when(col("Current") > 0, col(name)))

    def discharge_mean(name: str) -> Column:
        return avg(when(col("Current") < 0, col(name)))

    return [
        F.max("Test_Time").alias("Test_Time"),
        F.max("DateTime").alias("DateTime"),
        charge_mean("Current").alias("Mean_Charge_Current"),
        discharge_mean("Current").alias("Mean_Discharge_Current"),
        F.max("Voltage").alias("Max_Voltage"),
        F.min("Voltage").alias("Min_Voltage"),
        F.max("Charge_Capacity").alias("Charge_Capacity"),
        F.max("Discharge_Capacity").alias("Discharge_Capacity"),
        charge_mean("Internal_Resistance").alias("Charge_IR"),
        discharge_mean("Internal_Resistance").alias("Discharge_IR"),
        charge_mean("Temperature").alias("Mean_Charge_Temperature"),
        discharge_mean("Temperature").alias("Mean_Discharge_Temperature"),
    ]


def summarize_cycles(frame: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per unit and cycle index. Rows with a null cycle form one group."""
    return frame.groupBy(*CYCLE_KEY).agg(*cycle_measures(), *extra_aggs)


def summarize_lifetime_cycles(frame: DataFrame) -> DataFrame:
    """Summarize each run window's cycles and number them across the unit's lifetime.

    A resumed test sometimes resets its cycle index to 1, which makes `summarize_cycles` merge
    unrelated cycles. Here, cycles are ordered by step marker time, and an offset is added wherever
    the index decreases so that numbering continues. Duplicate and overlapping windows share their
    markers, so the same physical cycle gets the same number in each.
    """
    cycle = col("Cycle_Index")
    window_spec = Window.partitionBy(*UNIT_KEY).orderBy("began", cycle, "window_no")
    index_decrease = lag(cycle).over(window_spec) - cycle
    return (
        frame.where(cycle.isNotNull())
        .groupBy(*WINDOW_KEY, cycle)
        .agg(
            F.min("Data_Point").alias("first_point"),
            count("*").alias("n_rows"),
            F.max("Discharge_Capacity").alias("Discharge_Capacity"),
            F.min("step_start").alias("began"),
        )
        .withColumn(
            "skipped", when(index_decrease > 0, index_decrease + 1).otherwise(0)
        )
        .withColumn("lifetime_cycle", cycle + F.sum("skipped").over(window_spec))
        .drop("began", "skipped")
    )


def compute_efficiencies(frame: DataFrame) -> DataFrame:
    """Compute coulombic efficiency, energy efficiency and cumulative discharge for each cycle."""
    cycle_totals = (
        frame.where(isnotnull("Cycle_Index"))
        .groupBy(*CYCLE_KEY)
        .agg(
            F.max("Charge_Capacity").alias("charge_ah"),
            F.max("Discharge_Capacity").alias("discharge_ah"),
            F.max("Charge_Energy").alias("charge_wh"),
            F.max("Discharge_Energy").alias("discharge_wh"),
        )
    )
    cumulative_window = Window.partitionBy(*UNIT_KEY).orderBy("Cycle_Index")
    return cycle_totals.withColumns(
        {
            "coulombic_efficiency": safe_divide("discharge_ah", "charge_ah"),
            "energy_efficiency": safe_divide("discharge_wh", "charge_wh"),
            "total_discharge_ah": F.sum(zeroifnull("discharge_ah")).over(
                cumulative_window
            ),
            "total_discharge_wh": F.sum(zeroifnull("discharge_wh")).over(
                cumulative_window
            ),
        }
    )


def summarize_phases(frame: Series) -> DataFrame:
    """Compute the duration and time-weighted means of each cycle's charge, discharge and rest."""
    rows = frame.scan(following=running.next_row("date_time").per(*SECTION_KEYS)).rows
    row_duration = zeroifnull(col("following.date_time") - col("date_time"))

    def time_weighted_mean(name: str) -> Column:
        return safe_divide(
            F.sum(col(name) * row_duration), F.sum(when(isnotnull(name), row_duration))
        )

    phase = coalesce(signals.phase("Current"), lit("unknown"))
    return rows.groupBy(*CYCLE_KEY, phase.alias("phase")).agg(
        count("*").alias("n_rows"),
        ticks.to_seconds(F.sum(row_duration)).alias("seconds"),
        time_weighted_mean("Current").alias("mean_current"),
        time_weighted_mean("Voltage").alias("mean_voltage"),
        time_weighted_mean("Temperature").alias("mean_temperature"),
    )


def integrate_current(frame: Series) -> DataFrame:
    """Integrate current per cycle (trapezoidal rule) and compare it with the cycler's counters."""
    rows = with_previous_row(frame, "Cycle_Index", "Current").rows.where(
        isnotnull("Cycle_Index")
    )
    prev_current = col("previous.Current")
    current = col("Current")
    hours = ticks.to_hours(col("date_time") - col("previous.date_time"))
    is_valid_pair = (col("previous.Cycle_Index") == col("Cycle_Index")) & isnotnull(
        prev_current + current
    )

    def amp_hours(sign: int) -> Column:
        current_sum = greatest(sign * prev_current, lit(0.0)) + greatest(
            sign * current, lit(0.0)
        )
        return F.sum(when(is_valid_pair, hours * current_sum / 2).otherwise(0.0))

    return rows.groupBy(*CYCLE_KEY).agg(
        amp_hours(1).alias("counted_charge_ah"),
        amp_hours(-1).alias("counted_discharge_ah"),
        safe_divide(amp_hours(1), F.max("Charge_Capacity")).alias("charge_ratio"),
        safe_divide(amp_hours(-1), F.max("Discharge_Capacity")).alias(
            "discharge_ratio"
        ),
    )


def summarize_charge_profiles(frame: Series) -> DataFrame:
    """Compute each charge's constant-current time, constant-voltage time and time to 80 percent."""
    tick = col("date_time")
    voltage = col("Voltage")
    capacity = col("Charge_Capacity")
    is_complete = isnotnull("Cycle_Index") & voltage.isNotNull() & capacity.isNotNull()
    charges = (
        frame.where((col("Current") > 0) & is_complete)
        .subdivide("window_no", "Cycle_Index")
        .scan(
            top_voltage=running.final_value(running.highest(voltage)),
            full=running.final_value(running.highest(capacity)),
        )
    )
    cv_start = F.min(
        when(
            voltage >= col("top_voltage") - _CONSTANT_VOLTAGE_TOLERANCE,
            _with_row_order(tick),
        )
    )
    at_80_pct = F.min(
        when((col("full") > 0) & (capacity >= 0.8 * col("full")), _with_row_order(tick))
    )
    start = F.min(_with_row_order(tick))
    end = F.max(_with_row_order(tick))

    def seconds_between(earlier: Column, later: Column) -> Column:
        return ticks.to_seconds(later["value"] - earlier["value"])

    return charges.rows.groupBy(*WINDOW_KEY, "Cycle_Index").agg(
        F.max("top_voltage").alias("top_voltage"),
        seconds_between(start, cv_start).alias("cc_seconds"),
        seconds_between(cv_start, end).alias("cv_seconds"),
        seconds_between(start, at_80_pct).alias("seconds_to_80"),
    )


def _with_row_order(value: Column) -> Column:
    """Wrap `value` in a struct that sorts by row order, which may not be time order across databases."""
    return struct("Data_Point", value.alias("value"))


def duration_seconds() -> Column:
    """Return an aggregate expression for the seconds between a group's first and last frame rows."""
    first_tick = min_by("date_time", "Data_Point")
    last_tick = max_by("date_time", "Data_Point")
    return ticks.to_seconds(last_tick - first_tick)


def summarize_steps(frame: Series) -> DataFrame:
    """Aggregate consecutive rows with the same run window, cycle and step into one row."""
    label_cols = ["Cycle_Index", "Step_Index"]
    runs = frame.label_runs(
        "first_point", ["window_no", *label_cols], label="Data_Point"
    )
    return runs.rows.groupBy(*UNIT_KEY, "first_point", *label_cols).agg(
        count("*").alias("n_rows"),
        duration_seconds().alias("seconds"),
        min_by("Voltage", "Data_Point").alias("start_voltage"),
        max_by("Voltage", "Data_Point").alias("end_voltage"),
        avg("Current").alias("mean_current"),
        F.max("Temperature").alias("max_temperature"),
    )
