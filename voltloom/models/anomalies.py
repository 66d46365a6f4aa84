"""Per-cycle anomaly scoring to detect soft shorts, bad contacts and overheating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    ceil,
    col,
    floor,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    ln,
    nullif,
    percentile_approx,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from voltloom.functions.numbers import safe_divide
from voltloom.functions.signals import is_plausible_temperature
from voltloom.keys import CYCLE_KEY, UNIT_KEY
from voltloom.operators.staging import pin
from voltloom.plans.frame.assembly import measured_column_name

# Lower bound on each indicator's z-score scale, so that noise is not flagged as an anomaly.
_INDICATOR_MIN_SCALES = {
    "efficiency": 0.005,
    "resistance": 0.01,
    "heat": 0.2,
    "voltage": 0.003,
}
_NEIGHBOUR_CYCLES = 2
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def score_cycles(df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per unit and cycle, with a robust z-score for each indicator.

    `score` is the largest absolute z-score and `cause` names its indicator. An indicator that
    cannot be measured in a cycle is null, and a cycle with only null indicators scores 0.
    """
    indicators = pin(_compute_indicators(_aggregate_cycle_metrics(df)))
    quartiles = (
        percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
        for name in _INDICATOR_MIN_SCALES
    )
    baselines = indicators.groupBy("is_first").agg(*quartiles)
    # At most two rows: first cycles have their own baseline because of formation capacity loss.
    baselines = broadcast(
        baselines.select("is_first", struct(*_INDICATOR_MIN_SCALES).alias("quartiles"))
    )
    z_scores = {}
    for name, min_scale in _INDICATOR_MIN_SCALES.items():
        q1, median, q3 = (col("quartiles")[name][i] for i in range(3))
        scale = greatest((q3 - q1) / _IQR_PER_SIGMA, lit(min_scale))
        z_scores[name] = (col(name) - median) / scale
    worst = greatest(
        *(
            struct(F.abs(z).alias("z"), lit(name).alias("cause"))
            for name, z in z_scores.items()
        )
    )
    return indicators.join(baselines, "is_first").select(
        *CYCLE_KEY,
        *(z.alias(f"{name}_z") for name, z in z_scores.items()),
        zeroifnull(worst["z"]).alias("score"),
        when(worst["z"] > 0, worst["cause"]).alias("cause"),
        (zeroifnull(worst["z"]) > threshold).alias("is_anomaly"),
    )


def _aggregate_cycle_metrics(df: DataFrame) -> DataFrame:
    """Aggregate per-cycle metrics from measured values only.

    Forward-filled values would leak the previous cycle's counters into the current cycle.
    """
    celsius = col(measured_column_name("Temperature"))
    ohms = col(measured_column_name("Internal_Resistance"))
    celsius = when(is_plausible_temperature(celsius), celsius)
    discharge_capacity = nullif(
        F.max(measured_column_name("Discharge_Capacity")), lit(0.0)
    )
    return (
        df.where(isnotnull("Cycle_Index"))
        .groupBy(*CYCLE_KEY)
        .agg(
            safe_divide(
                discharge_capacity, F.max(measured_column_name("Charge_Capacity"))
            ).alias("efficiency"),
            ln(avg(when(ohms > 0, ohms))).alias("resistance"),
            (F.max(celsius) - F.min(celsius)).alias("heat"),
            safe_divide(
                F.max(measured_column_name("Discharge_Energy")), discharge_capacity
            ).alias("voltage"),
        )
    )


def _compute_indicators(metrics_df: DataFrame) -> DataFrame:
    """Normalize the cycle metrics so that they are comparable across cell types and ages.

    Efficiency and temperature range are already comparable. Resistance and mean discharge voltage
    drift as a cell degrades, so they are detrended against neighboring cycles. A unit's last cycle
    may be incomplete, so its efficiency and voltage are set to null.
    """
    cycle = col("Cycle_Index")
    unit_window = Window.partitionBy(*UNIT_KEY)
    is_complete = cycle < F.max(cycle).over(unit_window)
    indicators = metrics_df.withColumns(
        {
            "is_first": cycle == F.min(cycle).over(unit_window),
            "efficiency": when(is_complete, ln("efficiency")),
            "voltage": when(is_complete & (col("voltage") > 0), col("voltage")),
        }
    )
    for name in ("resistance", "voltage"):
        indicators = _detrend(indicators, name)
    return indicators


def _detrend(df: DataFrame, col_name: str) -> DataFrame:
    """Subtract the unit's linear trend (median slope), then the median of neighboring cycles."""
    cycle = col("Cycle_Index")
    unit_window = Window.partitionBy(*UNIT_KEY)
    cycle_window = unit_window.orderBy(cycle)
    slope = (col(col_name) - lag(col_name).over(cycle_window)) / (
        cycle - lag(cycle).over(cycle_window)
    )
    offsets = [
        offset for offset in range(-_NEIGHBOUR_CYCLES, _NEIGHBOUR_CYCLES + 1) if offset
    ]
    neighbors = array(*(lag("level", offset).over(cycle_window) for offset in offsets))
    mid_index = (size("near") - 1) / 2
    median = (get("near", floor(mid_index)) + get("near", ceil(mid_index))) / 2
    return (
        df.withColumn("step", slope)
        .withColumn("drift", percentile_approx("step", 0.5).over(unit_window))
        .withColumn("level", col(col_name) - cycle * zeroifnull("drift"))
        .withColumn("near", sort_array(array_compact(neighbors)))
        .withColumn(col_name, col("level") - median)
        .select(*df.columns)
    )
