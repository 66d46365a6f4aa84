"""Capacity fade, cycle life and knee points, computed from data with one row per cycle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, struct, when

from voltloom.keys import UNIT_KEY

# Fraction of initial capacity below which a cell has reached end of life.
END_OF_LIFE_RETENTION = 0.8

_MIN_KNEE_CYCLES = 5
_MIN_KNEE_HEIGHT = 0.01
_HEIGHT_TIE_TOLERANCE = 1e-12


def compute_fade_curves(cycles: DataFrame) -> DataFrame:
    """Return completed cycles that delivered charge, with `retention` and `loss_per_cycle` added.

    Each unit's last cycle is excluded because it may still be running.
    """
    cycle = col("Cycle_Index")
    capacity = col("Discharge_Capacity")
    unit_window = Window.partitionBy(*UNIT_KEY)
    ordered_window = unit_window.orderBy(cycle)
    capacity_loss = lag(capacity).over(ordered_window) - capacity
    return (
        cycles.withColumn("is_finished", cycle < F.max(cycle).over(unit_window))
        .where(col("is_finished") & (capacity > 0))
        .drop("is_finished")
        .withColumns(
            {
                "capacity_ah": capacity,
                "retention": capacity / F.first(capacity).over(ordered_window),
                "loss_per_cycle": capacity_loss
                / (cycle - lag(cycle).over(ordered_window)),
            }
        )
    )


def with_cycle_life(fade: DataFrame) -> DataFrame:
    """Add `life`: the cycle from which a unit stays below the end-of-life threshold, or null."""
    cycle = col("Cycle_Index")
    unit_window = Window.partitionBy(*UNIT_KEY)
    healthy_cycle = when(col("retention") >= END_OF_LIFE_RETENTION, cycle)
    return (
        fade.withColumn("last_healthy", F.max(healthy_cycle).over(unit_window))
        .withColumn(
            "life", F.min(when(cycle > col("last_healthy"), cycle)).over(unit_window)
        )
        .drop("last_healthy")
    )


def summarize_cycle_life(fade: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per unit with its cycle count, last cycle, last retention and cycle life."""
    unit_summary = (
        with_cycle_life(fade)
        .groupBy(*UNIT_KEY)
        .agg(
            count("*").alias("n_cycles"),
            F.max("Cycle_Index").alias("last_cycle"),
            max_by("retention", "Cycle_Index").alias("last_retention"),
            F.max("life").alias("life"),
        )
    )
    return cells.select(*UNIT_KEY, "schedule_name").join(unit_summary, UNIT_KEY)


def find_knee_points(fade: DataFrame) -> DataFrame:
    """Find each fade curve's interior point that lies highest above its end-to-end chord."""
    unit_window = Window.partitionBy(*UNIT_KEY)
    point = struct("Cycle_Index", "retention")
    first = col("first")
    last = col("last")
    knee = col("knee")

    def slope(start: Column, end: Column) -> Column:
        rise = end["retention"] - start["retention"]
        return rise / (end["Cycle_Index"] - start["Cycle_Index"])

    chord = first["retention"] + slope(first, last) * (
        col("Cycle_Index") - first["Cycle_Index"]
    )
    interior_points = (
        fade.withColumns(
            {
                "first": F.min(point).over(unit_window),
                "last": F.max(point).over(unit_window),
                "n_cycles": count("*").over(unit_window),
            }
        )
        .where((col("n_cycles") >= _MIN_KNEE_CYCLES) & (point > first) & (point < last))
        .withColumn("height", col("retention") - chord)
        .withColumn("top", F.max("height").over(unit_window))
    )
    return (
        interior_points.where(col("height") >= col("top") - _HEIGHT_TIE_TOLERANCE)
        .groupBy(*UNIT_KEY, "first", "last")
        .agg(F.min(struct("Cycle_Index", "retention", "height")).alias("knee"))
        .select(
            *UNIT_KEY,
            knee["Cycle_Index"].alias("knee_cycle"),
            knee["retention"].alias("knee_retention"),
            slope(first, knee).alias("slope_before"),
            slope(knee, last).alias("slope_after"),
            (knee["height"] > _MIN_KNEE_HEIGHT).alias("has_knee"),
        )
    )
