"""Cell ageing queries over a lab data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.keys import CYCLE_KEY
from voltloom.plans.ageing import cohorts, early, fade
from voltloom.plans.lab import DEFAULT_AS_OF, Lab


def capacity_fade(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each cell's discharge capacity per cycle, relative to its initial capacity."""
    fade_curves = fade.compute_fade_curves(Lab.open(spark, data_dir, now).cycles)
    return fade_curves.select(*CYCLE_KEY, "capacity_ah", "retention", "loss_per_cycle")


def cycle_life(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the cycle at which each cell fell permanently below 80% of its initial capacity."""
    lab = Lab.open(spark, data_dir, now)
    return fade.summarize_cycle_life(fade.compute_fade_curves(lab.cycles), lab.cells)


def fade_knee(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the knee point of each fade curve, where capacity loss starts to accelerate."""
    return fade.find_knee_points(capacity_fade(spark, data_dir, now))


def early_cycle_features(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_AS_OF,
    first: int = 2,
    second: int = 5,
) -> DataFrame:
    """Compare two early discharges of each cell to derive features that predict cycle life."""
    cycle_data = early.CyclesAndCurves.of(
        Lab.open(spark, data_dir, now).frame, [first, second]
    )
    return early.extract_early_features(cycle_data, first, second)


def schedule_comparison(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the distribution of capacity retention per schedule and cycle."""
    lab = Lab.open(spark, data_dir, now)
    return cohorts.retention_by_schedule(
        fade.compute_fade_curves(lab.cycles), lab.cells
    )


def schedule_survival(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each schedule's survival curve, censoring cells stopped early or still running."""
    return cohorts.survival_by_schedule(cycle_life(spark, data_dir, now))


def replicate_outliers(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_AS_OF,
    tolerance: float = 0.05,
) -> DataFrame:
    """Compare each cell's retention with the other cells in its test to identify outliers."""
    return cohorts.replicate_outliers(capacity_fade(spark, data_dir, now), tolerance)
