"""Cohort analysis of cells, grouped by schedule or by test."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    product,
    when,
)

from voltloom.keys import CYCLE_KEY, UNIT_KEY
from voltloom.operators.quantiles import exact_quantiles
from voltloom.operators.staging import pin

_MIN_REPLICATES = 3


def retention_by_schedule(fade: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the distribution of capacity retention per schedule and cycle."""
    group_cols = ["schedule_name", "Cycle_Index"]
    retentions = pin(fade.join(cells, UNIT_KEY).select(*group_cols, "retention"))
    quantiles = exact_quantiles(
        retentions, group_cols, "retention", p10=0.1, p50=0.5, p90=0.9
    )
    return quantiles.withColumnsRenamed({"n": "n_units", "mean": "mean_retention"})


def survival_by_schedule(cycle_lives: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve per schedule, censoring unfailed cells at their last cycle."""
    event_counts = cycle_lives.groupBy(
        "schedule_name", coalesce("life", "last_cycle").alias("cycle")
    ).agg(count("life").alias("n_failed"), count_if(isnull("life")).alias("n_censored"))
    schedule_window = Window.partitionBy("schedule_name")
    at_risk = F.sum(col("n_failed") + col("n_censored")).over(
        schedule_window.orderBy(desc("cycle"))
    )
    survival_rate = 1 - col("n_failed") / col("n_at_risk")
    return event_counts.select(
        "schedule_name", "cycle", at_risk.alias("n_at_risk"), "n_failed", "n_censored"
    ).withColumn(
        "survival", product(survival_rate).over(schedule_window.orderBy("cycle"))
    )


def replicate_outliers(fade: DataFrame, tolerance: float) -> DataFrame:
    """Measure how often and how far each cell's retention deviates from its test's median."""
    group_cols = ["test_id", "Cycle_Index"]
    retentions = pin(fade.select(*CYCLE_KEY, "retention"))
    medians = exact_quantiles(retentions, group_cols, "retention", median=0.5)
    deviation = F.abs(col("retention") - col("median"))
    is_outlier = deviation > tolerance
    return (
        retentions.join(medians.where(col("n") >= _MIN_REPLICATES), group_cols)
        .groupBy(*UNIT_KEY)
        .agg(
            count("*").alias("n_compared"),
            count_if(is_outlier).alias("n_off"),
            F.min(when(is_outlier, col("Cycle_Index"))).alias("first_off_cycle"),
            F.max(deviation).alias("max_deviation"),
        )
    )
