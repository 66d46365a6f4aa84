"""Early-cycle features for predicting cycle life."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    var_pop,
    when,
)

from voltloom.keys import CYCLE_KEY, UNIT_KEY
from voltloom.operators.series import Series
from voltloom.operators.staging import pin
from voltloom.plans.ageing.fade import compute_fade_curves
from voltloom.plans.cycles import curves
from voltloom.plans.cycles.summary import MEASURE_COLUMNS, cycle_measures


@dataclass(frozen=True)
class CyclesAndCurves:
    """Summaries of all cycles, plus discharge curves on the voltage grid for selected cycles."""

    cycles: DataFrame
    grid: DataFrame

    @classmethod
    def of(cls, frame: Series, curve_cycles: Sequence[int]) -> "CyclesAndCurves":
        """Compute both in one pass, grouping each row by its cycle and each voltage it crosses."""
        crossed_voltages = when(
            col("Cycle_Index").isin(*curve_cycles), curves.crossed_millivolts()
        )
        summary_group = array(lit(None).cast("int"))
        voltage_groups = coalesce(
            concat(summary_group, crossed_voltages), summary_group
        )
        aggregated = pin(
            curves.with_previous_sample(frame)
            .withColumn("voltage_mv", explode(voltage_groups))
            .groupBy(*CYCLE_KEY, "voltage_mv")
            .agg(
                *cycle_measures(), curves.capacity_at("voltage_mv").alias("capacity_ah")
            )
        )
        return cls(
            aggregated.where(isnull("voltage_mv")).select(*CYCLE_KEY, *MEASURE_COLUMNS),
            aggregated.where(isnotnull("voltage_mv")).select(
                *CYCLE_KEY, "voltage_mv", "capacity_ah"
            ),
        )


def value_at_cycle(cycle: int, col_name: str) -> Column:
    """Return an aggregate expression for a column's value in the given cycle."""
    return F.max(when(col("Cycle_Index") == cycle, col(col_name)))


def extract_early_features(
    cycle_data: CyclesAndCurves, from_cycle: int, to_cycle: int
) -> DataFrame:
    """Compute the change in capacity and discharge curve from `from_cycle` to `to_cycle`.

    The variance of the change along the curve reveals degradation long before capacity does.
    """
    before = value_at_cycle(from_cycle, "capacity_ah")
    after = value_at_cycle(to_cycle, "capacity_ah")
    summary_features = (
        compute_fade_curves(cycle_data.cycles)
        .groupBy(*UNIT_KEY)
        .agg(
            before.alias("capacity_ah"),
            (after / before).alias("capacity_ratio"),
            value_at_cycle(from_cycle, "Discharge_IR").alias("resistance_ohm"),
            value_at_cycle(from_cycle, "Mean_Charge_Current").alias("charge_current"),
            value_at_cycle(from_cycle, "Mean_Discharge_Temperature").alias(
                "temperature"
            ),
        )
        .where(isnotnull("capacity_ratio"))
    )
    curve_features = (
        cycle_data.grid.groupBy(*UNIT_KEY, "voltage_mv")
        .agg((after - before).alias("delta"))
        .groupBy(*UNIT_KEY)
        .agg(
            count("delta").alias("n_voltages"),
            F.min("delta").alias("delta_min"),
            var_pop("delta").alias("delta_variance"),
        )
    )
    return summary_features.join(curve_features, UNIT_KEY, "left").fillna(
        0, ["n_voltages"]
    )
