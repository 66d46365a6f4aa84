"""Regression models for a cell's cycle life, future capacity and current state of health.

Every feature is clamped to a physically plausible range and has a fallback for missing values,
which limits how much an outage in one cycle can distort an estimate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    first,
    greatest,
    isnotnull,
    lag,
    lit,
    ln,
    max_by,
    median,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from voltloom.functions.numbers import clamp, safe_divide
from voltloom.keys import CYCLE_KEY, UNIT_KEY
from voltloom.models.regression import Regression, held_out, train_regression
from voltloom.plans.ageing.early import value_at_cycle
from voltloom.plans.ageing.fade import with_cycle_life

# Cycle life is predicted from cycles up to the second index. A cell must have both of these cycles.
_EARLY_CYCLES = (2, 5)
_MIN_HISTORY_CYCLES = 2


def train_life_model(fade: DataFrame) -> tuple[DataFrame, Regression]:
    """Train a cycle life model on the first five cycles. Return all predictions and the model."""
    passthrough_cols = [*UNIT_KEY, "life"]
    log_life = ln(greatest("life", lit(1)))
    label = when(isnotnull("life"), log_life)
    examples, model = train_regression(
        _aggregate_early_wear(fade), passthrough_cols, _build_life_features(), label
    )
    return _apply_life_model(examples, model), model


def predict_cycle_life(fade: DataFrame, model: Regression) -> DataFrame:
    """Score cells with a model from `train_life_model`."""
    return _apply_life_model(
        _aggregate_early_wear(fade).withColumns(_build_life_features()), model
    )


def _aggregate_early_wear(fade: DataFrame) -> DataFrame:
    first_cycle, last_cycle = _EARLY_CYCLES
    max_capacity = F.max("capacity_ah")
    ir_cycle = when(col("Discharge_IR") > 0, col("Cycle_Index"))
    ir_growth = max_by("Discharge_IR", ir_cycle) / min_by("Discharge_IR", ir_cycle) - 1
    return (
        with_cycle_life(fade)
        .where(col("Cycle_Index") <= last_cycle)
        .groupBy(*UNIT_KEY, "life")
        .agg(
            (median("loss_per_cycle") / max_capacity).alias("usual_loss"),
            (1 - value_at_cycle(last_cycle, "capacity_ah") / max_capacity).alias(
                "total_loss"
            ),
            when(count(ir_cycle) > 1, ir_growth).alias("resistance_gain"),
            value_at_cycle(first_cycle, "capacity_ah").alias("first_capacity"),
        )
        .dropna(subset=["first_capacity", "total_loss"])
    )


def _build_life_features() -> dict[str, Column]:
    """Build log-scale features, since life is roughly inversely proportional to the fade rate."""
    median_loss = clamp(col("usual_loss"), 1e-5, 0.2)
    # A truncated cycle would look like a large loss, so clamp the total relative to the median loss.
    total_loss = clamp(col("total_loss"), 2 * median_loss, 8 * median_loss)
    ir_growth = clamp(
        coalesce("resistance_gain", 3 * total_loss), total_loss, 10 * total_loss
    )
    return {
        "log_usual_loss": ln(median_loss),
        "log_total_loss": ln(total_loss),
        "log_gain": ln(ir_growth),
    }


def _apply_life_model(examples: DataFrame, model: Regression) -> DataFrame:
    predicted = exp(model.prediction()).alias("predicted_life")
    return examples.select(*UNIT_KEY, held_out(), "life", predicted)


def forecast_retention(fade: DataFrame, horizon: int) -> DataFrame:
    """Forecast each cell's retention `horizon` cycles ahead from its recent and cumulative loss."""
    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("Cycle_Index")
    retention = col("retention")
    loss = clamp(col("loss_per_cycle") / col("capacity_ah") * retention, 0, 0.1)
    observed_loss = when(isnotnull("loss_per_cycle"), loss)
    history = fade.withColumns(
        {
            "future_retention": F.max(retention).over(
                unit_window.rangeBetween(horizon, horizon)
            ),
            "earlier_cycles": row_number().over(unit_window) - 1,
            "loss_1": lag(observed_loss, 1).over(unit_window),
            "loss_2": lag(observed_loss, 2).over(unit_window),
        }
    ).where(col("earlier_cycles") >= _MIN_HISTORY_CYCLES)
    features = {
        "last_loss": loss,
        "loss_before": col("loss_1"),
        "loss_before_that": coalesce("loss_2", "loss_1"),
        "lost_so_far": clamp(1 - retention, 0, 0.4),
    }
    output_cols = [*CYCLE_KEY, held_out(), "retention", "future_retention"]
    examples, model = train_regression(
        history, output_cols, features, retention - col("future_retention")
    )
    return examples.select(
        *output_cols, (retention - model.prediction()).alias("forecast")
    )


def estimate_health(fade: DataFrame) -> DataFrame:
    """Estimate retention from resistance and temperature changes since the cell's first cycle."""
    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("Cycle_Index")

    def log_growth(name: str) -> Column:
        return ln(safe_divide(name, first(name).over(unit_window)))

    def temperature_delta(name: str) -> Column:
        return clamp(zeroifnull(col(name) - first(name).over(unit_window)), -5, 5)

    discharge_ir_growth = clamp(log_growth("Discharge_IR"), -0.1, 0.7)
    charge_ir_growth = clamp(
        coalesce(log_growth("Charge_IR"), discharge_ir_growth), -0.1, 0.7
    )
    features = {
        "on_discharge": discharge_ir_growth,
        "on_discharge_squared": discharge_ir_growth**2,
        "on_discharge_cubed": discharge_ir_growth**3,
        "on_charge": charge_ir_growth,
        "on_charge_squared": charge_ir_growth**2,
        "warmer_on_charge": temperature_delta("Mean_Charge_Temperature"),
        "warmer_on_discharge": temperature_delta("Mean_Discharge_Temperature"),
    }
    output_cols = [*CYCLE_KEY, held_out(), "retention"]
    cycles_with_ir = fade.where(col("Discharge_IR") > 0)
    examples, model = train_regression(
        cycles_with_ir, output_cols, features, col("retention")
    )
    return examples.select(
        *output_cols, model.prediction().alias("estimated_retention")
    )
