"""Degradation trends per cell over its cycles, and across the lab by stress factor."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    element_at,
    isnotnull,
    ln,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from voltloom.functions.signals import is_plausible_temperature
from voltloom.keys import UNIT_KEY
from voltloom.operators.curve_fit import CurveFamily, fit_curves
from voltloom.operators.median_slope import median_slope
from voltloom.operators.quantiles import exact_quantiles
from voltloom.operators.staging import pin
from voltloom.plans.ageing.fade import compute_fade_curves, summarize_cycle_life

POWER_LAW = CurveFamily(
    on_arrays=np.power,
    on_columns=F.pow,
    shapes=(0.2, 6.0),
    has_offset=False,
    # Curvature is highest near 0, so bins are narrower there. A million cycles give about 8,000 bins.
    bins=lambda x: 1000 * ln(x),
)

_MIN_SLOPE_CYCLES = 3
_MIN_POWER_LAW_CYCLES = 5
_MIN_STRESS_MODEL_UNITS = 10
_ZERO_CELSIUS_IN_KELVIN = 273.15
# Below this fraction of independent variance, the two stress factors are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def estimate_resistance_growth(cycles: DataFrame) -> DataFrame:
    """Estimate each cell's resistance growth in ohms per cycle, as an outlier-robust median slope."""
    curve = col("curve")
    return (
        cycles.where(isnotnull("Cycle_Index") & (col("Discharge_IR") > 0))
        .groupBy(*UNIT_KEY)
        .agg(
            sort_array(collect_list(struct("Cycle_Index", "Discharge_IR"))).alias(
                "curve"
            )
        )
        .where(size(curve) >= _MIN_SLOPE_CYCLES)
        .select(
            *UNIT_KEY,
            size(curve).cast("long").alias("n_cycles"),
            element_at(curve, 1)["Discharge_IR"].alias("first_ohm"),
            element_at(curve, -1)["Discharge_IR"].alias("last_ohm"),
            median_slope(curve).alias("ohm_per_cycle"),
        )
    )


def fit_fade_power_law(fade: DataFrame) -> DataFrame:
    """Fit `retention = 1 - loss * x ** exponent`, where x runs from 0 to 1 over a unit's cycles."""
    cycle = col("Cycle_Index")
    unit_window = Window.partitionBy(*UNIT_KEY)
    first_cycle = F.min(cycle).over(unit_window)
    last_cycle = F.max(cycle).over(unit_window)
    points = fade.withColumns(
        {
            "x": try_divide(cycle - first_cycle, last_cycle - first_cycle),
            "y": 1 - col("retention"),
        }
    )
    fits = fit_curves(points, UNIT_KEY, POWER_LAW, _MIN_POWER_LAW_CYCLES).drop("offset")
    return fits.withColumnsRenamed(
        {"n_points": "n_cycles", "scale": "loss", "shape": "exponent"}
    )


def fit_stress_model(cycles: DataFrame, cells: DataFrame) -> DataFrame:
    """Regress log cycle life on charge rate and inverse temperature (Arrhenius model)."""
    cycles = pin(cycles)
    source_cols = {
        "amperes": "Mean_Charge_Current",
        "celsius": "Mean_Discharge_Temperature",
    }
    measures = [col(measure).alias(name) for name, measure in source_cols.items()]
    unpivoted = cycles.unpivot(UNIT_KEY, measures, "measure", "value")
    medians = exact_quantiles(unpivoted, [*UNIT_KEY, "measure"], "value", median=0.5)
    conditions = (
        medians.groupBy(*UNIT_KEY).pivot("measure", [*source_cols]).max("median")
    )
    units = (
        summarize_cycle_life(compute_fade_curves(cycles), cells)
        .where(col("life") > 0)
        .join(conditions.where(is_plausible_temperature("celsius")), UNIT_KEY)
        .join(cells.select(*UNIT_KEY, "nominal_capacity"), UNIT_KEY)
        .select(
            ln("life").alias("log_life"),
            (col("amperes") / col("nominal_capacity")).alias("rate"),
            (1000 / (_ZERO_CELSIUS_IN_KELVIN + col("celsius"))).alias("cold"),
        )
    )
    return fit_life_regression(units.dropna())


def fit_life_regression(units: DataFrame) -> DataFrame:
    """Regress `log_life` on `rate` and `cold` by least squares, using one covariance aggregation."""
    rate_var = var_pop("rate")
    cold_var = var_pop("cold")
    rate_cold_cov = covar_pop("rate", "cold")
    rate_life_cov = covar_pop("rate", "log_life")
    cold_life_cov = covar_pop("cold", "log_life")
    determinant = rate_var * cold_var - rate_cold_cov * rate_cold_cov
    is_solvable = (count("*") >= _MIN_STRESS_MODEL_UNITS) & (
        determinant > _COLLINEARITY_TOLERANCE * rate_var * cold_var
    )
    for predictor in ("rate", "cold"):
        is_solvable &= stddev_pop(predictor) > _COLLINEARITY_TOLERANCE * F.abs(
            avg(predictor)
        )
    rate_coef = when(
        is_solvable,
        (rate_life_cov * cold_var - cold_life_cov * rate_cold_cov) / determinant,
    )
    cold_coef = when(
        is_solvable,
        (cold_life_cov * rate_var - rate_life_cov * rate_cold_cov) / determinant,
    )
    residual_var = (
        var_pop("log_life") - rate_coef * rate_life_cov - cold_coef * cold_life_cov
    )
    return units.agg(
        count("*").alias("n_units"),
        (avg("log_life") - rate_coef * avg("rate") - cold_coef * avg("cold")).alias(
            "intercept"
        ),
        rate_coef.alias("rate_coefficient"),
        cold_coef.alias("cold_coefficient"),
        sqrt(F.abs(residual_var)).alias("rmse"),
    )
