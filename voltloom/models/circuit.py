"""Fit a Thevenin equivalent circuit (R0 in series with a parallel R1-C1 pair) per cell and cycle.

The open-circuit voltage is unknown and varies with the state of charge, so the fit uses the two
cases where it cancels out. Across a current step only R0 responds. During a rest only the
polarization across R1 decays, from a level set by the preceding loads, with time constant R1 * C1.
For a fixed time constant this is a linear least-squares problem, solvable from aggregate sums. The
time constant is found by a coarse grid search, then refined around each cycle's best value.

Cycles have few points, so their sums for every time constant would be far larger than the input.
Each cycle's points are therefore sent to a single task, which runs the whole search. Only cycles
too long for one task use distributed aggregation, with one pass per grid.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from voltloom.functions import ticks
from voltloom.functions.numbers import ColumnOrName, as_column, clamp
from voltloom.keys import CYCLE_KEY, SEGMENT_KEY
from voltloom.models.relaxation import TAU_BOUNDS_SECONDS
from voltloom.operators import running
from voltloom.operators.lookups import Lookup
from voltloom.operators.series import Series
from voltloom.operators.staging import materialize_as_parquet
from voltloom.plans.cycles.pulses import PULSE_MIN_AMPERES, PULSE_MAX_TICKS
from voltloom.plans.frame.assembly import SECTION_KEYS, measured_column_name
from voltloom.session import get_long_series_threshold

_POINT_COLUMNS = ["date_time", "Current", "Voltage"]
# The coarse grid has ten time constants per decade. Each refinement spans the neighbours of the
# current best value with 8x finer steps, so the result is within 0.2 percent of the optimum.
_TAU_GRID = np.geomspace(*TAU_BOUNDS_SECONDS, 31).tolist()
_REFINEMENT_FACTORS = [
    np.logspace(-decades, decades, 17).tolist() for decades in (0.1, 0.1 / 8)
]
# Each rest has its own voltage offset to fit, so three points are needed to determine curvature.
_MIN_REST_POINTS = 3
# A load masked by a data outage appears to leave less than this fraction of its current in R1.
_MIN_EXCITATION = 0.02
# A load has no measurable effect after ten times the maximum time constant.
_LOOKBACK_TICKS = int(10 * TAU_BOUNDS_SECONDS[-1]) * ticks.SECOND
_REST_KEYS = [*SEGMENT_KEY, "rest_start"]
_FIT_SCHEMA = pa.schema(
    dict.fromkeys([*CYCLE_KEY, "n_rest_points"], pa.int64())
    | dict.fromkeys(["rmse", "r1_ohm", "tau_seconds"], pa.float64())
    | {"is_driven": pa.bool_()}
)


def fit_circuits(frame: Series) -> DataFrame:
    """Fit a circuit for each unit and cycle with measured points. Undetermined values are null."""
    episodes = materialize_as_parquet(_assign_rest_episodes(frame), "episodes")
    r0 = col("r0_ohm")
    r1 = col("r1_ohm")
    tau = col("tau_seconds")
    return (
        _estimate_ohmic_resistance(episodes)
        .join(_fit_polarization(episodes), CYCLE_KEY, "left")
        .select(
            *CYCLE_KEY,
            r0,
            r1,
            (tau / r1).alias("c1_farad"),
            tau,
            (r0 / (r0 + r1)).alias("ohmic_share"),
            "n_steps",
            zeroifnull("n_rest_points").alias("n_rest_points"),
            "rmse",
        )
    )


def _assign_rest_episodes(frame: Series) -> DataFrame:
    """Label each measured point with the `rest_start` of its current or next rest."""
    is_measured = isnotnull(measured_column_name("Current")) & isnotnull(
        measured_column_name("Voltage")
    )
    is_resting = col("Current") == 0
    rest_onset = when(
        is_resting & ~col("previous.Current").eqNullSafe(0.0), col("date_time")
    )
    scanned = (
        frame.where(is_measured & isnotnull("Cycle_Index"))
        .subdivide(*SECTION_KEYS)
        .scan(previous=running.previous_row(*_POINT_COLUMNS))
        .scan(
            this_rest=running.last_non_null(rest_onset),
            next_rest=running.next_non_null(rest_onset),
        )
    )
    rest_start = when(is_resting, col("this_rest")).otherwise(col("next_rest"))
    return scanned.rows.select(
        *CYCLE_KEY,
        *SECTION_KEYS,
        *_POINT_COLUMNS,
        "previous",
        rest_start.alias("rest_start"),
    )


def _estimate_ohmic_resistance(episodes: DataFrame) -> DataFrame:
    """Estimate R0 as the median over each cycle's current steps, for robustness to voltage spikes."""
    current_delta = col("Current") - col("previous.Current")
    is_short_gap = col("date_time") - col("previous.date_time") <= PULSE_MAX_TICKS
    ohms = try_divide(col("Voltage") - col("previous.Voltage"), current_delta)
    step_ohms = when(
        is_short_gap & (F.abs(current_delta) >= PULSE_MIN_AMPERES) & (ohms > 0), ohms
    )
    return episodes.groupBy(*CYCLE_KEY).agg(
        percentile_approx(step_ohms, 0.5).alias("r0_ohm"),
        count(step_ohms).alias("n_steps"),
    )


def _fit_polarization(episodes: DataFrame) -> DataFrame:
    """Fit R1 and tau per cycle, dropping fits that hit a tau bound or have no driving load."""
    history = materialize_as_parquet(_get_load_history(episodes), "earlier-loads")
    is_long = col("count") > get_long_series_threshold(episodes.sparkSession, 0)
    long_cycles = Lookup.of(
        episodes.groupBy(*CYCLE_KEY).count().where(is_long).select(*CYCLE_KEY)
    )
    short_cycles = _collect_rests_per_cycle(
        long_cycles.join(episodes, CYCLE_KEY, "left_anti", spread="date_time"), history
    )
    fits = short_cycles.mapInArrow(_fit_cycle_batches, from_arrow_schema(_FIT_SCHEMA))
    if long_cycles.size:
        points = long_cycles.join(episodes, CYCLE_KEY, "left_semi", spread="date_time")
        fits = fits.unionByName(
            _fit_cycles_distributed(
                materialize_as_parquet(points, "long-cycles"), history
            )
        )
    return fits.where(col("is_driven") & ~col("tau_seconds").isin(*TAU_BOUNDS_SECONDS))


def _collect_rests_per_cycle(episodes: DataFrame, history: DataFrame) -> DataFrame:
    """Collect each cycle's usable `rests` into one row. Times are seconds from each rest's start."""

    def load_struct(amperes: Column, start: ColumnOrName, end: ColumnOrName) -> Column:
        times = _seconds_from_rest_start(start).alias(
            "began"
        ), _seconds_from_rest_start(end).alias("ended")
        return struct(amperes.alias("amperes"), *times)

    amperes = col("previous.Current")
    own_load = when(
        amperes != 0, load_struct(amperes, "previous.date_time", "date_time")
    )
    point = when(
        col("Current") == 0,
        struct(_seconds_from_rest_start("date_time").alias("seconds"), "Voltage"),
    )
    earlier_loads = transform(
        "earlier", lambda x: load_struct(x["amperes"], x["began"], x["ended"])
    )
    rest = struct("points", "own", earlier_loads.alias("earlier"), "peak")
    return (
        episodes.groupBy(*CYCLE_KEY, *SECTION_KEYS, "rest_start")
        .agg(
            collect_list(point).alias("points"),
            collect_list(own_load).alias("own"),
            F.max(F.abs(amperes)).alias("peak"),
        )
        .where((size("points") >= _MIN_REST_POINTS) & isnotnull("peak"))
        .join(history, _REST_KEYS)
        .groupBy(*CYCLE_KEY)
        .agg(collect_list(rest).alias("rests"))
    )


def _fit_cycle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the best fit per cycle from `_collect_rests_per_cycle`, skipping cycles with no fit."""
    for batch in filter(len, batches):
        best = _select_best_tau_local(
            batch["rests"], np.outer(_TAU_GRID, np.ones(len(batch)))
        )
        has_fit = np.isfinite(best["rmse"])
        for factors in _REFINEMENT_FACTORS:
            refined_taus = np.outer(factors, best["tau_seconds"]).clip(
                *TAU_BOUNDS_SECONDS
            )
            best = _select_best_tau_local(batch["rests"], refined_taus)
        keys = {name: batch[name] for name in CYCLE_KEY}
        yield pa.RecordBatch.from_pydict(keys | best, _FIT_SCHEMA).filter(has_fit)


def _select_best_tau_local(
    cycles: pa.ListArray, taus: np.ndarray
) -> dict[str, np.ndarray]:
    """Run `_select_best_tau` in NumPy on lists of rests. Each `taus` row has one tau per cycle."""
    rests = cycles.flatten()
    cycle_idx = pc.list_parent_indices(cycles).to_numpy()

    def flatten_field(name: str) -> list[np.ndarray]:
        lists = rests.field(name)
        return [
            array.to_numpy()
            for array in (pc.list_parent_indices(lists), *lists.flatten().flatten())
        ]

    def sum_by_rest(
        parent_idx: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(parent_idx, values, len(rests))

    def sum_by_cycle(values: np.ndarray) -> np.ndarray:
        return np.bincount(cycle_idx, values, len(cycles))

    def residual_current(loads: list[np.ndarray], tau: np.ndarray) -> np.ndarray:
        parent_idx, amperes, start, end = loads
        scale = -tau[parent_idx]
        return sum_by_rest(
            parent_idx, amperes * (np.exp(end / scale) - np.exp(start / scale))
        )

    (rest_idx, seconds, volts), own_loads, earlier_loads = map(
        flatten_field, ("points", "own", "earlier")
    )
    n = sum_by_rest(rest_idx)
    min_drive = _MIN_EXCITATION * rests.field("peak").to_numpy()

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract one of the rest's own values first, so a constant rest gives exactly zero.
        shifted = values - values[n.cumsum() - 1][rest_idx]
        return shifted - (sum_by_rest(rest_idx, shifted) / n)[rest_idx]

    y = demean(volts)
    n_points = sum_by_cycle(n)
    results = []
    syy = sum_by_cycle(sum_by_rest(rest_idx, y * y))
    for candidate in taus:
        tau = candidate[cycle_idx]
        x = demean(np.exp(-seconds / tau[rest_idx]))
        own_drive = residual_current(own_loads, tau)
        drive = own_drive + residual_current(earlier_loads, tau)
        sxx = sum_by_cycle(drive * drive * sum_by_rest(rest_idx, x * x))
        sxy = sum_by_cycle(drive * sum_by_rest(rest_idx, x * y))
        is_valid = (sxx > 0) & (sxy > 0)
        r1 = np.divide(sxy, sxx, out=np.zeros_like(sxx), where=is_valid)
        rmse = np.where(is_valid, np.sqrt(np.abs(syy - r1 * sxy) / n_points), np.inf)
        results.append((rmse, r1, sum_by_cycle(np.abs(own_drive) >= min_drive) > 0))
    rmse, r1, is_driven = map(np.array, zip(*results))
    best_idx = np.lexsort((taus, r1, rmse), axis=0)[0], np.arange(len(cycles))
    return {
        "n_rest_points": n_points.astype(np.int64),
        "rmse": rmse[best_idx],
        "r1_ohm": r1[best_idx],
        "tau_seconds": taus[best_idx],
        "is_driven": is_driven[best_idx],
    }


def _fit_cycles_distributed(episodes: DataFrame, history: DataFrame) -> DataFrame:
    """Fit cycles of any size with distributed aggregations, skipping cycles with no fit."""
    best = _select_best_tau(
        episodes.withColumn("tau_seconds", explode(lit(_TAU_GRID))), history
    )
    for factors in _REFINEMENT_FACTORS:
        centres = best.select(*CYCLE_KEY, col("tau_seconds").alias("centre"))
        refined_taus = transform(
            lit(factors),
            lambda factor: clamp(factor * col("centre"), *TAU_BOUNDS_SECONDS),
        )
        taus = centres.select(
            *CYCLE_KEY, explode(array_distinct(refined_taus)).alias("tau_seconds")
        )
        best = _select_best_tau(
            Lookup.of(taus).join(episodes, CYCLE_KEY, spread="date_time"), history
        )
    return best


def _seconds_from_rest_start(tick: ColumnOrName) -> Column:
    return ticks.to_seconds(F.abs(as_column(tick) - col("rest_start")))


def _get_load_history(episodes: DataFrame) -> DataFrame:
    """Return the loads of earlier episodes for each rest, as mean current, start tick and end tick.

    Some of their polarization carries over when a rest is short relative to the time constant.
    """
    is_loaded = col("previous.Current") != 0
    previous_tick = col("previous.date_time")
    start = F.min(when(is_loaded, previous_tick))
    end = F.max(when(is_loaded, col("date_time")))
    amperes = F.sum(col("previous.Current") * (col("date_time") - previous_tick)) / (
        end - start
    )
    load = struct(amperes.alias("amperes"), start.alias("began"), end.alias("ended"))
    loads = episodes.groupBy(*_REST_KEYS).agg(
        when(start.isNotNull(), load).alias("load")
    )
    lookback_window = (
        Window.partitionBy(*SEGMENT_KEY)
        .orderBy("rest_start")
        .rangeBetween(-_LOOKBACK_TICKS, -1)
    )
    return loads.select(
        *_REST_KEYS, collect_list("load").over(lookback_window).alias("earlier")
    )


def _select_best_tau(episodes: DataFrame, history: DataFrame) -> DataFrame:
    """Select the `tau_seconds` candidate with the lowest RMSE for each cycle, along with its R1."""
    r1 = col("sxy") / col("sxx")
    rmse = sqrt(F.abs(col("syy") - r1 * col("sxy")) / col("n_rest_points"))
    candidate = struct(
        rmse.alias("rmse"),
        r1.alias("r1_ohm"),
        "tau_seconds",
        "n_rest_points",
        "is_driven",
    )
    return (
        _regression_sums_per_tau(episodes, history)
        .where((col("sxx") > 0) & (col("sxy") > 0))
        .groupBy(*CYCLE_KEY)
        .agg(F.min(candidate).alias("best"))
        .select(*CYCLE_KEY, "best.*")
    )


def _regression_sums_per_tau(episodes: DataFrame, history: DataFrame) -> DataFrame:
    """Compute regression sums per cycle and time constant, pooled over the cycle's rests."""

    def decay(tick: ColumnOrName) -> Column:
        return exp(-_seconds_from_rest_start(tick) / col("tau_seconds"))

    def add_residual_current(acc: Column, load: Column) -> Column:
        return acc + load["amperes"] * (decay(load["ended"]) - decay(load["began"]))

    rest_decay = when(col("Current") == 0, decay("date_time"))
    # The part of the current since the previous row that still flows in R1 when the rest starts.
    residual_current = col("previous.Current") * (
        decay("date_time") - decay("previous.date_time")
    )
    drive = col("drive")
    return (
        episodes.groupBy(*CYCLE_KEY, *SECTION_KEYS, "rest_start", "tau_seconds")
        .agg(
            F.sum(residual_current).alias("own_drive"),
            F.max(F.abs("previous.Current")).alias("peak"),
            count(rest_decay).alias("n"),
            regr_sxx("Voltage", rest_decay).alias("sxx"),
            regr_sxy("Voltage", rest_decay).alias("sxy"),
            regr_syy("Voltage", rest_decay).alias("syy"),
        )
        .where((col("n") >= _MIN_REST_POINTS) & isnotnull("own_drive"))
        .join(history, _REST_KEYS)
        .withColumn("drive", aggregate("earlier", "own_drive", add_residual_current))
        .groupBy(*CYCLE_KEY, "tau_seconds")
        .agg(
            F.sum("n").alias("n_rest_points"),
            bool_or(F.abs("own_drive") >= _MIN_EXCITATION * col("peak")).alias(
                "is_driven"
            ),
            F.sum(drive * drive * col("sxx")).alias("sxx"),
            F.sum(drive * col("sxy")).alias("sxy"),
            F.sum("syy").alias("syy"),
        )
    )
