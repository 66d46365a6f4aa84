"""Step, cycle and discharge curve queries over a lab data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltloom.plans.cycles import curves, pulses, summary
from voltloom.plans.lab import DEFAULT_AS_OF, Lab
from voltloom.sources.tables import read_table


def cycle_summary(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return twelve summary metrics for each charge/discharge cycle of each unit."""
    return Lab.open(spark, data_dir, now).cycles


def lifetime_cycles(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return cumulative cycle numbers that continue when a resumed test resets its index to 1."""
    return summary.summarize_lifetime_cycles(Lab.open(spark, data_dir, now).frame.rows)


def step_summary(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each executed step's duration, start/end voltage, mean current and peak temperature."""
    return summary.summarize_steps(Lab.open(spark, data_dir, now).frame)


def charge_discharge_split(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Split each cycle into charge, discharge and rest phases, with time-weighted means."""
    return summary.summarize_phases(Lab.open(spark, data_dir, now).frame)


def cycle_efficiency(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each cycle's coulombic and energy efficiency, and the cell's cumulative throughput."""
    return summary.compute_efficiencies(Lab.open(spark, data_dir, now).frame.rows)


def coulomb_counting(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Integrate the current over each cycle to validate the cycler's capacity counters."""
    return summary.integrate_current(Lab.open(spark, data_dir, now).frame)


def charge_profile(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each charge's constant-current time, constant-voltage time and time to 80%."""
    return summary.summarize_charge_profiles(Lab.open(spark, data_dir, now).frame)


def incremental_capacity(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dQ/dV curve of each discharge, whose peaks indicate how a cell is ageing."""
    return curves.incremental_capacity(Lab.open(spark, data_dir, now).frame)


def discharge_curve_grid(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Interpolate each discharge onto a common voltage grid so cycles and cells can be compared."""
    return curves.interpolate_discharge_grid(Lab.open(spark, data_dir, now).frame)


def state_of_charge(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each cell's state of charge throughout its test, clamped to [0, 1]."""
    lab = Lab.open(spark, data_dir, now)
    return curves.state_of_charge(lab.frame, lab.cells)


def pulse_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell resistance at each current pulse."""
    return pulses.pulse_resistance(read_table(spark, data_dir, "readings"))
