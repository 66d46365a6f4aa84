"""Catalog queries over a lab data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voltloom.functions.signals import first_shelf_sensor
from voltloom.keys import UNIT_KEY
from voltloom.plans.catalog import audit, units, windows
from voltloom.plans.lab import DEFAULT_AS_OF, Lab
from voltloom.sources.tables import read_table


def distinct_test_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct test names."""
    return read_table(spark, data_dir, "tests").select("test_name").distinct()


def included_test_names(
    spark: SparkSession, data_dir: str, excluded: Iterable[str] | None = None
) -> DataFrame:
    """Return the test names that are not excluded from export."""
    lab = Lab.open(spark, data_dir, excluded=excluded)
    included_tests = units.drop_excluded_tests(lab["tests"], lab["excluded_tests"])
    return included_tests.select("test_name").distinct()


def runs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the runs of each test name, oldest first, and flag the latest."""
    return units.number_runs_by_name(read_table(spark, data_dir, "tests"))


def latest_test_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently started test for each name."""
    return units.get_latest_tests(read_table(spark, data_dir, "tests"))


def channels_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels on which each test in the catalog ran."""
    lab = Lab.open(spark, data_dir)
    return units.build_units(lab["tests"], lab["test_channels"]).select(*UNIT_KEY)


def all_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unit with its export name, including superseded and excluded units."""
    lab = Lab.open(spark, data_dir)
    return units.build_units(lab["tests"], lab["test_channels"])


def work_list(
    spark: SparkSession, data_dir: str, excluded: Iterable[str] | None = None
) -> DataFrame:
    """Return the units to export: each channel of the latest test per non-excluded name."""
    return Lab.open(spark, data_dir, excluded=excluded).units


def shelf_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two shelf sensor IDs for each unit to export."""
    sensor_id = first_shelf_sensor()
    return Lab.open(spark, data_dir).units.select(
        *UNIT_KEY,
        sensor_id.alias("shelf_sensor"),
        (sensor_id + 1).alias("shelf_sensor2")
    )


def channel_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run windows of the units to export, with all catalog columns."""
    lab = Lab.open(spark, data_dir)
    return windows.get_window_metadata(lab["run_windows"], lab.units)


def recorded_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's run windows as recorded in the catalog, numbered by start time."""
    lab = Lab.open(spark, data_dir)
    return windows.number_windows(lab["run_windows"], lab.units).drop("event_db")


def latest_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database used to look up each unit's last event."""
    lab = Lab.open(spark, data_dir)
    numbered = windows.number_windows(lab["run_windows"], lab.units)
    return numbered.where(col("window_no") == 1).select(
        *UNIT_KEY, col("event_db").alias("db")
    )


def last_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event time per test and database."""
    return windows.get_latest_events(read_table(spark, data_dir, "step_events"))


def extended_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's run windows, with a stale final stop extended to the test's last event."""
    lab = Lab.open(spark, data_dir)
    numbered = windows.number_windows(lab["run_windows"], lab.units)
    return windows.extend_stale_stops(numbered, lab["step_events"])


def open_window_bounds(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each unit's recorded run windows, with open windows closed at `now`."""
    return windows.close_open_windows(recorded_windows(spark, data_dir), now)


def resolved_windows(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each unit's run windows, with stale stops extended and open windows closed at `now`."""
    return Lab.open(spark, data_dir, now).windows


def unit_last_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's latest stop time (0 if it never stopped) and whether it is running."""
    return windows.get_latest_stops(Lab.open(spark, data_dir).windows)


def segments(spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF) -> DataFrame:
    """Return one row per run window and listed result database."""
    return windows.split_into_segments(Lab.open(spark, data_dir, now).windows)


def window_overlaps(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Find windows that overlap on the same channel and would export duplicate readings."""
    return audit.find_overlapping_windows(segments(spark, data_dir, now))


def channel_utilization(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily utilization per cycler, without double-counting overlapping runs."""
    return audit.daily_utilization(read_table(spark, data_dir, "run_windows"), now)


def barcode_history(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each barcode's usage history, to distinguish retested cells from mislabelled ones."""
    return audit.barcode_history(read_table(spark, data_dir, "run_windows"), now)


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog entries that would cause an empty or incorrect export."""
    lab = Lab.open(spark, data_dir)
    return audit.find_catalog_issues(
        lab["tests"], lab["test_channels"], lab["run_windows"], lab["readings"]
    )
