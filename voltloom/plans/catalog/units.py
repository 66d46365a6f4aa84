"""Select the tests to export and build their units (test and channel pairs)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from voltloom.functions.names import export_name
from voltloom.functions.numbers import nan_as_null
from voltloom.keys import UNIT_KEY
from voltloom.operators import running
from voltloom.operators.series import Series

_NEVER_STARTED_SENTINEL = -(2**63)


def drop_excluded_tests(tests: DataFrame, excluded_tests: DataFrame) -> DataFrame:
    """Drop tests by exact name. Listing an export name does not exclude that channel."""
    return tests.join(excluded_tests, "test_name", "left_anti")


def get_latest_tests(tests: DataFrame) -> DataFrame:
    """Return the most recently started test for each name.

    Names are reused when a test is restarted. A test that never started sorts as the oldest,
    and ties on start time are broken by the highest `test_id`.
    """
    latest = F.max(struct("first_start_datetime", "test_id")).alias("newest")
    return tests.groupBy("test_name").agg(latest).select("test_name", "newest.*")


def build_units(tests: DataFrame, test_channels: DataFrame) -> DataFrame:
    """Return one row per test and channel on which it ran, with its export name."""
    units = test_channels.distinct().join(tests, "test_id")
    return units.select(*UNIT_KEY, "test_name", export_name().alias("export_name"))


def select_export_units(
    tests: DataFrame, excluded_tests: DataFrame, test_channels: DataFrame
) -> DataFrame:
    """Return the units to export: each channel of the latest test per non-excluded name."""
    return build_units(
        get_latest_tests(drop_excluded_tests(tests, excluded_tests)), test_channels
    )


def number_runs_by_name(tests: DataFrame) -> DataFrame:
    """Number the tests that share a name, oldest first.

    The run number is the count of earlier runs plus the rank among runs with the same start time.
    This handles skew: neither a frequent name nor a frequent start time has to fit in one task.
    """
    start_key = ["test_name", "start"]
    tests = tests.withColumn(
        "start", coalesce("first_start_datetime", lit(_NEVER_STARTED_SENTINEL))
    )
    run_counts = (
        Series.of(tests, ["test_name"], "start")
        .per_position(count("*").alias("n"))
        .scan(
            earlier=running.total("n", strictly=True),
            n_runs=running.final_value(running.total("n")),
        )
        .rows.select(*start_key, "earlier", "n_runs")
    )
    ranked = (
        Series.of(tests, start_key, "test_id").scan(place=running.row_number()).rows
    )
    run_no = coalesce("earlier", lit(0)) + col("place")
    return ranked.join(run_counts, start_key).select(
        "test_id",
        "test_name",
        "first_start_datetime",
        run_no.alias("run_no"),
        "n_runs",
        (run_no == col("n_runs")).alias("is_latest"),
    )


def resolve_cell_metadata(run_windows: DataFrame) -> DataFrame:
    """Pick one schedule and nominal capacity per unit, resolving conflicting or missing values."""
    nominal_capacity = nan_as_null("nominal_capacity")
    return run_windows.groupBy(*UNIT_KEY).agg(
        F.min("schedule_name").alias("schedule_name"),
        F.max(when(nominal_capacity > 0, nominal_capacity)).alias("nominal_capacity"),
    )
