"""Resolve each unit's actual run windows and their result databases."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    first,
    lit,
    posexplode,
    to_json,
    when,
)

from voltloom.functions import ticks
from voltloom.functions.names import latest_database, listed_databases, quoted
from voltloom.keys import SEGMENT_KEY, UNIT_KEY, WINDOW_KEY


def number_windows(run_windows: DataFrame, units: DataFrame) -> DataFrame:
    """Number each unit's windows by start time and convert the catalog times to ticks.

    `event_db` is the database whose events are used to detect a stale stop time: the last one
    listed in the unit's first window.
    """
    by_start = Window.partitionBy(*UNIT_KEY).orderBy(
        "first_start_datetime", "last_end_datetime", "databases"
    )
    return run_windows.join(units, UNIT_KEY, "left_semi").select(
        *UNIT_KEY,
        F.row_number().over(by_start).alias("window_no"),
        ticks.from_seconds("first_start_datetime").alias("start_tick"),
        ticks.from_seconds("last_end_datetime").alias("stop_tick"),
        "databases",
        latest_database(first("databases").over(by_start)).alias("event_db"),
    )


def get_latest_events(step_events: DataFrame) -> DataFrame:
    """Return the latest event time per database and test, across all channels."""
    return step_events.groupBy("db", "test_id").agg(
        F.max("date_time").alias("last_event")
    )


def extend_stale_stops(windows: DataFrame, step_events: DataFrame) -> DataFrame:
    """Extend each unit's final stop time to its test's last event, if that event is later.

    The catalog is not updated when a stopped channel is restarted.
    """
    by_stop = Window.partitionBy(*UNIT_KEY).orderBy(desc("stop_tick"), "window_no")
    stop = col("stop_tick")
    is_stale = col("is_final") & (stop > 0) & (col("last_event") > stop)
    latest_events = get_latest_events(step_events).withColumnRenamed("db", "event_db")
    return (
        windows.withColumn("is_final", F.row_number().over(by_stop) == 1)
        .join(latest_events, ["event_db", "test_id"], "left")
        .select(
            *WINDOW_KEY,
            "start_tick",
            when(is_stale, col("last_event")).otherwise(stop).alias("stop_tick"),
            coalesce(is_stale, lit(False)).alias("extended"),
            "databases",
        )
    )


def is_open() -> Column:
    """Return whether a window is still running, which the catalog records as a stop time of 0."""
    return col("stop_tick") == 0


def close_open_windows(windows: DataFrame, now: int) -> DataFrame:
    """Add `end_tick`: the stop time, or `now` (given in epoch seconds) for an open window."""
    end_tick = when(is_open(), lit(now * ticks.SECOND)).otherwise(col("stop_tick"))
    return windows.withColumn("end_tick", end_tick)


def resolve_windows(
    run_windows: DataFrame,
    units: DataFrame,
    load_events: Callable[[DataFrame], DataFrame],
    now: int,
) -> DataFrame:
    """Return the units' windows with stale stops extended and open windows closed.

    `load_events` takes a DataFrame of `db` values and must return at least the last step event
    of each test in those databases.
    """
    numbered = number_windows(run_windows, units)
    extended = extend_stale_stops(
        numbered, load_events(numbered.select(col("event_db").alias("db")))
    )
    return close_open_windows(extended, now).select(
        *WINDOW_KEY, "start_tick", "stop_tick", "end_tick", "extended", "databases"
    )


def get_latest_stops(windows: DataFrame) -> DataFrame:
    """Return each unit's latest stop time (0 if it never stopped) and whether it is running."""
    return windows.groupBy(*UNIT_KEY).agg(
        F.max("stop_tick").alias("last_time"), bool_or(is_open()).alias("running")
    )


def split_into_segments(windows: DataFrame) -> DataFrame:
    """Explode windows to one row per listed database, keeping empty, unknown and duplicate ones."""
    exploded_dbs = posexplode(listed_databases()).alias("db_pos", "db")
    return windows.select("*", exploded_dbs).select(
        *SEGMENT_KEY, "db", "start_tick", "end_tick"
    )


def get_window_metadata(run_windows: DataFrame, units: DataFrame) -> DataFrame:
    """Return the units' catalog rows with all columns, known or not, indexed from 0 by start time."""
    records = run_windows.toDF(*metadata_column_names(run_windows.columns))
    start_col = "first_start_datetime"
    tiebreakers = [
        to_json(quoted(name)) if "map<" in dtype else quoted(name)
        for name, dtype in records.dtypes
        if name not in (*UNIT_KEY, start_col)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*UNIT_KEY).orderBy(start_col, *tiebreakers)
    )
    return records.join(units.select(*UNIT_KEY, "export_name"), UNIT_KEY).select(
        "export_name",
        (row_number - 1).cast("long").alias("row_index"),
        *map(quoted, records.columns),
    )


def metadata_column_names(names: Sequence[str]) -> list[str]:
    """Return column names for `get_window_metadata`, prefixing reserved names with `catalog_`."""
    reserved_names = {"export_name", "row_index"}
    used_names = reserved_names | {name.lower() for name in names}

    def make_unique(name: str) -> str:
        return make_unique(f"catalog_{name}") if name.lower() in used_names else name

    return [
        make_unique(name) if name.lower() in reserved_names else name for name in names
    ]
