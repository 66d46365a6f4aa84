"""Catalog data quality checks and cycler utilization metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from voltloom.functions.names import cycler_name, listed_databases
from voltloom.functions.numbers import floor_div
from voltloom.keys import CHANNEL_KEY, UNIT_KEY
from voltloom.operators import running
from voltloom.operators.intervals import IntervalIndex, merge_intervals
from voltloom.operators.series import Series
from voltloom.operators.staging import pin

_SECONDS_PER_DAY = 86_400


def find_catalog_issues(
    tests: DataFrame,
    test_channels: DataFrame,
    run_windows: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Return one row per issue type and affected test and channel."""
    listing_counts = test_channels.groupBy(*UNIT_KEY).agg(count("*").alias("n_listed"))
    units = listing_counts.join(
        _find_window_issues(run_windows, readings), UNIT_KEY, "full"
    )
    is_listed = isnotnull("n_listed")
    has_windows = isnotnull("bad_list")
    checks = {
        "unknown_test": isnull("test_name"),
        "repeated_channel": col("n_listed") > 1,
        "no_windows": ~has_windows,
        "unlisted_channel": ~is_listed,
        "repeated_window": col("repeated_window"),
        "stop_before_start": col("stop_before_start"),
        "bad_list": col("bad_list"),
        "unknown_db": col("unknown_db"),
        "repeated_db": col("repeated_db"),
    }
    issues = array_compact(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    unit_issues = units.join(tests, "test_id", "left").select(
        explode(issues).alias("issue"), *UNIT_KEY
    )
    test_issues = tests.join(listing_counts, "test_id", "left_anti").select(
        lit("no_channels").alias("issue"), "test_id"
    )
    return unit_issues.unionByName(test_issues, allowMissingColumns=True)


def _find_window_issues(run_windows: DataFrame, readings: DataFrame) -> DataFrame:
    start = col("first_start_datetime")
    stop = col("last_end_datetime")
    db_names = listed_databases()
    issue_flags = run_windows.groupBy(*UNIT_KEY).agg(
        (count("*") > count_distinct(start)).alias("repeated_window"),
        bool_or((stop != 0) & (stop < start)).alias("stop_before_start"),
        bool_or(isnull("databases") | ~col("databases").endswith(",")).alias(
            "bad_list"
        ),
        bool_or(array_distinct(db_names) != db_names).alias("repeated_db"),
    )
    unknown_db_flags = (
        run_windows.select(*UNIT_KEY, explode(db_names).alias("db"))
        .join(readings.select("db").distinct(), "db", "left_anti")
        .select(*UNIT_KEY, lit(True).alias("unknown_db"))
        .distinct()
    )
    return issue_flags.join(unknown_db_flags, UNIT_KEY, "left")


def find_overlapping_windows(segments: DataFrame) -> DataFrame:
    """Find pairs of windows that overlap in time on the same database and channel.

    Two windows overlap if and only if one starts inside the other. Looking up start times in an
    interval index finds those pairs without generating any non-overlapping pairs.
    """
    interval_index = IntervalIndex.of(
        segments.where(col("start_tick") < col("end_tick"))
        .select(
            *CHANNEL_KEY,
            struct("start_tick", "test_id", "window_no", "end_tick").alias("held"),
        )
        .distinct()
        # Index bounds are exclusive, so subtract one tick to count equal starts as overlaps.
        .select("*", (col("held.start_tick") - 1).alias("start_tick"), "held.end_tick")
    )
    starts = interval_index.intervals.select(
        *CHANNEL_KEY,
        col("held").alias("later"),
        col("held.start_tick").alias("date_time"),
    )
    pairs = interval_index.match(starts, on=CHANNEL_KEY, bring=["held"]).where(
        col("held") < col("later")
    )
    window_ids = [
        struct(f"{side}.test_id", f"{side}.window_no") for side in ("held", "later")
    ]
    left = least(*window_ids)
    right = greatest(*window_ids)
    return pairs.select(
        *CHANNEL_KEY,
        left["test_id"].alias("test_id"),
        left["window_no"].alias("window_no"),
        right["test_id"].alias("other_test_id"),
        right["window_no"].alias("other_window_no"),
        col("later.start_tick").alias("from_tick"),
        least("held.end_tick", "later.end_tick").alias("to_tick"),
    )


def barcode_history(run_windows: DataFrame, now: int) -> DataFrame:
    """Return the units that used each cell barcode, numbered by start time.

    A cell can be retested, even while another test is paused, but cannot run in two units at once.
    `is_clash` flags a unit that starts or resumes while another with the same barcode is running.
    Uses `Series` to handle skew, since a generic barcode may be shared by any number of units.
    """
    usage_key = ["cell_barcode", *UNIT_KEY]
    stop = col("last_end_datetime")
    windows = run_windows.where(col("cell_barcode") != "").select(
        *usage_key,
        col("first_start_datetime").alias("start"),
        when(stop == 0, now).otherwise(stop).alias("end"),
    )
    # Merge each unit's own windows first, so any remaining overlap is with a different unit.
    valid_windows = windows.where(col("start") < col("end"))
    merged_windows = pin(
        merge_intervals(valid_windows, usage_key, "start", "end", reach=-1)
    )
    window_series = Series.of(merged_windows, ["cell_barcode"], "start", ties=UNIT_KEY)
    with_busy_until = window_series.scan(
        busy_until=running.highest("end", strictly=True)
    ).rows
    conflict_flags = with_busy_until.groupBy(*usage_key).agg(
        bool_or(col("start") < col("busy_until")).alias("is_clash")
    )

    span_aggs = F.min("start").alias("first_start"), F.max("end").alias("last_end")
    usages = pin(windows.groupBy(*usage_key).agg(*span_aggs))
    usage_series = Series.of(usages, ["cell_barcode"], "first_start", ties=UNIT_KEY)
    numbered = usage_series.scan(use_no=running.row_number()).rows.select(
        *usages.columns, "use_no"
    )
    return numbered.join(conflict_flags, usage_key, "left").fillna(False, ["is_clash"])


def daily_utilization(run_windows: DataFrame, now: int) -> DataFrame:
    """Compute channels used, busy time and peak concurrency per cycler and UTC day.

    Windows are first split at midnight and reduced to one per channel and start second, so the
    number of seconds in a day bounds the rows to sort for each channel.
    """
    day_key = ["cycler", "day"]
    busy = merge_intervals(
        _split_windows_by_day(run_windows, now),
        [*day_key, "channel_id"],
        "from",
        "until",
    )
    boundary_events = array(
        struct(col("from").alias("second"), lit(1).alias("change")),
        struct(col("until").alias("second"), lit(-1).alias("change")),
    )
    active_channels = F.sum("change").over(
        Window.partitionBy(*day_key).orderBy("second")
    )
    return (
        busy.select(*day_key, "channel_id", inline(boundary_events))
        .withColumn("in_use", active_channels)
        .groupBy(*day_key)
        .agg(
            count_distinct("channel_id").alias("channels_used"),
            F.sum(-col("change") * col("second")).alias("busy_seconds"),
            F.max("in_use").alias("peak_channels"),
        )
    )


def _split_windows_by_day(run_windows: DataFrame, now: int) -> DataFrame:
    """Split windows into daily intervals, with `from` and `until` in seconds since midnight."""
    start = col("first_start_datetime")
    stop = col("last_end_datetime")
    end = when(stop == 0, now).otherwise(stop)
    days = sequence(
        floor_div(start, _SECONDS_PER_DAY), floor_div(end - 1, _SECONDS_PER_DAY)
    )

    def to_day_offset(epoch_seconds: Column) -> Column:
        return epoch_seconds - col("day_no") * _SECONDS_PER_DAY

    return (
        run_windows.withColumn("cycler", cycler_name())
        .where((col("cycler") != "") & (end > start))
        .withColumn("day_no", explode(days))
        .groupBy(
            "cycler",
            date_from_unix_date(col("day_no").cast("int")).alias("day"),
            "channel_id",
            greatest(to_day_offset(start), lit(0)).alias("from"),
        )
        .agg(F.max(least(to_day_offset(end), lit(_SECONDS_PER_DAY))).alias("until"))
    )
