"""Checks for missing, late-arriving and orphaned readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lag,
    when,
    zeroifnull,
)

from voltloom.functions import ticks
from voltloom.functions.numbers import floor_div
from voltloom.keys import CHANNEL_KEY, SEGMENT_KEY, UNIT_KEY, WINDOW_KEY
from voltloom.operators import running
from voltloom.operators.intervals import IntervalIndex, merge_intervals
from voltloom.operators.series import Series
from voltloom.plans.catalog.windows import is_open, split_into_segments
from voltloom.plans.signals.readings import join_to_segments


def find_gaps(
    readings: DataFrame,
    step_events: DataFrame,
    segments: IntervalIndex,
    gap_threshold: int,
) -> DataFrame:
    """Find intervals within segments that have no readings for more than `gap_threshold` ticks.

    No such gap fits inside a time bucket of that width, so each bucket is pre-aggregated to its
    first and last tick. The sort then scales with a run's duration rather than its logging rate.
    """
    buckets = (
        join_to_segments(readings, segments)
        .groupBy(
            *SEGMENT_KEY, "db", floor_div("date_time", gap_threshold).alias("block")
        )
        .agg(
            F.min("date_time").alias("end_tick"), F.max("date_time").alias("last_tick")
        )
    )
    gap_start = lag("last_tick").over(Window.partitionBy(*SEGMENT_KEY).orderBy("block"))
    gap_length = col("end_tick") - col("start_tick")
    gaps = IntervalIndex.of(
        buckets.withColumn("start_tick", gap_start).where(gap_length > gap_threshold)
    )
    gap_key = [*SEGMENT_KEY, "start_tick"]
    event_counts = (
        gaps.match(step_events.drop("test_id"), on=CHANNEL_KEY, bring=gap_key)
        .groupBy(*gap_key)
        .agg(count_distinct("date_time").alias("n_events"))
    )
    return gaps.intervals.join(event_counts, gap_key, "left").select(
        *SEGMENT_KEY,
        col("start_tick").alias("gap_start"),
        col("end_tick").alias("gap_end"),
        ticks.to_seconds(gap_length).alias("seconds"),
        zeroifnull("n_events").alias("n_events"),
    )


def flag_idle_runs(
    readings: DataFrame, units: DataFrame, windows: DataFrame, idle_timeout: int
) -> DataFrame:
    """Return open run windows, flagged as abandoned if idle for more than `idle_timeout` ticks."""
    open_windows = windows.where(is_open())
    last_readings = (
        join_to_segments(readings, IntervalIndex.of(split_into_segments(open_windows)))
        .groupBy(*WINDOW_KEY)
        .agg(F.max("date_time").alias("last_reading"))
    )
    idle_ticks = col("end_tick") - coalesce("last_reading", "start_tick")
    return (
        open_windows.join(units, UNIT_KEY)
        .join(last_readings, WINDOW_KEY, "left")
        .select(
            *WINDOW_KEY,
            "export_name",
            "last_reading",
            ticks.to_seconds(idle_ticks).alias("idle_seconds"),
            (idle_ticks > idle_timeout).alias("abandoned"),
        )
    )


def find_orphan_readings(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Count the readings that match no segment, per channel and day.

    Overlapping segments are merged first so that each reading matches at most one interval.
    """
    non_empty_segments = segments.where(col("start_tick") < col("end_tick"))
    # Adjacent segments both exclude their shared boundary tick, so they must not be merged.
    merged = merge_intervals(
        non_empty_segments, CHANNEL_KEY, "start_tick", "end_tick", reach=-1
    )
    matched = IntervalIndex.of(merged).match(
        readings, CHANNEL_KEY, bring=["start_tick"], how="left"
    )
    orphan_tick = when(isnull("start_tick"), col("date_time"))
    return (
        matched.groupBy(*CHANNEL_KEY, ticks.to_date("date_time").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            count(orphan_tick).alias("n_orphans"),
            F.min(orphan_tick).alias("first_tick"),
            F.max(orphan_tick).alias("last_tick"),
        )
        .where(col("n_orphans") > 0)
    )


def summarize_late_arrivals(readings: DataFrame) -> DataFrame:
    """Count the rows ingested after a row with a later tick, and their lateness, per channel."""
    arrivals = (
        Series.of(
            readings.where(col("date_time") > 0), CHANNEL_KEY, "src_seq", source="db"
        )
        .per_position(F.max("date_time").alias("date_time"))
        .scan(reached=running.highest("date_time", strictly=True))
    )
    lag_ticks = col("reached") - col("date_time")
    late_seconds = when(lag_ticks > 0, ticks.to_seconds(lag_ticks))
    return arrivals.rows.groupBy(*CHANNEL_KEY).agg(
        count("*").alias("n_rows"),
        count(late_seconds).alias("n_late"),
        avg(late_seconds).alias("mean_late_seconds"),
        F.max(late_seconds).alias("max_late_seconds"),
    )
