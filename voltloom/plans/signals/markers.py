"""Join step events to segments and derive the step markers that label the time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from voltloom.keys import SEGMENT_KEY
from voltloom.operators import running
from voltloom.operators.intervals import IntervalIndex
from voltloom.operators.series import Series
from voltloom.operators.staging import pin
from voltloom.plans.signals.readings import join_to_segments

_SEGMENT_DB_KEYS = [*SEGMENT_KEY, "db"]
_STEP_CYCLE_KEYS = ["new_step_id", "new_cycle_id"]


def join_events_to_segments(
    step_events: DataFrame, segments: IntervalIndex
) -> DataFrame:
    """Join step events to segments by channel and time, ignoring the events' own `test_id`."""
    return join_to_segments(step_events.drop("test_id"), segments)


def build_step_markers(step_events: DataFrame, segments: IntervalIndex) -> DataFrame:
    """Return the first start of each step per cycle, keeping the highest (cycle, step) per tick."""
    return _deduplicate_by_tick(
        _get_first_step_starts(join_events_to_segments(step_events, segments))
    )


def find_dropped_markers(step_events: DataFrame, segments: IntervalIndex) -> DataFrame:
    """Return step changes that produce no marker, with the label their rows get instead."""
    events = join_events_to_segments(step_events, segments).distinct()
    first_starts = _get_first_step_starts(events)
    flagged = events.join(
        first_starts.withColumn("is_first", lit(True)), events.columns, "left"
    )
    with_markers = pin(
        flagged.join(
            _deduplicate_by_tick(first_starts), [*_SEGMENT_DB_KEYS, "date_time"], "left"
        )
    )
    labelled = Series.of(with_markers, SEGMENT_KEY).scan(
        shown_step=running.last_non_null("Step_Index"),
        shown_cycle=running.last_non_null("Cycle_Index"),
    )
    step_mismatch = col("new_step_id") != col("shown_step")
    cycle_mismatch = col("new_cycle_id") != col("shown_cycle")
    reason = when(col("is_first"), "same_tick").otherwise("entered_again")
    return labelled.rows.where(step_mismatch | cycle_mismatch).select(
        *SEGMENT_KEY,
        "date_time",
        *_STEP_CYCLE_KEYS,
        "shown_step",
        "shown_cycle",
        reason.alias("reason")
    )


def _get_first_step_starts(events: DataFrame) -> DataFrame:
    return events.groupBy(*_SEGMENT_DB_KEYS, *_STEP_CYCLE_KEYS).agg(
        F.min("date_time").alias("date_time")
    )


def _deduplicate_by_tick(step_starts: DataFrame) -> DataFrame:
    label = struct(
        col("new_cycle_id").alias("Cycle_Index"), col("new_step_id").alias("Step_Index")
    )
    return (
        step_starts.groupBy(*_SEGMENT_DB_KEYS, "date_time")
        .agg(F.max(label).alias("label"))
        .select(*_SEGMENT_DB_KEYS, "date_time", "label.Step_Index", "label.Cycle_Index")
    )
