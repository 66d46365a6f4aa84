"""Time series queries on a lab folder: the final frame, intermediate stages and derived views."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voltloom.functions import ticks
from voltloom.keys import SEGMENT_KEY, UNIT_KEY
from voltloom.plans.frame import assembly, views
from voltloom.plans.frame.assembly import (
    EXTENDED_LAYOUT,
    LABEL_COLUMNS,
    SHELF_LAYOUT,
    STANDARD_LAYOUT,
    Layout,
)
from voltloom.plans.lab import DEFAULT_AS_OF, Lab

_ROW_KEYS = [*SEGMENT_KEY, "date_time"]


def full_frame(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_AS_OF,
    excluded: Iterable[str] | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return the wide, gap-filled time series for the latest run of every test on each channel."""
    frame = Lab.open(spark, data_dir, now, excluded).timeline(layout).frame()
    return assembly.select_export_columns(frame.rows, layout)


def full_frame_extended(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the time series with the auxiliary voltage and three placeholder columns."""
    return full_frame(spark, data_dir, now, layout=EXTENDED_LAYOUT)


def full_frame_shelf(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the time series with the cell temperature and both shelf temperatures."""
    return full_frame(spark, data_dir, now, layout=SHELF_LAYOUT)


def placeholder_columns(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the standard time series with placeholder columns. The row count is unchanged."""
    layout = Layout(
        STANDARD_LAYOUT.probe_signals, placeholders=EXTENDED_LAYOUT.placeholders
    )
    return full_frame(spark, data_dir, now, layout=layout)


def frame_projection(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the fourteen export columns of the time series, without row numbers."""
    return full_frame(spark, data_dir, now).drop("Data_Point")


def align_streams(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return signals, cell temperature and step markers aligned by tick, before gap filling."""
    aligned = Lab.open(spark, data_dir, now).timeline().aligned()
    return aligned.rows.select(*_ROW_KEYS, *LABEL_COLUMNS, *STANDARD_LAYOUT.signals)


def forward_fill(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the aligned timeline with each column forward-filled."""
    ffill_cols = [
        col(assembly.carried(name)).alias(name)
        for name in (*LABEL_COLUMNS, *STANDARD_LAYOUT.signals)
    ]
    return _load_filled_rows(spark, data_dir, now).select(*_ROW_KEYS, *ffill_cols)


def backward_fill(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the forward-filled timeline with leading nulls backfilled from the first value."""
    return _load_filled_rows(spark, data_dir, now).select(
        *_ROW_KEYS, *LABEL_COLUMNS, *STANDARD_LAYOUT.signals
    )


def time_in_window(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each aligned row's elapsed seconds since the first row of its run window."""
    return _load_filled_rows(spark, data_dir, now).select(*_ROW_KEYS, "Test_Time")


def time_in_step(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each aligned row's elapsed seconds in its step, negative before the first step."""
    return _load_filled_rows(spark, data_dir, now).select(
        *_ROW_KEYS, *LABEL_COLUMNS, "Step_Time"
    )


def sample_rows(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the rows with their step and cycle labels, excluding rows on marker ticks."""
    return Lab.open(spark, data_dir, now).frame.rows.select(
        *_ROW_KEYS, *LABEL_COLUMNS, "Step_Time"
    )


def data_point_index(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Map each exported row number to its segment and exact tick."""
    return Lab.open(spark, data_dir, now).frame.rows.select(*_ROW_KEYS, "Data_Point")


def stacked_segments(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each unit's concatenated segments, with the segment key on every row."""
    return Lab.open(spark, data_dir, now).frame.rows.select(
        *SEGMENT_KEY, *STANDARD_LAYOUT.columns
    )


def record_length(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Count each unit's total rows and its rows with a cycle index."""
    lab = Lab.open(spark, data_dir, now)
    return assembly.compute_record_lengths(
        lab.frame.rows, lab.units.select(*UNIT_KEY, "export_name")
    )


def frame_resample(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_AS_OF,
    period_seconds: int = 600,
) -> DataFrame:
    """Resample each run at a fixed interval, interpolating voltage and temperature."""
    timeline = Lab.open(spark, data_dir, now).timeline()
    return views.resample(timeline.aligned(), period_seconds * ticks.SECOND)


def plot_envelope(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF, buckets: int = 50
) -> DataFrame:
    """Downsample each unit's voltage to at most four points per bucket, preserving peaks."""
    return views.downsample_voltage(Lab.open(spark, data_dir, now).frame, buckets)


def fill_provenance(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Count the measured, filled, zero-seeded and null values of each exported signal."""
    return views.summarize_provenance(
        Lab.open(spark, data_dir, now).frame.rows, STANDARD_LAYOUT.signals
    )


def _load_filled_rows(spark: SparkSession, data_dir: str, now: int) -> DataFrame:
    return Lab.open(spark, data_dir, now).timeline().filled().rows
