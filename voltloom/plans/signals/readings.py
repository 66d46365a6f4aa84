"""Join electrical readings to segments, then deduplicate, pivot and summarize them.

Readings have no test id. A reading matches every segment with the same database and channel
whose time range, exclusive at both ends, contains its tick.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
)

from voltloom.functions import signals
from voltloom.functions.numbers import nan_as_null
from voltloom.functions.signals import READING_SIGNALS
from voltloom.keys import CHANNEL_KEY, SEGMENT_KEY, UNIT_KEY
from voltloom.operators import running
from voltloom.operators.intervals import IntervalIndex
from voltloom.operators.lookups import Lookup
from voltloom.operators.series import Series
from voltloom.operators.unions import union_by_name
from voltloom.plans.signals import seeds

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def join_to_segments(df: DataFrame, segments: IntervalIndex) -> DataFrame:
    """Range join on `db`, `channel_id` and `date_time`, emitting one row per matching segment."""
    return segments.match(df, on=CHANNEL_KEY, bring=SEGMENT_KEY)


def aux_to_readings_schema(aux_readings: DataFrame) -> DataFrame:
    """Map auxiliary readings to the readings schema. A cell probe's id equals its channel id."""
    return aux_readings.withColumnRenamed("auxch_id", "channel_id")


def select_known_readings(readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    return join_to_segments(readings.where(signals.is_known_signal()), segments)


def compute_segment_stats(
    segments: IntervalIndex,
    readings: DataFrame,
    aux_readings: DataFrame | None = None,
    step_events: DataFrame | None = None,
) -> DataFrame:
    """Return every segment with its statistics, in one pass that does not read `data_value`.

    Adds the row counts `n_readings`, `n_aux` and `n_events` for the tables passed,
    `first_reading` (the earliest reading's tick) and `logged` (a bitmask of signal codes).
    """
    tables = {
        "n_readings": (
            seeds.normalize_codes(readings),
            seeds.code_bit(col("data_type")),
        )
    }
    if aux_readings is not None:
        tables["n_aux"] = (aux_to_readings_schema(aux_readings), lit(None))
    if step_events is not None:
        tables["n_events"] = (step_events, lit(None))
    tagged = union_by_name(
        df.select(
            *CHANNEL_KEY,
            "date_time",
            lit(source_id).alias("origin"),
            bit.alias("code_bit"),
        )
        for source_id, (df, bit) in enumerate(tables.values())
    )
    source_filters = {
        name: col("origin") == source_id for source_id, name in enumerate(tables)
    }
    stats = (
        join_to_segments(tagged, segments)
        .groupBy(*SEGMENT_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in source_filters.items()
            ),
            F.min(when(source_filters["n_readings"], col("date_time"))).alias(
                "first_reading"
            ),
            bit_or("code_bit").alias("logged"),
        )
    )
    # `stats` has at most one row per segment, so the index's measured size is an upper bound.
    segments_with_stats = Lookup(stats, segments.size).join(
        segments.intervals, SEGMENT_KEY, "left"
    )
    return segments_with_stats.fillna(0, [*tables, "logged"])


def pivot(readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    """Pivot to one row per segment and tick, keeping each signal's first ingested value."""
    signal_columns = signals.first_ingested_per_signal(READING_SIGNALS)
    return (
        select_known_readings(readings, segments)
        .groupBy(*SEGMENT_KEY, "date_time")
        .agg(*signal_columns)
    )


def pivot_with_zero_seeds(readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    """Pivot like `pivot`, adding a zero seed for signals that a segment never logged."""
    pivoted = (
        Series.of(
            join_to_segments(seeds.normalize_codes(readings), segments),
            SEGMENT_KEY,
            source="db",
        )
        .per_position(
            *signals.first_ingested_per_signal(READING_SIGNALS),
            seeds.aggregate_code_bitmask(),
        )
        .scan(**seeds.segment_aggregates())
    )
    return seeds.apply_zero_seeds(pivoted).rows.select(
        *SEGMENT_KEY, "date_time", *READING_SIGNALS.values()
    )


def deduplicate_readings(readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    """Keep the first ingested value per segment, code and tick."""
    grouped = join_to_segments(readings, segments).groupBy(
        *SEGMENT_KEY, "data_type", "date_time"
    )
    return grouped.agg(signals.first_ingested().alias("data_value"))


def number_samples(readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    """Return named samples in long format, numbered chronologically per segment and signal."""
    return (
        Series.of(
            select_known_readings(readings, segments),
            [*SEGMENT_KEY, "data_type"],
            source="db",
        )
        .per_position(signals.first_ingested().alias("data_value"))
        .scan(sample_no=running.row_number())
        .rows.select(
            *SEGMENT_KEY,
            signals.signal_label().alias("signal"),
            "date_time",
            "data_value",
            "sample_no",
        )
    )


def number_ticks(readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    """Return the distinct ticks of each segment's readings, numbered chronologically."""
    return (
        Series.of(join_to_segments(readings, segments), SEGMENT_KEY, source="db")
        .per_position(count("*").alias("n_readings"))
        .scan(tick_no=running.row_number())
        .rows.select(*SEGMENT_KEY, "tick_no", "date_time", "n_readings")
    )


def select_raw_signal(
    readings: DataFrame, segments: IntervalIndex, code: int, column_name: str
) -> DataFrame:
    """Return all readings of one code, including duplicates, with the value in `column_name`."""
    matched = join_to_segments(readings.where(col("data_type") == code), segments)
    return matched.select(
        *SEGMENT_KEY, "date_time", nan_as_null("data_value").alias(column_name)
    )


def summarize_logged_codes(readings: DataFrame, segments: IntervalIndex) -> DataFrame:
    """Return the signal codes each unit logged, with the first and last tick of each."""
    return (
        join_to_segments(readings, segments)
        .groupBy(*UNIT_KEY, "data_type", signals.is_known_signal().alias("known"))
        .agg(
            F.min("date_time").alias("first_tick"),
            F.max("date_time").alias("last_tick"),
        )
    )


def estimate_export_sizes(
    units: DataFrame,
    readings: DataFrame,
    aux_readings: DataFrame,
    segments: IntervalIndex,
) -> DataFrame:
    """Estimate each unit's export row count. Only small HyperLogLog sketches are shuffled."""
    temperatures = aux_to_readings_schema(aux_readings).where(
        col("data_type") == signals.TEMPERATURE
    )
    samples = join_to_segments(
        readings.where(signals.is_known_signal()).unionByName(temperatures), segments
    )
    sketch = hll_sketch_agg(xxhash64("window_no", "db_pos", "date_time"), _SKETCH_BITS)
    sizes = samples.groupBy(*UNIT_KEY).agg(
        count("*").alias("n_samples"),
        hll_sketch_estimate(sketch).alias("estimated_rows"),
    )
    units_with_sizes = units.select(*UNIT_KEY, "export_name").join(
        sizes, UNIT_KEY, "left"
    )
    return units_with_sizes.fillna(0, ["n_samples", "estimated_rows"])
