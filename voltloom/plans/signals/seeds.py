"""Zero seeds: placeholder values for signals that a segment never logged.

Each such signal gets a single 0 at the segment's first reading of any code. This relies on two
per-segment columns: `logged` (a bitmask of signal codes) and `first_reading` (a tick).
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    when,
)

from voltloom.functions import signals
from voltloom.functions.signals import READING_SIGNALS
from voltloom.keys import SEGMENT_KEY
from voltloom.operators import running
from voltloom.operators.running import Running
from voltloom.operators.series import Series

# Column name to signal code. Current is excluded: a zero would make the whole segment a rest.
SEEDED_SIGNALS = {
    name: code for code, name in READING_SIGNALS.items() if code != signals.CURRENT
}

# Sentinel codes: one for all unknown readings, one for rows without a code, such as markers.
_UNKNOWN, _NO_CODE = 2, 3


def normalize_codes(readings: DataFrame) -> DataFrame:
    """Map all unknown codes to one sentinel that does not collide with any auxiliary signal."""
    code = when(signals.is_known_signal(), col("data_type")).otherwise(_UNKNOWN)
    return readings.withColumn("data_type", code)


def code_bit(code: Column) -> Column:
    return call_function("shiftleft", lit(1), code)


def aggregate_code_bitmask() -> Column:
    """Aggregate rows from `normalize_codes` into a `codes` bitmask."""
    return bit_or(code_bit(coalesce("data_type", lit(_NO_CODE)))).alias("codes")


def merge_code_bitmasks() -> Column:
    """Merge existing `codes` bitmasks. Rows without one, such as markers, count as `_NO_CODE`."""
    return bit_or(coalesce("codes", lit(_to_bitmask([_NO_CODE])))).alias("codes")


def segment_aggregates() -> dict[str, Running]:
    """Return the aggregates that derive `logged` and `first_reading` from per-tick `codes`."""
    is_reading = col("codes").bitwiseAND(_to_bitmask([*READING_SIGNALS, _UNKNOWN])) != 0
    first_reading = running.first_non_null(when(is_reading, col("date_time")))
    return {"logged": running.bitwise_or("codes"), "first_reading": first_reading}


def has_readings() -> Column:
    return isnotnull("first_reading")


def is_seeded(column_name: str) -> Column:
    """Return whether the column contains only placeholder values in this segment."""
    if column_name not in SEEDED_SIGNALS:
        return lit(False)
    return col("logged").bitwiseAND(_to_bitmask([SEEDED_SIGNALS[column_name]])) == 0


def apply_zero_seeds(pivoted: Series) -> Series:
    """Add zero seeds to pivoted rows that have the `segment_aggregates` columns.

    Drops segments without readings, and ticks that have only unknown codes and received no seed.
    """
    is_first = col("date_time") == col("first_reading")
    seed_mask = _to_bitmask(SEEDED_SIGNALS.values())
    has_missing_signal = col("logged").bitwiseAND(seed_mask) != seed_mask
    has_content = (col("codes") != _to_bitmask([_UNKNOWN])) | (
        is_first & has_missing_signal
    )
    seeded_columns = {
        name: coalesce(name, when(is_first & is_seeded(name), 0.0))
        for name in SEEDED_SIGNALS
    }
    return pivoted.where(has_readings() & has_content).with_columns(**seeded_columns)


def build_seed_rows(segment_stats: DataFrame) -> DataFrame:
    """Return the zero seeds in long format, given one row of statistics per segment."""
    return (
        segment_stats.where(has_readings())
        .withColumn("data_type", explode(lit([*SEEDED_SIGNALS.values()])))
        .where(col("logged").bitwiseAND(code_bit(col("data_type"))) == 0)
        .select(*SEGMENT_KEY, "data_type", col("first_reading").alias("date_time"))
        .withColumn("data_value", lit(0.0))
    )


def _to_bitmask(codes: Iterable[int]) -> int:
    return sum(1 << code for code in codes)
