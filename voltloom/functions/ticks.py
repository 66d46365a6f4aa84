"""Conversions for cycler timestamps, measured in 100 ns ticks since 1970-01-01 UTC.

Tick values exceed 2**53 and have finer resolution than Spark timestamps. To preserve precision,
compare and subtract them as 64-bit integers and convert to seconds last.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date

from voltloom.functions.numbers import ColumnOrName, as_column, floor_div

SECOND = 10_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def from_seconds(seconds: ColumnOrName) -> Column:
    return as_column(seconds).cast("long") * SECOND


def to_seconds(ticks: ColumnOrName) -> Column:
    return as_column(ticks) / float(SECOND)


def to_hours(ticks: ColumnOrName) -> Column:
    return as_column(ticks) / float(HOUR)


def to_date(ticks: ColumnOrName) -> Column:
    """Convert ticks to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor_div(ticks, DAY).cast("int"))
