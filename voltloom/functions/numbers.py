"""Numeric helpers for exact 64-bit integer arithmetic and consistent null and NaN handling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Cyclers log missing values as either, and NaN would dominate `max`."""
    return nanvl(as_column(value), lit(None).cast("double"))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    divisor = as_column(divisor)
    return when(divisor > 0, as_column(dividend) / divisor)


def truncating_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating towards zero. Unlike `/`, this does not cast to double."""
    return call_function("div", dividend, divisor)


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round the value down to a multiple of `step`."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return truncating_div(floor_to(value, divisor), lit(divisor))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to the given bounds. Null becomes the lower bound."""
    return least(greatest(value, lit(lower)), lit(upper))
