"""Running aggregates over an ordered series, for use with `Series.scan`.

Each is associative: it can be computed independently within every slice of a series, then
combined with a single carry value from the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    call_function,
    coalesce,
    desc,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from voltloom.functions.numbers import ColumnOrName, as_column

# Builds a window spec from extra partition columns, a sort direction and a frame end.
WindowFactory = Callable[[tuple[str, ...], bool, int | None], WindowSpec]

_CURRENT_ROW = 0
_PREVIOUS_ROW = -1
_LAST_ROW = Window.unboundedFollowing


@dataclass(frozen=True)
class Running:
    """The definition of a running aggregate. Create one with the factory functions below."""

    value: Column
    # The window aggregate, applied to a slice's rows and again to the per-slice summaries.
    fold: Callable[[Column], Column]
    # The equivalent group-by aggregate over a whole slice, given the value and the sort key.
    summarize: Callable[[Column, Column], Column]
    # Combines the within-slice result with the carry value.
    combine: Callable[[Column, Column], Column]
    up_to: int = _CURRENT_ROW
    backwards: bool = False
    # A cheaper window function that gives the same result within a slice.
    shortcut: Callable[[Column], Column] | None = None
    scope: tuple[str, ...] = ()

    def per(self, *sections: str) -> "Running":
        """Reset the aggregate whenever one of the given section columns changes."""
        return replace(self, scope=sections)

    def inside(self, row_window: WindowFactory) -> Column:
        """Return the partial result computed within a single slice."""
        if self.shortcut is not None:
            return self.shortcut(self.value).over(row_window(self.scope, False, None))
        return self.fold(self.value).over(
            row_window(self.scope, self.backwards, self.up_to)
        )

    def when_cut(self, row_window: WindowFactory, carry: Column) -> Column:
        """Return the final result using a fast path for rows known to be in a sliced series."""
        if self.up_to == _LAST_ROW:
            return carry
        # No slice spans two sections, so all scopes can share one window.
        return self.combine(self.per().inside(row_window), carry)

    def carried(self, summary: Column, slice_window: WindowFactory) -> Column:
        """Return a slice's carry value, computed from the per-slice summaries of its series."""
        frame_end = _LAST_ROW if self.up_to == _LAST_ROW else _PREVIOUS_ROW
        return self.fold(summary).over(
            slice_window(self.scope, self.backwards, frame_end)
        )


def make_window_factory(
    partition_cols: Sequence[str], order: Sequence[str]
) -> WindowFactory:
    """Return a factory of window specs for one partitioning and order, cached across columns."""

    @cache
    def build_window(
        scope: tuple[str, ...], backwards: bool, frame_end: int | None
    ) -> WindowSpec:
        # Spark recomputes a frame starting at the current row for every row, so reverse the sort instead.
        direction = desc if backwards else asc
        sort_cols = [direction(name) for name in order if name not in scope]
        window = Window.partitionBy(*partition_cols, *scope).orderBy(*sort_cols)
        if frame_end == _LAST_ROW:
            # A range frame lets all whole-partition aggregates share a single pass.
            return window.rangeBetween(Window.unboundedPreceding, frame_end)
        return (
            window
            if frame_end is None
            else window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return build_window


def last_non_null(value: ColumnOrName, strictly: bool = False) -> Running:
    """Return the nearest non-null value at or before the current row, or `strictly` before it."""
    return Running(
        as_column(value),
        _last_ignore_nulls,
        _last_non_null_by,
        coalesce,
        _frame_end(strictly),
    )


def next_non_null(value: ColumnOrName, strictly: bool = False) -> Running:
    """Return the nearest non-null value at or after the current row, or `strictly` after it."""
    shortcut = _lead_ignore_nulls if strictly else None
    return replace(
        last_non_null(value, strictly),
        summarize=_first_non_null_by,
        backwards=True,
        shortcut=shortcut,
    )


def previous_row(*columns: ColumnOrName) -> Running:
    """Return the previous row's columns as a struct, or null on the first row."""
    return replace(last_non_null(struct(*columns), strictly=True), shortcut=lag)


def next_row(*columns: ColumnOrName) -> Running:
    """Return the next row's columns as a struct, or null on the last row."""
    return replace(next_non_null(struct(*columns), strictly=True), shortcut=lead)


def first_non_null(value: ColumnOrName) -> Running:
    """Return the first non-null value of the whole series."""
    return final_value(
        Running(as_column(value), _first_ignore_nulls, _first_non_null_by, coalesce)
    )


def total(
    value: ColumnOrName, strictly: bool = False, backwards: bool = False
) -> Running:
    """Return the running sum, which is null until the first non-null value."""
    return _order_independent_aggregate(
        value, F.sum, _null_safe_add, strictly, backwards
    )


def lowest(
    value: ColumnOrName, strictly: bool = False, backwards: bool = False
) -> Running:
    """Return the running minimum."""
    return _order_independent_aggregate(value, F.min, least, strictly, backwards)


def highest(
    value: ColumnOrName, strictly: bool = False, backwards: bool = False
) -> Running:
    """Return the running maximum."""
    return _order_independent_aggregate(value, F.max, greatest, strictly, backwards)


def bitwise_or(value: ColumnOrName) -> Running:
    """Return the bitwise OR over the whole series."""
    return final_value(
        _order_independent_aggregate(
            value, bit_or, coalesce, strictly=False, backwards=False
        )
    )


def row_number() -> Running:
    """Return the 1-based row number as a 64-bit integer; Spark's own `row_number` is 32-bit."""
    return total(lit(1))


def final_value(running_agg: Running) -> Running:
    """Return the value of `running_agg` at the end of the series, repeated on every row."""
    return replace(
        running_agg,
        up_to=_LAST_ROW,
        combine=lambda in_slice, carry: coalesce(carry, in_slice),
    )


def _order_independent_aggregate(
    value: ColumnOrName,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    strictly: bool,
    backwards: bool,
) -> Running:
    def summarize(values: Column, _order: Column) -> Column:
        return aggregate(values)

    return Running(
        as_column(value), aggregate, summarize, combine, _frame_end(strictly), backwards
    )


def _frame_end(strictly: bool) -> int:
    return _PREVIOUS_ROW if strictly else _CURRENT_ROW


def _last_ignore_nulls(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _first_ignore_nulls(value: Column) -> Column:
    return first(value, ignorenulls=True)


def _lead_ignore_nulls(value: Column) -> Column:
    """Apply `lead` ignoring nulls, which looks ahead in one pass without a descending sort."""
    return call_function("lead", value, lit(1), lit(None), lit(True))


def _last_non_null_by(value: Column, order: Column) -> Column:
    return max_by(value, when(value.isNotNull(), order))


def _first_non_null_by(value: Column, order: Column) -> Column:
    return min_by(value, when(value.isNotNull(), order))


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
