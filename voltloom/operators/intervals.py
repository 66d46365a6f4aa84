"""Range joins between ticks and time intervals, and merging of overlapping intervals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from voltloom.functions import ticks
from voltloom.functions.numbers import truncating_div
from voltloom.operators.lookups import Lookup, estimate_hash_table_bytes
from voltloom.operators.staging import materialize_with_metrics

_BIN_COLUMN = "_bin"
# Bin numbers wrap around, so even a centuries-long interval explodes into at most this many rows.
_MAX_BINS = 1024
_MONTH_TICKS = 32 * ticks.DAY


@dataclass(frozen=True)
class IntervalIndex:
    """Open intervals `start_tick < date_time < end_tick`, materialized for repeated range joins.

    Intervals are exploded into the time bins they cover, which turns the range condition into an
    equi-join: a row is compared only with nearby intervals, however many its key has. A small
    index is broadcast with daily bins, or with monthly bins if only those fit. A large one is
    shuffled with daily bins, which also spreads a hot key over many tasks; adaptive query
    execution splits any partitions that are still too large.
    """

    intervals: DataFrame
    # Estimated size in bytes with monthly and daily bins, respectively.
    size: int
    daily_size: int
    start_tick: int
    end_tick: int

    @classmethod
    def of(cls, intervals: DataFrame) -> "IntervalIndex":
        def estimate_binned_size(width: int) -> Column:
            first_bin, last_bin = _covered_bin_range(width)
            return estimate_hash_table_bytes(
                intervals, copies=greatest(last_bin - first_bin + 1, lit(1))
            )

        materialized_df, metrics = materialize_with_metrics(
            intervals,
            size=estimate_binned_size(_MONTH_TICKS),
            daily_size=estimate_binned_size(ticks.DAY),
            start_tick=F.min("start_tick"),
            end_tick=F.max("end_tick"),
        )
        return cls(
            materialized_df, **{name: value or 0 for name, value in metrics.items()}
        )

    @property
    def is_small(self) -> bool:
        """Whether the index is small enough to broadcast, avoiding a shuffle."""
        return Lookup(self.intervals, self.size).is_small

    def match(
        self,
        df: DataFrame,
        on: Sequence[str],
        bring: Sequence[str],
        derived: Mapping[str, Column] | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join each row to every interval that matches on the `on` columns and contains its tick.

        The result has the columns of `df` and the intervals' `bring` columns. `derived` provides
        expressions for join keys that are not stored with the intervals.
        """
        use_monthly_bins = (
            self.is_small and not Lookup(self.intervals, self.daily_size).is_small
        )
        width = _MONTH_TICKS if use_monthly_bins else ticks.DAY
        join_keys = {name: (derived or {}).get(name, col(name)) for name in on}
        payload_cols = [name for name in bring if name not in on]
        binned_df = (
            self.intervals.where(col("start_tick") < col("end_tick"))
            .withColumn(_BIN_COLUMN, explode(sequence(*_covered_bin_range(width))))
            .select(
                *(key.alias(f"_{name}") for name, key in join_keys.items()),
                pmod(_BIN_COLUMN, lit(_MAX_BINS)).alias(_BIN_COLUMN),
                col("start_tick").alias("_start"),
                col("end_tick").alias("_end"),
                *payload_cols,
            )
        )
        tick = col("date_time")
        if how == "inner":
            # Join conditions are not pushed down to the scan, but these literal bounds are.
            df = df.where((tick > self.start_tick) & (tick < self.end_tick))
        conditions = [
            *(col(name) == col(f"_{name}") for name in on),
            pmod(_bin_number(tick, width), lit(_MAX_BINS)) == col(_BIN_COLUMN),
            tick > col("_start"),
            tick < col("_end"),
        ]
        joined_df = df.join(Lookup(binned_df, self.size).hinted, conditions, how)
        return joined_df.select(*df.columns, *payload_cols)


def _bin_number(tick: Column, width: int) -> Column:
    return truncating_div(tick, lit(width))


def _covered_bin_range(width: int) -> tuple[Column, Column]:
    first_bin = _bin_number(col("start_tick"), width)
    return first_bin, least(
        _bin_number(col("end_tick"), width), first_bin + (_MAX_BINS - 1)
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *aggregates: Column,
    reach: int = 0,
) -> DataFrame:
    """Merge each key's intervals that overlap or are separated by a gap of at most `reach`.

    A single task sorts all of a key's intervals, so reduce raw rows to intervals first.
    `aggregates` are evaluated over each group of merged intervals.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_island_start = coalesce(col(start_col) - prev_max_end > reach, lit(True))
    return (
        intervals.withColumn("_apart", is_island_start)
        .withColumn("_island", count_if("_apart").over(window))
        .groupBy(*keys, "_island")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("_island")
    )
