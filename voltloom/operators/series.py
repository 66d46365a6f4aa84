"""Skew-tolerant ordered computation over keyed series, where one key may dominate the table.

A plain window processes a whole key in one task. `Series` first estimates each key's length and
splits only the long series into slices of roughly equal size. Windows then run per slice. Each
slice is also aggregated to one summary row, and a window over those few rows computes the values
to carry between slices. Short series, the vast majority, incur only the cost of the estimate.

The estimate only affects slice boundaries. Every row is processed, and results are exact.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from voltloom.functions.numbers import ColumnOrName, clamp
from voltloom.operators import running
from voltloom.operators.lookups import Lookup, collect_distinct_values
from voltloom.operators.running import Running
from voltloom.operators.staging import materialize_as_parquet, materialize_with_metrics
from voltloom.session import get_long_series_threshold

SLICE_COLUMN = "_slice"
# The slice ID of an unsliced series. Actual slices are numbered from 1.
_UNSLICED_ID = 0

# Slices are much shorter than a long series, so hash partitioning spreads them evenly over tasks.
_MIN_SLICES = 16
_MAX_SLICE_ROWS = 2_000_000
# Slice boundaries follow this many position quantiles, and are evenly spaced between them.
_NUM_QUANTILES = 64
# Length estimation samples about this many positions from the shortest series that gets sliced.
_NUM_PROBES = 400


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and ordered by `sections`, then `position`, then `ties`."""

    rows: DataFrame
    keys: tuple[str, ...]
    position: str
    sections: tuple[str, ...] = ()
    ties: tuple[str, ...] = ()
    # The subset of `rows` that belongs to sliced series; None if no series is sliced.
    long_rows: DataFrame | None = None
    clustered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        position: str = "date_time",
        sections: Sequence[str] = (),
        ties: Sequence[str] = (),
        source: str | None = None,
        probe: DataFrame | None = None,
        outline: DataFrame | None = None,
    ) -> "Series":
        """Estimate the length of each series and split the long ones into slices.

        Keys, sections and the numeric position must not be null. The last three arguments are
        only optimizations. `source` names a data-skipping column, so that the extra passes over
        long series read only their sources. `probe` is a cheaper plan with roughly the same
        positions as `df`. `outline` lists every key's sections and their sources.
        """
        unsliced = cls(df, tuple(keys), position, tuple(sections), tuple(ties))
        probe = df if probe is None else probe
        source_cols = [source] if source and source not in keys else []
        # Without sections a key has a single source, so the source can be included in the grouping.
        group_cols = keys if sections else [*keys, *source_cols]
        lengths_df, metrics = materialize_with_metrics(
            unsliced._estimate(probe, group_cols),
            total=F.sum("_length"),
            longest=F.max("_length"),
        )
        threshold = get_long_series_threshold(df.sparkSession, metrics["total"] or 0)
        if (metrics["longest"] or 0) <= threshold:
            return unsliced
        long_keys = lengths_df.where(col("_length") > threshold)
        if sections:
            long_keys = (df if outline is None else outline).join(
                long_keys, [*keys], "left_semi"
            )
        long_keys = Lookup.of(
            long_keys.select(*keys, *sections, *source_cols).distinct()
        )
        source_filter = (
            col(source).isin(collect_distinct_values(long_keys.table, source))
            if source
            else lit(True)
        )
        rows_per_slice = min(math.ceil(threshold / _MIN_SLICES), _MAX_SLICE_ROWS)
        return unsliced._cut(
            Lookup.of(
                unsliced._pieces(probe.where(source_filter), long_keys, rows_per_slice)
            ),
            source_filter,
        )

    @property
    def partition(self) -> list[str]:
        """The partitioning columns: the keys, plus the slice ID if any series is sliced."""
        return [*self.keys] if self.long_rows is None else [*self.keys, SLICE_COLUMN]

    @property
    def order(self) -> list[str]:
        return [*self.sections, self.position, *self.ties]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply `func`, which must preserve the partition and order columns and not mix slices."""
        long_rows = None if self.long_rows is None else func(self.long_rows)
        return replace(self, rows=func(self.rows), long_rows=long_rows)

    def where(self, condition: Column) -> "Series":
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Series":
        return self.transform(lambda df: df.withColumns(columns))

    def per_position(self, *aggregates: Column) -> "Series":
        """Aggregate each series' rows that share a sort key into one row, before the shuffle."""
        group_cols = [*self.partition, *self.order]
        return self.transform(lambda df: df.groupBy(*group_cols).agg(*aggregates))

    def merge_positions(self, *aggregates: Column) -> "Series":
        """Like `per_position`, but without an extra shuffle. Use when duplicate sort keys are rare.

        The aggregates must keep their input column names and leave a single row unchanged.
        """
        long_rows = self.per_position(*aggregates).long_rows
        output_cols = [
            *self.partition,
            *self.order,
            *self.rows.agg(*aggregates).columns,
        ]
        clustered = replace(
            self, rows=self.rows.select(*output_cols), long_rows=long_rows
        ).cluster()
        rows = clustered.per_position(*aggregates).rows
        return replace(clustered, rows=rows)

    def subdivide(self, *keys: str) -> "Series":
        """Add non-null columns to the keys, making each of their values a separate series."""
        sections = tuple(name for name in self.sections if name not in keys)
        return replace(self, keys=(*self.keys, *keys), sections=sections)

    def cluster(self) -> "Series":
        """Repartition to co-locate the rows of each slice. All later scans reuse this shuffle.

        Every scan also summarizes the long series, so their rows are materialized once.
        """
        if self.clustered:
            return self
        rows, long_rows = self.rows, self.long_rows
        if long_rows is not None:
            long_rows = materialize_as_parquet(long_rows, "long-series")
            rows = rows.where(col(SLICE_COLUMN) == _UNSLICED_ID).unionByName(long_rows)
        repartitioned_df = rows.repartition(*self.partition)
        return replace(self, rows=repartitioned_df, long_rows=long_rows, clustered=True)

    def scan(self, **columns: Running) -> "Series":
        """Add running aggregates, with the same results as one window over each whole series."""
        series = self.cluster()
        row_window = running.make_window_factory(self.partition, self.order)
        if series.long_rows is None:
            unsliced_cols = {
                name: agg.inside(row_window) for name, agg in columns.items()
            }
            return series.with_columns(**unsliced_cols)

        carries = Lookup.of(series._carries(columns))

        def join_carries(df: DataFrame) -> DataFrame:
            return carries.join(df, self.partition, "left")

        in_slice_cols = {}
        combined_cols = {}
        sliced_cols = {}
        for name, agg in columns.items():
            in_slice_cols[_in_slice_column_name(name)] = agg.inside(row_window)
            combined_cols[name] = agg.combine(
                col(_in_slice_column_name(name)), col(_carry_column_name(name))
            )
            sliced_cols[name] = agg.when_cut(row_window, col(_carry_column_name(name)))
        if carries.is_small:
            # A broadcast join preserves order, so join last to keep carries out of the sort and windows.
            rows = join_carries(series.rows.withColumns(in_slice_cols))
        else:
            rows = join_carries(series.rows).withColumns(in_slice_cols)
        rows = rows.withColumns(combined_cols).drop(
            *in_slice_cols, *map(_carry_column_name, columns)
        )
        long_rows = (
            join_carries(series.long_rows)
            .withColumns(sliced_cols)
            .drop(*map(_carry_column_name, columns))
        )
        return replace(series, rows=rows, long_rows=long_rows)

    def label_runs(
        self, name: str, compare_cols: Sequence[ColumnOrName], label: str | None = None
    ) -> "Series":
        """Label each maximal run of consecutive rows with null-safe equal `compare_cols`.

        The new column holds the `label` of the run's first row, by default its position.
        """
        with_previous = self.with_columns(_alike=struct(*compare_cols)).scan(
            _before=running.previous_row("_alike")
        )
        is_run_start = ~col("_before._alike").eqNullSafe(col("_alike"))
        run_label = running.last_non_null(
            when(is_run_start, col(label or self.position))
        )
        return with_previous.scan(**{name: run_label}).transform(
            lambda df: df.drop("_alike", "_before")
        )

    def _carries(self, columns: Mapping[str, Running]) -> DataFrame:
        """Return one row per slice with the carry value of each running aggregate."""
        sort_key = (
            struct(self.position, *self.ties) if self.ties else col(self.position)
        )
        aggs = {_carry_column_name(name): agg for name, agg in columns.items()}
        summaries_df = self.long_rows.groupBy(*self.partition, *self.sections).agg(
            *(
                agg.summarize(agg.value, sort_key).alias(name)
                for name, agg in aggs.items()
            )
        )
        slice_window = running.make_window_factory(self.keys, [SLICE_COLUMN])
        carry_cols = (
            agg.carried(col(name), slice_window).alias(name)
            for name, agg in aggs.items()
        )
        return summaries_df.select(*self.partition, *carry_cols)

    def _estimate(
        self, df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Estimate each group's number of distinct sort keys from a sample, as `_length`.

        Unlike random sampling, a filter on the position's hash can be pushed down below joins.
        """
        stride = max(get_long_series_threshold(df.sparkSession, 0) // _NUM_PROBES, 1)
        sampled_df = df.where(xxhash64(self.position) % stride == 0)
        distinct_df = sampled_df.select(
            *dict.fromkeys([*group_cols, *self.order])
        ).distinct()
        return distinct_df.groupBy(*group_cols).agg(
            (count("*") * stride).alias("_length"), *extra_aggs
        )

    def _cut(self, ranges: Lookup, source_filter: Column) -> "Series":
        position = col(self.position).cast("double")
        low = col("_low")
        high = col("_high")
        in_range = (col("_is_first") | (position >= low)) & (
            col("_is_last") | (position < high)
        )
        range_fraction = try_divide(position - low, high - low)
        slice_offset = clamp(
            range_fraction * col("_slices"), 0, col("_slices") - 1
        ).cast("long")
        slice_id = coalesce(
            col("_first_slice") + slice_offset, lit(_UNSLICED_ID)
        ).alias(SLICE_COLUMN)

        def assign_slice_ids(df: DataFrame, how: str) -> DataFrame:
            joined_df = ranges.join(
                df, [*self.keys, *self.sections], how, spread=self.position
            )
            return joined_df.where(in_range | isnull("_first_slice")).select(
                *df.columns, slice_id
            )

        long_rows = assign_slice_ids(self.rows.where(source_filter), "inner")
        return replace(
            self, rows=assign_slice_ids(self.rows, "left"), long_rows=long_rows
        )

    def _pieces(
        self, df: DataFrame, long_keys: Lookup, rows_per_slice: int
    ) -> DataFrame:
        """Split each section of the long series into position ranges with similar row counts."""
        section_keys = [*self.keys, *self.sections]
        fractions = [i / _NUM_QUANTILES for i in range(_NUM_QUANTILES + 1)]
        quantiles = percentile_approx(col(self.position).cast("double"), fractions)
        long_df = long_keys.join(df, section_keys, "left_semi", spread=self.position)
        estimates_df = self._estimate(
            long_df, section_keys, quantiles.alias("_quantiles")
        )
        target_slices = greatest(ceil(col("_length") / rows_per_slice), lit(1))
        num_ranges = least(target_slices, lit(_NUM_QUANTILES))
        slices_per_range = ceil(target_slices / num_ranges)
        range_idx = col("_piece")
        window = Window.partitionBy(*self.keys).orderBy(*self.sections, range_idx)
        return (
            long_keys.table.join(estimates_df, section_keys, "left")
            .withColumn("_piece", explode(sequence(lit(0), num_ranges - 1)))
            .select(
                *section_keys,
                (range_idx == 0).alias("_is_first"),
                (range_idx == num_ranges - 1).alias("_is_last"),
                get(
                    "_quantiles", (range_idx * _NUM_QUANTILES / num_ranges).cast("int")
                ).alias("_low"),
                get(
                    "_quantiles",
                    ((range_idx + 1) * _NUM_QUANTILES / num_ranges).cast("int"),
                ).alias("_high"),
                slices_per_range.alias("_slices"),
                (F.sum(slices_per_range).over(window) - slices_per_range + 1).alias(
                    "_first_slice"
                ),
            )
        )


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _in_slice_column_name(name: str) -> str:
    return f"_inside_{name}"
