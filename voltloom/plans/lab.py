"""A lab's tables as of a given time, with the intermediate results shared by most jobs."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voltloom.operators.intervals import IntervalIndex
from voltloom.operators.series import Series
from voltloom.plans.catalog import units, windows
from voltloom.plans.cycles.summary import summarize_cycles
from voltloom.plans.frame.assembly import STANDARD_LAYOUT, Layout, Timeline
from voltloom.sources.tables import Tables

# 2024-02-01 00:00 UTC. Named queries default to this fixed as-of time so that their results
# are reproducible. The CLI uses the current time instead.
DEFAULT_AS_OF = 1_706_745_600


@dataclass(frozen=True)
class Lab:
    """A lab's tables and derived datasets. Open run windows end at `now` (epoch seconds)."""

    tables: Tables
    now: int = DEFAULT_AS_OF

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        now: int = DEFAULT_AS_OF,
        excluded: Iterable[str] | None = None,
    ) -> "Lab":
        """Open a folder of tables. `excluded` overrides the stored list of test names to skip."""
        tables = Tables.in_folder(spark, data_dir)
        return cls(tables if excluded is None else tables.excluding(excluded), now)

    def __getitem__(self, table: str) -> DataFrame:
        return self.tables[table]

    @cached_property
    def units(self) -> DataFrame:
        """The units selected for export."""
        return units.select_export_units(
            self["tests"], self["excluded_tests"], self["test_channels"]
        )

    @cached_property
    def cells(self) -> DataFrame:
        """Each unit's schedule and rated capacity."""
        return units.resolve_cell_metadata(self["run_windows"])

    @cached_property
    def windows(self) -> DataFrame:
        """The resolved run windows of the export units."""
        return self.windows_of(self.units)

    @cached_property
    def segments(self) -> IntervalIndex:
        """The segments of the export units, indexed for range joins with measurements."""
        return build_segment_index(self.windows)

    @cached_property
    def frame(self) -> Series:
        """The frame of the export units in the standard layout."""
        return self.timeline().frame()

    @cached_property
    def cycles(self) -> DataFrame:
        """The cycle summaries of the export units."""
        return summarize_cycles(self.frame.rows)

    def timeline(self, layout: Layout = STANDARD_LAYOUT) -> Timeline:
        return Timeline(self.tables, self.segments, layout)

    def windows_of(self, selected_units: DataFrame) -> DataFrame:
        """Resolve the run windows of the given units."""
        latest_events = self.tables.latest_events
        return windows.resolve_windows(
            self["run_windows"], selected_units, latest_events, self.now
        )

    def frame_of(
        self, resolved_windows: DataFrame, layout: Layout = STANDARD_LAYOUT
    ) -> Series:
        """Build the frame for the given resolved windows, pruning reads where the source allows."""
        segments = build_segment_index(resolved_windows)
        tables = self.tables.covering(segments.intervals, layout.with_shelf)
        return Timeline(tables, segments, layout).frame()


def build_segment_index(resolved_windows: DataFrame) -> IntervalIndex:
    return IntervalIndex.of(windows.split_into_segments(resolved_windows))
