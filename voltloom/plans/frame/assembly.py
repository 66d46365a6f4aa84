"""Build the frame from readings, temperatures and step markers.

The result depends on the stages running in this order:

1. `Timeline.aligned` aligns all sources by segment and tick with a single union and aggregation.
2. `Timeline.filled` fills nulls and derives the time columns. Marker rows must still be present,
   because a sample on a marker's tick propagates its values, and a marker can be the time origin.
3. `Timeline.frame` drops the marker rows.

Fills reset per segment, `Test_Time` per run window and `Data_Point` per unit.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from voltloom.functions import signals, ticks
from voltloom.functions.signals import READING_SIGNALS
from voltloom.keys import CHANNEL_KEY, UNIT_KEY
from voltloom.operators import running
from voltloom.operators.intervals import IntervalIndex
from voltloom.operators.running import Running
from voltloom.operators.series import Series
from voltloom.operators.unions import union_by_name
from voltloom.plans.signals import markers, readings, seeds, temperature
from voltloom.sources.schemas import MEASUREMENT_TABLES, build_schema
from voltloom.sources.tables import Tables

# Columns that identify and order the segments within a unit.
SECTION_KEYS = ("window_no", "db_pos")
TIME_COLUMNS = ["Test_Time", "DateTime", "Step_Time"]
LABEL_COLUMNS = ["Step_Index", "Cycle_Index"]


@dataclass(frozen=True)
class Layout:
    """Configuration of the output columns that follow the eight electrical signals."""

    # Maps auxiliary signal codes from the cell's probe to column names.
    probe_signals: dict[int, str] = field(default_factory=dict)
    # Whether to read temperatures from sensor scans that include both shelf sensors.
    with_shelf: bool = False
    # Columns that some consumers expect but these cyclers do not measure. Always 0.
    placeholders: tuple[str, ...] = ()

    @property
    def shelf_signals(self) -> list[str]:
        return [*temperature.SENSOR_COLUMNS.values()] if self.with_shelf else []

    @property
    def auxiliary(self) -> list[str]:
        return [*self.probe_signals.values(), *self.shelf_signals]

    @property
    def signals(self) -> list[str]:
        return [*READING_SIGNALS.values(), *self.auxiliary]

    @property
    def columns(self) -> list[str]:
        electrical = READING_SIGNALS.values()
        return [
            "Data_Point",
            *TIME_COLUMNS,
            *LABEL_COLUMNS,
            *electrical,
            *self.placeholders,
            *self.auxiliary,
        ]

    def schema(self, *keys: str) -> StructType:
        """Return the schema of the given key columns followed by `columns`."""
        dtypes = dict.fromkeys([*keys, *self.columns], DoubleType())
        dtypes |= dict.fromkeys([*keys, "Data_Point", *LABEL_COLUMNS], LongType())
        return build_schema(**dtypes | dict.fromkeys(self.placeholders, IntegerType()))


STANDARD_LAYOUT = Layout({signals.TEMPERATURE: "Temperature"})
EXTENDED_LAYOUT = Layout(
    {signals.TEMPERATURE: "Temperature", signals.AUX_VOLTAGE: "Aux_Voltage"},
    placeholders=("Is_FC_Data", "AC_Impedance", "ACI_Phase_Angle"),
)
SHELF_LAYOUT = Layout(with_shelf=True)
LAYOUTS = {
    "standard": STANDARD_LAYOUT,
    "extended": EXTENDED_LAYOUT,
    "shelf": SHELF_LAYOUT,
}


@dataclass(frozen=True)
class Timeline:
    """Aligns all sources on exact ticks for the segments that have readings."""

    tables: Tables
    segments: IntervalIndex
    layout: Layout = STANDARD_LAYOUT

    def aligned(self, **scans: Running) -> Series:
        """Return one sparse row per unit, segment and tick.

        Additional `scans` are computed per segment, in the same pass that alignment already needs.
        """
        pivot_aggs = signals.first_ingested_per_signal(
            READING_SIGNALS | self.layout.probe_signals
        )
        pivot_aggs.append(seeds.aggregate_code_bitmask())
        if self.segments.is_small:
            other_aggs = (
                F.max(name).alias(name)
                for name in (*LABEL_COLUMNS, *self.layout.shelf_signals)
            )
            wide = self._stacked(self._samples()).per_position(*other_aggs, *pivot_aggs)
        else:
            # The segment join requires a shuffle here, so pre-aggregate the samples by tick.
            per_tick = (
                self._samples().groupBy(*CHANNEL_KEY, "date_time").agg(*pivot_aggs)
            )
            merge_aggs = (
                F.max(name).alias(name)
                for name in (*LABEL_COLUMNS, *self.layout.signals)
            )
            wide = self._stacked(per_tick).merge_positions(
                *merge_aggs, seeds.merge_code_bitmasks()
            )
        scans |= seeds.segment_aggregates()
        return seeds.apply_zero_seeds(
            wide.scan(**{name: agg.per(*SECTION_KEYS) for name, agg in scans.items()})
        )

    def filled(self) -> Series:
        """Forward-fill, then backfill, each column within its segment and add the time columns.

        Only leading nulls remain after the forward fill, and they take the segment's first non-null
        value, so both directions share a single sort.
        """
        on_marker = isnotnull("Step_Index")
        values = {name: col(name) for name in (*LABEL_COLUMNS, *self.layout.signals)}
        values["step_start"] = when(on_marker, col("date_time"))
        scanned = self.aligned(
            **{
                carried(name): running.last_non_null(value)
                for name, value in values.items()
            },
            **{
                f"{name}_first": running.first_non_null(value)
                for name, value in values.items()
            },
        )
        columns = {name: coalesce(carried(name), f"{name}_first") for name in values}
        columns |= {
            measured_column_name(name): values[name] for name in self.layout.signals
        }
        # The scans ran before the zero seeds were applied, so propagate those zeros here.
        is_at_or_after_seed = col("date_time") >= col("first_reading")
        for name in seeds.SEEDED_SIGNALS:
            zero_seed = when(seeds.is_seeded(name), 0.0)
            columns[name] = coalesce(columns[name], zero_seed)
            columns[carried(name)] = coalesce(
                carried(name), when(is_at_or_after_seed, zero_seed)
            )
        return _with_time_columns(scanned.with_columns(**columns, on_marker=on_marker))

    def frame(self) -> Series:
        """Return the filled rows without marker rows, keeping the segment key and exact tick."""
        return self.filled().where(~col("on_marker"))

    def _samples(self) -> DataFrame:
        is_probe_signal = col("data_type").isin([*self.layout.probe_signals])
        probe_readings = readings.aux_to_readings_schema(
            self.tables["aux_readings"].where(is_probe_signal)
        )
        return seeds.normalize_codes(self.tables["readings"]).unionByName(
            probe_readings
        )

    def _stacked(self, samples: DataFrame) -> Series:
        sources = [
            readings.join_to_segments(samples, self.segments),
            markers.build_step_markers(self.tables["step_events"], self.segments),
        ]
        if self.layout.with_shelf:
            sources.append(
                temperature.get_simultaneous_samples(
                    self.tables["aux_readings"], self.segments
                )
            )
        measurement_dfs = (
            readings.aux_to_readings_schema(self.tables[name])
            for name in MEASUREMENT_TABLES
        )
        return Series.of(
            union_by_name(sources),
            UNIT_KEY,
            sections=SECTION_KEYS,
            source="db",
            probe=readings.join_to_segments(
                union_by_name(measurement_dfs).drop("test_id"), self.segments
            ),
            outline=self.segments.intervals,
        )


def measured_column_name(name: str) -> str:
    """Return the name of the column that holds a signal's original value, before filling."""
    return f"{name}_measured"


def carried(name: str) -> str:
    """Return the name of the column that holds a signal's forward-filled value, before backfilling."""
    return f"{name}_carried"


def _with_time_columns(filled: Series) -> Series:
    tick = col("date_time")
    scanned = filled.scan(
        window_start=running.first_non_null(tick).per("window_no"),
        samples_so_far=running.total((~col("on_marker")).cast("long")),
    )
    return scanned.with_columns(
        Data_Point=col("samples_so_far") - 1,
        Test_Time=ticks.to_seconds(tick - col("window_start")),
        DateTime=ticks.to_seconds(tick),
        Step_Time=ticks.to_seconds(tick - col("step_start")),
    )


def select_export_columns(
    frame: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Select the unit key and the layout's export columns, in order."""
    placeholder_cols = {name: lit(0).alias(name) for name in layout.placeholders}
    return frame.select(
        *UNIT_KEY, *(placeholder_cols.get(name, name) for name in layout.columns)
    )


def with_previous_row(frame: Series, *columns: str) -> Series:
    """Add a `previous` struct with the tick and `columns` of the previous row in the segment."""
    return frame.scan(
        previous=running.previous_row("date_time", *columns).per(*SECTION_KEYS)
    )


def counts_toward_record_length() -> Column:
    """Return a predicate for rows counted in the ledger's record length: those with a cycle index."""
    return isnotnull("Cycle_Index")


def compute_record_lengths(frame: DataFrame, units: DataFrame) -> DataFrame:
    """Add the `frame_rows` and `record_length` counts to each unit."""
    lengths = frame.groupBy(*UNIT_KEY).agg(
        count("*").alias("frame_rows"),
        count_if(counts_toward_record_length()).alias("record_length"),
    )
    return units.join(lengths, UNIT_KEY, "left").fillna(
        0, ["frame_rows", "record_length"]
    )
