"""Streaming job that maintains a log of executed steps from step events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from voltloom.functions import ticks
from voltloom.operators import running
from voltloom.operators.lookups import Lookup
from voltloom.operators.series import Series
from voltloom.sources.schemas import SCHEMAS
from voltloom.sources.stored import VersionedTable, partition_by_database
from voltloom.sources.tables import Tables
from voltloom.streaming.job import TableJob

_RUN_KEY = ["db", "test_id", "channel_id"]
_CYCLE_STEP_COLUMNS = ["new_cycle_id", "new_step_id"]
_EVENT_COLUMNS = SCHEMAS["step_events"].names


class StepLog(TableJob):
    """Record every executed step with its duration, including repeated pulses.

    Events that do not start a step are also stored, since a late event can turn them into starts.
    """

    def open_table(self, path: str) -> VersionedTable:
        schema = (
            SCHEMAS["step_events"].toDDL() + ", starts_step boolean, seconds double"
        )
        return VersionedTable(self.spark, path, schema, partition_by_database())

    def stream(self, sources: Tables) -> DataFrame:
        return sources["step_events"]

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_runs = Lookup.of(batch_df.select(*_RUN_KEY).distinct())

        def recompute_affected_runs(existing_df: DataFrame) -> DataFrame:
            affected_df = affected_runs.join(
                existing_df, _RUN_KEY, "left_semi", spread="date_time"
            )
            unaffected_df = affected_runs.join(
                existing_df, _RUN_KEY, "left_anti", spread="date_time"
            )
            return unaffected_df.unionByName(
                compute_step_durations(
                    affected_df.select(*_EVENT_COLUMNS).unionByName(batch_df)
                )
            )

        self.table.rewrite(batch_df, recompute_affected_runs, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().where("starts_step").drop("starts_step")


def compute_step_durations(step_events: DataFrame) -> DataFrame:
    """Deduplicate events, then add a `starts_step` flag and the `seconds` to the next step start."""
    tick = col("date_time")
    events = (
        Series.of(step_events, _RUN_KEY, ties=_CYCLE_STEP_COLUMNS)
        .transform(lambda df: df.distinct())
        .scan(before=running.previous_row(*_CYCLE_STEP_COLUMNS))
        .with_columns(
            starts_step=~col("before").eqNullSafe(struct(*_CYCLE_STEP_COLUMNS))
        )
        .scan(
            next_start=running.next_non_null(
                when(col("starts_step"), tick), strictly=True
            )
        )
    )
    duration_seconds = ticks.to_seconds(col("next_start") - tick)
    return events.rows.select(
        *_EVENT_COLUMNS, "starts_step", duration_seconds.alias("seconds")
    )
