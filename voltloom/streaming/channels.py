"""Streaming jobs that maintain per-channel tables using only the readings stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from voltloom.functions import signals, ticks
from voltloom.functions.numbers import floor_div, floor_to, nan_as_null
from voltloom.keys import CHANNEL_KEY
from voltloom.operators.intervals import merge_intervals
from voltloom.session import temporarily
from voltloom.sources.reading_store import append_unseen, open_readings_table
from voltloom.sources.stored import (
    VersionedTable,
    partition_by_database,
    partition_by_database_and_day,
)
from voltloom.sources.tables import Tables
from voltloom.streaming.job import TableJob


class DeduplicatedReadings(TableJob):
    """Store each reading exactly once, regardless of duplicate or late deliveries."""

    def open_table(self, path: str) -> VersionedTable:
        return open_readings_table(self.spark, path)

    def stream(self, sources: Tables) -> DataFrame:
        return sources["readings"]

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        append_unseen(self.table, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "src_seq", *CHANNEL_KEY, "date_time", "data_type", "data_value"
        )


class LatestChannelReadings(TableJob):
    """Track each channel's latest voltage, current and phase. Late rows never overwrite newer ones.

    The state is one small row per channel, so it is kept in Spark's state store.
    """

    output_mode = "update"

    def open_table(self, path: str) -> VersionedTable:
        schema = (
            "db string, channel_id bigint, voltage double, voltage_tick bigint, "
            "current double, current_tick bigint, phase string"
        )
        return VersionedTable(self.spark, path, schema, partition_by_database())

    def start(
        self, sources: Tables, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        # Every state partition writes files in every micro-batch, and one per core is enough here.
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        with temporarily(self.spark, {"spark.sql.shuffle.partitions": num_cores}):
            return super().start(sources, trigger_seconds)

    def stream(self, sources: Tables) -> DataFrame:
        def get_latest_reading(signal_code: int) -> Column:
            tiebreaker = bitwise_not("src_seq").alias("priority")
            reading = struct("date_time", tiebreaker, "data_value")
            return F.max(when(col("data_type") == signal_code, reading))

        voltage = get_latest_reading(signals.VOLTAGE)
        current = get_latest_reading(signals.CURRENT)
        return (
            sources["readings"]
            .where(
                col("data_type").isin(signals.VOLTAGE, signals.CURRENT) & _has_value()
            )
            .groupBy(*CHANNEL_KEY)
            .agg(
                voltage["data_value"].alias("voltage"),
                voltage["date_time"].alias("voltage_tick"),
                current["data_value"].alias("current"),
                current["date_time"].alias("current_tick"),
                signals.phase(current["data_value"]).alias("phase"),
            )
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, CHANNEL_KEY, batch=batch_id)


class WindowStatistics(TableJob):
    """Compute the count, min, max and mean for each channel and signal over tumbling windows."""

    def __init__(
        self, spark: SparkSession, folder: str, window_seconds: int = 6 * 3600
    ):
        super().__init__(spark, folder)
        self.width = window_seconds * ticks.SECOND

    def open_table(self, path: str) -> VersionedTable:
        schema = (
            "db string, channel_id bigint, data_type int, window_start bigint, "
            "n_values bigint, min_value double, max_value double, total double"
        )
        return VersionedTable(
            self.spark, path, schema, partition_by_database_and_day("window_start")
        )

    def stream(self, sources: Tables) -> DataFrame:
        is_valid = signals.is_known_signal() & (col("date_time") > 0) & _has_value()
        window_start = floor_to("date_time", self.width).alias("window_start")
        readings_df = sources["readings"].where(is_valid)
        return readings_df.select(*CHANNEL_KEY, "data_type", window_start, "data_value")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        initial_statistics = dict.fromkeys(
            ["min_value", "max_value", "total"], col("data_value")
        )
        return _merge_window_statistics(
            batch_df.withColumns(initial_statistics | {"n_values": lit(1)})
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.rewrite(
            batch_df,
            lambda existing_df: _merge_window_statistics(
                existing_df.unionByName(batch_df)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        mean = col("total") / col("n_values")
        return self.table.read().withColumn("mean_value", mean).drop("total")


class LoggingSessions(TableJob):
    """Sessionize each channel's readings. A late row may extend a session or merge two."""

    def __init__(self, spark: SparkSession, folder: str, silence_seconds: int = 7200):
        super().__init__(spark, folder)
        self.silence = silence_seconds * ticks.SECOND

    def open_table(self, path: str) -> VersionedTable:
        schema = "db string, channel_id bigint, first_tick bigint, last_tick bigint, n_rows bigint"
        return VersionedTable(self.spark, path, schema, partition_by_database())

    def stream(self, sources: Tables) -> DataFrame:
        return (
            sources["readings"]
            .where(col("date_time") > 0)
            .select(*CHANNEL_KEY, "date_time")
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        # Each time block is as wide as the session gap, so all of its rows belong to one session.
        return (
            batch_df.groupBy(
                *CHANNEL_KEY, floor_div("date_time", self.silence).alias("block")
            )
            .agg(
                F.min("date_time").alias("first_tick"),
                F.max("date_time").alias("last_tick"),
                count("*").alias("n_rows"),
            )
            .drop("block")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(batch_df)
            n_rows = F.sum("n_rows").alias("n_rows")
            bounds = ("first_tick", "last_tick")
            return merge_intervals(
                combined_df, CHANNEL_KEY, *bounds, n_rows, reach=self.silence
            )

        self.table.rewrite(batch_df, merge_sessions, batch_id)


def _merge_window_statistics(statistics_df: DataFrame) -> DataFrame:
    return statistics_df.groupBy(*CHANNEL_KEY, "data_type", "window_start").agg(
        F.sum("n_values").alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"),
    )


def _has_value() -> Column:
    return nan_as_null("data_value").isNotNull()
