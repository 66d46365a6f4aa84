"""Alerts for overheating cells, enriched with the peak current over a lookback window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, sequence

from voltloom.functions import signals, ticks
from voltloom.functions.numbers import floor_to, nan_as_null
from voltloom.keys import CHANNEL_KEY
from voltloom.operators import running
from voltloom.operators.lookups import Lookup
from voltloom.operators.staging import pin
from voltloom.operators.trailing import rolling_aggregate
from voltloom.plans.signals.readings import aux_to_readings_schema
from voltloom.sources.reading_store import append_unseen, open_readings_table
from voltloom.sources.stored import VersionedTable, partition_by_database_and_day
from voltloom.sources.tables import Tables
from voltloom.streaming.job import TableJob

_READING_KEY = [*CHANNEL_KEY, "date_time"]
_TIME_BLOCK_KEY = [*CHANNEL_KEY, "block"]


class OverheatAlerts(TableJob):
    """Emit an alert for each cell temperature above the threshold, updated as late currents arrive.

    Either stream can lag the other, so current readings are stored. Each micro-batch computes its
    new alerts and recomputes any existing alerts that its current readings could affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = 50.0,
        lookback_seconds: int = 1800,
    ):
        super().__init__(spark, folder)
        self.limit = threshold
        self.lookback = lookback_seconds * ticks.SECOND
        self.currents = open_readings_table(spark, f"{folder}/currents")

    def open_table(self, path: str) -> VersionedTable:
        schema = (
            "src_seq bigint, db string, channel_id bigint, date_time bigint, temperature double, "
            "n_currents bigint, peak_current double"
        )
        return VersionedTable(self.spark, path, schema, partition_by_database_and_day())

    def stream(self, sources: Tables) -> DataFrame:
        signal_code = col("data_type")
        value = nan_as_null("data_value")
        is_overheating = (
            (signal_code == signals.TEMPERATURE)
            & (value > self.limit)
            & ~signals.is_shelf_sensor()
        )
        currents_df = sources["readings"].where(
            (signal_code == signals.CURRENT) & value.isNotNull()
        )
        return currents_df.unionByName(
            aux_to_readings_schema(sources["aux_readings"].where(is_overheating))
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_current = col("data_type") == signals.CURRENT
        currents_df = batch_df.where(is_current)
        if not self.currents.has_batch(batch_id):
            append_unseen(self.currents, currents_df, batch_id)
        new_alerts_df = batch_df.where(~is_current).select(
            "src_seq", *_READING_KEY, col("data_value").alias("temperature")
        )
        # Currents far outnumber alerts, so matching whole days is cheaper than an exact range join.
        block_width = max(self.lookback, ticks.DAY)
        stale_alerts_df = _read_time_range(
            self.table, currents_df, self.lookback, block_width
        )
        alerts_df = pin(
            new_alerts_df.unionByName(
                stale_alerts_df.select(*new_alerts_df.columns)
            ).distinct()
        )
        self.table.upsert(
            self._with_currents(alerts_df),
            ["src_seq"],
            outdated=alerts_df,
            batch=batch_id,
        )

    def _with_currents(self, alerts_df: DataFrame) -> DataFrame:
        currents_df = _read_time_range(
            self.currents, alerts_df, -self.lookback, self.lookback
        )
        timeline_df = currents_df.select(
            *_READING_KEY, F.abs("data_value").alias("amperes")
        ).unionByName(alerts_df.select(*_READING_KEY), allowMissingColumns=True)
        rolling_stats_df = rolling_aggregate(
            pin(timeline_df),
            CHANNEL_KEY,
            self.lookback,
            per_tick=[count("amperes").alias("n"), F.max("amperes").alias("amperes")],
            n_currents=(running.total, col("n")),
            peak_current=(running.highest, col("amperes")),
        )
        return alerts_df.join(rolling_stats_df.drop("n", "amperes"), _READING_KEY)


def _read_time_range(
    table: VersionedTable, df: DataFrame, offset: int, width: int
) -> DataFrame:
    """Read a superset of the table's rows between each tick in `df` and that tick plus `offset`.

    Rows are matched by channel and time block. The block `width` must be at least `abs(offset)`.
    """
    block = floor_to("date_time", width)
    endpoint_blocks = array(block, floor_to(col("date_time") + offset, width))
    block_lookup = Lookup.of(
        df.select(*CHANNEL_KEY, explode(endpoint_blocks).alias("block")).distinct()
    )
    days = sequence(
        floor_to("block", ticks.DAY), col("block") + (width - 1), lit(ticks.DAY)
    )
    existing_df = table.read(
        near=block_lookup.table.select("db", explode(days).alias("date_time"))
    )
    return block_lookup.join(
        existing_df.withColumn("block", block), _TIME_BLOCK_KEY, "left_semi"
    )
