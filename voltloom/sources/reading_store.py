"""Incremental storage for readings whose deliveries may overlap, repeat or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, struct, when

from voltloom.functions.numbers import nan_as_null
from voltloom.keys import CHANNEL_KEY
from voltloom.operators.unions import union_by_name
from voltloom.sources.schemas import SCHEMAS
from voltloom.sources.stored import VersionedTable, partition_by_database_and_day

_FILE_SORT_COLUMNS = [*CHANNEL_KEY, "date_time"]


def open_readings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a readings table partitioned by database and day, so deliveries can prune partitions."""
    return VersionedTable(
        spark,
        path,
        SCHEMAS["readings"],
        partition_by_database_and_day(),
        sort_by=_FILE_SORT_COLUMNS,
    )


def merge_first_values(table: VersionedTable, delivery: DataFrame) -> None:
    """Merge a delivery, keeping the value with the lowest `src_seq` for each signal and tick."""
    # Spark computes the min of a struct with a sort aggregate, which leaves rows in file sort order.
    first_reading = F.min(when(isnotnull("src_seq"), struct("src_seq", "data_value")))
    value = nan_as_null(first_reading["data_value"]).alias("data_value")
    table.merge(
        delivery,
        [*_FILE_SORT_COLUMNS, "data_type"],
        value,
        first_reading["src_seq"].alias("src_seq"),
    )


def append_unseen(
    table: VersionedTable, delivery: DataFrame, batch: int | None = None
) -> None:
    """Append the rows whose `db` and `src_seq` are not already in the table.

    Duplicates share a database and tick, so they map to the same partition. Deduplication needs
    no state beyond the stored partitions and works no matter how late a duplicate arrives.
    """
    dedup_key = ["db", "src_seq"]
    existing_keys_df = table.read(near=delivery).select(
        *dedup_key, lit(True).alias("seen")
    )
    combined_df = union_by_name(
        [delivery.withColumn("data_value", nan_as_null("data_value")), existing_keys_df]
    )
    # Duplicates match on every column, so one aggregation both deduplicates and flags existing rows.
    aggregates = (
        F.max(name).alias(name)
        for name in (*table.schema.names, "seen")
        if name not in dedup_key
    )
    table.append(
        combined_df.groupBy(*dedup_key).agg(*aggregates).where(isnull("seen")), batch
    )
