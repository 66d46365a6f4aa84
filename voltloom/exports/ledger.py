"""The export ledger, which tracks each export's watermark (in ticks) and record length."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, zeroifnull

from voltloom.functions import ticks
from voltloom.keys import UNIT_KEY
from voltloom.plans.catalog.windows import get_latest_stops
from voltloom.sources.parquet import read_parquet
from voltloom.sources.schemas import SCHEMAS
from voltloom.sources.stored import VersionedTable

TABLE_NAME = "converted_test_ch"
_NEVER_EXPORTED = -1


def open_ledger_table(
    spark: SparkSession, path: str, start_from: str | None = None
) -> VersionedTable:
    """Open the ledger table at `path`, raising if it is unreadable.

    A missing ledger starts empty, or is seeded from the Parquet table at `start_from`.
    """
    table = VersionedTable(spark, path, SCHEMAS["ledger"])
    if table.version().number == 0 and start_from is not None:
        table.replace(read_parquet(spark, start_from, SCHEMAS["ledger"]))
    return table


def get_latest_entries(ledger: DataFrame) -> DataFrame:
    """Deduplicate by export name, taking the maximum time and length independently."""
    return ledger.groupBy(col(TABLE_NAME).alias("export_name")).agg(
        F.max("lasttime").alias("lasttime"),
        F.max("record_length").alias("record_length"),
        count("*").alias("n_entries"),
    )


def look_up_units(units: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join units to their ledger entries. Unmatched units get `is_new`, time -1 and length 0."""
    is_new = isnull("n_entries")
    return units.join(get_latest_entries(ledger), "export_name", "left").select(
        *UNIT_KEY,
        "export_name",
        when(is_new, _NEVER_EXPORTED).otherwise(col("lasttime")).alias("prior_time"),
        when(is_new, 0).otherwise(col("record_length")).alias("prior_length"),
        is_new.alias("is_new"),
    )


def is_already_exported() -> Column:
    """Return whether the unit's latest stop has already been exported."""
    return (col("last_time") > 0) & (col("last_time") <= col("prior_time"))


def decide_export_status(
    units: DataFrame, windows: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Derive each unit's next `status` (new, updated or skipped) without reading measurements."""
    status = (
        when(col("is_new"), "new")
        .when(is_already_exported() & ~col("running"), "skipped")
        .otherwise("updated")
    )
    return (
        look_up_units(units, ledger)
        .join(get_latest_stops(windows), UNIT_KEY, "left")
        .fillna({"last_time": 0, "running": False})
        .withColumn("status", status)
        .drop("is_new")
    )


def filter_pending_windows(windows: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    """Return the windows that end after their unit's `prior_time`."""
    joined_df = windows.join(watermarks_df.select(*UNIT_KEY, "prior_time"), UNIT_KEY)
    return joined_df.where(col("end_tick") > col("prior_time"))


def with_new_entries(counts_df: DataFrame, now: int) -> DataFrame:
    """Add each unit's next `lasttime` from its export decision, `exported` and `record_length`.

    An exported unit with an unchanged length is `stalled`, and its watermark is set to `now`.
    """
    is_unchanged = col("record_length").eqNullSafe(col("prior_length"))
    lasttime = when(col("stalled"), now * ticks.SECOND).otherwise(col("last_time"))
    flagged_df = counts_df.withColumn("stalled", col("exported") & is_unchanged)
    return flagged_df.withColumn("lasttime", lasttime)


def upsert(ledger: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert entries into the ledger by export name, preserving unmatched entries."""
    columns = ["export_name", "lasttime", "record_length"]
    unmatched_df = (
        get_latest_entries(ledger)
        .join(updates_df, "export_name", "left_anti")
        .select(*columns)
    )
    return unmatched_df.unionByName(updates_df.select(*columns)).withColumnRenamed(
        "export_name", TABLE_NAME
    )


def with_ledger_entries(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `lasttime` and `record_length` by export name from a ledger saved by an export pass."""
    return report.join(
        ledger.withColumnRenamed(TABLE_NAME, "export_name"), "export_name"
    )


def reconcile(ledger: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Compare the ledger with each unit's export status and current `record_length`."""
    actual_df = counts_df.select(
        "export_name", "status", col("record_length").alias("frame_length")
    )
    finding = (
        when(isnull("status"), "unrelated")
        .when(isnull("n_entries"), "never_exported")
        .when(col("record_length") == col("frame_length"), "same_length")
        .when(col("status") == "skipped", "stale_and_skipped")
        .otherwise("due")
    )
    return (
        get_latest_entries(ledger)
        .join(actual_df, "export_name", "full")
        .select(
            "export_name",
            zeroifnull("n_entries").alias("n_entries"),
            col("record_length").alias("ledger_length"),
            "frame_length",
            finding.alias("finding"),
        )
    )
