"""Export jobs that run on a lab directory and report what they wrote.

Output goes to `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
If no ledger has been saved yet, export passes start from the lab's `ledger` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltloom.exports import ledger
from voltloom.exports.csv_files import ExportFolder
from voltloom.keys import UNIT_KEY
from voltloom.operators.staging import pin, new_scratch_path
from voltloom.operators.unions import union_by_name
from voltloom.plans.frame.assembly import (
    EXTENDED_LAYOUT,
    select_export_columns,
    compute_record_lengths,
)
from voltloom.plans.lab import DEFAULT_AS_OF, Lab
from voltloom.sources.stored import VersionedTable
from voltloom.sources.tables import Tables, read_table, table_path


def ledger_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ledger entry for each unit to export."""
    lab = Lab.open(spark, data_dir)
    return ledger.look_up_units(lab.units, lab["ledger"])


def export_decision(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Determine which units the next pass will export or skip, without building time series."""
    lab = Lab.open(spark, data_dir, now)
    return ledger.decide_export_status(lab.units, lab.windows, lab["ledger"])


def pending_windows(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return the run windows that end after their unit's export watermark."""
    return _get_pending_windows(Lab.open(spark, data_dir, now))


def pending_frame(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Build the time series for pending run windows only."""
    lab = Lab.open(spark, data_dir, now)
    return select_export_columns(lab.frame_of(_get_pending_windows(lab)).rows)


def ledger_audit(
    spark: SparkSession, data_dir: str, now: int = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the ledger with the data to find stale exports that would never be refreshed."""
    lab = Lab.open(spark, data_dir, now)
    decisions_df = ledger.decide_export_status(lab.units, lab.windows, lab["ledger"])
    return ledger.reconcile(
        lab["ledger"], compute_record_lengths(lab.frame.rows, decisions_df)
    )


def export_frame_csv(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each unit's time series as CSV, and read all of them back."""
    lab = Lab.open(spark, data_dir, now)
    folder = ExportFolder(spark, _root(spark, out_dir))
    folder.write_series(lab.frame.rows, lab.units)
    return folder.read_series()


def export_metadata_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each unit's run windows as CSV, and read all of them back."""
    lab = Lab.open(spark, data_dir)
    folder = ExportFolder(spark, _root(spark, out_dir))
    folder.write_metadata(lab["run_windows"], pin(lab.units))
    return folder.read_metadata(lab["run_windows"].schema)


def export_summary_csv(
    spark: SparkSession,
    data_dir: str,
    now: int = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each unit's cycle summary as CSV, and read all of them back."""
    lab = Lab.open(spark, data_dir, now)
    folder = ExportFolder(spark, _root(spark, out_dir))
    folder.write_summaries(lab.frame.rows, pin(lab.units))
    return folder.read_summaries()


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return new_scratch_path(spark, "exports") if out_dir is None else out_dir


def _get_pending_windows(lab: Lab) -> DataFrame:
    return ledger.filter_pending_windows(
        lab.windows, ledger.look_up_units(lab.units, lab["ledger"])
    )
