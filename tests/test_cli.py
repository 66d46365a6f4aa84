"""Tests for the CLI, run in the shared test Spark session."""

import pyarrow.parquet as pq
import pytest

from tests.labs import BASE_EPOCH_SECONDS, build_demo_lab, tick_at
from voltloom.cli import main
from voltloom.exports.csv_files import ExportFolder
from voltloom.exports.ledger import open_ledger_table
from voltloom.sources.dumps import DumpLoader
from voltloom.sources.reading_store import open_readings_table
from voltloom.sources.schemas import MEASUREMENT_TABLES


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to a temp directory with the demo lab in `~/lab`."""
    lab = build_demo_lab()
    lab.window(100, None, "b,")
    lab.rows["ledger"].append(("other", 1, 2))
    lab.write(tmp_path / "lab")
    return lambda command: main(command.replace("~", str(tmp_path)).split())


def test_export_starts_from_imported_ledger(spark, run, tmp_path):
    run(
        "export --input ~/lab --output ~/out --ledger ~/saved --import-ledger ~/lab/ledger.parquet"
    )
    ledger_df = open_ledger_table(spark, f"{tmp_path}/saved").read()
    assert sorted(ledger_df.collect()) == [
        ("demo_CH1", tick_at(100), 7),
        ("other", 1, 2),
    ]
    assert ExportFolder(spark, f"{tmp_path}/out").read_series().count() == 7


def test_export_and_reconcile_accept_layout_option(spark, run, tmp_path):
    run(
        "export --input ~/lab --output ~/out --ledger ~/saved --layout extended --summaries"
    )
    run("reconcile --input ~/lab --output ~/out --layout extended --report ~/report")
    assert ExportFolder(spark, f"{tmp_path}/out").read_summaries().count() == 2
    (report,) = pq.read_table(tmp_path / "report").to_pylist()
    assert (report["stored_rows"], report["repaired"]) == (7, False)


def test_poll_saves_ledger_after_each_pass(spark, run, tmp_path):
    run(
        f"poll --input ~/lab --output ~/out --ledger ~/saved --now {BASE_EPOCH_SECONDS + 200} --passes 2"
    )
    ledger_table = open_ledger_table(spark, f"{tmp_path}/saved")
    assert ledger_table.version().number == 2
    assert ledger_table.read().collect() == [("demo_CH1", tick_at(200 + 1500), 7)]


def test_stream_once_stops_after_processing_available_input(spark, run, tmp_path):
    for table in MEASUREMENT_TABLES:
        pq.write_to_dataset(
            build_demo_lab().arrow(table), tmp_path / "inbox" / f"{table}.parquet"
        )
    run(
        "stream exports --input ~/inbox --catalog ~/lab --state ~/state --output ~/out --once"
    )
    assert ExportFolder(spark, f"{tmp_path}/out").read_series().count() == 7


def test_ingest_quarantines_duplicates_and_unknown_codes(spark, run, tmp_path):
    build_demo_lab().arrow("readings").to_pandas().to_csv(
        tmp_path / "dump.csv", index=False
    )
    run("ingest --input ~/dump.csv --output ~/loaded")
    quarantined_df = DumpLoader(spark, f"{tmp_path}/loaded").quarantine.read()
    assert sorted(row.verdict for row in quarantined_df.collect()) == [
        "repeat",
        "unknown_code",
    ]


def test_merge_deduplicates_readings(spark, run, tmp_path):
    run("merge --input ~/lab/readings.parquet --output ~/store")
    stored_df = open_readings_table(spark, f"{tmp_path}/store").read()
    assert stored_df.count() == len(build_demo_lab().rows["readings"]) - 1


def test_query_accepts_json_options(run, tmp_path):
    run(
        'query signal_scan --input ~/lab --output ~/found --options {"code":99,"name":"Odd"}'
    )
    assert pq.read_table(tmp_path / "found")["Odd"].to_pylist() == [7]
