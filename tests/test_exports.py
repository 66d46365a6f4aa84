"""Tests for CSV exports and the ledger that inspect the output files directly."""

import csv
import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id
from tests.labs import build_demo_lab
from tests.sessions import tasks_run
from voltloom.exports.csv_files import ExportFolder
from voltloom.exports.queries import (
    export_frame_csv,
    export_metadata_csv,
    export_summary_csv,
)
from voltloom.plans.frame.queries import full_frame
from voltloom.plans.lab import Lab
from voltloom.session import temporarily

NOW = 1000


@pytest.fixture
def lab():
    return build_demo_lab()


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def read_csv_rows(export_dir: Path) -> list[list[str]]:
    """Return an export's header followed by all its records, parsed independently with `csv`."""
    parts = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parts.append([*csv.reader(csv_file)])
    assert all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def test_short_series_is_written_as_single_csv_file(spark, lab, tmp_path, out):
    export_frame_csv(spark, lab.write(tmp_path), out_dir=str(out))
    assert len([*out.glob("series/*/*.csv")]) == 1
    header, *records = read_csv_rows(out / "series/export=demo_CH1")
    assert ",".join(header) == (
        "Data_Point,Test_Time,DateTime,Step_Time,Step_Index,Cycle_Index,Current,Voltage,"
        "Charge_Capacity,Discharge_Capacity,Charge_Energy,Discharge_Energy,dV/dt,"
        "Internal_Resistance,Temperature"
    )
    expected_last_record = (
        "6,75.0,1500000080.0000000,10.0,1,2,2.0,3.75,0.75,0.0,0.0,0.0,0.0,0.0,"
    )
    assert ",".join(records[-1]) == expected_last_record


def test_part_files_preserve_row_order(spark, messy_dir, out, either_scale):
    lab = Lab.open(spark, messy_dir)
    ExportFolder(spark, str(out), block_rows=10).write_series(lab.frame.rows, lab.units)
    assert len([*out.glob("series/*/*.csv")]) > len([*out.glob("series/export=*")])
    for export_dir in out.glob("series/export=*"):
        row_numbers = [int(record[0]) for record in read_csv_rows(export_dir)[1:]]
        assert row_numbers == [*range(len(row_numbers))]


def test_metadata_preserves_extra_columns_and_special_characters(
    spark, lab, tmp_path, out
):
    remarks = [' a,"b"\\', "one\r\ntwo\n", "lone\rreturn", "null"]
    lab.drop("run_windows")
    for start, text in enumerate(remarks):
        lab.window(start, 100, "a,", remarks=text)
    data_dir = lab.write(tmp_path)
    extended_table = lab.arrow("run_windows").append_column(
        "mass, g.", pa.array([1.5, None, 2.0, 3.0])
    )
    pq.write_table(extended_table, tmp_path / "run_windows.parquet")
    actual = (
        export_metadata_csv(spark, data_dir, out_dir=str(out))
        .orderBy("row_index")
        .collect()
    )
    assert [row[-2:] for row in actual] == [*zip(remarks, [1.5, None, 2.0, 3.0])]
    header, *records = read_csv_rows(out / "metadata/export=demo_CH1_Metadata")
    assert header == ["row_index", *extended_table.column_names]
    assert [record[-2] for record in records] == remarks


def test_metadata_preserves_extra_columns_of_any_name_and_type(
    spark, lab, tmp_path, out
):
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 678901)
    extra_columns = {
        "export": pa.array([timestamp.replace(tzinfo=UTC)]),
        "row_index": pa.array([b"ab"]),
        "export_name": pa.array([math.nan], pa.float32()),
        "line": pa.array([timestamp]),
        "_stem": pa.array([Decimal("0.0000001")]),
        "dV_dt": pa.array(
            [[("k,", [1, None])]], pa.map_(pa.string(), pa.list_(pa.int32()))
        ),
        "checked": pa.array([True]),
    }
    data_dir = lab.write(tmp_path)
    base_table = lab.arrow("run_windows")
    extended_table = pa.table(
        dict(zip(base_table.column_names, base_table.columns)) | extra_columns
    )
    pq.write_table(extended_table, tmp_path / "run_windows.parquet")
    (actual,) = (
        export_metadata_csv(spark, data_dir, out_dir=str(out)).toArrow().to_pylist()
    )
    expected = extended_table.to_pylist()[0] | {
        "export_name": "demo_CH1",
        "row_index": 0,
    }
    assert actual == expected | {
        "catalog_row_index": b"ab",
        "catalog_export_name": None,
    }
    header, _ = read_csv_rows(out / "metadata/export=demo_CH1_Metadata")
    assert header == ["row_index", *extended_table.column_names]


def test_overwrite_with_fewer_part_files_leaves_no_stale_rows(
    spark, lab, tmp_path, out
):
    loaded_lab = Lab.open(spark, lab.write(tmp_path))
    for block_rows in (2, 5):
        ExportFolder(spark, str(out), block_rows).write_series(
            loaded_lab.frame.rows, loaded_lab.units
        )
    assert [
        record[0] for record in read_csv_rows(out / "series/export=demo_CH1")[1:]
    ] == [*"0123456"]
    assert [entry.name for entry in out.iterdir()] == ["series"]


def test_summaries_order_cycles_by_first_occurrence(spark, lab, tmp_path, out):
    lab.event("a", 1, step=1, cycle=9)
    export_summary_csv(spark, lab.write(tmp_path), out_dir=str(out))
    records = read_csv_rows(out / "summaries/export=CycSum_demo_CH1")
    assert [record[0] for record in records] == ["Cycle_Index", "9", "1", "2"]


def test_reading_many_small_exports_uses_bounded_task_count(spark, out):
    for i in range(300):
        path = out / f"summaries/export=CycSum_cell{i}/part-000000.csv"
        path.parent.mkdir(parents=True)
        path.write_text(f"Cycle_Index{',' * 12}\n{i}{',' * 12}\n")
    small_partition_conf = {"spark.sql.files.maxPartitionBytes": "256k"}
    with temporarily(spark, small_partition_conf), tasks_run(spark) as task_counts:
        actual = ExportFolder(spark, str(out)).read_summaries().collect()
    assert {row[0]: row[1] for row in actual} == {f"cell{i}": i for i in range(300)}
    assert max(task_counts) <= 4 * spark.sparkContext.defaultParallelism


def write_summary_part(out_dir: Path, filename: str, *cycles: int | str) -> None:
    """Write a part file to one unit's summary export, leaving all metric columns empty."""
    path = out_dir / "summaries/export=CycSum_cell" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{first_field}{',' * 12}\n" for first_field in ("Cycle_Index", *cycles)
        )
    )


def test_part_files_are_listed_on_executors_and_distributed_across_partitions(
    spark, out
):
    for i in range(20):
        write_summary_part(out, f"part-{i:06}.csv", i)
    write_summary_part(out, "part-000020.csv")
    write_summary_part(out, "_hidden.csv", 99)
    summaries_df = ExportFolder(spark, str(out)).read_summaries()
    actual = summaries_df.select("Cycle_Index", spark_partition_id()).collect()
    assert not summaries_df.inputFiles()
    assert sorted(cycle for cycle, _ in actual) == [*range(20)]
    assert len({partition_id for _, partition_id in actual}) > 4


@pytest.mark.parametrize("cycle", ["one", "1,2"])
def test_read_fails_on_malformed_record(spark, out, cycle):
    # Synthetic test data, intentionally malformed.
    write_summary_part(out, "part-000000.csv", 1, cycle)
    with pytest.raises(PythonException, match="CSV"):
        ExportFolder(spark, str(out)).read_summaries().collect()
