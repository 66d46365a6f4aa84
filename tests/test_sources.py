"""Test schema validation, versioned tables, CSV dump loading and filtering by database."""

import math
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    floor,
    format_string,
    lit,
    raise_error,
    when,
)

from tests.compare import assert_same_rows, run_named_sql
from tests.labs import LabBuilder, build_demo_lab
from tests.sessions import simulate_large_input, tasks_run
from voltloom.exports.queries import export_frame_csv
from voltloom.functions.names import to_folder
from voltloom.keys import SAMPLE_KEY
from voltloom.operators.staging import get_checkpoint_dir
from voltloom.session import temporarily
from voltloom.sources.dumps import DumpLoader, write_dumps
from voltloom.sources.files import Folder
from voltloom.sources.reading_store import (
    append_unseen,
    merge_first_values,
    open_readings_table,
)
from voltloom.sources.schemas import SCHEMAS, SchemaError
from voltloom.sources.stored import VersionedTable, UnreadableTableError
from voltloom.sources.tables import Tables, read_table


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"test_id": ["7"], "test_name": ["x"]}), tmp_path / "tests.parquet"
    )
    expected_message = (
        "tests: test_id is string, not bigint; first_start_datetime is missing"
    )
    with pytest.raises(SchemaError, match=expected_message):
        read_table(spark, str(tmp_path), "tests")


@pytest.mark.parametrize("column", SCHEMAS["readings"].names)
def test_detects_missing_or_mistyped_column_in_single_file(spark, tmp_path, column):
    valid_table = build_demo_lab().arrow("readings")
    table_dir = tmp_path / "readings.parquet"
    table_dir.mkdir()
    for name in "ac":
        pq.write_table(valid_table, table_dir / f"{name}.parquet")
    assert read_table(spark, str(tmp_path), "readings").count() == 2 * len(valid_table)
    pq.write_table(valid_table.drop_columns(column), table_dir / "b.parquet")
    with pytest.raises(
        SchemaError, match=f"readings: {column} is missing in .*/b.parquet"
    ):
        read_table(spark, str(tmp_path), "readings")
    int16_values = pa.array([1] * len(valid_table), pa.int16())
    pq.write_table(
        valid_table.drop_columns(column).append_column(column, int16_values),
        table_dir / "b.parquet",
    )
    with pytest.raises(SchemaError, match="disagree on the type"):
        read_table(spark, str(tmp_path), "readings")


def test_partition_pruning_works_for_over_a_thousand_databases(spark, tmp_path):
    data_dir = build_demo_lab().write(tmp_path / "lab")
    db_names = [f"{i:04}" for i in range(2000)]
    rows = build_demo_lab().arrow("readings").drop_columns("db")[:1]
    for table in ("step_events", "aux_readings"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{data_dir}/{table}.parquet")
    for i, name in enumerate(db_names):
        file = tmp_path / f"readings.parquet/db={name}/rows.parquet"
        file.parent.mkdir(parents=True)
        if i <= 1000:
            pq.write_table(rows, file)
        else:
            # Write invalid Parquet so the test fails if this partition is read.
            file.write_text("no table")
    selected_dbs = spark.createDataFrame(pa.table({"db": db_names[:1001]}))
    readings = Tables.in_folder(spark, str(tmp_path)).covering(selected_dbs)["readings"]
    assert sorted(row.db for row in readings.collect()) == db_names[:1001]


@pytest.fixture
def numbers(spark, tmp_path) -> VersionedTable:
    """Return a table with ids 0 to 29 across three partitions, all with value 0."""
    table = VersionedTable(
        spark, str(tmp_path), "id long, value int", floor(col("id") / 10)
    )
    table.replace(spark.range(30).withColumn("value", lit(0)))
    return table


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(
    spark, numbers
):
    snapshot_df = numbers.read()
    original_folders = set(numbers.folders())
    numbers.upsert(spark.range(28, 32).withColumn("value", lit(1)), ["id"])
    assert dict(numbers.read().collect()) == {key: int(key >= 28) for key in range(32)}
    assert len(original_folders & set(numbers.folders())) == 2
    assert dict(snapshot_df.collect()) == dict.fromkeys(range(30), 0)


def test_upsert_can_delete_all_rows_in_partition(spark, numbers):
    numbers.upsert(numbers.read().limit(0), ["id"], outdated=spark.range(15))
    assert sorted(dict(numbers.read().collect())) == [*range(15, 30)]


def test_failed_upsert_leaves_table_unchanged(spark, numbers):
    failing_value = when(col("id") == 25, raise_error(lit("lost"))).otherwise(1)
    with pytest.raises(SparkRuntimeException):
        numbers.upsert(spark.range(30).withColumn("value", failing_value), ["id"])
    assert dict(numbers.read().collect()) == dict.fromkeys(range(30), 0)


def test_concurrent_write_conflict_fails_later_commit(spark, numbers):
    def append_concurrently(existing_df):
        numbers.append(existing_df)
        return existing_df

    with pytest.raises(FileExistsError):
        numbers.rewrite(spark.range(1), append_concurrently)
    assert numbers.read().count() == 40
    assert len(numbers.unused_folders()) == 1


def test_repeated_appends_compact_and_keep_files_from_other_runs(
    spark, numbers, tmp_path
):
    paths_before = {*tmp_path.glob("data/*/*"), *tmp_path.glob("commits/*.json")}
    partition_expr = floor(col("id") / 10)
    table = VersionedTable(
        spark, str(tmp_path), numbers.schema, partition_expr, retention_seconds=0
    )
    for batch_id in range(20):
        table.append(
            spark.range(9, 10 + batch_id % 2).withColumn("value", lit(1)), batch_id
        )
    assert table.read().agg(count("*"), F.sum("value")).first() == (60, 30)
    paths_after = {*tmp_path.glob("data/*/part=*"), *tmp_path.glob("commits/*.json")}
    assert (
        all(path.exists() for path in paths_before)
        and len(paths_after - paths_before) <= 2 * 8 + 1
    )


@pytest.mark.parametrize("add", [merge_first_values, append_unseen])
def test_small_batch_reads_only_partitions_of_its_database(spark, tmp_path, add):
    readings = read_table(spark, build_demo_lab().write(tmp_path), "readings")
    store = open_readings_table(spark, str(tmp_path / "store"))
    add(store, readings.where("db = 'a'"))
    for file in tmp_path.glob("store/data/*/*/*.parquet"):
        # Write invalid Parquet so the test fails if this partition is read.
        file.write_text("no table")
    batch_df = readings.where("db = 'b'")
    add(store, batch_df)
    assert_same_rows(store.read(near=batch_df), batch_df)


def test_location_with_unrecognized_files_is_not_read_as_empty_table(spark, tmp_path):
    (tmp_path / "old.parquet").write_text("")
    for location in (tmp_path, tmp_path / "old.parquet"):
        with pytest.raises(UnreadableTableError):
            VersionedTable(spark, str(location), "id long").read()


def test_merge_keeps_first_values_regardless_of_batch_order(spark, messy_dir, tmp_path):
    readings = read_table(spark, messy_dir, "readings")
    store = open_readings_table(spark, str(tmp_path))
    for condition in ("> 3000", "< 1500", "BETWEEN 1000 AND 3500", "> 3000"):
        merge_first_values(store, readings.where(f"src_seq {condition}"))
    merged_df = store.read().select(*SAMPLE_KEY, "data_value", "src_seq")
    assert_same_rows(merged_df, run_named_sql("first_readings", messy_dir))


def test_dump_load_classifies_each_line_and_is_idempotent(spark, tmp_path):
    # Synthetic data that includes deliberately malformed lines.
    cases = [
        ("a,0,17040672000000001,21,3.5,1", "accepted"),
        ("a,0,17040672000000001,21,3.5,1", "repeat"),
        ("a,0,17040672000000001,21,3.6,2", "repeat"),
        ("a,0,17040672000000002,21,NaN,3", "missing_value"),
        ("a,0,17040672000000002,21,3.7,4", "repeat"),
        ("a,0,17040672000000003,22,,5", "missing_value"),
        ("a,0,0,99,1.0,6", "bad_time"),
        ("a,0,5,99,1.0,7", "unknown_code"),
        ("a,zero,5,21,1.0,8", "unparsable"),
        ("a,0,,21,1.0,9", "unparsable"),
        ('"a,0,5', "unparsable"),
    ]
    dump_path = tmp_path / "dump.csv"
    dump_path.write_text(
        "\n".join([",".join(SCHEMAS["readings"].names), *(case[0] for case in cases)])
    )
    loader = DumpLoader(spark, str(tmp_path / "loaded"))
    for _ in range(2):
        loader.load(str(dump_path))
    assert loader.accepted.read().collect() == [("a", 0, 17040672000000001, 21, 3.5, 1)]
    rejected = loader.quarantine.read().orderBy(asc_nulls_last("src_seq")).collect()
    assert [row.verdict for row in rejected] == [verdict for _, verdict in cases[1:]]
    assert math.isnan(rejected[2].data_value)
    assert rejected[-1].line == '"a,0,5'


def test_dump_loads_are_order_independent_and_preserve_database_names(spark, tmp_path):
    lab = LabBuilder()
    db_names = ["a", "a ", " a", "", 'q"\\,', "two\nlines"]
    for name in db_names * 2:
        lab.read(name, 1, {21: 3.0})
    lab.read("a", 2, {21: 3.0})
    readings = read_table(spark, lab.write(tmp_path), "readings")
    write_dumps(readings.where("src_seq > 6"), f"{tmp_path}/dumps/later")
    write_dumps(readings.where("src_seq <= 6"), f"{tmp_path}/dumps/earlier")
    incremental_loader, bulk_loader = (
        DumpLoader(spark, f"{tmp_path}/{name}") for name in ("in_turn", "at_once")
    )
    for dump in ("later", "earlier", "later"):
        incremental_loader.load(f"{tmp_path}/dumps/{dump}", multi_line=True)
    bulk_loader.load(f"{tmp_path}/dumps/*", multi_line=True)
    assert_same_rows(
        incremental_loader.accepted.read(),
        readings.where("src_seq NOT BETWEEN 7 AND 12"),
    )
    assert_same_rows(
        incremental_loader.quarantine.read(), bulk_loader.quarantine.read()
    )
    assert [row.verdict for row in incremental_loader.quarantine.read().collect()] == [
        "repeat"
    ] * 6


def test_dump_load_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "dump.csv").write_text(
        "db,date_time,channel_id,data_type,data_value,src_seq\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        DumpLoader(spark, str(tmp_path / "loaded")).load(str(tmp_path / "dump.csv"))


# Server-side names of the demo lab's databases.
SERVER_DB_NAMES = {"a": "a", "b": "lab 1_res1"}


def test_dumps_are_compressed_and_load_stages_one_scratch_copy(spark, tmp_path):
    readings = read_table(spark, build_demo_lab().write(tmp_path), "readings")
    write_dumps(readings, f"{tmp_path}/dumps")
    scratch_dir = Folder(spark, get_checkpoint_dir(spark))
    loader = DumpLoader(spark, f"{tmp_path}/loaded")
    names_before = set(scratch_dir.names())
    loader.load(f"{tmp_path}/dumps")
    assert (
        len(
            [
                name
                for name in set(scratch_dir.names()) - names_before
                if "rdd-" not in name
            ]
        )
        == 1
    )
    assert {file.suffix for file in tmp_path.glob("dumps/part-*")} == {".gz"}
    assert sum(row.n_rows for row in loader.report().collect()) == readings.count()


def test_merge_file_count_does_not_grow_with_database_count(spark, tmp_path):
    lab = LabBuilder()
    store = open_readings_table(spark, str(tmp_path / "store"))
    for i in range(50):
        lab.read(f"db{i}", 1, {21: 3.0})
    readings = read_table(spark, lab.write(tmp_path), "readings")
    merge_first_values(store, readings)
    assert_same_rows(store.read(), readings)
    assert len(store.read().inputFiles()) <= 4


def test_partition_discovery_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long, value int")
    table.replace(spark.range(80).withColumn("value", lit(0)), folders_by=["id"])
    discovery_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "10000"
    }
    with temporarily(spark, discovery_conf), tasks_run(spark) as task_counts:
        df = table.read()
    assert (
        df.count() == 80 and max(task_counts) <= spark.sparkContext.defaultParallelism
    )


def test_append_unseen_deduplicates_in_one_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    readings = read_table(spark, build_demo_lab().write(tmp_path), "readings")
    store = open_readings_table(spark, str(tmp_path / "store"))
    appended_dfs = []
    append_unseen(store, readings.where("src_seq < 5"))
    monkeypatch.setattr(store, "append", lambda df, batch: appended_dfs.append(df))
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        append_unseen(store, readings.union(readings))
        appended_dfs[0].explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        appended_dfs[0].select(*readings.columns), readings.where("src_seq >= 5")
    )


def test_merge_uses_one_shuffle_and_one_sort(spark, tmp_path, monkeypatch, capsys):
    data_dir = build_demo_lab().write(tmp_path)
    readings = read_table(spark, data_dir, "readings")
    store = open_readings_table(spark, str(tmp_path / "store"))
    original_write = type(readings).write
    merge_first_values(store, readings.where("src_seq < 5"))
    write_with_explain = property(lambda df: df.explain() or original_write.fget(df))
    monkeypatch.setattr(type(readings), "write", write_with_explain)
    merge_first_values(store, readings)
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    merged_df = store.read().select(*SAMPLE_KEY, "data_value", "src_seq")
    assert_same_rows(merged_df, run_named_sql("first_readings", data_dir))


def test_merge_spreads_skewed_partition_across_tasks(spark, tmp_path):
    lab = LabBuilder()
    store = open_readings_table(spark, str(tmp_path / "store"))
    for value in (3.0, 4.0):
        for second in range(100):
            lab.read("a", second, {21: value})
    readings = read_table(spark, lab.write(tmp_path), "readings")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with simulate_large_input(spark), temporarily(spark, no_coalesce_conf):
        for condition in ("data_value = 4", "data_value = 3", "false"):
            merge_first_values(store, readings.where(condition))
    assert_same_rows(store.read(), readings.where("data_value = 3"))
    assert len(store.folders()) == 1 and len(store.read().inputFiles()) > 4


@pytest.mark.usefixtures("either_scale")
def test_scan_of_many_databases_does_not_inline_names_in_plan(spark, tmp_path, capsys):
    lab = LabBuilder()
    db_names = [f"db{i:03}" for i in range(800)]
    for name in db_names:
        lab.read(name, 1, {21: 3.0})
    selected_dbs = spark.range(0, 800, 2).select(
        format_string("db%03d", "id").alias("db")
    )
    readings = Tables.in_folder(spark, lab.write(tmp_path)).covering(selected_dbs)[
        "readings"
    ]
    readings.explain("formatted")
    assert "db400," not in capsys.readouterr().out
    assert sorted(row.db for row in readings.collect()) == db_names[::2]
