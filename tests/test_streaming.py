"""Test that streaming jobs apply late-arriving rows and replay batches idempotently."""

import json
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, run_named_sql
from tests.labs import LabBuilder, build_demo_lab, tick_at
from voltloom.operators.lookups import Lookup
from voltloom.sources.files import Folder
from voltloom.sources.schemas import MEASUREMENT_TABLES, SCHEMAS
from voltloom.sources.stored import VersionedTable
from voltloom.sources.tables import Tables
from voltloom.streaming.channels import (
    LatestChannelReadings,
    DeduplicatedReadings,
    LoggingSessions,
    WindowStatistics,
)
from voltloom.streaming.overheating import OverheatAlerts
from voltloom.streaming.steps import StepLog


@pytest.fixture
def lab():
    return LabBuilder()


@pytest.fixture
def state(tmp_path) -> str:
    return str(tmp_path / "state")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that runs a job on the lab's new measurements and reads its result."""
    file_counter = count()

    def run(lab, job):
        for table in MEASUREMENT_TABLES:
            table_dir = tmp_path / "inbox" / f"{table}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                lab.arrow(table), table_dir / f"{next(file_counter)}.parquet"
            )
            lab.drop(table)
        job.catch_up(Tables.arriving_in(spark, str(tmp_path / "inbox")))
        return job.read()

    return run


def test_deduplicates_redelivered_rows(spark, lab, state, deliver):
    lab.read("a", 0, {21: 3.0})
    first_row = lab.rows["readings"][0]
    lab.rows["readings"].append(first_row)
    deliver(lab, DeduplicatedReadings(spark, state))
    lab.rows["readings"].append(first_row)
    lab.read("a", 0, {21: float("nan")})
    stored_df = deliver(lab, DeduplicatedReadings(spark, state)).select(
        "src_seq", "data_value"
    )
    assert sorted(stored_df.collect()) == [(1, 3.0), (2, None)]


@pytest.mark.parametrize(
    "kind", [DeduplicatedReadings, WindowStatistics, LoggingSessions]
)
@pytest.mark.parametrize("column", ["src_seq", "data_value"])
def test_stream_fails_on_file_with_missing_column(spark, state, tmp_path, kind, column):
    for table in (
        build_demo_lab().arrow("readings"),
        build_demo_lab().arrow("readings").drop(column),
    ):
        pq.write_to_dataset(table, tmp_path / "readings.parquet")
    with pytest.raises(StreamingQueryException, match=f"readings: {column} is missing"):
        kind(spark, state).catch_up(Tables.arriving_in(spark, str(tmp_path)))


def test_late_row_does_not_overwrite_latest_reading(spark, lab, state, deliver):
    lab.read("a", 50, {21: 3.5})
    latest_df = deliver(lab, LatestChannelReadings(spark, state))
    assert latest_df.collect() == [("a", 0, 3.5, tick_at(50), None, None, None)]
    lab.read("a", 10, {21: 3.0, 22: -1.0})
    lab.read("a", 50, {21: 9.0, 22: None})
    latest_df = deliver(lab, LatestChannelReadings(spark, state))
    assert latest_df.collect() == [
        ("a", 0, 3.5, tick_at(50), -1.0, tick_at(10), "discharge")
    ]


def test_late_row_merges_two_sessions(spark, lab, state, deliver):
    job = LoggingSessions(spark, state, silence_seconds=100)
    for second in (0, 200, 300.0000001):
        lab.read("a", second, {21: 3.0})
    assert deliver(lab, job).count() == 3
    lab.read("a", 100, {99: None})
    expected = [(tick_at(0), tick_at(200), 3), (tick_at(300) + 1, tick_at(300) + 1, 1)]
    assert sorted(row[2:] for row in deliver(lab, job).collect()) == expected


def test_late_event_splits_step(spark, lab, state, deliver):
    for second, step in [(0, 1), (20, 1), (50, 3)]:
        lab.event("a", second, step, cycle=1)
    steps_df = deliver(lab, StepLog(spark, state)).orderBy("date_time")
    assert steps_df.select("new_step_id", "seconds").collect() == [(1, 50), (3, None)]
    lab.event("a", 5, step=2, cycle=1)
    steps_df = deliver(lab, StepLog(spark, state)).orderBy("date_time")
    assert steps_df.select("new_step_id", "seconds").collect() == [
        (1, 5),
        (2, 15),
        (1, 30),
        (3, None),
    ]


def test_late_current_readings_update_alert_across_midnight(spark, lab, state, deliver):
    job = OverheatAlerts(spark, state)
    after_midnight = 76_800 + 600
    lab.warm("a", after_midnight, 60.0)
    lab.warm("a", after_midnight, 70.0, sensor=49)
    assert [row[4:] for row in deliver(lab, job).collect()] == [(60, 0, None)]
    for seconds_before, amperes in [
        (1800.0000001, 9.0),
        (1800, -3.0),
        (0, 1.0),
        (-1, 9.0),
    ]:
        lab.read("a", after_midnight - seconds_before, {22: amperes})
    assert [row[4:] for row in deliver(lab, job).collect()] == [(60, 2, 3)]


@pytest.mark.parametrize(
    "kind", [WindowStatistics, LoggingSessions, LatestChannelReadings]
)
def test_batch_replay_after_crash_is_idempotent(spark, lab, state, deliver, kind):
    class CrashingJob(kind):
        def update(self, df, batch_id):
            super().update(df, batch_id)
            raise InterruptedError

    lab.read("a", 1, {21: 3.0, 22: 1.0})
    with pytest.raises(StreamingQueryException):
        deliver(lab, CrashingJob(spark, state))
    lab.read("a", 2, {21: 4.0})
    resumed_df = deliver(lab, kind(spark, state))
    assert_same_rows(resumed_df, deliver(lab, kind(spark, f"{state}-undisturbed")))


def test_deduplicates_against_table_with_legacy_partitioning(
    spark, lab, state, deliver
):
    lab.read("a", 0, {21: 3.0})
    legacy_table = VersionedTable(
        spark, f"{state}/table", SCHEMAS["readings"], lit(123)
    )
    legacy_table.replace(spark.createDataFrame(lab.arrow("readings")))
    commits_dir = Folder(spark, f"{state}/table/commits")
    legacy_commit = {"number": 2, "parts": legacy_table.version().parts, "batch": None}
    commits_dir.publish_text(f"{2:012}.json", json.dumps(legacy_commit))
    lab.read("a", 1, {21: 3.5})
    for _ in range(2):
        sent_rows = [*lab.rows["readings"]]
        stored_df = deliver(lab, DeduplicatedReadings(spark, state))
        assert sorted(row.src_seq for row in stored_df.collect()) == [1, 2]
        lab.rows["readings"] = sent_rows


def test_stale_alerts_are_looked_up_by_day(spark, lab, state, deliver, monkeypatch):
    job = OverheatAlerts(spark, state)
    lab.warm("a", 100, 60.0)
    deliver(lab, job)
    row_counts, original_of = [], Lookup.of
    monkeypatch.setattr(
        Lookup, "of", lambda df: row_counts.append(df.count()) or original_of(df)
    )
    for second in range(0, 72_000, 1800):
        lab.read("a", second, {22: 2.0})
    assert [row[4:] for row in deliver(lab, job).collect()] == [(60, 1, 2)]
    assert max(row_counts) <= 2


def measure_state_row_counts(job_class, spark, lab, state, deliver) -> list[int]:
    """Run a job on 60 readings of one signal and return the input row count of each `update`."""
    row_counts = []

    class RowCountingJob(job_class):
        def update(self, df, batch_id):
            row_counts.append(df.count())
            super().update(df, batch_id)

    for second in range(60):
        lab.read("a", second, {21: 3.0})
    (result,) = deliver(lab, RowCountingJob(spark, state)).collect()
    assert result[4] == 60
    return row_counts


def test_sessions_preaggregate_batch_into_blocks(spark, lab, state, deliver):
    assert measure_state_row_counts(LoggingSessions, spark, lab, state, deliver) == [1]


def test_statistics_preaggregate_batch_into_windows(spark, lab, state, deliver):
    assert measure_state_row_counts(WindowStatistics, spark, lab, state, deliver) == [1]
