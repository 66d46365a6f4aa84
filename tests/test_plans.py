"""Test that physical plans scale: shuffle counts, predicate pushdown and join strategies."""

import re

import pytest
from pyspark.sql.functions import lit, struct

from tests.compare import run_named_sql
from tests.sessions import simulate_large_input
from voltloom.models.queries import relaxation_fit
from voltloom.operators.lookups import Lookup
from voltloom.operators.staging import new_scratch_path, get_checkpoint_dir
from voltloom.plans.cycles.queries import cycle_summary, state_of_charge, step_summary
from voltloom.plans.frame.queries import frame_resample, full_frame
from voltloom.plans.lab import Lab
from voltloom.plans.signals.queries import readings_scan, run_segments, signal_scan
from voltloom.session import BROADCAST_BYTES_KEY, temporarily


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_full_frame_avoids_python_udfs_cross_joins_and_single_partition(
    spark, messy_dir, plan_of, either_scale
):
    plan = plan_of(full_frame(spark, messy_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("query", [full_frame, cycle_summary, step_summary])
def test_plan_has_one_shuffle_and_one_sort_after_pivot(spark, lab_dir, plan_of, query):
    after_pivot = plan_of(query(spark, lab_dir)).partition("REPARTITION_BY_COL")[0]
    assert after_pivot.count("Exchange") == after_pivot.count("Sort [") == 1


@pytest.mark.parametrize("query", [full_frame, state_of_charge, relaxation_fit])
def test_shuffles_avoid_skew_on_long_series_without_broadcasts(
    spark, messy_dir, plan_of, query
):
    with simulate_large_input(spark):
        plan = re.sub(r"#\d+L?", "", plan_of(query(spark, messy_dir)))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\n(.*)", plan)
    assert shuffles
    for shuffle_keys, child_node in shuffles:
        assert (
            re.search("_slice|_salt|_bin|pmod", shuffle_keys)
            or "partial_" in child_node
        ), shuffle_keys


def test_data_type_and_time_filters_are_pushed_down(spark, lab_dir, plan_of):
    plan = plan_of(signal_scan(spark, lab_dir), "formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "EqualTo(data_type,30)" in pushed_filters
        and "GreaterThan(date_time," in pushed_filters
    )


def test_run_segments_prunes_value_column(spark, lab_dir, plan_of):
    assert "data_value" not in plan_of(run_segments(spark, lab_dir), "formatted")


def test_rebuilding_one_test_scans_only_its_database(spark, messy_dir, plan_of):
    lab = Lab.open(spark, messy_dir)
    plan = plan_of(lab.frame_of(lab.windows.where("test_id = 21")).rows, "formatted")
    assert plan.count("EqualTo(db,c3_a)") == 3


def test_segments_are_broadcast_only_when_small(spark, lab_dir, plan_of):
    assert "BroadcastHashJoin" in plan_of(readings_scan(spark, lab_dir))
    with simulate_large_input(spark):
        assert "Broadcast" not in plan_of(readings_scan(spark, lab_dir))


@pytest.mark.parametrize("letters, is_broadcast", [(1, True), (5000, False)])
def test_lookup_size_estimate_includes_string_length(
    spark, plan_of, letters, is_broadcast
):
    notes_df = spark.range(10).withColumn("note", struct(lit("x" * letters)))
    with temporarily(spark, {BROADCAST_BYTES_KEY: "10000"}):
        plan = plan_of(Lookup.of(notes_df).join(spark.range(100), ["id"]))
    assert ("Broadcast" in plan) == is_broadcast


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    path = new_scratch_path(spark, "any")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(spark)
    )


def test_resampling_reuses_timeline_shuffle_and_sort(spark, messy_dir, plan_of):
    after_pivot = plan_of(frame_resample(spark, messy_dir)).partition(
        "REPARTITION_BY_COL"
    )[0]
    assert after_pivot.count("Exchange") == after_pivot.count("Sort [") == 1
