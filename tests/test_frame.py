"""Tests for each frame assembly rule, using a demo lab small enough to verify by hand."""

import math

import pytest

from tests.labs import BASE_EPOCH_SECONDS, build_demo_lab
from voltloom.plans.cycles.queries import cycle_summary
from voltloom.plans.frame.assembly import STANDARD_LAYOUT
from voltloom.plans.frame.queries import full_frame


@pytest.fixture
def lab():
    return build_demo_lab()


@pytest.fixture
def frame_of(spark, tmp_path):
    """Return a function that builds a lab's frame as a dict of column lists, in row order."""

    def build_frame(lab, **options) -> dict[str, list]:
        table = full_frame(spark, lab.write(tmp_path), **options).toArrow()
        columns = table.sort_by("Data_Point").to_pydict()
        return columns | {
            "second": [
                timestamp - BASE_EPOCH_SECONDS for timestamp in columns["DateTime"]
            ]
        }

    return build_frame


def test_demo_lab_frame_matches_expected_values(lab, frame_of, either_scale):
    frame = frame_of(lab)
    assert frame["Data_Point"] == [0, 1, 2, 3, 4, 5, 6]
    assert frame["second"] == [5, 20, 25, 40, 50, 60, 80]
    assert frame["Test_Time"] == [0, 15, 20, 35, 45, 55, 75]
    assert frame["Step_Time"] == [-5, 10, 15, 10, 20, -10, 10]
    assert frame["Step_Index"] == [1, 1, 1, 2, 2, 1, 1]
    assert frame["Cycle_Index"] == [1, 1, 1, 1, 1, 2, 2]
    assert frame["Current"] == [1, 1, 1, -2, -2, 0, 2]
    assert frame["Voltage"] == [3, 3.5, 3.5, 3.25, 2.5, 2.75, 3.75]
    assert frame["Charge_Capacity"] == [0.5] * 5 + [0.75] * 2
    assert frame["Discharge_Capacity"] == [0.25] * 5 + [0] * 2
    assert frame["Temperature"] == [30, 30, 30, 30, 32, None, None]
    for absent_signal in (
        "Charge_Energy",
        "Discharge_Energy",
        "dV_dt",
        "Internal_Resistance",
    ):
        assert frame[absent_signal] == [0] * 7


def test_demo_lab_cycle_summary_matches_expected_values(spark, lab, tmp_path):
    rows = cycle_summary(spark, lab.write(tmp_path)).orderBy("Cycle_Index").collect()
    assert [tuple(row)[2:] for row in rows] == [
        (1, 45, BASE_EPOCH_SECONDS + 50, 1, -2, 3.5, 2.5, 0.5, 0.25, 0, 0, 30, 31),
        (
            2,
            75,
            BASE_EPOCH_SECONDS + 80,
            2,
            None,
            3.75,
            2.75,
            0.75,
            0,
            0,
            None,
            None,
            None,
        ),
    ]


def test_step_events_on_same_tick_resolve_to_later_step(lab, frame_of):
    lab.event("a", 30, step=3, cycle=1)
    assert frame_of(lab)["Step_Index"] == [1, 1, 1, 3, 3, 1, 1]


def test_absent_signals_are_zero_filled_at_first_reading_of_any_code(lab, frame_of):
    lab.read("a", 2, {99: 1})
    frame = frame_of(lab)
    assert frame["second"][:2] == [2, 5]
    assert frame["Test_Time"][:2] == [0, 3]


def test_absent_current_is_not_imputed(lab, frame_of):
    lab.drop("readings", db="b", data_type=22)
    assert frame_of(lab)["Current"][5:] == [None, None]


def test_all_null_signal_is_not_zero_filled(lab, frame_of):
    lab.read("b", 60, {24: None})
    assert frame_of(lab)["Discharge_Capacity"][5:] == [None, None]


def test_segment_without_step_events_has_null_step_time_and_cycle(lab, frame_of):
    lab.drop("step_events", db="b")
    frame = frame_of(lab)
    assert frame["Step_Time"][5:] == frame["Cycle_Index"][5:] == [None, None]


def test_elapsed_time_resets_per_window_but_row_numbers_continue(lab, frame_of):
    lab.drop("run_windows")
    lab.window(55, 100, "b,")
    lab.window(0, 55, "a,")
    frame = frame_of(lab)
    assert frame["Test_Time"] == [0, 15, 20, 35, 45, 0, 20]
    assert frame["Data_Point"] == [*range(7)]


def test_database_without_readings_adds_no_rows_and_does_not_set_time_origin(
    lab, frame_of
):
    lab.drop("readings", db="a")
    assert frame_of(lab)["Test_Time"] == [0, 20]


def test_stale_window_end_is_extended_to_last_event(lab, frame_of):
    lab.drop("run_windows")
    lab.window(0, 55, "a,b,")
    frame = frame_of(lab)
    assert frame["second"][5:] == [60]
    assert frame["Step_Index"][5:] == [None]


def test_open_window_ends_at_current_time(lab, frame_of):
    lab.drop("run_windows")
    lab.window(0, None, "a,b,")
    assert frame_of(lab, now=BASE_EPOCH_SECONDS + 60)["second"] == [5, 20, 25, 40, 50]


def test_keeps_reading_one_tick_after_step_event(lab, frame_of):
    lab.read("a", 30.0000001, {21: 3.4})
    assert frame_of(lab)["Step_Time"][3] == 1e-7


def test_deduplication_keeps_first_value_even_if_nan(lab, frame_of):
    lab.read("a", 41, {21: math.nan})
    lab.read("a", 41, {21: 1.0})
    assert frame_of(lab)["Voltage"][3:5] == [3.25, 3.25]


@pytest.mark.parametrize("databases", ["a", "", None])
def test_database_list_without_comma_returns_empty_frame_with_full_schema(
    spark, lab, tmp_path, databases
):
    lab.drop("run_windows")
    lab.window(0, 100, databases)
    frame = full_frame(spark, lab.write(tmp_path))
    assert (
        frame.schema.simpleString()
        == STANDARD_LAYOUT.schema("test_id", "channel_id").simpleString()
    )
    assert frame.isEmpty()


def test_exclusion_requires_exact_test_name_match(lab, frame_of):
    assert len(frame_of(lab, excluded=["DEMO", "demo ", "demo_CH1"])["Data_Point"]) == 7
    assert frame_of(lab, excluded=["demo"])["Data_Point"] == []


def test_start_time_ties_resolve_to_higher_test_id_and_channels_are_deduplicated(
    lab, frame_of
):
    lab.test(8, "demo", channels=(0, 0))
    lab.window(0, 100, "a,b,", test_id=8)
    assert frame_of(lab)["test_id"] == [8] * 7
