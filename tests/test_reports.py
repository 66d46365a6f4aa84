"""Test reports against hand-computed results on small datasets that cover boundary cases."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest

from tests.labs import BASE_EPOCH_SECONDS, LabBuilder, build_demo_lab, tick_at
from voltloom.plans.ageing import queries as ageing
from voltloom.plans.catalog import queries as catalog
from voltloom.plans.cycles import queries as cycles
from voltloom.plans.frame import queries as frame
from voltloom.plans.quality import queries as quality
from voltloom.plans.signals import queries as signals

TICK_SECONDS = 1e-7


def roughly(value):
    return pytest.approx(value, abs=1e-9, rel=0) if isinstance(value, float) else value


@pytest.fixture
def lab() -> LabBuilder:
    """Return a builder with test 7 on channel 0 and no run windows or readings."""
    lab = LabBuilder()
    lab.test(7, "cell")
    return lab


@pytest.fixture
def report(spark, tmp_path):
    """Return a runner that collects each query's sorted rows, dropping the first `skip` columns."""

    def run_queries(lab, *queries, skip):
        data_dir = lab.write(tmp_path)

        def collect_rows(query) -> list[tuple]:
            df = query(spark, data_dir)
            sorted_table = df.toArrow().sort_by(
                [(name, "ascending") for name in df.columns]
            )
            return [
                tuple(map(roughly, row.values()))[skip:]
                for row in sorted_table.to_pylist()
            ]

        with ThreadPoolExecutor() as pool:
            return [*pool.map(collect_rows, queries)]

    return run_queries


def test_shelf_temperature_exact_and_strict_asof_joins(lab, report):
    lab.window(0, 100, "a,b,")
    for second, celsius in [(10, 20.0), (20, None), (20, 99.0), (30, 22.0)]:
        lab.warm("a", second, celsius, sensor=49)
    for second, celsius in [(10, 24.0), (20, 26.0), (30 - TICK_SECONDS, 28.0)]:
        lab.warm("a", second, celsius, sensor=50)
    for second, celsius in [(10, 30.0), (20, 31.0), (30, 33.0), (90, math.nan)]:
        lab.warm("a", second, celsius)
    lab.warm("a", 25, 0.0, sensor=51)
    lab.warm("b", 95, 35.0)
    lab.event("a", 20, step=1, cycle=4)
    exact, as_of, heating = report(
        lab,
        signals.shelf_exact_join,
        signals.shelf_asof_join,
        signals.self_heating,
        skip=4,
    )
    assert exact == [(tick_at(10), 30, 20, 24), (tick_at(20), 31, None, 26)]
    assert as_of == [
        (tick_at(20), 31, 20, tick_at(10), 24, tick_at(10)),
        (tick_at(30), 33, 20, tick_at(10), 28, tick_at(30) - 1),
        (tick_at(90), None, 22, tick_at(30), 28, tick_at(30) - 1),
    ]
    assert heating == [(23, 9, 9)]


def test_each_physical_cycle_gets_one_lifetime_number(lab, report):
    windows = {
        0: [(0, 35), (35, 70)],  # restarted, cycle index resets
        1: [(0, 35), (35, 70)],  # resumed, cycle index continues
        2: [(0, 70), (0, 70)],  # duplicate windows
        3: [(0, 45), (25, 70)],  # overlapping windows
        4: [(0, 35), (0, 35), (35, 70), (35, 70)],  # restarted, with duplicate windows
    }
    lab.test(8, "cells", channels=windows)
    for channel, spans in windows.items():
        for start, stop in spans:
            lab.window(start, stop, "a,", test_id=8, channel=channel)
        for number in range(1, 7):
            cycle = (number - 1) % 3 + 1 if channel in (0, 4) else number
            lab.event("a", 10 * number, step=1, cycle=cycle, test_id=8, channel=channel)
            lab.read("a", 10 * number + 1, {24: float(number)}, channel=channel)
    (actual,) = report(lab, cycles.lifetime_cycles, skip=6)
    early, late = [1, 2, 3], [4, 5, 6]
    physical_cycles = (
        (early + late) * 4 + [1, 2, 3, 4, 3, 4, 5, 6] + early * 2 + late * 2
    )
    assert actual == [(number, number) for number in physical_cycles]


def test_barcode_history_flags_overlapping_runs_but_not_retests_during_pause(report):
    lab = LabBuilder()
    spans_by_test = {
        ("paused", 1): [(10, 20), (10, 20), (100, 120), (110, 130)],
        ("paused", 2): [(40, 60)],
        ("paused", 3): [(60, 100), (105, 105)],
        ("shared", 4): [(10, 20), (50, 70)],
        ("shared", 5): [(40, 60)],
        ("shared", 6): [(69, 80)],
    }
    for (barcode, test_id), spans in spans_by_test.items():
        for start, stop in spans:
            row = (
                test_id,
                0,
                BASE_EPOCH_SECONDS + start,
                BASE_EPOCH_SECONDS + stop,
                "a,",
                None,
                barcode,
                None,
                None,
            )
            lab.rows["run_windows"].append(row)
    (actual,) = report(lab, catalog.barcode_history, skip=5)
    assert actual == [
        (1, False),
        (2, False),
        (3, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_window_overlaps_require_shared_database_and_exclude_adjacent_windows(
    lab, report
):
    for span in [(0, 50, "a,"), (40, 60, "a,b,"), (50, 55, "c,"), (60, 70, "a,")]:
        lab.window(*span)
    (overlaps,) = report(lab, catalog.window_overlaps, skip=0)
    assert overlaps == [("a", 0, 7, 1, 7, 2, tick_at(40), tick_at(50))]


def test_step_summary_coulomb_counting_and_efficiency_on_demo_lab(report):
    steps, coulomb_counts, efficiency = report(
        build_demo_lab(),
        cycles.step_summary,
        cycles.coulomb_counting,
        cycles.cycle_efficiency,
        skip=2,
    )
    assert steps == [
        (0, 1, 1, 3, 20, 3, 3.5, 1, 30),
        (3, 1, 2, 2, 10, 3.25, 2.5, -2, 32),
        (5, 2, 1, 2, 20, 2.75, 3.75, 1, None),
    ]
    charged, discharged, cycle2_charged = (
        ampere_seconds / 3600 for ampere_seconds in (27.5, 35, 20)
    )
    assert coulomb_counts == [
        (1, charged, discharged, charged / 0.5, discharged / 0.25),
        (2, cycle2_charged, 0, cycle2_charged / 0.75, None),
    ]
    assert efficiency == [
        (1, 0.5, 0.25, 0, 0, 0.5, None, 0.25, 0),
        (2, 0.75, 0, 0, 0, 0, None, 0.25, 0),
    ]


def test_transient_capacity_dip_is_not_end_of_life(lab, report):
    lab.window(0, 200, "a,")
    capacities = {1: 0.0, 2: 2.5, 3: 1.75, 4: 2.25, 6: 2.0, 7: 1.5, 8: 1.0, 9: 0.1}
    for cycle, capacity in capacities.items():
        lab.event("a", 10 * cycle, step=1, cycle=cycle)
        lab.read("a", 10 * cycle + 1, {24: capacity})
    fade, life, knee = report(
        lab, ageing.capacity_fade, ageing.cycle_life, ageing.fade_knee, skip=2
    )
    assert fade == [
        (2, 2.5, 1.0, None),
        (3, 1.75, 0.7, 0.75),
        (4, 2.25, 0.9, -0.5),
        (6, 2.0, 0.8, 0.125),
        (7, 1.5, 0.6, 0.5),
        (8, 1.0, 0.4, 0.5),
    ]
    assert life == [("plain.sch", 6, 8, 0.4, 7)]
    assert knee == [(6, 0.8, -0.05, -0.2, True)]


def test_voltage_spikes_and_pulse_resistance_at_thresholds(lab, report):
    for second, volts in enumerate(
        [9.0, 3.0, 3.5, 3.0, 3.0, 3.75, 3.0, 3.0, 9.0], start=1
    ):
        lab.read("a", second, {21: volts})
    for second, amperes, volts in [
        (0, 0.0, 3.0),
        (2, 2.0, 3.5),
        (4 + TICK_SECONDS, 0.0, 3.0),
    ]:
        lab.read("a", second, {22: amperes, 21: volts}, channel=1)
    lab.read("a", 5, {22: 0.0625, 21: 3.1}, channel=1)
    spikes, pulses = report(
        lab, quality.voltage_spikes, cycles.pulse_resistance, skip=1
    )
    assert spikes == [(0, tick_at(6), 3.75, 3.0)]
    assert pulses == [(1, tick_at(2), 0, 2, 0.25)]


def test_gaps_excursions_and_orphan_readings_at_boundaries(lab, report):
    lab.window(0, 20_000, "a,")
    samples = [
        (0, 3.0),
        (1, 4.25),
        (2, 4.5),
        (7202, 4.375),
        (14_402 + TICK_SECONDS, 2.25),
    ]
    samples += [(20_000, 3.0)]
    for second, volts in samples:
        lab.read("a", second, {21: volts})
    lab.event("a", 8000, step=1, cycle=3)
    lab.event("a", 8000, step=1, cycle=3)
    gaps, excursions, orphans = report(
        lab,
        quality.logging_gaps,
        quality.limit_excursions,
        quality.orphan_readings,
        skip=2,
    )
    assert gaps == [(1, 0, tick_at(7202), tick_at(14_402) + 1, 7200 + TICK_SECONDS, 1)]
    assert excursions == [
        ("over_voltage", 1, 3, 2, 7200, 4.5),
        ("under_voltage", 3, 3, 1, 0, 2.25),
    ]
    assert orphans == [(date(2017, 7, 14), 6, 2, tick_at(0), tick_at(20_000))]


def test_detects_stuck_sensor_open_circuit_and_temperature_rise(lab, report):
    samples = [
        (0, 20.0),
        (1, 25.0),
        (2, None),
        (3, 25.0),
        (4, -199.9),
        (5, -199.9),
        (3600, 30.0),
    ]
    for second, celsius in [*samples, (3600 + TICK_SECONDS, 34.0)]:
        lab.warm("a", second, celsius)
    health, alerts = report(
        lab, quality.sensor_health, quality.temperature_rise_alerts, skip=2
    )
    assert health == [(8, 1, 2, 2, tick_at(1))]
    assert alerts == [(tick_at(3600), 30, 20, 10)]


def test_reports_conflicting_duplicates_and_late_arrivals(lab, report):
    samples = [
        (10, None),
        (10, 3.0),
        (20, 0.0),
        (20, -0.0),
        (30, None),
        (30, math.nan),
        (10, 4.0),
    ]
    for second, volts in [*samples, (25, 3.0)]:
        lab.read("a", second, {21: volts})
    lab.rows["readings"] += lab.rows["readings"][-2:]
    conflicts, late = report(
        lab, quality.duplicate_conflicts, quality.late_arrivals, skip=2
    )
    assert conflicts == [(0, 21, tick_at(10), 3, None, 3, 4)]
    assert late == [(8, 2, 12.5, 20)]


def test_resample_plot_envelope_and_fill_provenance_on_demo_lab(report):
    resample_query = partial(frame.frame_resample, period_seconds=15)
    envelope_query = partial(frame.plot_envelope, buckets=2)
    resampled, envelope, provenance = report(
        build_demo_lab(), resample_query, envelope_query, frame.fill_provenance, skip=2
    )
    assert [row[2:] for row in resampled] == [
        (tick_at(15), 1, 1, 1, 10 / 3, None),
        (tick_at(30), 2, 1, 1, 3.375, 30.4),
        (tick_at(45), 2, 1, -2, 2.875, 31.6),
        (tick_at(60), None, None, 0, 2.75, None),
        (tick_at(75), 1, 2, 0, 3.5, None),
    ]
    assert envelope == [
        (0, 0, BASE_EPOCH_SECONDS + 5, 3),
        (1, 0, BASE_EPOCH_SECONDS + 20, 3.5),
        (3, 0, BASE_EPOCH_SECONDS + 40, 3.25),
        (4, 1, BASE_EPOCH_SECONDS + 50, 2.5),
        (6, 1, BASE_EPOCH_SECONDS + 80, 3.75),
    ]
    assert provenance == [
        ("Charge_Capacity", 0, 0, 2, 3, 2),
        ("Charge_Energy", 0, 7, 0, 0, 0),
        ("Current", 0, 0, 3, 3, 1),
        ("Discharge_Capacity", 0, 2, 1, 0, 4),
        ("Discharge_Energy", 0, 7, 0, 0, 0),
        ("Internal_Resistance", 0, 7, 0, 0, 0),
        ("Temperature", 2, 0, 2, 1, 2),
        ("Voltage", 0, 0, 6, 1, 0),
        ("dV_dt", 0, 7, 0, 0, 0),
    ]


def test_discharge_with_voltage_rebound_uses_first_crossing_and_excludes_rest(
    lab, report
):
    lab.window(0, 100, "a,")
    lab.event("a", 1, step=4, cycle=1)
    samples = [
        (3.125, 0.0),
        (3.0, 0.25),
        (3.0625, 0.375),
        (3.0, 0.375),
        (2.9375, 0.875),
    ]
    for second, (volts, discharged) in enumerate(samples, start=2):
        lab.read("a", second, {22: -1.0, 21: volts, 24: discharged})
    lab.read("a", 9, {22: 0.0, 21: 2.5, 24: 1.0})
    peaks, grid = report(
        lab, cycles.incremental_capacity, cycles.discharge_curve_grid, skip=3
    )
    assert peaks == [(2950, 1, 0.5, 10), (3000, 1, 0.125, 2.5), (3050, 1, 0.25, 5)]
    assert grid == [(2950, 0.775), (3000, 0.25), (3050, 0.15), (3100, 0.05)]


def test_constant_voltage_phase_starts_within_five_millivolts_of_peak(lab, report):
    lab.window(0, 100, "a,")
    lab.event("a", 1, step=1, cycle=1)
    samples = [(10, 3.5, 0.25), (20, 4.194, 2.0), (30, 4.196, 2.25), (60, 4.2, 2.5)]
    for second, volts, charged in samples:
        lab.read("a", second, {22: 1.0, 21: volts, 23: charged})
    lab.read("a", 70, {22: 0.0, 21: 4.5})
    assert report(lab, cycles.charge_profile, skip=4) == [[(4.2, 20, 30, 10)]]


def test_early_cycle_features_compare_discharges_over_shared_voltage_range(lab, report):
    lab.window(0, 100, "a,")
    lab.warm("a", 1, 25.0)
    for cycle, start_volts, capacity in [
        (2, 3.125, 1.0),
        (5, 3.0625, 0.5),
        (6, 3.125, 0.25),
    ]:
        lab.event("a", 10 * cycle, step=1, cycle=cycle)
        lab.read("a", 10 * cycle + 1, {22: 2.0, 21: 4.0, 24: 0.0, 30: cycle / 64})
        lab.read("a", 10 * cycle + 2, {22: -1.0, 21: start_volts})
        lab.read("a", 10 * cycle + 3, {21: 3.0, 24: capacity})
    (features,) = report(lab, ageing.early_cycle_features, skip=2)
    assert features == [(1, 0.5, 2 / 64, 2, 25, 2, -0.5, 0)]


def test_replicate_reports_handle_failed_censored_and_outlier_cells(lab, report):
    # Each cell's last cycle is incomplete, so it is excluded from the results.
    capacities = {
        0: [32, 28, 24, 1],
        1: [32, 28, 28, 1],
        2: [32, 24, 1],
        3: [32, 27, 1],
    }
    lab.test(8, "cells", channels=capacities)
    for channel, cycle_capacities in capacities.items():
        lab.window(0, 100, "a,", test_id=8, channel=channel)
        for cycle, capacity in enumerate(cycle_capacities, start=1):
            lab.event("a", 10 * cycle, step=1, cycle=cycle, test_id=8, channel=channel)
            lab.read("a", 10 * cycle + 1, {24: capacity / 32}, channel=channel)
    comparison, survival, outliers = report(
        lab,
        ageing.schedule_comparison,
        ageing.schedule_survival,
        ageing.replicate_outliers,
        skip=1,
    )
    assert comparison == [
        (1, 4, 1, 1, 1, 1),
        (2, 4, 26.75 / 32, 24.9 / 32, 27.5 / 32, 28 / 32),
        (3, 2, 26 / 32, 24.4 / 32, 26 / 32, 27.6 / 32),
    ]
    assert survival == [(2, 4, 1, 1, 0.75), (3, 2, 1, 1, 0.375)]
    inlier_stats = (2, 0, None, 0.5 / 32)
    assert outliers == [
        (0, *inlier_stats),
        (1, *inlier_stats),
        (2, 2, 1, 2, 3.5 / 32),
        (3, *inlier_stats),
    ]


def test_catalog_audit_reports_each_issue_once(lab, report):
    lab.window(0, None, "a,")
    lab.read("a", 1, {21: 3.0})
    lab.test(8, "faulty", channels=[1, 1, 2, 3])
    lab.test(9, "never assigned", channels=())
    lab.window(10, 9, "a,a,", test_id=8, channel=2)
    lab.window(10, 10, "a, a,", test_id=8, channel=2)
    lab.window(10, 10, "a,cut off", test_id=8, channel=3)
    lab.window(10, 20, None, test_id=99)
    (issues,) = report(lab, catalog.catalog_audit, skip=0)
    assert issues == [
        ("bad_list", 8, 3),
        ("bad_list", 99, 0),
        ("no_channels", 9, None),
        ("no_windows", 8, 1),
        ("repeated_channel", 8, 1),
        ("repeated_db", 8, 2),
        ("repeated_window", 8, 2),
        ("stop_before_start", 8, 2),
        ("unknown_db", 8, 2),
        ("unknown_test", 99, 0),
        ("unlisted_channel", 99, 0),
    ]


def test_channel_utilization_merges_overlaps_and_splits_at_midnight(lab, report):
    midnight = 76_800
    windows = [
        (0, 0, 100, "c1_a,"),
        (0, 50, 150, "c1_b,"),
        (1, 150, midnight + 10, "c1_a,"),
    ]
    windows += [
        (2, midnight, midnight + 5, "c1,"),
        (3, 10, 10, "c1_a,"),
        (3, 10, 20, None),
    ]
    for channel, *span in windows:
        lab.window(*span, channel=channel)
    (daily_usage,) = report(lab, catalog.channel_utilization, skip=0)
    assert daily_usage == [
        ("c1", date(2017, 7, 14), 2, midnight, 1),
        ("c1", date(2017, 7, 15), 2, 15, 2),
    ]


def test_run_is_abandoned_only_after_inactivity_exceeds_two_weeks(lab, report):
    two_weeks = 14 * 86_400
    lab.test(8, "cells", channels=range(4))
    for channel, stop in enumerate([None, None, None, 50]):
        lab.window(0, stop, "a,", test_id=8, channel=channel)
    lab.read("a", 10, {99: None})
    lab.read("a", 10 - TICK_SECONDS, {21: 3.0}, channel=1)
    (runs,) = report(
        lab,
        partial(quality.abandoned_runs, now=BASE_EPOCH_SECONDS + 10 + two_weeks),
        skip=3,
    )
    assert runs == [
        ("cells_CH1", tick_at(10), two_weeks, False),
        ("cells_CH2", tick_at(10) - 1, two_weeks + TICK_SECONDS, True),
        ("cells_CH3", None, two_weeks + 10, True),
    ]
