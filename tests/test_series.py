"""Test ordered operators against Python reference implementations on skewed data."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, nullif, when, zeroifnull

from tests.sessions import simulate_large_input
from voltloom.operators import running
from voltloom.operators.quantiles import exact_quantiles
from voltloom.operators.saturating import saturating_sum
from voltloom.operators.series import SLICE_COLUMN, Series
from voltloom.operators.trailing import rolling_aggregate
from voltloom.session import temporarily

# Above 2**53, so adjacent ticks can become equal if cast to double.
LARGE_TICK = 17_000_000_000_000_000


@pytest.fixture(scope="module")
def samples() -> list[tuple]:
    """Return sorted (key, section, tick, value) rows with long null runs and one all-null key."""
    rng, rows = random.Random(3), []
    for key, length in {"hot": 400, "cold": 12, "single": 1, "blank": 40}.items():
        for offset in rng.sample(range(2000), length):
            is_null = key == "blank" or offset % 700 < 300 or rng.random() < 0.3
            value = None if is_null else rng.randint(-4, 4)
            rows.append((key, rng.randint(0, 2), LARGE_TICK + offset, value))
    return sorted(rows, key=lambda row: row[:3])


@pytest.fixture
def rows(spark, samples):
    shuffled = random.Random(4).sample(samples, len(samples))
    return spark.createDataFrame(
        shuffled, "key string, section int, date_time long, value long"
    )


def collect_ordered(df, column):
    return [row[column] for row in df.orderBy("key", "section", "date_time").collect()]


def apply_per_row(samples, width, func):
    """Group by the first `width` fields and call `func(values, index)` for each row of a group."""
    groups = (
        [row[3] for row in group]
        for _, group in groupby(samples, lambda row: row[:width])
    )
    return [func(values, index) for values in groups for index in range(len(values))]


def reduce_non_null(reducer, values):
    non_null = [value for value in values if value is not None]
    return reducer(non_null) if non_null else None


def test_running_aggregates_match_reference(rows, samples, either_scale):
    def first(values):
        return reduce_non_null(lambda non_null: non_null[0], values)

    cases = {
        "latest": (running.last_non_null("value"), lambda v, i: first(v[i::-1])),
        "before": (
            running.last_non_null("value", strictly=True),
            lambda v, i: first(v[:i][::-1]),
        ),
        "upcoming": (running.next_non_null("value"), lambda v, i: first(v[i:])),
        "after": (
            running.next_non_null("value", strictly=True),
            lambda v, i: first(v[i + 1 :]),
        ),
        "earliest": (running.first_non_null("value"), lambda v, i: first(v)),
        "previous": (
            running.previous_row("value"),
            lambda v, i: tuple(v[:i][-1:]) or None,
        ),
        "following": (
            running.next_row("value"),
            lambda v, i: tuple(v[i + 1 : i + 2]) or None,
        ),
        "number": (running.row_number(), lambda v, i: i + 1),
        "total": (
            running.total("value"),
            lambda v, i: reduce_non_null(sum, v[: i + 1]),
        ),
        "low": (
            running.lowest("value", backwards=True),
            lambda v, i: reduce_non_null(min, v[i:]),
        ),
        "high": (
            running.highest("value", strictly=True),
            lambda v, i: reduce_non_null(max, v[:i]),
        ),
        "whole": (
            running.final_value(running.total("value")),
            lambda v, i: reduce_non_null(sum, v),
        ),
    }
    scans = {name: scan for name, (scan, _) in cases.items()}
    scans |= {
        f"{name}_per_section": scan.per("section") for name, scan in scans.items()
    }
    result_df = (
        Series.of(rows, ["key"], sections=["section"], source="key").scan(**scans).rows
    )
    actual = result_df.orderBy("key", "section", "date_time").collect()
    for name, (_, reference) in cases.items():
        assert [row[name] for row in actual] == apply_per_row(
            samples, 1, reference
        ), name
        assert [row[f"{name}_per_section"] for row in actual] == apply_per_row(
            samples, 2, reference
        ), name


def test_label_runs_spans_slices_with_null_safe_equality(rows, samples, either_scale):
    labelled = Series.of(rows, ["key"], sections=["section"]).label_runs(
        "start", ["value"]
    )
    runs = ([*run] for _, run in groupby(samples, lambda row: (row[0], row[3])))
    assert collect_ordered(labelled.rows, "start") == [
        run[0][2] for run in runs for _ in run
    ]


def test_saturating_sum_matches_reference_across_arrow_batches(
    spark, rows, samples, either_scale
):
    def clamped_sum(values, index):
        deltas = (value or 0 for value in values[: index + 1])
        return [
            *accumulate(
                deltas, lambda acc, delta: min(max(acc + delta, 0), 10), initial=0
            )
        ][-1]

    with temporarily(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        series = Series.of(rows, ["key"], sections=["section"])
        result_df = saturating_sum(
            series, zeroifnull("value"), 0, 10, "x", ["section", "date_time"]
        )
        assert collect_ordered(result_df, "x") == apply_per_row(samples, 1, clamped_sum)


def test_rolling_window_bounds_are_inclusive(rows, samples, either_scale):
    span = 60
    result_df = rolling_aggregate(
        rows,
        ["key"],
        span,
        per_tick=[F.min("value").alias("value"), count("*").alias("n")],
        low=(running.lowest, col("value")),
        size=(running.total, col("n")),
    )
    expected = {}
    for key, _, tick, _ in samples:
        window_values = [
            row[3] for row in samples if row[0] == key and tick - span <= row[2] <= tick
        ]
        expected[key, tick] = (reduce_non_null(min, window_values), len(window_values))
    assert {
        (row.key, row.date_time): (row.low, row.size) for row in result_df.collect()
    } == expected


def test_quantiles_match_numpy_including_null_key(rows, samples, either_scale):
    null_key_df = rows.withColumn("key", nullif("key", lit("hot")))
    result_df = exact_quantiles(
        null_key_df, ["key"], "value", low=0.0, some=0.37, middle=0.5, high=1.0
    )
    for row in result_df.collect():
        values = [
            r[3] for r in samples if r[0] == (row.key or "hot") and r[3] is not None
        ]
        expected = [
            len(values),
            np.mean(values),
            *np.quantile(values, [0, 0.37, 0.5, 1]),
        ]
        assert row[1:] == pytest.approx(expected)
    assert result_df.where(isnull("key")).count() == 1


def test_slices_are_balanced_despite_burst_and_zero_timestamp(spark):
    row_id = col("id")
    burst_tick = LARGE_TICK + 10 * row_id
    sparse_tick = LARGE_TICK + 1_000_000_000 * row_id
    df = spark.range(90_000).select(
        when(row_id < 60_000, 0).otherwise(row_id % 100 + 1).alias("key"),
        when(row_id == 0, 0)
        .when(row_id < 40_000, burst_tick)
        .otherwise(sparse_tick)
        .alias("date_time"),
    )
    with simulate_large_input(spark, long_from=32_000):
        slice_counts = (
            Series.of(df, ["key"]).rows.groupBy("key", SLICE_COLUMN).count().collect()
        )
    assert max(row["count"] for row in slice_counts) <= 4000
    assert {row[SLICE_COLUMN] for row in slice_counts if row.key != 0} == {0}
