"""Check range joins and interval merging against brute-force results."""

import random

from pyspark.sql.functions import col, count, isnull, lit

from voltloom.functions.ticks import DAY, HOUR
from voltloom.operators.intervals import IntervalIndex, merge_intervals
from voltloom.session import BROADCAST_BYTES_KEY, temporarily


def test_range_join_matches_rows_to_containing_intervals(spark, either_scale):
    rng = random.Random(5)

    def random_tick():
        # Offset some ticks by a full wraparound of the bin IDs to exercise bin collisions.
        return rng.randint(-30, 30) * HOUR + rng.choice(
            [0, 0, 1, 1024 * HOUR, 1024 * DAY]
        )

    intervals = [
        (interval_id, rng.choice("ab"), random_tick(), random_tick())
        for interval_id in range(60)
    ]
    intervals.append((60, "a", -(2**62), 2**62))
    rows = [(row_id, rng.choice("abc"), random_tick()) for row_id in range(300)]
    index = IntervalIndex.of(
        spark.createDataFrame(
            intervals, "held int, key string, start_tick long, end_tick long"
        )
    )
    points_df = spark.createDataFrame(rows, "number int, key string, date_time long")
    expected = [
        (row_id, interval_id)
        for row_id, key, tick in rows
        for interval_id, interval_key, start, end in intervals
        if key == interval_key and start < tick < end
    ]
    actual = (
        index.match(points_df, ["key"], ["held"]).select("number", "held").collect()
    )
    assert sorted(actual) == expected
    unmatched_df = index.match(points_df, ["key"], ["held"], how="left").where(
        isnull("held")
    )
    assert unmatched_df.count() == len(rows) - len(dict(expected))


def test_merges_nested_duplicate_and_nearby_intervals(spark):
    intervals = [(0, 50), (10, 20), (52, 60), (63, 70), (63, 70), (100, 100)]
    intervals_df = spark.createDataFrame(
        [("a", *interval) for interval in intervals], ["key", "a", "b"]
    )
    merged_df = merge_intervals(intervals_df, ["key"], "a", "b", count("*"), reach=2)
    assert sorted(row[1:] for row in merged_df.collect()) == [
        (0, 60, 3),
        (63, 70, 2),
        (100, 100, 1),
    ]


def test_broadcasts_long_intervals_even_if_daily_bins_would_exceed_threshold(
    spark, capsys
):
    intervals = [(i, "a", i * 90 * DAY, (i + 1) * 90 * DAY) for i in range(10)]
    index = IntervalIndex.of(
        spark.createDataFrame(
            intervals, "held int, key string, start_tick long, end_tick long"
        )
    )
    points_df = spark.range(900).withColumns(
        {"key": lit("a"), "date_time": col("id") * DAY}
    )
    with temporarily(spark, {BROADCAST_BYTES_KEY: "10000"}):
        matched_df = index.match(points_df, ["key"], ["held"]).select("id", "held")
    matched_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert sorted(matched_df.collect()) == [
        (day, day // 90) for day in range(900) if day % 90
    ]
