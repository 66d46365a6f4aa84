"""Tests for column expressions."""

import datetime
import re

from pyspark.sql.functions import col

from voltloom.functions import names, signals, ticks
from voltloom.session import temporarily


def evaluate_expression(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression(col("x"))).collect()]


def test_shelf_sensor_changes_every_eight_channels(spark):
    channels = [-3, 0, 8, 9, 16, 17, 40, 41, 47, 500]
    sensors = evaluate_expression(spark, signals.first_shelf_sensor, channels, "bigint")
    assert sensors == [49, 49, 49, 51, 51, 53, 57, 59, 59, 59]


def test_parses_only_comma_terminated_database_names(spark):
    database_lists = ["a,b,", "a,b", "a", ",", " a,,", "", None]
    parsed = evaluate_expression(
        spark, names.listed_databases, database_lists, "string"
    )
    assert parsed == [["a", "b"], ["a"], [], [""], [" a", ""], [], None]
    latest = evaluate_expression(spark, names.latest_database, database_lists, "string")
    assert latest == ["b", "a", None, "", "", None, None]


def test_folder_names_are_path_safe_and_round_trip(spark):
    raw_names = [
        "cell_1.5-x_CH2",
        "a b+c",
        "0,5C/1C",
        '%41 ~41 "#:=',
        "*?[]{}\\",
        "kälte_試験",
        "~~",
    ]
    folders = evaluate_expression(spark, names.to_folder, raw_names, "string")
    assert folders[0] == raw_names[0]
    assert all(re.fullmatch(r"[A-Za-z0-9_.+~-]+", folder) for folder in folders)
    assert evaluate_expression(spark, names.from_folder, folders, "string") == raw_names


def test_long_names_are_truncated_to_unique_folder_names(spark):
    folders = evaluate_expression(
        spark, names.to_folder, ["x" * 400 + "1", "x" * 400 + "2"], "string"
    )
    assert len(set(folders)) == 2
    assert max(map(len, folders)) + len("export=_Metadata") <= 255


def test_to_date_uses_utc_regardless_of_session_time_zone(spark):
    with temporarily(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = evaluate_expression(
            spark, ticks.to_date, [-1, 0, ticks.DAY - 1, ticks.DAY], "bigint"
        )
    assert [(date - datetime.date(1970, 1, 1)).days for date in dates] == [-1, 0, 0, 1]
