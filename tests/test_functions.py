"""Scalar rules: measure typing, clocks, labels, tokens and ranking ties."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from roadpulse.functions.labels import clock_label, duration_label, route_code, route_label
from roadpulse.functions.measures import batch_int
from roadpulse.functions.text import contains_phrase, name_tokens
from roadpulse.functions.times import event_time, lookback_minutes, minute_key
from roadpulse.operators.ranking import top_k_per_group, top_k_with_ties


def one_column(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_batch_int_truncates_and_rejects(spark):
    values = ["12", " 12 ", "12.7", "-12.7", "+7", "-1", "", "abc", "N/A", "1e2", "3000000000", None, ".5", "-0.5"]
    got = [r[0] for r in one_column(spark, values).select(batch_int("x")).collect()]
    assert got == [12, 12, 12, -12, 7, -1, None, None, None, None, None, None, 0, 0]


def test_event_time_is_strict(spark):
    rows = [("20260302", "1405"), ("20260302", "2400"), ("20260302", "9:05"), ("20260302", "12"),
            ("20260302", ""), (None, "1405"), ("20260230", "1405"), ("20260302", "0905")]
    df = spark.createDataFrame(rows, "d string, h string").select(event_time(F.col("d"), F.col("h")).alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got == [datetime(2026, 3, 2, 14, 5), None, None, None, None, None, None, datetime(2026, 3, 2, 9, 5)]
    keys = df.select(minute_key(F.col("t"))).collect()
    assert keys[-1][0] == "0905"


def test_duration_labels(spark):
    values = [-1, 0, 59, 60, 65, 1439, 1440, 2880, 3000]
    got = [r[0] for r in one_column(spark, values, "bigint").select(duration_label(F.col("x"))).collect()]
    assert got == ["-1분", "0분", "59분", "1시간 00분", "1시간 05분", "23시간 59분",
                   "1 day, 0시간 00분", "2 days, 0시간 00분", "2 days, 2시간 00분"]


def test_clock_and_route_labels(spark):
    df = spark.createDataFrame([("1405", "0010", "경부선")], "h string, code string, name string")
    row = df.select(
        clock_label(F.col("h")).alias("c"),
        route_label(F.col("code"), F.col("name")).alias("l"),
    ).select("c", "l", route_code(F.col("l")).alias("k")).first()
    assert (row["c"], row["l"], row["k"]) == ("14시 05분", "0010. 경부선", "0010")


def test_lookback_spans_midnight(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 3, 0, 3, 59, 12),)], "t timestamp")
    minutes = df.select(lookback_minutes(F.col("t")).alias("m")).first()["m"]
    assert len(minutes) == 11
    assert minutes[0] == datetime(2026, 3, 3, 0, 3) and minutes[-1] == datetime(2026, 3, 2, 23, 53)


def test_tokens_and_phrase_containment(spark):
    rows = [("솔빛IC-달누리JCT", "솔빛ic - 달누리jct"), ("2IC-3IC", "3IC"), ("13IC-14IC", "3IC"),
            ("A-B", "  "), ("A-B", None), ("Big IC-Small IC", "ic small")]
    df = spark.createDataFrame(rows, "name string, phrase string")
    got = df.select(
        name_tokens(F.col("name")).alias("t"),
        F.coalesce(contains_phrase(name_tokens(F.col("name")), name_tokens(F.col("phrase"))), F.lit(False)).alias("m"),
    ).collect()
    assert got[0]["t"] == ["솔빛ic", "달누리jct"]
    assert [r["m"] for r in got] == [True, True, False, False, False, True]


def test_top_k_keeps_ties_and_puts_nulls_last(spark):
    rows = [("a", 90.0), ("b", 80.0), ("c", 80.0), ("d", 70.0), ("e", 60.0), ("f", 60.0), ("g", 50.0), ("h", None)]
    df = spark.createDataFrame(rows, "name string, avg double")
    got = [(r["name"], r["ranking1"], r["ranking2"]) for r in top_k_with_ties(df, "avg", "name").orderBy("ranking2").collect()]
    assert got == [("a", 1, 1), ("b", 2, 2), ("c", 2, 3), ("d", 4, 4), ("e", 5, 5), ("f", 5, 6)]


def test_top_k_per_group_ranks_each_group_apart(spark):
    rows = [
        (1, "a", 30.0), (1, "b", 40.0), (1, "c", 40.0), (1, "d", 50.0), (1, "e", None),
        (2, "a", 90.0), (2, "z", 10.0),
        # A group whose only metric is null gives no rows.
        (3, "q", None),
    ]
    df = spark.createDataFrame(rows, "hour int, name string, avg double")
    got = sorted(
        (r["hour"], r["name"], r["ranking1"], r["ranking2"])
        for r in top_k_per_group(df, "hour", "avg", "name", 2, ascending=True).collect()
    )
    assert got == [(1, "a", 1, 1), (1, "b", 2, 2), (1, "c", 2, 3), (2, "a", 2, 2), (2, "z", 1, 1)]
