"""Cleaning and merging of camera readings, on hand-made polls."""

from __future__ import annotations

import json
import random
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.operators import merge
from roadpulse.plans.ingest import typed_snapshots, valid_readings
from roadpulse.sources import feed
from roadpulse.sources.schemas import FEED_FIELDS


def reading(pos, zone, vds, direction, volume, share, speed, time_avg):
    r = {f: None for f in FEED_FIELDS}
    r.update(
        stdHour="1405", routeNo="0010", routeName="route-a", updownTypeCode=direction, vdsId=vds,
        trafficAmout=volume, shareRatio=share, conzoneId=f"CZ-{zone}", conzoneName=zone,
        stdDate="20260302", speed=speed, timeAvg=time_avg, grade="1",
    )
    return r


# One poll: the readings below cover the sentinel, fold, rounding and
# single-camera rules. Values are text unless given as numbers.
POLL_READINGS = [
    reading(0, "A-B", "v0", "S", "10", "5", "-1", "30"),
    reading(1, "A-B", "v1", "E", "10", "1", "100", "30"),
    reading(2, "B-C", "v2", "S", "80", "81", "50", "-1"),
    reading(3, "A-B", "v3", "S", "20", "2", "80", "60"),
    reading(4, "A-B", "v4", "S", "30", "3", "40", "90"),
    reading(5, "B-C", "v5", "E", "81", "82", "50", "60"),
    reading(6, "C-D", "v6", "S", -1, "4", "70", "10"),
    reading(7, "D-E", "v7", "S", "0", "0", "12.7", "-1"),
    reading(8, "E-F", "v8", "S", "5", "-1", "90", "20"),
]


def polls_frame(spark, bodies):
    rows = [(i, datetime(2026, 3, 2, 14, 5), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "poll_id bigint, polled_at timestamp, body string")


def envelope(readings, code="SUCCESS"):
    return json.dumps({"code": code, "message": "", "count": len(readings), "list": readings}, ensure_ascii=False)


def test_fold_keeps_order_rounding_and_single_cameras(spark):
    polls = polls_frame(spark, [envelope(POLL_READINGS)])
    merged = {r["conzoneName"]: r for r in merge.merge_cameras(valid_readings(polls)).collect()}
    assert set(merged) == {"A-B", "B-C", "D-E"}
    ab = merged["A-B"]
    assert (ab["first_pos"], ab["vdsId"], ab["updownTypeCode"]) == (1, "v1", "E")
    assert (ab["trafficAmout"], ab["shareRatio"], ab["speed"], ab["timeAvg"]) == ("22", "2", "65", "68")
    bc = merged["B-C"]
    assert (bc["first_pos"], bc["trafficAmout"], bc["shareRatio"], bc["speed"], bc["timeAvg"]) == (2, "80", "82", "50", "30")
    de = merged["D-E"]
    assert (de["n_cameras"], de["speed"], de["timeAvg"]) == (1, "12.7", "-1")

    typed = {r["conzoneName"]: r for r in typed_snapshots(polls).collect()}
    assert typed["D-E"]["speed"] == 12
    assert typed["A-B"]["event_ts"] == datetime(2026, 3, 2, 14, 5)


def test_fold_is_not_a_mean(spark):
    readings = [reading(i, "Z", f"v{i}", "S", "1", "1", s, "1") for i, s in enumerate(["100", "80", "40"])]
    backwards = [reading(i, "Z", f"v{i}", "S", "1", "1", s, "1") for i, s in enumerate(["40", "80", "100"])]
    polls = polls_frame(spark, [envelope(readings), envelope(backwards)])
    got = {r["poll_id"]: r["speed"] for r in merge.merge_cameras(valid_readings(polls)).collect()}
    assert got == {0: "65", 1: "80"}
    means = {r["poll_id"]: r["speed"] for r in merge.mean_cameras(valid_readings(polls)).collect()}
    assert means == {0: 73.0, 1: 73.0}


def test_non_numbers_null_the_fold_but_pass_through_alone(spark):
    two = [reading(0, "Z", "a", "S", "1", "1", "N/A", "1"), reading(1, "Z", "b", "S", "1", "1", "70", "1")]
    one = [reading(0, "Y", "a", "S", "1", "1", " 45 ", "1")]
    polls = polls_frame(spark, [envelope(two), envelope(one)])
    got = {r["conzoneName"]: r["speed"] for r in merge.merge_cameras(valid_readings(polls)).collect()}
    assert got == {"Z": None, "Y": " 45 "}


def test_unusable_polls_yield_nothing(spark):
    bodies = [
        envelope(POLL_READINGS, code="ERROR"),
        envelope([]),
        envelope(POLL_READINGS, code="success"),
        envelope(POLL_READINGS)[:57],  # cut off mid-text on purpose
        json.dumps({"code": "SUCCESS"}),
    ]
    polls = polls_frame(spark, bodies)
    assert valid_readings(polls).count() == 0
    env = {r["poll_id"]: r for r in feed.parse_envelopes(polls).collect()}
    assert env[3]["parsed"] is False and env[3]["n_readings"] is None
    assert env[4]["n_readings"] == 0 and env[2]["code"] == "success"


def test_poll_landed_twice_counts_once(spark):
    body = envelope(POLL_READINGS)
    rows = [(7, datetime(2026, 3, 2, 14, 5), body), (7, datetime(2026, 3, 2, 14, 5), body)]
    polls = spark.createDataFrame(rows, "poll_id bigint, polled_at timestamp, body string")
    assert typed_snapshots(polls).count() == 3


def python_fold(values):
    acc = values[0]
    for x in values[1:]:
        acc = round((acc + x) / 2)
    return acc


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=0, max_value=200), min_size=2, max_size=9), min_size=1, max_size=6))
def test_fold_equals_sequential_fold_under_any_partitioning(spark, groups):
    rows = []
    for zone, values in enumerate(groups):
        for pos, v in enumerate(values):
            rows.append((1, pos * len(groups) + zone, f"z{zone}", str(v)))
    random.Random(len(rows)).shuffle(rows)
    df = spark.createDataFrame(rows, "poll_id bigint, pos int, conzoneName string, speed string").repartition(5)
    got = {
        r["conzoneName"]: r["speed"]
        for r in merge.merge_cameras(df, measures=["speed"], attributes=[]).collect()
    }
    assert got == {f"z{z}": str(python_fold(v)) for z, v in enumerate(groups)}


def test_rounded_midpoints_round_half_to_even(spark):
    rows = [(1, 0, "Z", "80.5"), (1, 1, "Z", "80.5"), (1, 2, "Z", "81.5"), (1, 3, "Z", "abc"), (1, 4, "Z", "40")]
    df = spark.createDataFrame(rows, "poll_id bigint, pos int, conzoneName string, speed string")
    got = [(r["pos"], r["next_pos"], r["midpoint"]) for r in merge.rounded_midpoints(df).orderBy("pos").collect()]
    assert got == [(0, 1, "80"), (1, 2, "81")]
    pair = spark.createDataFrame([(1, 0, "Z", "81.5"), (1, 1, "Z", "82.5")], "poll_id bigint, pos int, conzoneName string, speed string")
    assert merge.rounded_midpoints(pair).first()["midpoint"] == "82"
    assert merge.rounded_midpoints(pair.select("poll_id", "pos", "conzoneName", F.lit("80.5").alias("speed"))).first()["midpoint"] == "80"
