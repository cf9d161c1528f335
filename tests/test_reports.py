"""Batch reports on hand-made hours, checked against values worked out by hand."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roadpulse.plans.ingest import stale_camera_readings_of
from roadpulse.plans.lookups import congestion_episodes_of, feed_gaps_of
from roadpulse.plans.reports import (
    direction_speed_gap_of,
    route_directional_split_of,
    route_travel_time_index_of,
    zone_hourly_speed_change_of,
    zone_peak_hour_of,
)

COLUMNS = "conzoneName string, updownTypeCode string, speed bigint, dt string, hh string"


def test_direction_gap_needs_both_directions(spark):
    rows = [
        ("A IC", "S", 100, "20260302", "08"), ("A IC", "S", 80, "20260302", "08"),
        ("A IC", "E", 50, "20260302", "08"), ("A IC", "E", None, "20260302", "08"),
        # Same hour of day on the next day pools with the first.
        ("A IC", "E", 70, "20260303", "08"),
        ("B IC", "S", 90, "20260302", "08"),
        # Unknown direction and missing name are left out.
        ("B IC", "X", 10, "20260302", "08"), (None, "S", 10, "20260302", "08"),
    ]
    got = {
        (r["conzonename"], r["hour_time"]): (r["n_s"], r["avg_speed_s"], r["n_e"], r["avg_speed_e"], r["speed_gap"])
        for r in direction_speed_gap_of(spark.createDataFrame(rows, COLUMNS)).collect()
    }
    assert got == {("A IC", 8): (2, 90.0, 2, 60.0, 30.0), ("B IC", 8): (1, 90.0, 0, None, None)}


def test_speed_change_only_against_the_hour_right_before(spark):
    rows = [
        ("A IC", "S", 100, "20260302", "23"), ("A IC", "S", 60, "20260302", "23"),
        # Across midnight: 00 follows 23 of the day before.
        ("A IC", "S", 50, "20260303", "00"),
        # 02 follows no stored hour of the zone (01 is missing).
        ("A IC", "E", 90, "20260303", "02"),
        # An hour whose rows have no speed still counts its rows.
        ("A IC", "E", None, "20260303", "03"),
        ("B IC", "S", 40, "20260303", "00"),
        # Unreadable hour and missing name are left out.
        ("A IC", "S", 1, "2026030", "1"), (None, "S", 1, "20260303", "01"),
    ]
    df = zone_hourly_speed_change_of(spark.createDataFrame(rows, COLUMNS))
    got = {
        (r["conzonename"], r["dt"], r["hh"]): (r["avg_speed"], r["n_rows"], r["prev_avg_speed"], r["speed_change"])
        for r in df.collect()
    }
    assert got == {
        ("A IC", "20260302", "23"): (80.0, 2, None, None),
        ("A IC", "20260303", "00"): (50.0, 1, 80.0, -30.0),
        ("A IC", "20260303", "02"): (90.0, 1, None, None),
        ("A IC", "20260303", "03"): (None, 1, 90.0, None),
        ("B IC", "20260303", "00"): (40.0, 1, None, None),
    }
    assert df.where(F.col("conzonename").isNull()).count() == 0



def test_travel_time_index_against_the_lowest_hourly_mean(spark):
    columns = "routeNo string, timeAvg bigint, dt string, hh string"
    rows = [
        ("0010", 10, "20260302", "03"), ("0010", 12, "20260302", "03"),
        # The same hour of the next day pools with the first.
        ("0010", 8, "20260303", "03"),
        ("0010", 20, "20260302", "08"), ("0010", 10, "20260302", "08"),
        # No value (-1), a null and a missing route code are left out.
        ("0010", -1, "20260302", "08"), ("0010", None, "20260302", "08"), (None, 5, "20260302", "08"),
        # An hour holding only "no value" rows has no row at all.
        ("0010", -1, "20260302", "12"),
        # A free flow of zero leaves the index null.
        ("0020", 0, "20260302", "01"), ("0020", 6, "20260302", "02"),
    ]
    got = {
        (r["routeno"], r["hour_time"]): (r["n_rows"], r["avg_timeavg"], r["free_flow_timeavg"], r["travel_time_index"])
        for r in route_travel_time_index_of(spark.createDataFrame(rows, columns)).collect()
    }
    assert got == {
        ("0010", 3): (3, 10.0, 10.0, 1.0),
        ("0010", 8): (2, 15.0, 10.0, 1.5),
        ("0020", 1): (1, 0.0, 0.0, None),
        ("0020", 2): (1, 6.0, 0.0, None),
    }


def test_peak_hour_keeps_ties_and_shares_the_zone_total(spark):
    columns = "conzoneName string, trafficAmout bigint, dt string, hh string"
    rows = [
        ("A IC", 30, "20260302", "07"), ("A IC", 10, "20260303", "07"),
        ("A IC", 40, "20260302", "18"),
        # A null volume adds a row but no volume.
        ("A IC", None, "20260302", "18"), ("A IC", 20, "20260302", "03"),
        # An hour with no volume at all cannot be the peak.
        ("B IC", 0, "20260302", "01"), ("B IC", None, "20260302", "02"),
        ("C IC", None, "20260302", "05"),
        (None, 999, "20260302", "07"),
    ]
    got = {
        (r["conzonename"], r["hour_time"]): (
            r["hour_volume"], r["n_rows"], r["zone_volume"], r["ranking1"], r["ranking2"], r["peak_share"]
        )
        for r in zone_peak_hour_of(spark.createDataFrame(rows, columns)).collect()
    }
    assert got == {
        ("A IC", 7): (40, 2, 100, 1, 1, 0.4),
        ("A IC", 18): (40, 2, 100, 1, 2, 0.4),
        ("B IC", 1): (0, 1, 0, 1, 1, None),
    }


def test_directional_split_shares_the_two_directions(spark):
    columns = "routeNo string, updownTypeCode string, trafficAmout bigint, dt string, hh string"
    rows = [
        ("0010", "S", 30, "20260302", "08"), ("0010", "E", 10, "20260302", "08"),
        # The next day's same hour pools; a null volume adds a row only.
        ("0010", "S", 30, "20260303", "08"), ("0010", "E", None, "20260303", "08"),
        # One direction alone: the whole share, or none of it.
        ("0010", "E", 25, "20260302", "09"), ("0020", "S", 5, "20260302", "08"),
        # No volume at all leaves the share null.
        ("0020", "S", 0, "20260302", "10"), ("0020", "E", None, "20260302", "11"),
        # Unknown direction and missing route code are left out.
        ("0010", "X", 99, "20260302", "08"), ("0010", None, 99, "20260302", "08"), (None, "S", 99, "20260302", "08"),
    ]
    got = {
        (r["routeno"], r["hour_time"]): (r["n_rows"], r["volume_s"], r["volume_e"], r["share_s"])
        for r in route_directional_split_of(spark.createDataFrame(rows, columns)).collect()
    }
    assert got == {
        ("0010", 8): (4, 60, 10, 60 / 70),
        ("0010", 9): (1, None, 25, 0.0),
        ("0020", 8): (1, 5, None, 1.0),
        ("0020", 10): (1, 0, None, None),
        ("0020", 11): (1, None, None, None),
    }

def _body(code, readings):
    return json.dumps({"code": code, "message": "", "count": len(readings), "list": readings})


def _reading(route, date, hour):
    return {"routeNo": route, "stdDate": date, "stdHour": hour, "conzoneName": "A IC", "speed": "80"}


def test_stale_readings_compare_with_the_poll_slot(spark):
    # Made-up poll responses: one landed twice, one failed, one cut off.
    first = _body("SUCCESS", [_reading("0010", "20260302", "1405"), _reading("0010", "20260302", "1400"),
                              _reading("0010", "20260302", "1350"), _reading("0020", "20260302", "1410"),
                              _reading("0020", "20260302", "2400"), _reading("0020", "20260302", "")])
    polls = [
        (1, datetime(2026, 3, 2, 14, 9, 59), first),
        (1, datetime(2026, 3, 2, 14, 9, 59), first),
        (2, datetime(2026, 3, 2, 14, 10, 0), _body("ERROR", [_reading("0010", "20260302", "1400")])),
        (3, datetime(2026, 3, 2, 14, 10, 0), first[:40]),
        (4, datetime(2026, 3, 2, 14, 10, 1), _body("SUCCESS", [_reading("0010", "20260302", "1410")])),
    ]
    df = spark.createDataFrame(polls, "poll_id bigint, polled_at timestamp, body string")
    got = {
        r["routeNo"]: (r["n_readings"], r["n_current"], r["n_stale"], r["n_ahead"], r["n_unreadable"],
                       r["max_lag_minutes"], r["stale_share"])
        for r in stale_camera_readings_of(df).collect()
    }
    # Poll 1 answers for 14:05, poll 4 for 14:10.
    assert got == {
        "0010": (4, 2, 2, 0, 0, 15, 0.5),
        "0020": (3, 0, 0, 1, 2, None, 0.0),
    }


def test_feed_gaps_skip_copies_and_regular_slots(spark):
    t = datetime(2026, 3, 2, 23, 50)
    minutes = [0, 0, 0, 5, 20, 25, 31]  # copies of 23:50; 23:55 -> 00:10 misses two slots; 00:15 -> 00:21
    rows = [("A IC", t + timedelta(minutes=m)) for m in minutes]
    rows += [("B IC", t), (None, t), ("A IC", None)]
    got = sorted(
        (r["conzoneName"], r["gap_start"], r["gap_end"], r["gap_minutes"], r["missing_slots"])
        for r in feed_gaps_of(spark.createDataFrame(rows, "conzoneName string, event_ts timestamp")).collect()
    )
    assert got == [
        ("A IC", datetime(2026, 3, 2, 23, 55), datetime(2026, 3, 3, 0, 10), 15, 2),
        ("A IC", datetime(2026, 3, 3, 0, 15), datetime(2026, 3, 3, 0, 21), 6, 1),
    ]


def test_congestion_episodes_break_on_free_flow_and_missing_slots(spark):
    t = datetime(2026, 3, 2, 8, 0)
    graded = [
        (0, "1"), (5, "2"), (10, "1"), (10, "3"),  # 08:10 takes its worst grade, 3
        (15, "2"),
        (25, "2"),  # 08:20 is missing: a new episode
        (30, "1"),
        (35, "3"), (40, None), (45, "x"),  # unknown grades end an episode
        (50, "2"),
    ]
    rows = [("A IC", t + timedelta(minutes=m), g) for m, g in graded] + [("B IC", t, "3"), (None, t, "3")]
    df = spark.createDataFrame(rows, "conzoneName string, event_ts timestamp, grade string")
    got = sorted(
        (r["conzoneName"], r["episode_start"].strftime("%H%M"), r["episode_end"].strftime("%H%M"),
         r["n_minutes"], r["n_congested"], r["span_minutes"])
        for r in congestion_episodes_of(df).collect()
    )
    assert got == [
        ("A IC", "0805", "0815", 3, 1, 10),
        ("A IC", "0825", "0825", 1, 0, 0),
        ("A IC", "0835", "0835", 1, 1, 0),
        ("A IC", "0850", "0850", 1, 0, 0),
        ("B IC", "0800", "0800", 1, 1, 0),
    ]
