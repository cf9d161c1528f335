"""As-of lookups on hand-made snapshots, and against a brute-force search."""

from __future__ import annotations

from datetime import datetime, timedelta

from conftest import data_dir
from pyspark.sql import functions as F

from roadpulse.operators import asof
from roadpulse.plans.batch import snapshots
from roadpulse.sources.tables import lookup_requests

SNAP_SCHEMA = ("msg_offset bigint, routeNo string, conzoneName string, event_ts timestamp, stdHour string, "
               "speed string, timeAvg string, trafficAmout string, shareRatio string")


def snaps(spark, rows):
    full = [(i, r[0], r[1], r[2], r[2].strftime("%H%M"), "80", "10", "5", "1") for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SNAP_SCHEMA)


def route_reqs(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, req_ts timestamp, code string")


def test_lookback_edges(spark):
    s = snaps(spark, [("0010", "X", datetime(2026, 3, 2, 14, 20))])
    reqs = route_reqs(spark, [
        (1, datetime(2026, 3, 2, 14, 19, 59), "0010"),
        (2, datetime(2026, 3, 2, 14, 30, 59), "0010"),
        (3, datetime(2026, 3, 2, 14, 31, 0), "0010"),
    ])
    assert sorted(r["request_id"] for r in asof.zones_on_route(reqs, s).collect()) == [2]


def test_newest_minute_is_a_whole_snapshot(spark):
    s = snaps(spark, [
        ("0010", "X", datetime(2026, 3, 2, 14, 20)),
        ("0010", "Y", datetime(2026, 3, 2, 14, 20)),
        ("0010", "X", datetime(2026, 3, 2, 14, 25)),
    ])
    reqs = route_reqs(spark, [(1, datetime(2026, 3, 2, 14, 26), "0010")])
    assert [r["conzoneName"] for r in asof.zones_on_route(reqs, s).collect()] == ["X"]

    phrases = spark.createDataFrame([(1, datetime(2026, 3, 2, 14, 26), "y")], "request_id bigint, req_ts timestamp, phrase string")
    status = asof.zone_status(phrases, s).collect()
    assert [(r["conzoneName"], r["event_ts"]) for r in status] == [("Y", datetime(2026, 3, 2, 14, 20))]
    siblings = asof.zones_on_route(asof.zone_status(phrases, s).select("request_id", "req_ts", F.col("routeNo").alias("code")), s)
    assert [r["conzoneName"] for r in siblings.collect()] == ["X"]


def test_padded_minutes_and_midnight(spark):
    s = snaps(spark, [("0010", "X", datetime(2026, 3, 2, 9, 5)), ("0010", "Z", datetime(2026, 3, 2, 23, 55))])
    reqs = route_reqs(spark, [
        (1, datetime(2026, 3, 2, 9, 7), "0010"),
        (2, datetime(2026, 3, 3, 0, 3), "0010"),
        (3, datetime(2026, 3, 4, 0, 3), "0010"),
    ])
    got = sorted((r["request_id"], r["conzoneName"]) for r in asof.zones_on_route(reqs, s).collect())
    assert got == [(1, "X"), (2, "Z")]


def test_zone_list_cap(spark):
    t = datetime(2026, 3, 2, 14, 20)
    s = snaps(spark, [("0010", f"Z{i:03d}", t) for i in range(7)])
    reqs = route_reqs(spark, [(1, t, "0010")])
    assert asof.zones_on_route(reqs, s, cap=5).count() == 5
    assert asof.zones_on_route(reqs, s).count() == 7


def test_redelivered_snapshot_listed_once(spark):
    t = datetime(2026, 3, 2, 14, 20)
    s = snaps(spark, [("0010", "X", t), ("0010", "X", t)])
    assert asof.zones_on_route(route_reqs(spark, [(1, t, "0010")]), s).count() == 1


def test_hot_zone_minute_picks_its_first_copy(spark):
    # One zone and minute redelivered many times, with offsets out of order,
    # and an older minute and a longer name that must not win.
    t = datetime(2026, 3, 2, 14, 20)
    offsets = [907, 15, 388, 41, 15_000, 16, 500]
    rows = [(o, "0010", "A IC", t, "1420", str(60 + i), "10", "5", "1") for i, o in enumerate(offsets)]
    rows += [(3, "0010", "A IC", t - timedelta(minutes=4), "1416", "99", "10", "5", "1"),
             (7, "0010", "A IC B IC", t, "1420", "98", "10", "5", "1")]
    s = spark.createDataFrame(rows, SNAP_SCHEMA)
    phrases = spark.createDataFrame(
        [(r, t + timedelta(minutes=r), "a ic") for r in range(6)], "request_id bigint, req_ts timestamp, phrase string"
    )
    got = sorted((r["request_id"], r["msg_offset"], r["conzoneName"], r["speed"]) for r in asof.zone_status(phrases, s).collect())
    # Brute force: every request within 10 minutes of t sees t as its newest
    # minute; of the names there the shorter wins, then the smallest offset.
    assert got == [(r, 15, "A IC", "61") for r in range(6)]
    firsts = asof.first_snapshot_per_zone_minute(s).collect()
    assert sorted((r["conzoneName"], r["event_ts"], r["msg_offset"]) for r in firsts) == [
        ("A IC", t - timedelta(minutes=4), 3), ("A IC", t, 15), ("A IC B IC", t, 7)
    ]


def test_zones_on_route_equals_brute_force(spark):
    tables = data_dir("sf0.001")
    s = snapshots(spark, tables)
    reqs = lookup_requests(spark, tables).where(F.col("route_label").isNotNull()).select(
        "request_id", "req_ts", F.substring("route_label", 1, 4).alias("code")
    )
    got = {(r["request_id"], r["conzoneName"], r["event_ts"]) for r in asof.zones_on_route(reqs, s).collect()}

    snap_rows = [(r["routeNo"], r["event_ts"], r["conzoneName"]) for r in s.select("routeNo", "event_ts", "conzoneName").collect()]
    want = set()
    for r in reqs.collect():
        top = r["req_ts"].replace(second=0, microsecond=0)
        window = [top - timedelta(minutes=k) for k in range(11)]
        minutes = [m for m in window if any(x[0] == r["code"] and x[1] == m for x in snap_rows)]
        if minutes:
            m = max(minutes)
            want |= {(r["request_id"], x[2], m) for x in snap_rows if x[0] == r["code"] and x[1] == m and x[2] is not None}
    assert got == want


def test_freshness_per_zone(spark):
    from roadpulse.plans.lookups import freshness_of

    t = datetime(2026, 3, 2, 14, 20)
    rows = [
        # X: two snapshots of the same minute; the greater offset is the newest.
        (1, "X", t, t + timedelta(minutes=1)),
        (2, "X", t, t + timedelta(minutes=10)),
        # X: an older minute that arrived 25 minutes late.
        (3, "X", t - timedelta(minutes=5), t + timedelta(minutes=20)),
        # Y: exactly on the lookback edge, which still counts as in time.
        (4, "Y", t, t + timedelta(minutes=10)),
        # A snapshot without a zone name belongs to no zone.
        (5, None, t, t + timedelta(hours=2)),
    ]
    df = spark.createDataFrame(rows, "msg_offset bigint, conzoneName string, event_ts timestamp, arrived_at timestamp")
    got = {r["conzoneName"]: r.asDict() for r in freshness_of(df).collect()}
    assert set(got) == {"X", "Y"}
    assert got["X"]["n_snapshots"] == 3
    assert got["X"]["newest_arrived_at"] == t + timedelta(minutes=10)
    assert got["X"]["newest_lag_minutes"] == 10.0
    assert got["X"]["max_lag_minutes"] == 25.0
    assert got["X"]["n_beyond_lookback"] == 1
    assert got["Y"]["n_beyond_lookback"] == 0


def test_a_question_asked_often_is_answered_for_each_request(spark):
    s = snaps(spark, [("0010", "X", datetime(2026, 3, 2, 14, 20)), ("0010", "Y", datetime(2026, 3, 2, 14, 25))])
    at = datetime(2026, 3, 2, 14, 26)
    asked = [(i, at + timedelta(seconds=i), "x") for i in range(50)] + [(50, at, None), (51, at, "z"), (52, at, "y"), (53, None, "x")]
    status = asof.zone_status(spark.createDataFrame(asked, "request_id bigint, req_ts timestamp, phrase string"), s).collect()
    assert sorted((r["request_id"], r["req_ts"], r["conzoneName"]) for r in status) == [(i, at + timedelta(seconds=i), "X") for i in range(50)] + [(52, at, "Y")]
