"""Forecast, driving times and poll cadence against hand-worked rows and plain Python."""

from __future__ import annotations

import heapq
from collections import defaultdict
from datetime import datetime

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from roadpulse.operators import network
from roadpulse.plans import outlook
from roadpulse.plans.ingest import cadence_of
from roadpulse.sources import tables


def dijkstra(rows) -> dict[str, float]:
    values = defaultdict(list)
    for name, minutes in rows:
        ends = [e.strip(" ") for e in (name or "").split("-")]
        if len(ends) == 2 and all(ends) and ends[0] != ends[1] and minutes is not None and minutes >= 0:
            values[frozenset(ends)].append(minutes)
    near = defaultdict(dict)
    for pair, found in values.items():
        a, b = pair
        near[a][b] = near[b][a] = sum(found) / len(found)
    if not near:
        return {}
    start = min(near, key=lambda n: (-len(near[n]), n))
    done, queue = {}, [(0.0, start)]
    while queue:
        so_far, node = heapq.heappop(queue)
        if node not in done:
            done[node] = so_far
            for other, minutes in near[node].items():
                heapq.heappush(queue, (so_far + minutes, other))
    return done


def test_quickest_times_take_detours_and_skip_odd_names(spark):
    rows = [
        ("A-B", 10), ("B - A", 20), ("A-C", 2), ("C-D", 3), ("D-B", 4), ("A-E", -1), ("A-F", None), ("G-H", 1),
        ("A-B-C", 1), ("A-", 1), ("A-A", 1), ("A", 1), (None, 1), ("", 1), ("D-I", 0), ("B-J", 1),
    ]
    links = network.road_links(spark.createDataFrame(rows, "conzoneName string, timeAvg long"))
    start = network.best_connected(links)
    assert start == "B"  # A and C have two neighbours, B and D three
    times = {r["interchange"]: r["minutes"] for r in network.quickest_times(links, start).collect()}
    assert times == {"B": 0, "D": 4, "I": 4, "C": 7, "A": 9, "J": 1} == dijkstra(rows)


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_travel_times_equal_a_plain_search(spark, name):
    rows = tables.hourly_batch(spark, data_dir(name)).select("conzoneName", "timeAvg").collect()
    times = {r["interchange"]: r["minutes"] for r in outlook.travel_time_from_hub(spark, data_dir(name)).collect()}
    assert times == pytest.approx(dijkstra(rows))


def test_no_links_give_no_times(spark):
    links = network.road_links(spark.createDataFrame([("A", 1)], "conzoneName string, timeAvg long"))
    assert network.best_connected(links) is None


@pytest.mark.parametrize("name", ["odd", "sf0.01", "sf0.1"])
def test_forecast_beats_the_zone_mean_of_the_day_before(spark, name):
    batch = tables.hourly_batch(spark, data_dir(name))
    past = batch.where("dt = '20260302'")
    means = past.groupBy("conzoneName").agg(F.avg("speed").alias("plain"))
    overall = past.agg(F.avg("speed")).first()[0]
    predicted = outlook.next_day_speed_forecast(spark, data_dir(name))
    assert predicted.where("predicted_speed IS NULL").isEmpty()
    assert predicted.count() == batch.where("dt = '20260303'").count()
    known = F.when(F.col("conzoneName").isNotNull(), F.col("plain"))
    errors = predicted.join(means.withColumnRenamed("conzoneName", "zone"), F.col("conzoneName") == F.col("zone"), "left").agg(
        F.avg(F.abs(F.col("predicted_speed") - F.col("speed"))), F.avg(F.abs(F.coalesce(known, F.lit(overall)) - F.col("speed")))
    )
    ours, plain = errors.first()
    assert ours <= 0.8 * plain


def test_forecast_ignores_the_measures_of_the_predicted_day(spark):
    batch = tables.hourly_batch(spark, data_dir("sf0.001"))
    past, rows = batch.where("dt = '20260302'"), batch.where("dt = '20260303'")
    changed = rows.withColumns({c: F.lit(None).cast("long") for c in ("speed", "timeAvg", "trafficAmout", "shareRatio")})
    a, b = (outlook.predict_speeds(past, r).select("hh", "idx", F.round("predicted_speed", 6)) for r in (rows, changed.drop("grade")))
    assert a.exceptAll(b).isEmpty()
    none = outlook.predict_speeds(past.limit(0), rows).select("predicted_speed").distinct().collect()
    assert [r[0] for r in none] == [0.0]


def test_cadence_counts_slots_and_lists_silent_endpoints(spark):
    def at(text):
        return datetime.fromisoformat(f"2026-03-02 {text}")

    ok, failed = '{"code": "SUCCESS", "list": []}', '{"code": "ERROR"}'
    polls = [
        (1, at("10:00:05"), ok), (1, at("10:00:05"), ok), (2, at("10:04:59"), ok), (3, at("10:05:00"), failed),
        (4, at("10:59:59"), ok), (5, at("12:00:00"), '{"code": "SUCC'), (6, at("12:30:00"), ok),
    ]
    polls = spark.createDataFrame(polls, "poll_id long, polled_at timestamp, body string")
    endpoints = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 7), (5, 8), (99, 9)], "poll_id long, endpoint_id long")
    rows = {(r["endpoint_id"], r["hour"].hour): r for r in cadence_of(polls, endpoints).collect()}
    counts = {k: (r["n_polls"], r["n_success"], r["n_covered"], r["n_missed"]) for k, r in rows.items()}
    silent = (0, 0, 0, 12)
    assert counts == {(7, 10): (4, 3, 2, 10), (7, 12): silent, (8, 10): silent, (8, 12): (1, 0, 0, 12), (9, 10): silent, (9, 12): silent}
    assert [t.minute for t in rows[7, 10]["missed_slots"]] == list(range(5, 55, 5))
