"""Lookups make rows in proportion to snapshots and requests, however many zones share a word or a route."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from plan_rows import most_rows, shuffled_bytes, steps
from roadpulse.operators import asof
from roadpulse.operators.relevance import relevance_ranked_status
from roadpulse.operators.spelling import closest_names
from roadpulse.plans.lookups import CARD_FIELDS, status_card_of, zone_status_of
from roadpulse.streaming.pages import answers

T = datetime(2026, 3, 2, 14, 0)
ZONES, MINUTES = 150, 20
SNAPSHOT = (
    "msg_offset bigint, routeNo string, conzoneName string, event_ts timestamp, stdHour string, speed string, "
    "timeAvg string, trafficAmout string, shareRatio string"
)


def hub(spark):
    """Made-up zones that all start at one interchange, each reporting every minute."""
    rows = [(m * ZONES + z, "0010", f"Hub IC-Z{z} IC", T + timedelta(minutes=m), "1400", str(z), "10", "5", "1") for m in range(MINUTES) for z in range(ZONES)]
    return spark.createDataFrame(rows, SNAPSHOT)


def asked(spark):
    """The common word asked for in every minute, spelt in several ways."""
    rows = [(10 * m + k, T + timedelta(minutes=m), "hub" + " " * k) for m in range(MINUTES) for k in range(10)]
    return spark.createDataFrame(rows, "request_id bigint, req_ts timestamp, phrase string")


def test_status_of_a_word_that_all_zones_share(spark):
    status = asof.zone_status(asked(spark), hub(spark))
    assert most_rows(status) <= 2 * ZONES * MINUTES
    got = {r["request_id"]: (r["event_ts"], r["conzoneName"]) for r in status.collect()}
    assert got == {10 * m + k: (T + timedelta(minutes=m), "Hub IC-Z0 IC") for m in range(MINUTES) for k in range(10)}


def asked_by_end(spark):
    """Each zone asked for once in the last minute by each of three parts of its name."""
    phrases = [p for z in range(ZONES) for p in (f"z{z}", f"ic z{z}", f"z{z} ic")]
    return spark.createDataFrame([(i, T + timedelta(minutes=MINUTES - 1), p) for i, p in enumerate(phrases)], "request_id bigint, req_ts timestamp, phrase string")


def test_status_fields_are_shuffled_for_snapshots_and_answers_only(spark):
    # Made-up long texts, which outweigh all else that is shuffled.
    long = hub(spark).withColumn("trafficAmout", F.repeat(F.lit("5"), 4000))
    status = asof.zone_status(asked_by_end(spark), long)
    in_reach, answers = 11 * ZONES, 3 * ZONES
    assert shuffled_bytes(status) < 4000 * (in_reach + 2 * answers)
    assert {(r["request_id"], r["conzoneName"]) for r in status.collect()} == {(3 * z + k, f"Hub IC-Z{z} IC") for z in range(ZONES) for k in range(3)}


def test_questions_are_not_sent_to_every_executor_once_per_minute(spark):
    status = asof.zone_status(asked(spark), hub(spark))
    status.collect()
    sent = [n.metrics().apply("numOutputRows").value() for n in steps(status) if n.getClass().getSimpleName() == "BroadcastExchangeExec"]
    assert 11 * MINUTES not in sent


def test_ranked_status_of_a_word_that_all_zones_share(spark):
    ranked = relevance_ranked_status(asked(spark), hub(spark))
    assert most_rows(ranked) <= 2 * ZONES * MINUTES
    assert {r["request_id"]: r["msg_offset"] for r in ranked.collect()} == {10 * m + k: m * ZONES for m in range(MINUTES) for k in range(10)}


def route_requests(spark, n):
    return spark.range(n).select(F.col("id").alias("request_id"), F.lit(T + timedelta(minutes=5)).alias("req_ts"), F.lit("0010").alias("code"))


def test_a_route_asked_for_often_is_looked_up_once(spark):
    zones = hub(spark).where("speed = '1'")
    listed = asof.zones_on_route(route_requests(spark, 3000), zones)
    assert most_rows(listed) == 3000
    assert {(r["conzoneName"], r["event_ts"]) for r in listed.collect()} == {("Hub IC-Z1 IC", T + timedelta(minutes=5))}


def test_whether_a_route_has_zones_is_told_without_listing_them(spark):
    nameless = hub(spark).where("speed = '1'").select("msg_offset", F.lit("0020").alias("routeNo"), F.lit(None).cast("string").alias("conzoneName"), "event_ts")
    snapshots = hub(spark).select(*nameless.columns).unionAll(nameless)
    requests = route_requests(spark, 500).unionAll(spark.createDataFrame([(900, T, "0020"), (901, T, "0030")], "request_id bigint, req_ts timestamp, code string"))
    found = asof.has_zones_on_route(requests, snapshots)
    assert most_rows(found) <= 2 * ZONES * MINUTES
    assert sorted(r["request_id"] for r in found.collect()) == list(range(500))


def test_status_cards_of_a_word_that_all_zones_share(spark):
    cards = status_card_of(zone_status_of(asked(spark), hub(spark)))
    assert most_rows(cards) <= 2 * ZONES * MINUTES
    assert {r["speedValue"] for r in cards.collect()} == {"0Km/h"}


def test_status_cards_shuffle_only_what_they_show(spark):
    # Made-up long route codes, which no card shows.
    long = hub(spark).withColumn("routeNo", F.repeat(F.lit("5"), 4000))
    cards = status_card_of(zone_status_of(asked_by_end(spark), long, CARD_FIELDS))
    # The route codes alone of the snapshots in reach have more.
    assert shuffled_bytes(cards) < 4000 * 11 * ZONES
    assert sorted(r["speedValue"] for r in cards.collect()) == sorted(f"{z}Km/h" for z in range(ZONES) for _ in range(3))


def test_pages_asked_for_a_word_that_all_zones_share(spark):
    # Made-up polls: two for each minute, and the second brings the zone that comes first.
    seconds = F.make_dt_interval(secs=F.when(F.col("speed").cast("int") % 2 == 0, 30).otherwise(20))
    measures = {m: F.col(m).cast("long") for m in ("speed", "timeAvg", "trafficAmout", "shareRatio")}
    snapshots = hub(spark).withColumn("polled_at", F.col("event_ts") + seconds).withColumn("poll_id", F.col("msg_offset")).withColumns(measures)
    requests = asked(spark).withColumn("req_ts", F.col("req_ts") + F.expr("INTERVAL 40 SECONDS")).withColumn("route_label", F.lit(None).cast("string"))
    pages = answers(requests, snapshots)
    assert most_rows(pages) <= 2 * ZONES * MINUTES
    assert {r["request_id"]: r["poll_id"] for r in pages.collect()} == {10 * m + k: m * ZONES for m in range(MINUTES) for k in range(10)}


def test_texts_are_dealt_over_all_partitions_before_they_are_cut_up(spark):
    names = asof.zone_names(hub(spark))
    found = closest_names(spark.createDataFrame([("hub ic z149 id",)], "phrase string"), names)
    assert [tuple(r) for r in found.collect()] == [("hub ic z149 id", "Hub IC-Z149 IC", 1)]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
