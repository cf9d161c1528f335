"""Lookup pages over the running service: requests answered while polls keep coming in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.text import name_tokens, token_text
from roadpulse.functions.times import LOOKBACK_MINUTES, date_key, hour_key, lookback_minutes
from roadpulse.operators.asof import names_by_run, zone_names
from roadpulse.sources import store
from roadpulse.streaming import jobs
from roadpulse.streaming.service import TrafficService

STATUS = ["poll_id", "conzoneName", "event_ts", "routeNo", "speed", "timeAvg", "trafficAmout", "shareRatio"]
REQUEST = "request_id bigint, req_ts timestamp, route_label string, phrase string"
ANSWER = (
    "request_id bigint, route_zones array<string>, poll_id bigint, conzoneName string, event_ts timestamp, routeNo string, "
    "speed bigint, timeAvg bigint, trafficAmout bigint, shareRatio bigint, same_route_zones array<string>"
)

#: Stands for the step that answers what still waits when no more polls come.
_REST = -1


def route_lists(questions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``routeNo, req_ts, zones``: the route's zones at the newest minute that had any by then.

    ``questions`` are distinct ``routeNo, req_ts``; one without such a minute has no row.
    """
    named = snapshots.where(F.col("routeNo").isNotNull() & F.col("conzoneName").isNotNull())
    first = named.groupBy("routeNo", "event_ts", "conzoneName").agg(F.min("polled_at").alias("seen"))
    minutes = first.groupBy("routeNo", "event_ts").agg(F.min("seen").alias("since"), F.array_sort(F.collect_list(F.struct("conzoneName", "seen"))).alias("zones"))
    asked = questions.select("routeNo", "req_ts", F.explode(lookback_minutes(F.col("req_ts"))).alias("event_ts"))
    newest = asked.join(minutes.select("routeNo", "event_ts", "since"), ["routeNo", "event_ts"]).where("since <= req_ts")
    newest = newest.groupBy("routeNo", "req_ts").agg(F.max("event_ts").alias("event_ts"))

    def by_then(zone: Column) -> Column:
        return zone["seen"] <= F.col("req_ts")

    listed = newest.join(minutes, ["routeNo", "event_ts"])
    return listed.select("routeNo", "req_ts", F.filter("zones", by_then)["conzoneName"].alias("zones"))


def first_choices(asked: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``run, event_ts, polled_at, choice``: which snapshot comes first for a phrase's minute, from which poll on.

    ``choice`` changes only when a poll brings a better one, so a phrase that
    very many zones match has few rows for a minute.
    """
    matching = snapshots.join(names_by_run(asked, zone_names(snapshots)), "conzoneName")
    choice = F.struct("n_tokens", "conzoneName", "poll_id", *[c for c in STATUS if c not in ("conzoneName", "poll_id", "event_ts")])
    by_poll = matching.groupBy("run", "event_ts", "polled_at").agg(F.min(choice).alias("choice"))
    earlier = Window.partitionBy("run", "event_ts").orderBy("polled_at").rowsBetween(Window.unboundedPreceding, -1)
    return by_poll.withColumn("best", F.min("choice").over(earlier)).where("best IS NULL OR choice < best").drop("best")


def answers(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each request's route list and zone status, from what had been polled by ``req_ts``.

    Only snapshots of the request's minute and the ten before count. The status
    is that of the newest minute with a zone that the phrase matches; there the
    name with the fewest words wins, then the first name, then the first poll.
    Its route's list comes with it. Lists without zones are empty.
    """
    requests = requests.withColumn("run", token_text(name_tokens(F.col("phrase"))))
    asked = requests.where("run != ''").select("run", "req_ts").distinct()
    seen = asked.withColumn("event_ts", F.explode(lookback_minutes(F.col("req_ts")))).join(first_choices(asked, snapshots), ["run", "event_ts"])
    order = F.struct(-F.unix_micros("event_ts"), "choice")
    status = seen.where("polled_at <= req_ts").groupBy("run", "req_ts").agg(F.min_by(F.struct("event_ts", "choice"), order).alias("s"))
    status = status.select("run", "req_ts", "s.event_ts", *[f"s.choice.{c}" for c in STATUS if c != "event_ts"])
    found = requests.withColumn("code", F.substring("route_label", 1, 4)).join(status, ["run", "req_ts"], "left")
    routes = found.select(F.explode(F.array("code", "routeNo")).alias("routeNo"), "req_ts").where("routeNo IS NOT NULL").distinct()
    lists = route_lists(routes, snapshots)
    for route, name in (("code", "route_zones"), ("routeNo", "same_route_zones")):
        found = found.join(lists.select(F.col("routeNo").alias(route), "req_ts", F.col("zones").alias(name)), [route, "req_ts"], "left")
        found = found.withColumn(name, F.coalesce(name, F.array().cast("array<string>")))
    return found.select("request_id", "route_zones", *STATUS, "same_route_zones")


@dataclass
class LookupPages:
    """Requests and answers of the pages, under ``root``, over a running ``service``.

    A request is answered as soon as the service has taken in a later poll, so
    that everything it may see is there; until then it waits. Each micro-batch
    writes its answers and the requests still waiting under its own number, so
    one repeated after a crash replaces them.
    """

    service: TrafficService
    root: str

    def start(self, requests: DataFrame, trigger_once: bool = True) -> StreamingQuery:
        """Answer the stream ``requests``: what has come in, or on until stopped."""
        return jobs.run_stream(requests.writeStream.foreachBatch(self.step).option("checkpointLocation", f"{self.root}/checkpoint"), trigger_once)

    def step(self, requests: DataFrame, batch_id: int) -> None:
        """Answer what can be answered of new and waiting requests."""
        spark, now = requests.sparkSession, self.service.now(requests.sparkSession)
        both = requests.unionByName(self._waiting(spark, batch_id - 1))
        ready = F.coalesce(F.col("req_ts") < F.lit(now), F.lit(False))
        both.where(~ready).write.mode("overwrite").parquet(f"{self.root}/waiting/turn={batch_id % 2}")
        self._answer(both.where(ready), batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Answer all waiting requests from what is there: no more polls will come."""
        waiting = self._waiting(spark, 0).unionByName(self._waiting(spark, 1)).distinct()
        answered = store.read_or_empty(spark, f"{self.root}/answers", f"{ANSWER}, step int").where(F.col("step") != _REST)
        self._answer(waiting.join(answered, "request_id", "left_anti"), _REST)

    def answers(self, spark: SparkSession) -> DataFrame:
        """All answers given so far."""
        return store.read_or_empty(spark, f"{self.root}/answers", ANSWER).drop("step")

    def _waiting(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return store.read_or_empty(spark, f"{self.root}/waiting/turn={batch_id % 2}", REQUEST)

    def _answer(self, requests: DataFrame, step: int) -> None:
        spark = requests.sparkSession
        # Only hours that the requests may see are read: at most two for each of their hours.
        earliest = F.date_trunc("minute", "req_ts") - F.expr(f"INTERVAL {LOOKBACK_MINUTES} MINUTES")
        hours = requests.select(F.explode(F.array("req_ts", earliest)).alias("t")).select(date_key(F.col("t")).alias("dt"), hour_key(F.col("t")).alias("hh"))
        wanted = [(r["dt"], r["hh"]) for r in hours.distinct().collect()]
        snapshots = self.service.snapshots(spark).where(store.hour_filter(wanted))
        answers(requests, snapshots).write.mode("overwrite").parquet(f"{self.root}/answers/step={step}")
