"""Run the feed's jobs against lasting stores.

    python -m roadpulse.service live --tables /data/landing --store /data/store
    python -m roadpulse.service catch-up --tables /data/landing --store /data/store
    python -m roadpulse.service ask --store /data/store --route "0010. 경부선" --zone 솔빛IC
    python -m roadpulse.service reports --store /data/store

``live`` follows the landed polls every 5 minutes until it is stopped, or with
``--once`` takes in what has landed and ends. ``catch-up`` batches each hour of
the landed messages that the store's ledger lacks; run it hourly. ``ask`` prints
the zones of a route and the newest status of a zone, at ``--at`` or at the last
poll, from whichever layer holds it. ``reports`` prints the reports as the last
stored hour left them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.plans import handoff
from roadpulse.plans.batch import BatchStore, snapshots
from roadpulse.session import build_session
from roadpulse.sources.schemas import REQUESTS_SCHEMA
from roadpulse.streaming import jobs
from roadpulse.streaming.pages import answers
from roadpulse.streaming.service import TrafficService


def answer(spark: SparkSession, service: TrafficService, route: str | None, zone: str | None, at: str | None = None) -> DataFrame:
    """The answer to one question, as of the clock time ``at`` or of the service's last poll."""
    when = F.lit(at).cast("timestamp") if at else F.lit(service.now(spark))
    question = spark.range(1).select(F.lit(0).cast("long").alias("request_id"), when.alias("req_ts"), F.lit(route).alias("route_label"), F.lit(zone).alias("phrase"))
    return answers(question.to(REQUESTS_SCHEMA), service.snapshots(spark)).drop("request_id")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m roadpulse.service", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["live", "catch-up", "ask", "reports"])
    parser.add_argument("--tables", help="live, catch-up: folder the polls and messages land in")
    parser.add_argument("--store", required=True, help="folder of the lasting stores, shared by the cluster")
    parser.add_argument("--name", default="traffic", help="prefix of the stores' table names")
    parser.add_argument("--once", action="store_true", help="live: end when everything landed is taken in")
    parser.add_argument("--route", help="ask: a route as the buttons show it, or its code")
    parser.add_argument("--zone", help="ask: a zone name or a part of one")
    parser.add_argument("--at", help="ask: a clock time such as 2026-03-02 10:05")
    parser.add_argument("--master", help="Spark master; taken from spark-submit when left out")
    args = parser.parse_args(argv)

    if args.job in ("live", "catch-up") and not args.tables:
        parser.error(f"{args.job} needs --tables")

    spark = build_session(args.master)
    if args.job == "catch-up":
        handoff.catch_up(snapshots(spark, args.tables), BatchStore.at(spark, args.store, f"{args.name}_hours"))
        return
    service = TrafficService.at(spark, args.store, args.name)
    if args.job == "ask":
        answer(spark, service, args.route, args.zone, args.at).show(truncate=False, vertical=True)
    elif args.job == "reports":
        service.reports.newest(spark).orderBy("report", "position", "name").show(1000, truncate=False)
    else:
        service.start(jobs.poll_stream(spark, args.tables), args.once).awaitTermination()


if __name__ == "__main__":
    main()
