"""The whole feed run continuously: polls in, lookups and hourly batches out.

Every micro-batch of landed polls is ingested (archive, messages, audit) and
its snapshots enter the speed view. Then every hour in the view that is over is
written to the batch table and export, entered in the ledger and the reports,
and only then evicted. Late snapshots take the same way: they enter the view,
so their hour is written anew. Each step replaces what it wrote before, so a
micro-batch repeated after a crash changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.measures import batch_int
from roadpulse.functions.times import event_time
from roadpulse.operators.merge import ZONE_KEYS
from roadpulse.plans.batch import BatchStore, batch_rows
from roadpulse.plans.ingest import ingest_archive_schema, run_ingest
from roadpulse.plans.upkeep import ReportStore
from roadpulse.session import working_copies
from roadpulse.sources import store
from roadpulse.sources.schemas import FEED_FIELDS, HOUR_COLUMNS, MEASURES
from roadpulse.streaming import jobs

#: Bits of ``msg_offset`` that hold a snapshot's place within its poll.
_PLACE_BITS = 20
#: What both layers keep of a snapshot's poll.
_POLL_COLUMNS = ["poll_id", "polled_at"]


@dataclass
class TrafficService:
    """The service's stores: everything under ``root``, and the view as a managed table.

    A service that goes on in a new session needs a catalog that outlives it.
    """

    root: str
    view: str
    batch: BatchStore
    lookback_minutes: int = 10

    @classmethod
    def at(cls, spark: SparkSession, root: str, name: str = "traffic") -> TrafficService:
        view = f"{name}_speed_view"
        poll = "poll_id bigint, polled_at timestamp"
        jobs.create_view_table(spark, view, poll)
        return cls(root, view, BatchStore.at(spark, f"{root}/batch", f"{name}_batch", poll))

    def start(self, polls: DataFrame, trigger_once: bool = True) -> StreamingQuery:
        """Run over the stream ``polls``: what has landed, or on until stopped."""
        writer = polls.writeStream.foreachBatch(self.step).option("checkpointLocation", f"{self.root}/checkpoint")
        return jobs.run_stream(writer, trigger_once)

    def step(self, polls: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch, then move the hours that are over to the batch layer.

        What a step reads doesn't grow with the number of earlier ones: its own
        ingest run, the hours still in the view and the stored hours it rewrites.
        """
        spark, run = polls.sparkSession, f"live-{batch_id}"
        paths = run_ingest(polls, f"{self.root}/ingest", run)
        ingested = store.read_or_empty(spark, f"{paths['archive']}/run={run}", ingest_archive_schema(), "json").where(F.col("dt").isNotNull())
        fresh = ingested.join(polls.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at")), "poll_id").withColumns(
            {
                "msg_offset": F.shiftleft("poll_id", _PLACE_BITS) + F.col("first_pos"),
                "arrived_at": F.current_timestamp(),
                "batch_id": F.lit(batch_id).cast("long"),
                **{m: F.col(m).cast("string") for m in MEASURES},
            }
        )
        fresh.select(*spark.table(self.view).columns).write.insertInto(self.view, overwrite=True)

        end = F.to_timestamp(F.concat("dt", "hh"), "yyyyMMddHH") + F.expr(f"INTERVAL {60 + self.lookback_minutes} MINUTES")
        present = jobs.view_partitions(spark, self.view).select(*HOUR_COLUMNS).distinct()
        over = [(r["dt"], r["hh"]) for r in present.where(end <= F.lit(self.advance(polls, batch_id))).collect()]
        if over:
            # Late snapshots join those their hour was stored with; a poll that landed again counts once.
            columns = [*FEED_FIELDS, *_POLL_COLUMNS, *HOUR_COLUMNS]
            live, stored = (rows.where(store.hour_filter(over)).select(*columns) for rows in (spark.table(self.view), self.batch.read(spark)))
            texts = stored.withColumns({m: F.col(m).cast("string") for m in MEASURES})
            with working_copies(spark):
                self.batch.commit(batch_rows(live.unionByName(texts).dropDuplicates(ZONE_KEYS), keep=_POLL_COLUMNS))
            self.reports.replace_hours(self.batch.read(spark).where(store.hour_filter(over)), over)
            self.reports.refresh(spark, datetime.now(timezone.utc))
            jobs.drop_hours(self.view, spark.createDataFrame(over, "dt string, hh string"))

    def advance(self, polls: DataFrame, batch_id: int) -> datetime | None:
        """The latest poll time up to this micro-batch, kept in two places that take turns."""
        spark, path = polls.sparkSession, f"{self.root}/clock"
        before = self.now(spark)
        now = polls.agg(F.max("polled_at").alias("polled_at")).select(F.greatest("polled_at", F.lit(before)).alias("polled_at"))
        now.coalesce(1).write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")
        return self.now(spark)

    def now(self, spark: SparkSession) -> datetime | None:
        """The latest poll time taken in."""
        return store.read_or_empty(spark, f"{self.root}/clock", "polled_at timestamp").agg(F.max("polled_at")).first()[0]

    @property
    def reports(self) -> ReportStore:
        """The reports over all hours stored so far."""
        return ReportStore(f"{self.root}/reports")

    def snapshots(self, spark: SparkSession) -> DataFrame:
        """Every snapshot with the ``layer`` that holds it, ``batch`` or ``speed``."""
        stored = self.batch.read(spark).withColumn("event_ts", event_time(F.col("stdDate"), F.col("stdHour")))
        live = spark.table(self.view).dropDuplicates(ZONE_KEYS)
        live = live.withColumns({m: batch_int(m).cast("long") for m in MEASURES})
        columns = [*_POLL_COLUMNS, *FEED_FIELDS, "event_ts", *HOUR_COLUMNS]
        layers = [rows.select(*columns, F.lit(layer).alias("layer")) for rows, layer in ((stored, "batch"), (live, "speed"))]
        return layers[0].unionByName(layers[1])
