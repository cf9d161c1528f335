"""A status board that forgets: the zones now reporting, and since when without a break.

The state has one row per zone and stay, a stretch of snapshots without a gap
longer than ten minutes. Each micro-batch is reduced to stays of its own and
put together with the stored ones; stays that touch become one. Time is the
feed's own: as it passes, silent zones leave the board, and a stay that no
message can prolong any more is forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.sources import feed, store
from roadpulse.streaming import jobs

#: Minutes without a snapshot after which a zone leaves, and that a message may take to arrive.
SILENCE, DELAY = 10, 10
_NEWEST = ["event_ts", "msg_offset", "routeNo", "speed", "timeAvg", "trafficAmout", "shareRatio"]
_SCHEMA = (
    "conzoneName string, since timestamp, until timestamp, n_snapshots bigint, arrived_at timestamp, newest struct<event_ts:timestamp,"
    "msg_offset:bigint,routeNo:string,speed:string,timeAvg:string,trafficAmout:string,shareRatio:string>, batch_id bigint"
)


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {n} MINUTES")


def joined_stays(stays: DataFrame) -> DataFrame:
    """``stays`` with those of a zone that lie at most ``SILENCE`` minutes apart put together."""
    in_order = Window.partitionBy("conzoneName").orderBy("since", "until")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("since") > reached + _minutes(SILENCE), F.lit(True))
    numbered = stays.withColumn("starts", starts.cast("int")).withColumn("stay", F.sum("starts").over(in_order))
    return numbered.groupBy("conzoneName", "stay").agg(
        F.min("since").alias("since"), F.max("until").alias("until"), F.sum("n_snapshots").alias("n_snapshots"),
        F.max("arrived_at").alias("arrived_at"), F.max("newest").alias("newest"),
    ).drop("stay")


def board_step(messages: DataFrame, batch_id: int, root: str) -> None:
    """Take one micro-batch of messages into the stays stored under ``root``.

    Two folders take turns, so a micro-batch repeated after a crash starts from
    the same state.
    """
    spark = messages.sparkSession
    snaps = feed.snapshots_from_messages(messages).where(F.col("conzoneName").isNotNull() & (F.col("arrived_at") <= F.col("event_ts") + _minutes(DELAY)))
    moments = snaps.groupBy("conzoneName", F.col("event_ts").alias("since")).agg(
        F.first("event_ts").alias("until"), F.count(F.lit(1)).alias("n_snapshots"), F.max("arrived_at").alias("arrived_at"), F.max(F.struct(*_NEWEST)).alias("newest")
    )
    before = store.read_or_empty(spark, f"{root}/turn={(batch_id + 1) % 2}", _SCHEMA).drop("batch_id")
    stays = joined_stays(moments.unionByName(before))
    # Messages still to come arrive after the last one, so they are at most DELAY older than it.
    last = stays.agg(F.max("arrived_at").alias("clock"))
    kept = stays.join(F.broadcast(last)).where(F.col("until") >= F.col("clock") - _minutes(SILENCE + DELAY)).drop("clock")
    kept.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{root}/turn={batch_id % 2}")


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The zones on the board now, each with its newest snapshot and the start of its stay."""
    stays = store.read_or_empty(spark, root, _SCHEMA)
    now = stays.agg(F.max("batch_id").alias("batch_id"), F.max("until").alias("clock"))
    current = stays.join(F.broadcast(now), "batch_id").where(F.col("until") >= F.col("clock") - _minutes(SILENCE))
    newest = current.groupBy("conzoneName").agg(F.max(F.struct("until", "since", "n_snapshots", "newest")).alias("s"))
    return newest.select("conzoneName", "s.since", "s.n_snapshots", "s.newest.*")


def live_board(messages: DataFrame, root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep the board under ``root`` from the message stream."""
    writer = messages.writeStream.foreachBatch(lambda batch, batch_id: board_step(batch, batch_id, root))
    return jobs.run_stream(writer.option("checkpointLocation", checkpoint), trigger_once)
