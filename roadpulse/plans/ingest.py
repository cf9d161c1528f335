"""Ingest: landed poll responses to merged, typed zone snapshots.

Each poll response lists one reading per camera. The job keeps successful,
parsable polls (a response landed twice counts once), drops readings that
carry the no-value marker, merges the cameras of each zone name with the
feed's ordered halving fold, types the measures and derives the event time.
The whole job has one shuffle: polls are deduplicated by ``poll_id`` and the
merge groups by ``(poll_id, conzoneName)`` on that same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.measures import is_sentinel
from roadpulse.functions.times import audit_timestamp, date_key, event_time, hour_key, use_wall_clock
from roadpulse.operators import merge
from roadpulse.operators.ranking import top_k_with_ties
from roadpulse.session import run_dir
from roadpulse.sources import feed, tables
from roadpulse.sources.schemas import ATTRIBUTES, MEASURES, READING_SCHEMA, SENTINEL_MEASURES

SNAPSHOT_COLUMNS = [
    "poll_id",
    "conzoneName",
    "first_pos",
    "stdDate",
    "stdHour",
    "routeNo",
    "routeName",
    "updownTypeCode",
    "vdsId",
    "conzoneId",
    "grade",
    *MEASURES,
    "event_ts",
]


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return tables.feed_polls(spark, tables_dir)


def valid_readings(polls: DataFrame) -> DataFrame:
    """Readings of distinct successful polls without sentinel readings."""
    return merge.drop_sentinels(feed.readings_from_polls(polls))


def typed_snapshots(polls: DataFrame) -> DataFrame:
    """The ingest result: one typed snapshot per poll and zone name."""
    merged = merge.merge_cameras(valid_readings(polls))
    typed = merge.type_measures(merged, as_type="int")
    return typed.withColumn("event_ts", event_time(F.col("stdDate"), F.col("stdHour"))).select(*SNAPSHOT_COLUMNS)


def polls_with_outcome(polls: DataFrame) -> DataFrame:
    """Each landing's ``poll_id, polled_at, n_readings``, whether it succeeded (``ok``), and then its ``list``."""
    env = feed.parse_envelopes(polls)
    ok = F.coalesce(F.col("parsed") & (F.col("code") == F.lit(feed.SUCCESS)), F.lit(False))
    return env.select("poll_id", "polled_at", "n_readings", ok.alias("ok"), F.when(ok, F.col("list")).alias("list"))


#: What the audit needs to know of a distinct poll.
_OUTCOME = ["landings", "polled_at", "ok", "n_readings"]


def _landings(polls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct poll: its outcome, and the columns ``keep`` of one of its identical copies."""
    # Bodies are parsed first, so that only what is asked for is shuffled.
    return polls_with_outcome(polls).groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("landings"), *[F.first(c).alias(c) for c in [*_OUTCOME[1:], *(keep or [])]]
    )


def poll_audit_of(polls: DataFrame) -> DataFrame:
    """SUCCESS or ERROR per distinct poll, with its clock label and counts."""
    return _audit_rows(_landings(polls))


def _audit_rows(landings: DataFrame) -> DataFrame:
    return landings.select(
        "poll_id",
        audit_timestamp(F.col("polled_at")).alias("polled_label"),
        F.when(F.col("ok"), F.lit("SUCCESS")).otherwise(F.lit("ERROR")).alias("status"),
        F.when(F.col("ok"), F.col("n_readings")).otherwise(F.lit(0)).cast("int").alias("n_readings"),
        F.col("landings").cast("long"),
    )


# --- queries -------------------------------------------------------------


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status code, reading count and JSON validity of each distinct poll."""
    env = feed.parse_envelopes(_polls(spark, tables_dir))
    return feed.distinct_polls(env.select("poll_id", "polled_at", "code", "n_readings", "parsed"))


def filter_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct polls whose body parsed with code exactly SUCCESS."""
    env = feed.parse_envelopes(_polls(spark, tables_dir))
    return feed.distinct_polls(feed.filter_success(env).select("poll_id", "polled_at", "n_readings"))


def explode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per camera reading of the successful polls, in feed order."""
    return feed.readings_from_polls(_polls(spark, tables_dir))


def drop_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings left after dropping volume, occupancy or speed of ``-1``."""
    return valid_readings(_polls(spark, tables_dir)).select("poll_id", "pos", "conzoneName", *MEASURES)


def merge_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone snapshots merged with the feed's ordered halving fold."""
    merged = merge.merge_cameras(valid_readings(_polls(spark, tables_dir)))
    return merged.select(
        "poll_id", "conzoneName", "first_pos", "n_cameras", "vdsId", "updownTypeCode", *MEASURES
    )


def mean_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone snapshots merged by the plain camera average."""
    merged = merge.mean_cameras(valid_readings(_polls(spark, tables_dir)), attributes=[])
    return merged.select("poll_id", "conzoneName", "first_pos", "n_cameras", *MEASURES)


def rounded_midpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded speed midpoints of consecutive valid cameras of a zone and poll."""
    return merge.rounded_midpoints(valid_readings(_polls(spark, tables_dir)), "speed")


def merge_rule_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Halving fold against plain mean of speed for multi-camera snapshots."""
    both = merge.fold_and_mean(valid_readings(_polls(spark, tables_dir)), "speed").where(F.col("n_cameras") >= 2)
    differs = F.coalesce(
        F.col("fold").isNotNull() & F.col("mean").isNotNull() & (F.col("fold") != F.col("mean")), F.lit(False)
    )
    return both.select(
        "poll_id",
        "conzoneName",
        "n_cameras",
        F.col("fold").alias("fold_speed"),
        F.col("mean").alias("mean_speed"),
        differs.alias("differs"),
    )


def zone_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose cameras came from several routes or zone ids."""
    readings = valid_readings(_polls(spark, tables_dir))
    groups = readings.groupBy("poll_id", "conzoneName").agg(
        F.size(F.collect_set("routeNo")).cast("long").alias("n_routes"),
        F.size(F.collect_set("updownTypeCode")).cast("long").alias("n_directions"),
        F.size(F.collect_set("conzoneId")).cast("long").alias("n_zone_ids"),
    )
    return groups.where((F.col("n_routes") > 1) | (F.col("n_zone_ids") > 1))


def poll_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per poll: status, formatted clock, readings, landings."""
    return poll_audit_of(_polls(spark, tables_dir))


def ingest_step_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings listed, readings kept and zones merged, per successful poll.

    Computed on each poll's reading array in place, without exploding it or
    shuffling readings.
    """
    env = feed.filter_success(feed.parse_envelopes(_polls(spark, tables_dir)))

    def _valid(r):
        cond = F.lit(True)
        for m in SENTINEL_MEASURES:
            cond = cond & ~is_sentinel(r[m])
        return cond

    valid = F.filter(F.coalesce(F.col("list"), F.array()), _valid)
    counts = env.select(
        "poll_id",
        F.col("n_readings").cast("int").alias("n_listed"),
        F.size(valid).cast("int").alias("n_valid"),
        F.size(F.array_distinct(F.transform(valid, lambda r: r["conzoneName"]))).cast("int").alias("n_zones"),
    )
    return feed.distinct_polls(counts)


def _fastest(snapshots: DataFrame) -> DataFrame:
    avgs = snapshots.groupBy(F.col("routeName").alias("routename")).agg(F.avg("speed").alias("avg_speed"))
    return top_k_with_ties(avgs, "avg_speed", "routename")


def fastest_routes_from_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five fastest routes from raw camera polls, fold-merged and typed."""
    return _fastest(typed_snapshots(_polls(spark, tables_dir)))


def fastest_routes_mean_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five fastest routes when cameras are merged by their plain mean."""
    merged = merge.mean_cameras(valid_readings(_polls(spark, tables_dir)), measures=["speed"], attributes=["routeName"])
    return _fastest(merged)


# --- the whole ingest job, with its outputs -------------------------------


def _readings_and_polls(polls: DataFrame) -> DataFrame:
    """The readings of the successful polls, and before them one row for every poll, from one parse of each body.

    A poll's own row (``is_poll``) has position -1, no reading and the poll's ``outcome``.
    """
    landed = _landings(polls, keep=["list"])
    nothing = F.array(F.lit(None).cast(READING_SCHEMA))
    rows = landed.select("poll_id", F.struct(*_OUTCOME).alias("outcome"), F.when(F.col("list").isNull(), nothing).otherwise(F.concat(nothing, "list")).alias("list"))
    is_poll = F.col("pos") == 0
    return feed.explode_readings(rows, ["outcome"]).withColumns(
        {"is_poll": is_poll, "outcome": F.when(is_poll, F.col("outcome")), "pos": F.col("pos") - 1}
    )


def run_ingest(polls: DataFrame, out_root: str, run_id: str) -> dict:
    """Run the ingest job over ``polls`` and write its three outputs.

    ``archive/``: the typed snapshots as JSON lines under the run and ``dt``,
    ``hh`` of the event time. ``messages/``: one JSON message per merged
    snapshot (the 13 feed fields as text plus ``poll_id`` and ``first_pos``)
    under the run. ``audit/``: one row per poll under the run, written last.
    Rewriting a run replaces its files. The readers below keep each poll's
    newest run in the audit, so rerunning a poll, or landing it again, replaces
    its rows instead of adding copies.
    """
    paths = {k: f"{out_root}/{k}" for k in ("audit", "archive", "messages")}
    # Step counts gathered while the merge runs, without extra jobs.
    listed, kept = Observation("readings_listed"), Observation("readings_kept")
    readings = _readings_and_polls(polls).observe(listed, F.count_if(~F.col("is_poll")).alias("n"))
    valid = merge.drop_sentinels(readings).observe(kept, F.count_if(~F.col("is_poll")).alias("n"))
    # Each poll's own row passes the merge as a group of its own and becomes its audit row.
    both = merge.merge_cameras(valid, keys=[*merge.ZONE_KEYS, "is_poll"], attributes=[*ATTRIBUTES, "outcome"]).persist()
    try:
        merged = both.where(~F.col("is_poll")).drop("is_poll", "outcome")
        typed = merge.type_measures(merged, as_type="int").withColumn(
            "event_ts", event_time(F.col("stdDate"), F.col("stdHour"))
        )
        archived = typed.select(*SNAPSHOT_COLUMNS).withColumn("dt", date_key(F.col("event_ts"))).withColumn(
            "hh", hour_key(F.col("event_ts"))
        )
        _write_by(archived.withColumn("run", F.lit(run_id)), ["run", "dt", "hh"]).json(paths["archive"])
        messages = feed.encode_messages(merged, extra=["poll_id", "first_pos"]).select("value", F.lit(run_id).alias("run"))
        _write_by(messages, ["run"]).text(paths["messages"])
        audit = _audit_rows(both.where("is_poll").select("poll_id", "outcome.*"))
        _write_by(audit.withColumns({"audited_at": F.current_timestamp(), "run": F.lit(run_id)}), ["run"]).parquet(paths["audit"])
    finally:
        both.unpersist()
    paths["counts"] = {"readings_listed": listed.get.get("n", 0), "readings_kept": kept.get.get("n", 0)}
    return paths


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """The poll audit: each poll's row from its newest ingest run."""
    log = spark.read.schema(
        "poll_id bigint, polled_label string, status string, n_readings int, landings bigint, "
        "audited_at timestamp, run string"
    ).parquet(root)
    newest = log.groupBy("poll_id").agg(F.max_by(F.struct(*[c for c in log.columns if c != "poll_id"]), F.col("audited_at")).alias("_a"))
    return newest.select("poll_id", "_a.*")


def _write_by(df: DataFrame, parts: list[str]):
    """A writer replacing exactly the ``parts`` partitions present in ``df``."""
    return (
        df.hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
    )


def ingest_archive_schema():
    from pyspark.sql import types as T

    fields = []
    for c in SNAPSHOT_COLUMNS:
        if c == "poll_id":
            fields.append(T.StructField(c, T.LongType()))
        elif c in MEASURES or c == "first_pos":
            fields.append(T.StructField(c, T.IntegerType()))
        elif c == "event_ts":
            fields.append(T.StructField(c, T.TimestampType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    fields += [
        T.StructField("dt", T.StringType()),
        T.StructField("hh", T.StringType()),
        T.StructField("run", T.StringType()),
    ]
    return T.StructType(fields)


def _of_newest_run(rows: DataFrame, out_root: str) -> DataFrame:
    """The rows that each poll's newest run wrote."""
    newest = read_audit(rows.sparkSession, f"{out_root}/audit").select("poll_id", "run")
    return rows.join(newest, ["poll_id", "run"], "left_semi")


def read_ingest_archive(spark: SparkSession, out_root: str) -> DataFrame:
    """Typed snapshots back from the ingest archive, with their explicit schema."""
    return _of_newest_run(spark.read.schema(ingest_archive_schema()).json(f"{out_root}/archive"), out_root)


def read_ingest_messages(spark: SparkSession, out_root: str) -> DataFrame:
    """The published messages back: ``poll_id`` and the JSON ``value``."""
    rows = spark.read.schema("value string, run string").text(f"{out_root}/messages")
    rows = rows.withColumn("poll_id", F.get_json_object("value", "$.poll_id").cast("long"))
    return _of_newest_run(rows, out_root).select("poll_id", "value")


def ingest_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingest job; returns the archived snapshots read back."""
    polls = _polls(spark, tables_dir)
    root = run_dir(spark, "ingest")
    run_ingest(polls, root, run_id=root.rsplit("/", 1)[-1])
    return read_ingest_archive(spark, root).select(*SNAPSHOT_COLUMNS)


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON message per merged snapshot, written to a text sink and read back."""
    polls = _polls(spark, tables_dir)
    merged = merge.merge_cameras(valid_readings(polls))
    out = run_dir(spark, "messages")
    msgs = feed.encode_messages(merged, extra=["poll_id", "first_pos"])
    msgs.select("value").write.text(out)
    return spark.read.text(out).select(
        F.get_json_object("value", "$.poll_id").cast("long").alias("poll_id"),
        F.get_json_object("value", "$.conzoneName").alias("conzoneName"), "value"
    )


# Length of one feed slot: every poll reports the readings of a 5-minute slot.
SLOT_SECONDS = 300


def poll_slot(polled_at: Column) -> Column:
    """The 5-minute slot a poll answers for: its time cut down to the slot."""
    seconds = F.unix_seconds(polled_at)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SLOT_SECONDS)))


def stale_camera_readings_of(polls: DataFrame) -> DataFrame:
    """Per route code, how many readings of the distinct successful polls lag the poll's slot.

    A camera that misses a slot answers with its previous one, so its reading
    is filed under an older minute than the rest of the response. Every
    reading is compared with the 5-minute slot of its poll: ``n_current`` carry
    that slot, ``n_stale`` an older one, ``n_ahead`` a newer one and
    ``n_unreadable`` no strict event time (those and readings of a poll
    without a time count only in ``n_readings``). ``max_lag_minutes`` is the
    largest lag of a stale reading. One aggregation per route code after the
    poll dedup, combined partially before its shuffle.
    """
    readings = feed.readings_from_polls(polls, ["polled_at"])
    ts = event_time(F.col("stdDate"), F.col("stdHour"))
    slot = poll_slot(F.col("polled_at"))
    lag = (F.unix_seconds(slot) - F.unix_seconds(ts)) / F.lit(60)
    per_route = readings.groupBy("routeNo").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(ts == slot).alias("n_current"),
        F.count_if(ts < slot).alias("n_stale"),
        F.count_if(ts > slot).alias("n_ahead"),
        F.count_if(ts.isNull()).alias("n_unreadable"),
        F.max(F.when(ts < slot, lag)).cast("long").alias("max_lag_minutes"),
    )
    return per_route.withColumn("stale_share", F.col("n_stale") / F.col("n_readings"))


def cadence_of(polls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per endpoint and polled hour, the 5-minute slots with and without a successful poll.

    ``endpoints`` names each poll's endpoint. Every endpoint has a row for every
    hour in which the feed was polled at all, so a silent endpoint shows up.
    """
    hour, slot = F.date_trunc("hour", "polled_at"), poll_slot(F.col("polled_at"))
    outcomes = feed.distinct_polls(polls_with_outcome(polls)).select("poll_id", hour.alias("hour"), slot.alias("slot"), "ok")
    counts = outcomes.join(endpoints, "poll_id").groupBy("endpoint_id", "hour").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if("ok").alias("n_success"),
        F.collect_set(F.when(F.col("ok"), F.col("slot"))).alias("_covered"),  # at most 12
    )
    # The report is this grid; the hours are as many as the time covered has.
    hours = polls.select(hour.alias("hour")).distinct()
    grid = endpoints.select("endpoint_id").distinct().crossJoin(F.broadcast(hours))
    slots = F.sequence("hour", F.col("hour") + F.expr("INTERVAL 55 MINUTES"), F.expr("INTERVAL 5 MINUTES"))
    covered = F.coalesce("_covered", F.array().cast("array<timestamp>"))
    return grid.join(counts, ["endpoint_id", "hour"], "left").select(
        "endpoint_id",
        "hour",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_polls", "n_success")],
        F.size(covered).cast("long").alias("n_covered"),
        (F.size(slots) - F.size(covered)).cast("long").alias("n_missed"),
        F.array_except(slots, covered).alias("missed_slots"),
    )


def poll_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each regional endpoint kept to the 5-minute schedule, hour by hour."""
    return cadence_of(_polls(spark, tables_dir), tables.poll_endpoints(spark, tables_dir))


def stale_camera_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per route code that report an older slot than their poll."""
    use_wall_clock(spark)
    return stale_camera_readings_of(_polls(spark, tables_dir))
