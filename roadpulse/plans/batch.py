"""The batch layer: snapshot messages to typed, numbered hourly batches.

Messages are decoded once with an explicit schema; snapshots are filed by
their event hour (not their arrival), typed the way the batch stores them,
numbered gaplessly per hour, and stored as a partitioned table plus a CSV
export. A ledger row per hour records the commit; late snapshots of a
committed hour are found against that ledger and the hour is rebuilt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import times
from roadpulse.functions.times import hour_folder, hour_table_name, minute_key, use_wall_clock
from roadpulse.operators import merge
from roadpulse.operators.indexing import add_row_index
from roadpulse.session import run_dir
from roadpulse.sources import feed, store, tables
from roadpulse.sources.schemas import BATCH_COLUMNS, BATCH_FIELDS, FEED_FIELDS, HOUR_COLUMNS, MEASURES

# The hours the consolidated report covers: 2026-03-02, 10-14 and 16-20.
REPORT_DATE = "20260302"
REPORT_HOURS = ["10", "11", "12", "13", "14", "16", "17", "18", "19", "20"]
RERUN_HOUR = ("20260302", "14")

# Leading order of the batch index; the remaining columns follow.
INDEX_LEAD = ["stdDate", "stdHour", "conzoneName"]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return tables.traffic_messages(spark, tables_dir)


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded snapshots with a valid event time, copies included."""
    return feed.snapshots_from_messages(_messages(spark, tables_dir))


def batch_rows(snaps: DataFrame, work_dir: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Snapshots as batch rows: measures as BIGINT and ``idx`` per hour.

    ``idx`` runs 0..n-1 within each ``(dt, hh)`` in the order of
    ``stdDate, stdHour, conzoneName`` and then the remaining batch columns,
    nulls first. Columns named in ``keep`` stay.
    """
    keep = keep or []
    typed = merge.type_measures(snaps.select(*keep, *FEED_FIELDS, *HOUR_COLUMNS), as_type="long")
    rest = [c for c in BATCH_FIELDS if c not in INDEX_LEAD]
    order = [F.col(c).asc_nulls_first() for c in INDEX_LEAD + rest]
    indexed = add_row_index(typed, HOUR_COLUMNS, order, work_dir=work_dir)
    return indexed.select(*BATCH_COLUMNS, *keep, *HOUR_COLUMNS)


@dataclass
class BatchStore:
    """Where batch hours live: a catalog table, its CSV export and the ledger."""

    table: str
    table_path: str
    csv_root: str
    ledger_root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str, table: str, extra: str = "") -> BatchStore:
        s = cls(table, f"{root}/table", f"{root}/csv", f"{root}/ledger")
        store.create_batch_table(spark, s.table, s.table_path, extra)
        return s

    def commit(self, rows: DataFrame) -> None:
        """Write the hours in ``rows`` to table and CSV, then append the ledger.

        Only the hours present in ``rows`` are replaced; the ledger rows come
        after both writes succeeded. The export is taken from the table, so
        ``rows`` are numbered and typed once.
        """
        spark = rows.sparkSession
        hours = [(r["dt"], r["hh"]) for r in rows.select(*HOUR_COLUMNS).distinct().collect()]
        store.write_hour_table(rows, self.table)
        store.write_hour_csv(self.read(spark).where(store.hour_filter(hours)), self.csv_root)
        store.append_ledger(spark, spark.createDataFrame(hours, "dt string, hh string"), self.ledger_root)

    def commit_empty(self, spark: SparkSession, dt: str, hh: str) -> None:
        """Commit an hour that has no rows: its old rows go, the ledger lists it."""
        store.empty_hour(spark, self.table, self.csv_root, dt, hh)
        store.append_ledger(spark, spark.createDataFrame([(dt, hh)], "dt string, hh string"), self.ledger_root)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table)


def run_hourly_batch(spark: SparkSession, archive_root: str, bstore: BatchStore, hours=None) -> DataFrame:
    """The hourly job: archived snapshots of ``hours`` to committed batch rows.

    Reads the archive with its explicit schema (pruned to ``hours`` when
    given), types and numbers the rows, then commits them to ``bstore``.
    """
    snaps = store.read_raw_archive(spark, archive_root, hours)
    rows = batch_rows(snaps)
    bstore.commit(rows)
    return bstore.read(spark) if hours is None else bstore.read(spark).where(store.hour_filter(hours))


# --- queries over the message topic --------------------------------------


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are JSON objects, with event time and event hour."""
    return feed.decode_messages(_messages(spark, tables_dir))


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measure texts of each message typed as the batch stores them."""
    dec = feed.decode_messages(_messages(spark, tables_dir))
    return merge.type_measures(dec, as_type="long").select("msg_offset", *MEASURES)


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each message and its padded minute key."""
    dec = feed.decode_messages(_messages(spark, tables_dir))
    return dec.select("msg_offset", "stdDate", "stdHour", "event_ts", minute_key(F.col("event_ts")).alias("minute_key"))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become snapshots, written to their own folder."""
    out = run_dir(spark, "quarantine")
    bad = feed.quarantine_reason(_messages(spark, tables_dir)).where(F.col("reason").isNotNull())
    bad.select("msg_offset", "arrived_at", "reason", "value").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def hour_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and hour keys, export folder and table name per event hour."""
    snaps = snapshots(spark, tables_dir)
    return snaps.groupBy("dt", "hh").agg(F.count(F.lit(1)).alias("n_snapshots")).select(
        "dt",
        "hh",
        hour_folder(F.col("dt"), F.col("hh")).alias("folder"),
        hour_table_name(F.col("dt"), F.col("hh")).alias("table_name"),
        "n_snapshots",
    )


def add_row_index_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless per-hour index of the snapshots, ordered by their texts."""
    snaps = snapshots(spark, tables_dir)
    rest = [c for c in BATCH_FIELDS if c not in INDEX_LEAD]
    order = [F.col(c).asc_nulls_first() for c in INDEX_LEAD + rest]
    indexed = add_row_index(snaps.select(*FEED_FIELDS, *HOUR_COLUMNS), HOUR_COLUMNS, order)
    return indexed.select("dt", "hh", "idx", "stdHour", "conzoneName", "vdsId")


def write_raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive decoded snapshots as JSON lines per event hour; read them back."""
    root = run_dir(spark, "archive")
    store.write_raw_archive(snapshots(spark, tables_dir), root, one_file=True)
    return store.read_raw_archive(spark, root).select("msg_offset", "conzoneName", "stdHour", "dt", "hh")


def read_raw_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the snapshots, then read back one event hour by partition."""
    root = run_dir(spark, "archive")
    store.write_raw_archive(snapshots(spark, tables_dir), root)
    hour = store.read_raw_archive(spark, root, [RERUN_HOUR]).withColumn("event_ts", times.event_time(F.col("stdDate"), F.col("stdHour")))
    return hour.select(
        "msg_offset", "stdHour", "routeNo", "routeName", "conzoneName", "trafficAmout", "shareRatio", "speed", "timeAvg", "event_ts"
    )


def write_speed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write decoded snapshots into the speed view and read it back."""
    root = run_dir(spark, "speed_view")
    store.write_speed_view(snapshots(spark, tables_dir), root, batch_id=0)
    return store.read_speed_view(spark, root).select("msg_offset", "conzoneName", "routeNo", "event_ts", "dt", "hh")


def hourly_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages to archive, then every archived hour to the batch store."""
    root = run_dir(spark, "hourly_batch")
    store.write_raw_archive(snapshots(spark, tables_dir), f"{root}/archive")
    bstore = BatchStore.at(spark, root, f"batch_{root.rsplit('/', 1)[-1]}")
    return run_hourly_batch(spark, f"{root}/archive", bstore)


def hourly_volume_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume per hour of day after batching every event hour of the archive."""
    batch = hourly_batch_job(spark, tables_dir)
    return (
        batch.groupBy(F.col("hh").cast("int").alias("hour_time"))
        .agg(F.sum("trafficAmout").cast("long").alias("sum_trafficamout"), F.count(F.lit(1)).alias("n_snapshots"))
        .orderBy("hour_time")
    )


def arrival_hour_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, snapshots an arrival-hour layout would file elsewhere."""
    snaps = snapshots(spark, tables_dir)
    ev = F.date_trunc("hour", F.col("event_ts"))
    arr = F.date_trunc("hour", F.col("arrived_at"))
    return (
        snaps.select(ev.alias("event_hour"), arr.alias("_arr"))
        .groupBy("event_hour")
        .agg(
            F.count(F.lit(1)).alias("n_snapshots"),
            F.count_if(F.col("_arr") == F.col("event_hour")).alias("n_same"),
            F.count_if(F.col("_arr") > F.col("event_hour")).alias("n_later"),
            F.count_if(F.col("_arr") < F.col("event_hour")).alias("n_earlier"),
        )
    )


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered messages: a value already seen at a smaller offset.

    Values seen more than once are found with a partially combined count, so
    a value redelivered very many times does not gather in one task; the
    copy number is the distributed gapless index of the copies in offset
    order.
    """
    msgs = _messages(spark, tables_dir).where(F.col("value").isNotNull()).select("msg_offset", "value")
    repeated = (
        msgs.groupBy("value")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("msg_offset").alias("first_offset"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    copies = msgs.join(repeated, "value")
    numbered = add_row_index(copies, ["value"], [F.col("msg_offset")], index_col="copy_no")
    return numbered.where(F.col("copy_no") > 0).select(
        "msg_offset", "first_offset", F.col("copy_no").cast("int").alias("copy_no")
    )


def unknown_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route codes on the topic that the route catalog does not list."""
    dec = feed.decode_messages(_messages(spark, tables_dir)).where(F.col("routeNo").isNotNull())
    unknown = dec.join(tables.route_catalog(spark, tables_dir).select("routeNo"), "routeNo", "left_anti")
    return unknown.groupBy("routeNo").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("conzoneName").alias("n_zones"),
        F.array_sort(F.collect_set("routeName")).alias("route_names"),
    )


# --- queries over the stored batch ---------------------------------------


def batch_hour_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows filed under an hour other than their own clock says."""
    use_wall_clock(spark)
    b = tables.hourly_batch(spark, tables_dir)
    bad = (
        F.col("stdDate").isNull()
        | F.col("stdHour").isNull()
        | (F.col("stdDate") != F.col("dt"))
        | (F.substring("stdHour", 1, 2) != F.col("hh"))
    )
    return b.where(bad).select("dt", "hh", "idx", "stdDate", "stdHour", "conzoneName")


def consolidated(batch: DataFrame, date: str = REPORT_DATE, hours: list[str] | None = None) -> DataFrame:
    """Chosen hours of one date, tagged with the batch hour as ``hour_time``."""
    hours = hours or REPORT_HOURS
    chosen = batch.where((F.col("dt") == F.lit(date)) & F.col("hh").isin(*hours))
    return chosen.select(F.col("hh").cast("int").alias("hour_time"), *BATCH_COLUMNS).distinct()


def consolidate_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten report hours in one stored table tagged with their hour."""
    use_wall_clock(spark)
    root = run_dir(spark, "consolidated")
    name = f"result_traffic_{root.rsplit('/', 1)[-1]}"
    result = consolidated(tables.hourly_batch(spark, tables_dir))
    result.write.mode("overwrite").option("path", root).saveAsTable(name)
    return spark.table(name).select(
        "hour_time", "idx", "conzoneName", "routeName", "routeNo", "speed", "timeAvg", "trafficAmout", "stdHour"
    )


def repaired(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The batch with each snapshot once, in the hour it was measured, and the snapshots without a valid time.

    Rows that agree in all but ``idx, dt, hh`` are one snapshot, redelivered or
    filed by arrival.
    """
    snaps = batch.select(*BATCH_FIELDS).distinct().withColumn("_ts", times.event_time(F.col("stdDate"), F.col("stdHour")))
    timed = snaps.where(F.col("_ts").isNotNull())
    timed = timed.select(*BATCH_FIELDS, times.date_key(F.col("_ts")).alias("dt"), times.hour_key(F.col("_ts")).alias("hh"))
    order = [F.col(c).asc_nulls_first() for c in INDEX_LEAD + [c for c in BATCH_FIELDS if c not in INDEX_LEAD]]
    return add_row_index(timed, HOUR_COLUMNS, order), snaps.where(F.col("_ts").isNull()).drop("_ts")


def repair_batch_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired batches to a new table, rows without a time beside it."""
    use_wall_clock(spark)
    root = run_dir(spark, "repaired")
    name = f"batch_repaired_{root.rsplit('/', 1)[-1]}"
    store.create_batch_table(spark, name, f"{root}/table")
    rows, untimed = repaired(tables.hourly_batch(spark, tables_dir))
    store.write_hour_table(rows, name)
    untimed.write.parquet(f"{root}/untimed")
    return spark.table(name)


def write_hour_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored batch as one headerless CSV per hour; read it back."""
    use_wall_clock(spark)
    root = run_dir(spark, "csv")
    store.write_hour_csv(tables.hourly_batch(spark, tables_dir), root, one_file=True)
    return store.read_hour_csv(spark, root).select(
        "idx", "conzoneName", "routeNo", "stdHour", "speed", "timeAvg", "dt", "hh"
    )


def write_hour_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the batch in a partitioned table, then rewrite one hour in place."""
    use_wall_clock(spark)
    root = run_dir(spark, "table")
    name = f"batch_traffic_{root.rsplit('/', 1)[-1]}"
    store.create_batch_table(spark, name, root)
    batch = tables.hourly_batch(spark, tables_dir)
    store.write_hour_table(batch, name)
    store.write_hour_table(batch.where(store.hour_filter([RERUN_HOUR])), name)
    return spark.table(name).select("idx", "conzoneName", "routeNo", "speed", "timeAvg", "trafficAmout", "dt", "hh")
