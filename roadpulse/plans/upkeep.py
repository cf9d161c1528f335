"""What keeps the batch layer trustworthy: reports updated by each commit, and a check of both layers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.times import event_time, hour_key, date_key, use_wall_clock
from roadpulse.operators.merge import type_measures
from roadpulse.operators.ranking import top_k_per_group
from roadpulse.plans.reports import TOP_K
from roadpulse.session import run_dir
from roadpulse.sources import feed, store, tables
from roadpulse.sources.schemas import HOUR_COLUMNS, MEASURES

_SHARES = "report string, name string, total bigint, n_values bigint, dt string, hh string"
_REPORTS = "committed_at timestamp, report string, name string, value double, position int, version string"


@dataclass
class ReportStore:
    """The project's three reports, kept up to date in the folder ``root``.

    Each stored hour has its share: sums and counts per hour of day, zone and
    route. A commit reads only the rows of the hours it stored and replaces
    their shares; the reports are made of the shares alone. Every version of
    the reports stays readable.
    """

    root: str

    def replace_hours(self, rows: DataFrame, hours: list[tuple[str, str]]) -> None:
        """Store the shares of ``hours``, whose batch rows ``rows`` are."""
        measures = {"volume": ("hh", "trafficAmout"), "travel_time": ("conzoneName", "timeAvg"), "speed": ("routeName", "speed")}
        parts = [F.struct(F.lit(r).alias("report"), F.col(name).alias("name"), F.col(m).cast("long").alias("value")) for r, (name, m) in measures.items()]
        shares = rows.select(*HOUR_COLUMNS, F.explode(F.array(*parts)).alias("p")).groupBy("p.report", "p.name", *HOUR_COLUMNS)
        shares = shares.agg(F.sum("p.value").alias("total"), F.count("p.value").alias("n_values"))
        # A row without a report in each hour: an hour that has no rows any more is replaced too.
        marks = rows.sparkSession.range(1).select(F.explode(F.array(*[F.struct(F.lit(dt).alias("dt"), F.lit(hh).alias("hh")) for dt, hh in hours])).alias("h")).select("h.*")
        found = shares.unionByName(marks, allowMissingColumns=True).coalesce(1)
        found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*HOUR_COLUMNS).parquet(f"{self.root}/shares")

    def refresh(self, spark: SparkSession, committed_at: datetime) -> None:
        """Write the reports over all hours stored so far as the version of ``committed_at``."""
        sums = spark.read.schema(_SHARES).parquet(f"{self.root}/shares").where("report IS NOT NULL").groupBy("report", "name")
        sums = sums.agg(F.sum("total").alias("total"), F.sum("n_values").alias("n_values"))
        volume = sums.where("report = 'volume'").select("report", "name", F.col("total").cast("double").alias("value"))
        means = sums.where("report != 'volume'").select("report", "name", F.try_divide("total", "n_values").alias("value"))
        # Names without any value rank after all others.
        ranked = top_k_per_group(means.withColumn("order", F.coalesce("value", F.lit(float("-inf")))), "report", "order", "name", TOP_K)
        reports = volume.unionByName(ranked.select("report", "name", "value", F.col("ranking1").alias("position")), allowMissingColumns=True)
        version = f"{self.root}/reports/version={committed_at:%Y%m%d%H%M%S%f}"
        reports.select(F.lit(committed_at).alias("committed_at"), "*").coalesce(1).write.mode("overwrite").parquet(version)

    def versions(self, spark: SparkSession) -> DataFrame:
        """All versions: ``committed_at, report, name, value, position``."""
        return store.read_or_empty(spark, f"{self.root}/reports", _REPORTS)

    def newest(self, spark: SparkSession) -> DataFrame:
        """The reports as the last commit left them."""
        versions = self.versions(spark)
        return versions.where(F.col("version") == F.lit(versions.agg(F.max("version")).first()[0])).drop("version")


def reports_after_each_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three reports as they stood after each commit of the ledger.

    The commits are repeated in their order: each stores the snapshots of its
    hour that had arrived by then and brings the reports up to date.
    """
    use_wall_clock(spark)
    root = run_dir(spark, "reports")
    store.write_speed_view(feed.snapshots_from_messages(tables.traffic_messages(spark, tables_dir)), f"{root}/snapshots", 0)
    snapshots, reports = store.read_speed_view(spark, f"{root}/snapshots"), ReportStore(root)
    ledger = tables.hour_ledger(spark, tables_dir)
    commits: dict[datetime, list[tuple[str, str]]] = {}
    for row in ledger.orderBy("committed_at").collect():
        commits.setdefault(row["committed_at"], []).append((row["dt"], row["hh"]))
    for committed_at, hours in commits.items():
        arrived = snapshots.where(store.hour_filter(hours) & (F.col("arrived_at") <= F.lit(committed_at)))
        reports.replace_hours(type_measures(arrived, as_type="long"), hours)
        reports.refresh(spark, committed_at)
    return reports.versions(spark).join(ledger, "committed_at").select("committed_at", *HOUR_COLUMNS, "report", "name", "value", "position")


def reconciled(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Per hour, the zone readings that both layers hold, and those missing or changed in one.

    Both sides have ``conzoneId, ts`` and the measures. A reading is a zone and a
    time; its content is the set of its measures. The sides are put together and
    grouped, first by content, then by reading, so that copies fall away before
    anything is compared and no row is joined with another.
    """
    key = ["conzoneId", "ts"]
    sides = [df.where("conzoneId IS NOT NULL").select(*key, *MEASURES, F.lit(side).alias("archived")) for df, side in ((archive, True), (batch, False))]
    contents = sides[0].unionAll(sides[1]).groupBy(*key, *MEASURES).agg(F.bool_or("archived").alias("in_archive"), F.bool_or(~F.col("archived")).alias("in_batch"))
    readings = contents.groupBy(*key).agg(
        F.bool_or("in_archive").alias("in_archive"), F.bool_or("in_batch").alias("in_batch"), F.bool_and(F.col("in_archive") & F.col("in_batch")).alias("same")
    )
    return readings.groupBy(date_key(F.col("ts")).alias("dt"), hour_key(F.col("ts")).alias("hh")).agg(
        F.count_if("in_archive").alias("n_archive"), F.count_if("in_batch").alias("n_batch"),
        F.count_if(~F.col("in_batch")).alias("n_missing"), F.count_if(~F.col("in_archive")).alias("n_extra"),
        F.count_if(F.col("in_archive") & F.col("in_batch") & ~F.col("same")).alias("n_changed"),
    )


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the archived messages and the stored batches differ, hour by hour."""
    use_wall_clock(spark)
    archive = type_measures(feed.snapshots_from_messages(tables.traffic_messages(spark, tables_dir)), as_type="long")
    batch = tables.hourly_batch(spark, tables_dir).withColumn("ts", event_time(F.col("stdDate"), F.col("stdHour"))).where("ts IS NOT NULL")
    hours = reconciled(archive.withColumnRenamed("event_ts", "ts"), batch)
    committed = tables.hour_ledger(spark, tables_dir).select(*HOUR_COLUMNS).distinct().withColumn("committed", F.lit(True))
    return hours.join(committed, HOUR_COLUMNS, "left").select(
        *HOUR_COLUMNS, F.coalesce("committed", F.lit(False)).alias("committed"), "n_archive", "n_batch", "n_missing", "n_extra", "n_changed"
    )
