"""What the stored batches say about usual traffic: live comparison, forecast, driving times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.measures import batch_int
from roadpulse.functions.times import use_wall_clock
from roadpulse.operators import network
from roadpulse.plans.handoff import evict_committed
from roadpulse.session import saved
from roadpulse.sources import feed, tables

#: The forecast learns from the first day and predicts the second.
LEARN_DATE, FORECAST_DATE = "20260302", "20260303"
#: Rows of the general hourly change that weigh against a route's own.
_PRIOR_ROWS = 4


def against_usual(live: DataFrame, batch: DataFrame) -> DataFrame:
    """Each live snapshot's speed beside the zone's mean stored speed at that hour of day."""
    usual = batch.where(F.col("conzoneName").isNotNull()).groupBy("conzoneName", "hh")
    usual = usual.agg(F.avg("speed").alias("usual_speed"), F.count("speed").alias("n_usual"))
    now = live.select("msg_offset", "conzoneName", "event_ts", batch_int("speed").cast("long").alias("speed"), "hh")
    return now.join(usual, ["conzoneName", "hh"], "left").select(
        "msg_offset", "conzoneName", "event_ts", "speed", "usual_speed",
        F.coalesce("n_usual", F.lit(0)).cast("long").alias("n_usual"),
        (F.col("speed") - F.col("usual_speed")).alias("speed_change"),
    )


def live_speed_against_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeds of the hours not yet batched, compared with the stored batches."""
    use_wall_clock(spark)
    snaps = feed.snapshots_from_messages(tables.traffic_messages(spark, tables_dir))
    live = evict_committed(snaps, tables.hour_ledger(spark, tables_dir))
    return against_usual(live, tables.hourly_batch(spark, tables_dir))


def predict_speeds(past: DataFrame, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_speed`` to ``rows``, learned from the speeds of ``past``.

    The prediction is the zone's mean speed plus how far its route usually is
    from its zones' means at that hour of day, drawn toward the change of all
    routes where the route has few rows. A zone not seen before starts from the
    mean of all speeds (0 if there is none). Of ``rows`` only zone, route and
    clock are used.
    """
    hour = F.coalesce(F.substring("stdHour", 1, 2), "hh")
    known = past.where(F.col("speed").isNotNull()).select("conzoneName", "routeNo", hour.alias("_hour"), "speed")
    overall = known.agg(F.avg("speed")).first()[0] or 0.0
    zones = known.where(F.col("conzoneName").isNotNull()).groupBy("conzoneName").agg(F.avg("speed").alias("_zone"))
    routes = known.join(zones, "conzoneName").groupBy("routeNo", "_hour")
    routes = routes.agg(F.sum(F.col("speed") - F.col("_zone")).alias("_sum"), F.count("*").alias("_n"))
    hours = routes.groupBy("_hour").agg((F.sum("_sum") / F.sum("_n")).alias("_all"))
    change = (F.coalesce("_sum", F.lit(0.0)) + _PRIOR_ROWS * F.coalesce("_all", F.lit(0.0))) / (F.coalesce("_n", F.lit(0)) + _PRIOR_ROWS)
    joined = rows.withColumn("_hour", hour).join(zones, "conzoneName", "left").join(routes, ["routeNo", "_hour"], "left").join(hours, "_hour", "left")
    return joined.select(*rows.columns, (F.coalesce("_zone", F.lit(overall)) + change).alias("predicted_speed"))


def next_day_speed_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second day's speeds as the first day's batches predict them."""
    use_wall_clock(spark)
    batch = tables.hourly_batch(spark, tables_dir)
    predicted = predict_speeds(batch.where(F.col("dt") == LEARN_DATE), batch.where(F.col("dt") == FORECAST_DATE))
    return predicted.select("dt", "hh", "idx", "conzoneName", "stdHour", "speed", "predicted_speed")


def travel_time_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual minutes from the best-connected interchange to all it can reach."""
    use_wall_clock(spark)
    links = saved(network.road_links(tables.hourly_batch(spark, tables_dir)), "road_links")
    start = network.best_connected(links)
    if start is None:
        return spark.createDataFrame([], "start string, interchange string, minutes double")
    return network.quickest_times(links, start).select(F.lit(start).alias("start"), "interchange", "minutes")


def _of_other_days(batch: DataFrame, keys: list[str], level: int) -> DataFrame:
    """Per ``keys`` and day, mean minutes times speed and mean minutes of all other days."""
    timed = F.col("timeAvg") >= 0
    moving = timed & (F.col("speed") > 0)
    days = batch.groupBy(*keys, "dt").agg(
        F.coalesce(F.sum(F.when(moving, F.col("timeAvg") * F.col("speed"))), F.lit(0)).alias("length"), F.count_if(moving).alias("n_length"),
        F.coalesce(F.sum(F.when(timed, F.col("timeAvg"))), F.lit(0)).alias("minutes"), F.count_if(timed).alias("n_minutes"),
    )
    rest = {c: F.sum(c).over(Window.partitionBy(*keys)) - F.col(c) for c in ("length", "n_length", "minutes", "n_minutes")}
    means = [F.try_divide(rest[c], rest[f"n_{c}"]).alias(f"_{c}{level}") for c in ("length", "minutes")]
    return days.select(*keys, "dt", *means)


def estimate_times(batch: DataFrame) -> DataFrame:
    """Adds ``estimated_minutes`` to every row, learned from the travel times of other days.

    Minutes times speed give a segment's length, which hardly changes. The
    estimate is the mean length on all other days over the row's own speed, or
    the mean minutes where the row has no speed. A zone without travel times on
    another day takes the values of its name, then of its route, then of all
    rows; with no other day at all the estimate is one minute. Travel times of
    the row's own day are never used.
    """
    rows, estimates = batch, []
    for level, keys in enumerate((["conzoneId", "conzoneName", "routeNo"], ["conzoneName"], ["routeNo"], [])):
        rows = rows.join(_of_other_days(batch, keys, level), [*keys, "dt"], "left")
        estimates += [F.when(F.col("speed") > 0, F.col(f"_length{level}") / F.col("speed")), F.col(f"_minutes{level}")]
    return rows.select(*batch.columns, F.coalesce(*[F.when(e > 0, e) for e in estimates], F.lit(1.0)).alias("estimated_minutes"))


def estimate_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimated travel time for every stored row, also where the feed gave none."""
    use_wall_clock(spark)
    batch = tables.hourly_batch(spark, tables_dir).select("dt", "hh", "idx", "conzoneId", "conzoneName", "routeNo", "speed", "timeAvg")
    return estimate_times(batch).select("dt", "hh", "idx", "timeAvg", "estimated_minutes")
