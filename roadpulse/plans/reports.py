"""Reports over the stored hourly batches: volume per hour, top zones, top routes.

All three read the batch table as stored, so redelivered snapshots (another
``idx``) count again and days pool by hour of day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.times import use_wall_clock
from roadpulse.operators.ranking import top_k_per_group, top_k_with_ties
from roadpulse.sources import tables

TOP_K = 5


def hourly_volume(batch: DataFrame) -> DataFrame:
    """Total traffic volume per batch hour of day, ascending by hour."""
    return (
        batch.groupBy(F.col("hh").cast("int").alias("hour_time"))
        .agg(F.sum("trafficAmout").cast("long").alias("sum_trafficamout"))
        .orderBy("hour_time")
    )


def zone_avg_travel_time_of(batch: DataFrame) -> DataFrame:
    """Unweighted mean travel time per exact zone name (null is one group)."""
    return batch.groupBy(F.col("conzoneName").alias("conzonename")).agg(
        F.avg("timeAvg").alias("avg_timeAvg"), F.count(F.lit(1)).alias("n_rows")
    )


def route_avg_speed_of(batch: DataFrame) -> DataFrame:
    """Unweighted mean speed per route name (not code; null is one group)."""
    return batch.groupBy(F.col("routeName").alias("routename")).agg(
        F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("n_rows")
    )


def top_zones(batch: DataFrame, k: int = TOP_K) -> DataFrame:
    """Zones with the longest mean travel time, ties included."""
    avgs = zone_avg_travel_time_of(batch).drop("n_rows")
    return top_k_with_ties(avgs, "avg_timeAvg", "conzonename", k)


def top_routes(batch: DataFrame, k: int = TOP_K) -> DataFrame:
    """Routes with the highest mean speed, ties included."""
    avgs = route_avg_speed_of(batch).drop("n_rows")
    return top_k_with_ties(avgs, "avg_speed", "routename", k)


def hourly_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic volume per hour of day over all stored batch hours."""
    use_wall_clock(spark)
    return hourly_volume(tables.hourly_batch(spark, tables_dir).select("hh", "trafficAmout"))


def zone_avg_travel_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean travel time per zone name over all stored batch rows."""
    use_wall_clock(spark)
    return zone_avg_travel_time_of(tables.hourly_batch(spark, tables_dir))


def route_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per route name over all stored batch rows."""
    use_wall_clock(spark)
    return route_avg_speed_of(tables.hourly_batch(spark, tables_dir))


def top_zones_by_travel_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five zone names with the longest mean travel time, with ranks."""
    use_wall_clock(spark)
    return top_zones(tables.hourly_batch(spark, tables_dir))


def top_routes_by_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five route names with the highest mean speed, with ranks."""
    use_wall_clock(spark)
    return top_routes(tables.hourly_batch(spark, tables_dir))


# Congestion grade the feed gives a jammed segment.
CONGESTED_GRADE = "3"


def route_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic volume per route name and hour of day over the stored batches.

    The volume report broken down by route: which routes carry the traffic
    at each hour. Days pool by hour of day; redelivered rows count again.
    """
    use_wall_clock(spark)
    batch = tables.hourly_batch(spark, tables_dir)
    return batch.groupBy(F.col("routeName").alias("routename"), F.col("hh").cast("int").alias("hour_time")).agg(
        F.sum("trafficAmout").cast("long").alias("sum_trafficamout"), F.count(F.lit(1)).alias("n_rows")
    )


def zone_congestion_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone name and hour of day, the share of snapshots graded congested.

    Uses the congestion grade the feed reports with every snapshot; rows
    without a grade count in ``n_rows`` but never as congested.
    """
    use_wall_clock(spark)
    batch = tables.hourly_batch(spark, tables_dir)
    per_zone = batch.groupBy(F.col("conzoneName").alias("conzonename"), F.col("hh").cast("int").alias("hour_time")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("grade") == F.lit(CONGESTED_GRADE)).alias("n_congested")
    )
    return per_zone.withColumn("congested_share", F.col("n_congested") / F.col("n_rows"))


# Zones listed per hour of day in the slowest-zones report.
SLOWEST_PER_HOUR = 3


def slowest_zones_by_hour_of(batch: DataFrame, k: int = SLOWEST_PER_HOUR) -> DataFrame:
    """Per hour of day, the zone names with the lowest mean speed, ties included.

    Zone names without a name or without any speed are left out. One
    aggregation per (hour, zone), combined partially before its shuffle, then
    a ranking per hour over one row per zone.
    """
    per_zone = (
        batch.where(F.col("conzoneName").isNotNull())
        .groupBy(F.col("hh").cast("int").alias("hour_time"), F.col("conzoneName").alias("conzonename"))
        .agg(F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("n_rows"))
    )
    return top_k_per_group(per_zone, "hour_time", "avg_speed", "conzonename", k, ascending=True)


def slowest_zones_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three slowest zones of each hour of day over the stored batches."""
    use_wall_clock(spark)
    return slowest_zones_by_hour_of(tables.hourly_batch(spark, tables_dir))


# Direction codes of the feed: the two carriageways of a zone.
DIRECTIONS = ("S", "E")


def direction_speed_gap_of(batch: DataFrame) -> DataFrame:
    """Per zone name and hour of day, mean speed of each direction and their gap.

    The two carriageways of one zone often congest at different hours (the
    morning and evening commutes run opposite ways); the gap shows which side
    is the slow one. One aggregation with a conditional mean per direction,
    so it combines partially before its single shuffle. Rows of another or
    no direction are left out, as are rows without a zone name.
    ``speed_gap`` is the first direction's mean minus the second's, null
    unless both have a speed.
    """
    first, second = DIRECTIONS
    direction = F.col("updownTypeCode")
    aggs = []
    for code in DIRECTIONS:
        speed = F.when(direction == F.lit(code), F.col("speed"))
        aggs += [F.count(speed).alias(f"n_{code.lower()}"), F.avg(speed).alias(f"avg_speed_{code.lower()}")]
    per_zone = (
        batch.where(F.col("conzoneName").isNotNull() & direction.isin(*DIRECTIONS))
        .groupBy(F.col("conzoneName").alias("conzonename"), F.col("hh").cast("int").alias("hour_time"))
        .agg(*aggs)
    )
    return per_zone.withColumn(
        "speed_gap", F.col(f"avg_speed_{first.lower()}") - F.col(f"avg_speed_{second.lower()}")
    )


def direction_speed_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per direction of every zone and hour of day over the stored batches."""
    use_wall_clock(spark)
    return direction_speed_gap_of(tables.hourly_batch(spark, tables_dir))


def zone_hourly_speed_change_of(batch: DataFrame) -> DataFrame:
    """Per zone name and stored batch hour, mean speed and its change from the hour before.

    ``prev_avg_speed`` is the zone's mean speed in the calendar hour right
    before (null when the zone has no rows then) and ``speed_change`` the
    difference, so a sudden slowdown shows as a large negative change. The
    hours are aggregated first (partial aggregation absorbs a hot zone); the
    window then runs over one row per zone and hour, a series whose length
    is the number of stored hours.
    """
    hour_text = F.concat(F.col("dt"), F.col("hh"))
    hour_start = F.when(hour_text.rlike(r"^[0-9]{10}$"), F.try_to_timestamp(hour_text, F.lit("yyyyMMddHH")))
    per_hour = (
        batch.where(F.col("conzoneName").isNotNull())
        .withColumn("_hour", hour_start)
        .where(F.col("_hour").isNotNull())
        .groupBy(F.col("conzoneName").alias("conzonename"), "dt", "hh", "_hour")
        .agg(F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("n_rows"))
    )
    by_zone = Window.partitionBy("conzonename").orderBy("_hour")
    adjacent = F.lag("_hour").over(by_zone) == F.col("_hour") - F.expr("INTERVAL 1 HOUR")
    prev = F.when(adjacent, F.lag("avg_speed").over(by_zone))
    return per_hour.select(
        "conzonename", "dt", "hh", "avg_speed", "n_rows", prev.alias("prev_avg_speed")
    ).withColumn("speed_change", F.col("avg_speed") - F.col("prev_avg_speed"))


def zone_hourly_speed_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-to-hour change of every zone's mean speed over the stored batches."""
    use_wall_clock(spark)
    return zone_hourly_speed_change_of(tables.hourly_batch(spark, tables_dir))


# Speed percentiles per zone: slow tail, median and the 85th percentile
# (the operating speed traffic engineering reads speed limits from).
SPEED_QUANTILES = (0.10, 0.50, 0.85)
# Sketch accuracy: the rank error is at most 1/QUANTILE_ACCURACY of a zone's rows.
QUANTILE_ACCURACY = 10_000


def zone_speed_quantiles_of(batch: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per zone name, rows with a speed and the speed percentiles of ``SPEED_QUANTILES``.

    Percentiles come from a mergeable quantile sketch whose size is bounded by
    ``accuracy``, so a zone holding a large share of the rows is summarized
    map-side and merged, never gathered whole in one task. Each value is an
    observed speed whose rank is within ``rows / accuracy`` of the exact
    percentile's rank. Rows without a zone name or a speed are left out.
    """
    names = [f"p{round(q * 100)}_speed" for q in SPEED_QUANTILES]
    sketch = F.percentile_approx("speed", list(SPEED_QUANTILES), accuracy)
    per_zone = (
        batch.where(F.col("conzoneName").isNotNull() & F.col("speed").isNotNull())
        .groupBy(F.col("conzoneName").alias("conzonename"))
        .agg(F.count(F.lit(1)).alias("n_rows"), sketch.alias("_q"))
    )
    return per_zone.select("conzonename", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def zone_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed percentiles of every zone over the stored batches."""
    use_wall_clock(spark)
    return zone_speed_quantiles_of(tables.hourly_batch(spark, tables_dir))


def route_travel_time_index_of(batch: DataFrame) -> DataFrame:
    """Per route code and hour of day, mean travel time against the route's free flow.

    The travel time index of traffic engineering: a route's mean travel time
    at an hour divided by its free-flow travel time, taken here as the
    lowest hourly mean the route shows. 1.0 is free flow; 1.5 means trips
    take half again as long. Only rows with a travel time count (``-1``, the
    feed's "no value", and nulls are left out), as do rows without a route
    code. The hours are aggregated first, combining partially so a route
    holding a large share of the rows is summed map-side; the window then
    sees one row per route and hour of day. The index is null when the free
    flow is zero.
    """
    per_hour = (
        batch.where(F.col("routeNo").isNotNull() & (F.col("timeAvg") >= 0))
        .groupBy(F.col("routeNo").alias("routeno"), F.col("hh").cast("int").alias("hour_time"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("timeAvg").alias("avg_timeavg"))
    )
    free_flow = F.min("avg_timeavg").over(Window.partitionBy("routeno"))
    return (
        per_hour.withColumn("free_flow_timeavg", free_flow)
        .withColumn(
            "travel_time_index",
            F.when(F.col("free_flow_timeavg") > 0, F.col("avg_timeavg") / F.col("free_flow_timeavg")),
        )
    )


def route_travel_time_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel time index of every route and hour of day over the stored batches."""
    use_wall_clock(spark)
    return route_travel_time_index_of(tables.hourly_batch(spark, tables_dir))


def zone_peak_hour_of(batch: DataFrame) -> DataFrame:
    """Per zone name, the hour of day with the highest traffic volume, ties included.

    ``peak_share`` is that hour's volume over the zone's volume in all hours
    (the peak-hour ratio traffic engineering sizes roads by); null when the
    zone's volume is zero. Rows without a zone name are left out, and hours
    without any volume cannot be the peak. Volumes are summed per zone and
    hour with partial aggregation; the zone total and the ranking then run
    over at most 24 rows per zone.
    """
    per_hour = (
        batch.where(F.col("conzoneName").isNotNull())
        .groupBy(F.col("conzoneName").alias("conzonename"), F.col("hh").cast("int").alias("hour_time"))
        .agg(F.sum("trafficAmout").cast("long").alias("hour_volume"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("zone_volume", F.sum("hour_volume").over(Window.partitionBy("conzonename")))
    )
    peak = top_k_per_group(per_hour, "conzonename", "hour_volume", "hour_time", 1)
    return peak.withColumn(
        "peak_share", F.when(F.col("zone_volume") > 0, F.col("hour_volume") / F.col("zone_volume"))
    )


def zone_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak hour of day of every zone over the stored batches."""
    use_wall_clock(spark)
    return zone_peak_hour_of(tables.hourly_batch(spark, tables_dir))


def route_directional_split_of(batch: DataFrame) -> DataFrame:
    """Per route code and hour of day, traffic volume of each direction and the split.

    ``share_s`` is the first direction's share of the two directions' volume
    (0.5 is balanced; commuter routes swing far from it between the morning
    and the evening), null when their volume is zero or unknown. Rows of
    another or no direction, or without a route code, are left out. One
    aggregation with a conditional sum per direction, combined partially
    before its single shuffle.
    """
    first, second = DIRECTIONS
    direction = F.col("updownTypeCode")
    aggs = [
        F.sum(F.when(direction == F.lit(code), F.col("trafficAmout"))).cast("long").alias(f"volume_{code.lower()}")
        for code in DIRECTIONS
    ]
    per_route = (
        batch.where(F.col("routeNo").isNotNull() & direction.isin(*DIRECTIONS))
        .groupBy(F.col("routeNo").alias("routeno"), F.col("hh").cast("int").alias("hour_time"))
        .agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    )
    both = F.coalesce(F.col(f"volume_{first.lower()}"), F.lit(0)) + F.coalesce(F.col(f"volume_{second.lower()}"), F.lit(0))
    return per_route.withColumn(
        f"share_{first.lower()}",
        F.when(both > 0, F.coalesce(F.col(f"volume_{first.lower()}"), F.lit(0)) / both),
    )


def route_directional_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directional split of every route's volume per hour of day over the stored batches."""
    use_wall_clock(spark)
    return route_directional_split_of(tables.hourly_batch(spark, tables_dir))
