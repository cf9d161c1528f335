"""Lookups answered for whole tables of requests.

A route request (a button label) lists the zones of that route at the newest
minute with data in the 10 minutes before the request; a zone request (a
phrase) returns the newest status of the best matching zone, the other zones
of its route and the display strings of the status card. All requests of a
table are answered by one set of joins rather than one search per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.labels import (
    clock_label,
    duration_label,
    route_code,
    route_label,
    share_label,
    speed_label,
    time_label,
)
from roadpulse.functions.text import name_tokens, token_text
from roadpulse.functions.times import lookback_minutes as lookback_expr
from roadpulse.functions.times import LOOKBACK_MINUTES, minute_key, use_wall_clock
from roadpulse.operators import asof
from roadpulse.operators.relevance import relevance_ranked_status as ranked_status
from roadpulse.operators.spelling import closest_names
from roadpulse.session import saved
from roadpulse.sources import feed, tables

# The moment the status board query reports on.
BOARD_AS_OF = "2026-03-03 18:00:00"


# Snapshot columns the lookups read.
LOOKUP_COLUMNS = [
    "msg_offset", "routeNo", "conzoneName", "event_ts", "stdHour", "speed", "timeAvg", "trafficAmout", "shareRatio",
]


#: The lookup pages list at most this many zones of a route.
ZONE_LIST_CAP = 500


def lookup_snapshots(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Decode the messages once into a columnar snapshot table for lookups.

    Lookups join the snapshots several times (minutes with data, zone names,
    statuses); reading a written Parquet table of the needed columns replaces
    a JSON parse per join. This is the shape of the speed view lookups read
    in production.
    """
    return saved(feed.snapshots_from_messages(messages).select(*LOOKUP_COLUMNS), "lookup_snapshots")


def _inputs(spark: SparkSession, tables_dir: str, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Requests and snapshots; jobs that join the snapshots three or more
    times read them from a written snapshot table instead of the messages."""
    use_wall_clock(spark)
    messages = tables.traffic_messages(spark, tables_dir)
    snaps = lookup_snapshots(spark, messages) if materialize else feed.snapshots_from_messages(messages)
    return tables.lookup_requests(spark, tables_dir), snaps


def route_requests_of(requests: DataFrame) -> DataFrame:
    """Requests with a route label, with the route code the label carries."""
    return requests.where(F.col("route_label").isNotNull()).select(
        "request_id", "req_ts", route_code(F.col("route_label")).alias("code")
    )


def route_catalog_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's routes in code order with their button labels."""
    use_wall_clock(spark)
    cat = tables.route_catalog(spark, tables_dir)
    return cat.select(
        F.row_number().over(Window.orderBy("routeNo")).cast("int").alias("position"),
        "routeNo",
        "routeName",
        route_label(F.col("routeNo"), F.col("routeName")).alias("route_label"),
    )


def request_route_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route code of each request's label, checked against the catalog."""
    use_wall_clock(spark)
    reqs = tables.lookup_requests(spark, tables_dir).where(F.col("route_label").isNotNull())
    cat = tables.route_catalog(spark, tables_dir)
    coded = reqs.select("request_id", "route_label", route_code(F.col("route_label")).alias("route_code"))
    joined = coded.join(cat, coded["route_code"] == cat["routeNo"], "left")
    return joined.select(
        "request_id",
        "route_code",
        F.col("routeNo").isNotNull().alias("in_catalog"),
        F.col("routeName").alias("catalog_name"),
        F.coalesce(F.col("route_label") == route_label(F.col("routeNo"), F.col("routeName")), F.lit(False)).alias(
            "label_matches"
        ),
    )


def lookback_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's 11 candidate minutes, newest first, with minute keys."""
    use_wall_clock(spark)
    reqs = tables.lookup_requests(spark, tables_dir)
    exploded = reqs.select("request_id", F.posexplode(lookback_expr(F.col("req_ts"))).alias("k", "minute"))
    return exploded.select(
        "request_id", F.col("k").cast("int"), "minute", minute_key(F.col("minute")).alias("minute_key")
    )


def match_route_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of each request's route taken exactly at the request minute."""
    reqs, snaps = _inputs(spark, tables_dir)
    wanted = route_requests_of(reqs).select(
        "request_id", F.col("code").alias("routeNo"), F.date_trunc("minute", "req_ts").alias("event_ts")
    )
    return wanted.join(snaps.select("routeNo", "event_ts", "msg_offset", "conzoneName"), ["routeNo", "event_ts"]).select(
        "request_id", "msg_offset", "conzoneName"
    )


def match_zone_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of request and zone name containing the phrase's tokens."""
    reqs, snaps = _inputs(spark, tables_dir)
    pairs = asof.match_zone_phrase(reqs.select("request_id", "phrase"), asof.zone_names(snaps))
    return pairs.select("request_id", "conzoneName")


def zones_on_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones of each route request at the newest minute with data."""
    reqs, snaps = _inputs(spark, tables_dir)
    return asof.zones_on_route(route_requests_of(reqs), snaps, cap=ZONE_LIST_CAP)


def zone_status_of(reqs: DataFrame, snaps: DataFrame, fields: list[str] | None = None) -> DataFrame:
    return asof.zone_status(reqs.select("request_id", "req_ts", "phrase"), snaps, fields=fields)


def zone_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest status of the best matching zone for each zone request."""
    reqs, snaps = _inputs(spark, tables_dir)
    return zone_status_of(reqs, snaps)


def sibling_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones of the status hit's route at the newest minute near the request."""
    reqs, snaps = _inputs(spark, tables_dir, materialize=True)
    status = zone_status_of(reqs, snaps)
    return asof.zones_on_route(status.select("request_id", "req_ts", F.col("routeNo").alias("code")), snaps, cap=ZONE_LIST_CAP)


#: Snapshot fields that the status card shows, and the offset that tells a minute's first snapshot.
CARD_FIELDS = ["msg_offset", "stdHour", "speed", "timeAvg", "trafficAmout", "shareRatio"]


def status_card_of(status: DataFrame) -> DataFrame:
    """The seven display strings of the status card of each status row."""
    minutes = F.trim(F.col("timeAvg")).try_cast("long")
    whole = F.trim(F.col("timeAvg")).rlike(r"^[+-]?[0-9]+$")
    return status.select(
        "request_id",
        time_label(F.col("req_ts")).alias("reqTimeValue"),
        clock_label(F.col("stdHour")).alias("stdHourValue"),
        F.col("phrase").alias("conzoneNameValue"),
        speed_label(F.col("speed")).alias("speedValue"),
        F.when(whole, duration_label(minutes)).alias("timeAvgValue"),
        F.col("trafficAmout").alias("trafficAmoutValue"),
        share_label(F.col("shareRatio")).alias("shareRatioValue"),
    )


def status_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status card strings for every answered zone request."""
    reqs, snaps = _inputs(spark, tables_dir)
    return status_card_of(zone_status_of(reqs, snaps, CARD_FIELDS))


def latest_status_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status board at a fixed moment: each zone's newest snapshot, if fresh."""
    _, snaps = _inputs(spark, tables_dir)
    as_of = F.to_timestamp(F.lit(BOARD_AS_OF))
    fresh = snaps.where(
        (F.col("event_ts") >= as_of - F.expr("INTERVAL 10 MINUTES")) & (F.col("event_ts") <= as_of)
    )
    return asof.latest_status(
        fresh, ["event_ts", "msg_offset", "routeNo", "speed", "timeAvg", "trafficAmout", "shareRatio"]
    )


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that get no zone list or no zone status, with the reason."""
    reqs, snaps = _inputs(spark, tables_dir, materialize=True)
    listed = asof.has_zones_on_route(route_requests_of(reqs), snaps)
    found = zone_status_of(reqs, snaps).select("request_id")
    marked = (
        reqs.select("request_id", "route_label", "phrase")
        .join(listed.withColumn("_listed", F.lit(True)), "request_id", "left")
        .join(found.withColumn("_found", F.lit(True)), "request_id", "left")
    )
    route_miss = (
        F.when(F.col("route_label").isNull(), F.lit("no_label")).when(F.col("_listed").isNull(), F.lit("no_data"))
    )
    no_phrase = F.col("phrase").isNull() | (F.size(name_tokens(F.col("phrase"))) == 0)
    status_miss = F.when(no_phrase, F.lit("no_phrase")).when(F.col("_found").isNull(), F.lit("no_match"))
    out = marked.select("request_id", route_miss.alias("route_miss"), status_miss.alias("status_miss"))
    return out.where(F.col("route_miss").isNotNull() | F.col("status_miss").isNotNull())


def zone_name_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone name's lower-case word tokens, as phrase lookups match them."""
    _, snaps = _inputs(spark, tables_dir)
    names = asof.zone_names(snaps)
    return names.select("conzoneName", "tokens", "n_tokens")


def relevance_ranked_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone request, the hit a full-text engine would rank first (BM25)."""
    reqs, snaps = _inputs(spark, tables_dir, materialize=True)
    return ranked_status(reqs.select("request_id", "req_ts", "phrase"), snaps)


def clock_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of each distinct collection clock of the stored batch."""
    use_wall_clock(spark)
    hours = tables.hourly_batch(spark, tables_dir).where(F.col("stdHour").isNotNull()).select("stdHour").distinct()
    return hours.select("stdHour", clock_label(F.col("stdHour")).alias("clock_label"))


def duration_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-card duration label of each distinct travel time of the stored batch."""
    use_wall_clock(spark)
    times = tables.hourly_batch(spark, tables_dir).where(F.col("timeAvg").isNotNull()).select("timeAvg").distinct()
    return times.select("timeAvg", duration_label(F.col("timeAvg")).alias("duration_label"))


def arrival_lag_minutes() -> F.Column:
    """Minutes from a snapshot's event time to its arrival on the topic."""
    return (F.unix_micros("arrived_at") - F.unix_micros("event_ts")) / F.lit(60_000_000.0)


def freshness_of(snaps: DataFrame, lookback: int = LOOKBACK_MINUTES) -> DataFrame:
    """Per zone name, how late its snapshots reach the lookups.

    A snapshot that arrives more than ``lookback`` minutes after its event
    time is never the answer of a lookup made when it was taken, so such
    zones look stale (or missing) to requests. Columns: the zone's snapshot
    count, its newest snapshot (greatest event time, then offset) with that
    snapshot's arrival and lag, the largest lag and the number of snapshots
    arriving beyond the lookback. One aggregation, combined partially before
    the shuffle, so a zone holding a large share of the rows stays cheap.
    """
    lag = arrival_lag_minutes()
    per_zone = (
        snaps.where(F.col("conzoneName").isNotNull())
        .groupBy("conzoneName")
        .agg(
            F.count(F.lit(1)).alias("n_snapshots"),
            F.max(F.struct("event_ts", "msg_offset", "arrived_at")).alias("_newest"),
            F.max(lag).alias("max_lag_minutes"),
            F.count(F.when(lag > F.lit(lookback), F.lit(1))).alias("n_beyond_lookback"),
        )
    )
    newest_lag = (F.unix_micros("_newest.arrived_at") - F.unix_micros("_newest.event_ts")) / F.lit(60_000_000.0)
    return per_zone.select(
        "conzoneName",
        "n_snapshots",
        F.col("_newest.event_ts").alias("newest_event_ts"),
        F.col("_newest.arrived_at").alias("newest_arrived_at"),
        newest_lag.alias("newest_lag_minutes"),
        "max_lag_minutes",
        "n_beyond_lookback",
    )


def speed_view_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, the arrival lag of its snapshots against the lookup window."""
    _, snaps = _inputs(spark, tables_dir)
    return freshness_of(snaps)


# Minutes between two readings of a zone when the feed reports every slot.
FEED_CADENCE_MINUTES = 5


def feed_gaps_of(snaps: DataFrame, cadence: int = FEED_CADENCE_MINUTES) -> DataFrame:
    """Per zone name, every stretch without snapshots longer than the feed's cadence.

    A lookup in such a stretch falls back to an older minute or finds
    nothing, so the gaps show where cameras or a region dropped out. Each gap
    runs from the last minute with data (``gap_start``) to the next
    (``gap_end``); ``missing_slots`` counts the 5-minute slots between them.
    The distinct (zone, minute) pairs are found with a partially combined
    aggregate, so copies of a hot zone collapse early; the window then runs
    per zone over its distinct minutes, a series bounded by the time covered.
    """
    minutes = (
        snaps.where(F.col("conzoneName").isNotNull() & F.col("event_ts").isNotNull())
        .select("conzoneName", "event_ts")
        .distinct()
    )
    by_zone = Window.partitionBy("conzoneName").orderBy("event_ts")
    prev = F.lag("event_ts").over(by_zone)
    gaps = minutes.select(
        "conzoneName",
        prev.alias("gap_start"),
        F.col("event_ts").alias("gap_end"),
        ((F.unix_seconds("event_ts") - F.unix_seconds(prev)) / F.lit(60)).cast("long").alias("gap_minutes"),
    )
    return gaps.where(F.col("gap_minutes") > F.lit(cadence)).withColumn(
        "missing_slots", F.floor((F.col("gap_minutes") - F.lit(1)) / F.lit(cadence)).cast("long")
    )


def zone_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches longer than one feed slot in which a zone has no snapshot."""
    _, snaps = _inputs(spark, tables_dir)
    return feed_gaps_of(snaps)


# Congestion grades of the feed: 1 free flow, 2 slow, 3 congested.
GRADE_LEVELS = {"1": 1, "2": 2, "3": 3}
SLOW_LEVEL = 2
CONGESTED_LEVEL = 3


def congestion_episodes_of(snaps: DataFrame, cadence: int = FEED_CADENCE_MINUTES) -> DataFrame:
    """Per zone name, the runs of consecutive minutes with slow or congested flow.

    A zone's minute is graded by the worst grade among its snapshots. An
    episode is a maximal run of the zone's minutes with data that are all
    graded slow or worse, each within one feed slot of the one before (a
    missing slot ends the episode). Columns: the first and last minute of the
    episode, its minutes with data, those graded congested, and the minutes
    from first to last. Minutes are reduced per zone with a partially combined
    aggregate; the running episode number is a window per zone over one row
    per minute, and the episodes aggregate on that same partitioning.
    """
    level = F.lit(None).cast("int")
    for grade, value in GRADE_LEVELS.items():
        level = F.when(F.col("grade") == F.lit(grade), F.lit(value)).otherwise(level)
    minutes = (
        snaps.where(F.col("conzoneName").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("conzoneName", "event_ts")
        .agg(F.max(level).alias("_level"))
    )
    by_zone = Window.partitionBy("conzoneName").orderBy("event_ts")
    degraded = F.coalesce(F.col("_level") >= F.lit(SLOW_LEVEL), F.lit(False))
    prev_degraded = F.coalesce(F.lag(degraded).over(by_zone), F.lit(False))
    within_slot = (F.unix_seconds("event_ts") - F.unix_seconds(F.lag("event_ts").over(by_zone))) <= F.lit(cadence * 60)
    starts = degraded & ~(prev_degraded & F.coalesce(within_slot, F.lit(False)))
    numbered = minutes.withColumn("_degraded", degraded).withColumn(
        "_episode", F.sum(starts.cast("int")).over(by_zone.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    episodes = (
        numbered.where("_degraded")
        .groupBy("conzoneName", "_episode")
        .agg(
            F.min("event_ts").alias("episode_start"),
            F.max("event_ts").alias("episode_end"),
            F.count(F.lit(1)).alias("n_minutes"),
            F.count_if(F.col("_level") == F.lit(CONGESTED_LEVEL)).alias("n_congested"),
        )
    )
    span = ((F.unix_seconds("episode_end") - F.unix_seconds("episode_start")) / F.lit(60)).cast("long")
    return episodes.select("conzoneName", "episode_start", "episode_end", "n_minutes", "n_congested", span.alias("span_minutes"))


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of slow or congested minutes of every zone over the decoded snapshots."""
    _, snaps = _inputs(spark, tables_dir)
    return congestion_episodes_of(snaps)


def zone_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request whose phrase matches no zone, the zone names closest in spelling."""
    reqs, snaps = _inputs(spark, tables_dir)
    names = asof.zone_names(snaps)
    phrases = reqs.select("phrase").distinct().withColumn("run", token_text(name_tokens(F.col("phrase")))).where("run != ''")
    matched = asof.names_by_run(phrases, names).select("run").distinct()
    found = closest_names(phrases.join(matched, "run", "left_anti"), names)
    return reqs.select("request_id", "phrase").join(found, "phrase").select("request_id", "conzoneName", "distance")
