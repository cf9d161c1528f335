"""Backward as-of lookups of whole request tables against snapshots.

A lookup may be answered from the request's minute or any of the 10 minutes
before it, and always from the newest of those minutes that has data. Rather
than a range join, each request is expanded to its 11 candidate minutes and
equi-joined on ``(key, minute)``; the newest hit per request is kept with an
aggregate, which combines partially before the shuffle even when one request
or one route is very hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.text import name_tokens, token_text
from roadpulse.functions.times import LOOKBACK_MINUTES, lookback_minutes


def route_zone_minutes(snapshots: DataFrame) -> DataFrame:
    """Distinct ``(routeNo, event_ts, conzoneName)``; the name may be null."""
    return (
        snapshots.where(F.col("routeNo").isNotNull() & F.col("event_ts").isNotNull())
        .select("routeNo", "event_ts", "conzoneName")
        .distinct()
    )


def zones_on_route(
    route_requests: DataFrame,
    snapshots: DataFrame,
    lookback: int = LOOKBACK_MINUTES,
    cap: int | None = None,
) -> DataFrame:
    """The zones of each request's route at the newest minute with data.

    ``route_requests`` has ``request_id, req_ts, code`` (the route code).
    Output: ``request_id, conzoneName, event_ts`` with ``event_ts`` the chosen
    minute, at most ``cap`` names per request if given. Requests with no data in the
    window give no rows.

    Every request answered from the same route and minute gets the same zone
    list, so the cap is applied once per ``(routeNo, event_ts)`` on the
    distinct zones, which are already partitioned that way, before the join.
    """
    asked, questions = _route_questions(route_requests, lookback)
    zones = route_zone_minutes(snapshots.join(questions.select("event_ts").distinct(), "event_ts", "left_semi"))
    capped = zones.where(F.col("conzoneName").isNotNull())
    if cap is not None:
        by_name = Window.partitionBy("routeNo", "event_ts").orderBy("conzoneName")
        capped = capped.withColumn("_n", F.row_number().over(by_name)).where(F.col("_n") <= cap).drop("_n")
    newest = _newest_route_minutes(asked, questions, _zones_per_minute(zones))
    return newest.join(capped, ["routeNo", "event_ts"]).select("request_id", "conzoneName", "event_ts")


def has_zones_on_route(route_requests: DataFrame, snapshots: DataFrame, lookback: int = LOOKBACK_MINUTES) -> DataFrame:
    """The distinct ``request_id`` that ``zones_on_route`` has rows for, without listing the zones."""
    asked, questions = _route_questions(route_requests, lookback)
    minutes = _zones_per_minute(route_zone_minutes(snapshots.join(questions.select("event_ts").distinct(), "event_ts", "left_semi")))
    newest = _newest_route_minutes(asked, questions, minutes)
    return newest.join(minutes.where("named > 0"), ["routeNo", "event_ts"], "left_semi").select("request_id").distinct()


def _route_questions(route_requests: DataFrame, lookback: int) -> tuple[DataFrame, DataFrame]:
    """The requests with their ``_minute``, and each route and minute they ask for once, per candidate minute."""
    asked = route_requests.where(F.col("code").isNotNull()).select(
        "request_id", F.col("code").alias("routeNo"), F.date_trunc("minute", "req_ts").alias("_minute")
    )
    distinct = asked.select("routeNo", "_minute").distinct()
    return asked, distinct.withColumn("event_ts", F.explode(lookback_minutes(F.col("_minute"), lookback)))


def _zones_per_minute(zones: DataFrame) -> DataFrame:
    """Each route's minutes with data, and how many zones have a name then."""
    return zones.groupBy("routeNo", "event_ts").agg(F.count("conzoneName").alias("named"))


def _newest_route_minutes(asked: DataFrame, questions: DataFrame, minutes: DataFrame) -> DataFrame:
    """``request_id, routeNo, event_ts``: the newest of ``minutes`` that each request may be answered from."""
    found = questions.join(minutes, ["routeNo", "event_ts"]).groupBy("routeNo", "_minute").agg(F.max("event_ts").alias("event_ts"))
    return asked.join(found, ["routeNo", "_minute"]).groupBy("request_id", "routeNo").agg(F.max("event_ts").alias("event_ts"))


def zone_names(snapshots: DataFrame) -> DataFrame:
    """Distinct non-null zone names with their tokens and token count."""
    names = snapshots.where(F.col("conzoneName").isNotNull()).select("conzoneName").distinct()
    return names.withColumn("tokens", name_tokens(F.col("conzoneName"))).withColumn(
        "n_tokens", F.size("tokens").cast("int")
    )


def names_by_run(runs: DataFrame, names: DataFrame) -> DataFrame:
    """``run, conzoneName, n_tokens``: the names in which each distinct ``run`` of tokens occurs.

    ``runs`` are written as by ``token_text``; ``names`` come from
    ``zone_names``. Each name is cut into the runs that start with a token and
    have a length that are asked for together, and these are joined as a whole.
    So a word that very many names and phrases share pairs none of them that
    don't match.
    """
    tokens = F.split("run", " ")
    asked = runs.where("run != ''").select("run").distinct()
    lengths = asked.select(F.get(tokens, F.lit(0)).alias("_first"), F.size(tokens).alias("_length")).distinct()
    starts = names.select("conzoneName", "tokens", "n_tokens", F.posexplode("tokens").alias("_at", "_first"))
    cut = starts.join(lengths, "_first").where(F.col("_at") + F.col("_length") <= F.col("n_tokens"))
    found = cut.select(token_text(F.slice("tokens", F.col("_at") + 1, F.col("_length"))).alias("run"), "conzoneName", "n_tokens")
    return found.join(asked, "run", "left_semi").distinct()


def match_zone_phrase(phrase_requests: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of a request and a zone name whose tokens contain the phrase's.

    ``phrase_requests`` has ``request_id, phrase`` (other columns are kept);
    ``names`` comes from ``zone_names``.
    """
    reqs = phrase_requests.withColumn("run", token_text(name_tokens(F.col("phrase"))))
    return reqs.join(names_by_run(reqs, names), "run").drop("run")


STATUS_FIELDS = ["msg_offset", "stdHour", "routeNo", "speed", "timeAvg", "trafficAmout", "shareRatio"]


def first_snapshot_per_zone_minute(snapshots: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per ``(conzoneName, event_ts)`` the snapshot with the smallest ``msg_offset``.

    A status lookup that lands on a zone's minute always prefers its earliest
    delivered snapshot (every other order key is the same within one zone and
    minute), so this is all such a lookup can pick. Reducing before the join
    keeps a zone-minute with very many copies from being paired copy by copy
    with every phrase; the min over a struct led by ``msg_offset`` combines
    partially before the shuffle. Output: ``conzoneName, event_ts`` and
    ``fields``, which must include ``msg_offset``.
    """
    fields = fields or STATUS_FIELDS
    rest = [f for f in fields if f != "msg_offset"]
    first = (
        snapshots.where(F.col("conzoneName").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("conzoneName", "event_ts")
        .agg(F.min(F.struct("msg_offset", *rest)).alias("_s"))
    )
    return first.select("conzoneName", "event_ts", "_s.msg_offset", *[f"_s.{f}" for f in rest])


def phrase_questions(phrase_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests with their ``run`` and ``_minute``, and each question they ask once.

    Requests for the same run of tokens in the same minute have the same answer.
    """
    run = token_text(name_tokens(F.col("phrase")))
    asked = phrase_requests.select("request_id", "req_ts", "phrase", run.alias("run"), F.date_trunc("minute", "req_ts").alias("_minute"))
    asked = asked.where("run != '' AND _minute IS NOT NULL")
    return asked, asked.select("run", "_minute").distinct()


def newest_answers(
    asked: DataFrame,
    questions: DataFrame,
    snapshots: DataFrame,
    ranked_names: DataFrame,
    rank: list[str],
    fields: list[str],
    lookback: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Each request with the first matching snapshot of the newest minute that has one.

    ``asked`` and ``questions`` come from ``phrase_questions``. ``ranked_names``
    pair each ``run`` with the names it matches; snapshots of one minute are
    ordered by their name's ``rank`` columns, then ``msg_offset``. The first one is
    found once per run and minute, before any request is looked at: rows grow
    with the snapshots and with the requests, not with how many zones a phrase
    matches times how often it is asked. Only what orders the snapshots takes part
    in that search; the ``fields`` are looked up for the answers. Output:
    ``request_id, req_ts, phrase, event_ts``, the ``rank`` columns, and ``fields``
    of the snapshot.
    """
    snapshots = first_snapshot_per_zone_minute(snapshots, fields)
    # Names differ within a minute, so an order by name needs nothing after it.
    order = rank if "conzoneName" in rank else [*rank, "msg_offset", "conzoneName"]
    first = snapshots.join(ranked_names, "conzoneName").groupBy("run", "event_ts").agg(F.min(F.struct(*order)).alias("_s"))
    # The size Spark expects leaves out that each question becomes a row per minute: too many to send to every executor.
    wanted = questions.withColumn("event_ts", F.explode(lookback_minutes(F.col("_minute"), lookback))).hint("merge")
    newest = wanted.join(first, ["run", "event_ts"]).groupBy("run", "_minute").agg(F.max(F.struct("event_ts", "_s")).alias("_n"))
    answers = newest.select("run", "_minute", "_n.event_ts", *[f"_n._s.{c}" for c in order if c != "msg_offset"])
    return asked.join(answers.join(snapshots, ["conzoneName", "event_ts"]), ["run", "_minute"]).drop("run", "_minute")


def zone_status(
    phrase_requests: DataFrame,
    snapshots: DataFrame,
    lookback: int = LOOKBACK_MINUTES,
    fields: list[str] | None = None,
) -> DataFrame:
    """The newest status of the best matching zone for each phrase request.

    ``phrase_requests`` has ``request_id, req_ts, phrase``. The chosen minute
    is the newest in the window with a snapshot whose name matches; among its
    matching snapshots the pick has the fewest name tokens, then the smallest
    name, then the smallest ``msg_offset``. Output: ``request_id, req_ts,
    phrase, msg_offset, conzoneName, event_ts`` and the other ``fields`` of
    the snapshot.
    """
    fields = fields or STATUS_FIELDS
    asked, questions = phrase_questions(phrase_requests)
    # Snapshots of minutes that no request may be answered from are left out early.
    minutes = questions.select("_minute").distinct().select(F.explode(lookback_minutes(F.col("_minute"), lookback)).alias("event_ts")).distinct()
    snapshots = snapshots.join(minutes, "event_ts", "left_semi")
    matches = names_by_run(questions, zone_names(snapshots))
    answers = newest_answers(asked, questions, snapshots, matches, ["n_tokens", "conzoneName"], fields, lookback)
    lead = ["msg_offset", "conzoneName", "event_ts"]
    return answers.select("request_id", "req_ts", "phrase", *lead, *[f for f in fields if f not in lead])


def latest_status(snapshots: DataFrame, fields: list[str]) -> DataFrame:
    """Per zone name, the snapshot with the greatest ``event_ts``, then ``msg_offset``.

    A max over a struct ordered by those keys, so hot zones combine
    partially before the shuffle.
    """
    best = (
        snapshots.where(F.col("conzoneName").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("conzoneName")
        .agg(F.max(F.struct("event_ts", "msg_offset", *[f for f in fields if f not in ("event_ts", "msg_offset")])).alias("_s"))
    )
    return best.select("conzoneName", "_s.event_ts", "_s.msg_offset", *[f"_s.{f}" for f in fields if f not in ("event_ts", "msg_offset")])
