"""The road network that the zone names spell out: driving times, parts, roads without a detour.

A zone is named after the two interchanges it joins (``A-B``), so the zones
form a graph. Quickest ways are found by widening a frontier: each round lets
the interchanges whose time improved pass it on to their neighbours, and stops
when nothing improves. Every round is one join and one aggregate over the
links, written to the shared folder, so neither the graph nor the times pass
through the driver. Parts of the network and the ways back to their first
interchange are found the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.text import composed
from roadpulse.session import saved


def road_links(batch: DataFrame) -> DataFrame:
    """Mean minutes between neighbouring interchanges: ``origin, interchange, minutes``, both ways.

    Names without exactly two different ends are left out, as are travel times
    that are null or negative (no value).
    """
    ends = F.split("conzoneName", "-")
    a, b = F.trim(F.get(ends, F.lit(0))), F.trim(F.get(ends, F.lit(1)))
    named = batch.where((F.size(ends) == 2) & (F.col("timeAvg") >= 0)).select(a.alias("a"), b.alias("b"), "timeAvg")
    named = named.where((F.col("a") != "") & (F.col("b") != "") & (F.col("a") != F.col("b")))
    segments = named.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.avg("timeAvg").alias("minutes"))
    ways = F.array(F.struct(F.col("a").alias("origin"), F.col("b").alias("interchange")), F.struct(F.col("b").alias("origin"), F.col("a").alias("interchange")))
    return segments.select(F.explode(ways).alias("way"), "minutes").select("way.*", "minutes")


def best_connected(links: DataFrame) -> str | None:
    """The interchange with the most neighbours, the first by name among equals."""
    first = links.groupBy("origin").count().orderBy(F.desc("count"), "origin").first()
    return first["origin"] if first else None


def quickest_times(links: DataFrame, start: str) -> DataFrame:
    """Least minutes from ``start`` to each interchange that ``links`` reach."""
    times = links.sparkSession.createDataFrame([(start, 0.0, True)], "interchange string, minutes double, improved boolean")
    while not times.where("improved").isEmpty():
        onward = times.where("improved").select(F.col("interchange").alias("origin"), F.col("minutes").alias("so_far"))
        passed_on = onward.join(links, "origin").select("interchange", (F.col("so_far") + F.col("minutes")).alias("minutes"), F.lit(None).cast("double").alias("known"))
        known = times.select("interchange", "minutes", F.col("minutes").alias("known"))
        best = known.unionAll(passed_on).groupBy("interchange").agg(F.min("minutes").alias("minutes"), F.max("known").alias("known"))
        best = best.select("interchange", "minutes", (F.col("known").isNull() | (F.col("minutes") < F.col("known"))).alias("improved"))
        times = saved(best, "quickest_times")
    return times.drop("improved")


def zone_segments(batch: DataFrame) -> DataFrame:
    """The road segment that each zone name spells out: ``conzoneName, a, b``.

    The ends are in composed Unicode form, ``a`` first in code-point order.
    Names without exactly two different ends are left out. Only distinct names
    go through Python.
    """
    names = batch.where(F.col("conzoneName").isNotNull()).select("conzoneName").distinct()
    ends = names.select("conzoneName", F.split(composed("conzoneName"), "-").alias("ends")).where(F.size("ends") == 2)
    named = ends.select("conzoneName", F.trim(F.col("ends")[0]).alias("x"), F.trim(F.col("ends")[1]).alias("y"))
    named = named.where((F.col("x") != "") & (F.col("y") != "") & (F.col("x") != F.col("y")))
    return named.select("conzoneName", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def both_ways(edges: DataFrame) -> DataFrame:
    """Each edge ``a, b`` as ``node, other`` from either end."""
    return edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(edges.select("b", "a"))


def rooted(edges: DataFrame) -> DataFrame:
    """``node, root, hops`` of every node in ``edges`` (``a, b``, stored).

    ``root`` is the first node, in order, of the connected part that the node
    is in; ``hops`` are the fewest edges to it. Each round, the nodes that
    learned of a better root or a shorter way tell their neighbours.
    """
    near = both_ways(edges)
    nodes = near.select("node").distinct().select("node", F.struct(F.col("node").alias("root"), F.lit(0).alias("hops")).alias("best"), F.lit(True).alias("improved"))
    while True:
        nodes = saved(nodes, "rooted")
        news = nodes.where("improved")
        if news.isEmpty():
            return nodes.select("node", "best.*")
        told = news.join(near, "node").select(F.col("other").alias("node"), F.struct("best.root", (F.col("best.hops") + 1).alias("hops")).alias("best"))
        known = nodes.select("node", "best", F.col("best").alias("known"))
        best = known.unionByName(told, allowMissingColumns=True).groupBy("node").agg(F.min("best").alias("best"), F.max("known").alias("known"))
        nodes = best.select("node", "best", (F.col("best") < F.col("known")).alias("improved"))


def bridges(edges: DataFrame) -> DataFrame:
    """The edges of ``edges`` (distinct ``a < b``, stored) that lie on no loop: ``a, b, n_cut_off``.

    Every node but the root of its part has one edge toward it; these form a
    tree. Each other edge closes a loop. It gets a random 128-bit mark at both
    ends, and the marks below a tree edge are combined so that equal ones
    cancel: what is left comes from loops through the edge, and nothing is left
    exactly for a bridge. Sums below all nodes take few rounds, since each
    round doubles the distance they reach. ``n_cut_off`` counts the nodes in the
    smaller of the two parts that closing the edge leaves.
    """
    nodes = rooted(edges)
    near = both_ways(edges).join(nodes, "node").join(nodes.select(F.col("node").alias("other"), F.col("hops").alias("other_hops")), "other")
    upward = near.where("other_hops < hops").groupBy("node").agg(F.min("other").alias("up"))
    tree = upward.select(F.least("node", "up").alias("a"), F.greatest("node", "up").alias("b"))
    marks = [F.xxhash64("a", "b", F.lit(seed)).alias(name) for seed, name in enumerate(("m1", "m2"))]
    loops = edges.join(tree, ["a", "b"], "left_anti").select("a", "b", *marks)
    ends = loops.select(F.col("a").alias("node"), "m1", "m2").unionAll(loops.select("b", "m1", "m2"))
    own = ends.groupBy("node").agg(F.bit_xor("m1").alias("m1"), F.bit_xor("m2").alias("m2"))
    zero = F.lit(0).cast("long")
    below = nodes.join(upward, "node", "left").join(own, "node", "left").select(
        "node", "root", "up", F.col("up").alias("ahead"), F.coalesce("m1", zero).alias("m1"), F.coalesce("m2", zero).alias("m2"), F.lit(1).cast("long").alias("size")
    )
    while True:
        below = saved(below, "bridges")
        passing = below.where("ahead IS NOT NULL")
        if passing.isEmpty():
            break
        given = passing.select(F.col("ahead").alias("node"), "m1", "m2", "size")
        sums = below.select("node", "m1", "m2", "size").unionAll(given).groupBy("node")
        sums = sums.agg(F.bit_xor("m1").alias("m1"), F.bit_xor("m2").alias("m2"), F.sum("size").alias("size"))
        further = below.select(F.col("node").alias("ahead"), F.col("ahead").alias("next"))
        below = below.select("node", "root", "up", "ahead").join(further, "ahead", "left").join(sums, "node").select(
            "node", "root", "up", F.col("next").alias("ahead"), "m1", "m2", "size"
        )
    whole = below.where("up IS NULL").select("root", F.col("size").alias("whole"))
    found = below.where("up IS NOT NULL AND m1 = 0 AND m2 = 0").join(whole, "root")
    return found.select(
        F.least("node", "up").alias("a"), F.greatest("node", "up").alias("b"), F.least("size", F.col("whole") - F.col("size")).alias("n_cut_off")
    )


def jammed_parts(points: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """``points`` (distinct ``a, b, ts``, stored) with ``jam``, equal for those of one traffic jam.

    Points belong together if they share an interchange and lie at most
    ``gap_minutes`` apart, and so on. All points at an interchange without a
    longer pause are together in any case, so each such stretch is one node,
    and a point joins the stretches at its segment's two ends. That keeps the
    graph as small as the points, however many meet at one interchange.
    """
    times = both_ways(points.select("a", "b", "ts").select(F.struct("a", "ts").alias("a"), F.struct("b", "ts").alias("b"))).select("node.*").distinct()
    times = times.toDF("place", "ts")
    by_time = Window.partitionBy("place").orderBy("ts")
    starts = F.coalesce(F.col("ts") > F.lag("ts").over(by_time) + F.expr(f"INTERVAL {gap_minutes} MINUTES"), F.lit(True))
    since = times.withColumn("since", F.when(starts, F.col("ts"))).withColumn("since", F.max("since").over(by_time))
    since = saved(since, "stretches")
    sides = [since.select(F.col("place").alias(end), "ts", F.struct("since", "place").alias(f"{end}_stretch")) for end in ("a", "b")]
    placed = points.join(sides[0], ["a", "ts"]).join(sides[1], ["b", "ts"])
    placed = saved(placed, "placed")
    parts = rooted(placed.select(F.col("a_stretch").alias("a"), F.col("b_stretch").alias("b")).distinct())
    return placed.join(parts.select(F.col("node").alias("a_stretch"), F.col("root").alias("jam")), "a_stretch").drop("a_stretch", "b_stretch")
