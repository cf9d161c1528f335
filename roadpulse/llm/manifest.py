"""A manifest that proves which rows a dataset holds.

Every row is a leaf of a hash tree, and its proof is the list of hashes beside
its way to the root: who knows the root can check a single row without the
others. Leaves are numbered in each tree. The digits of these numbers are
grouped away one after the other within blocks of bounded size, each level
nesting the nodes below it, until a block is a single struct. Opening that
struct again gives the proofs of all its leaves, without joining them to
anything. Blocks are the leaves of the level of blocks above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import saved
from roadpulse.operators.indexing import add_row_index

#: Nodes with one parent.
FANOUT = 8
#: Levels of a tree in one block, and the leaves that a block can hold.
LEVELS = 3
BLOCK = FANOUT**LEVELS


def digest(parts: Column) -> Column:
    """SHA-256, in lower-case hexadecimal, of an array of texts written one after the other."""
    return F.sha2(F.array_join(parts, ""), 256)


def row_digest(*values: Column) -> Column:
    """The leaf of a row: each value's byte count, a colon and the value, or ``-`` for null, hashed."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """Each block of ``nodes`` (``tree, place, size, node``) as one node, with the same columns.

    ``size`` is the number of nodes in the tree. A node with nothing beside it
    in the whole tree is the root already and is passed on unhashed.
    """
    digits = [F.expr(f"place DIV {FANOUT**i} % {FANOUT}").alias(f"digit{i}") for i in range(LEVELS)]
    at = ["tree", "block", "size"]
    rows = nodes.select("tree", F.expr(f"place DIV {BLOCK}").alias("block"), "size", *digits, "node").repartition("tree", "block")
    for i in range(LEVELS):
        above = [f"digit{j}" for j in range(i + 1, LEVELS)]
        rows = rows.groupBy(*at, *above).agg(F.sort_array(F.collect_list(F.struct(f"digit{i}", "node")))["node"].alias("below"))
        several = F.col("size") > FANOUT**i
        node = F.struct(F.when(several, digest(F.col("below")["hash"])).otherwise(F.col("below")[0]["hash"]).alias("hash"), several.alias("hashed"), "below")
        rows = rows.select(*at, *above, node.alias("node"))
    return rows.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), "node")


def _opened(node: Column, levels: int, way: Column) -> Column:
    """All leaves under ``node`` with the hashes before and after each step of their way up."""
    if not levels:
        return F.array(F.struct(node.alias("node"), way.alias("way")))
    hashes = node["below"]["hash"]

    def below(child: Column, i: Column) -> Column:
        beside = F.struct(
            F.array_join(F.slice(hashes, F.lit(1), i), "").alias("before"), F.array_join(F.slice(hashes, i + 2, F.lit(FANOUT)), "").alias("after")
        )
        return _opened(child, levels - 1, F.when(node["hashed"], F.concat(F.array(beside), way)).otherwise(way))

    return F.flatten(F.transform(node["below"], below))


def _roots(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of ``leaves``, blocks of those, and so on until every tree is one block."""
    levels = [saved(_rolled_up(leaves), "manifest")]
    while levels[-1].where("size > 1").limit(1).count():
        nodes = levels[-1].select("tree", "place", "size", F.struct(F.col("node.hash").alias("hash"), F.struct("tree", "place").alias("leaf")).alias("node"))
        levels.append(saved(_rolled_up(nodes), "manifest"))
    return levels


def _descended(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The way to the top of every leaf: ``leaf, hash, top, way``.

    ``tops`` has ``tree, place, top, way`` of each tree's single block. A block
    and its own way up meet by grouping; everything below opens from there.
    """
    for blocks in reversed(levels):
        both = blocks.select("tree", "place", "node").unionByName(tops, allowMissingColumns=True).groupBy("tree", "place")
        met = both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("node", "top", "way")])
        found = met.select("top", F.explode(_opened(F.col("node"), LEVELS, F.col("way"))).alias("o"))
        found = found.select("o.node.leaf", "o.node.hash", "top", "o.way")
        tops = found if blocks is levels[0] else found.select("leaf.*", "top", "way")
    return tops


def manifest(leaves: DataFrame) -> DataFrame:
    """The proof of every row of ``leaves`` (``tree, key, leaf, changed``).

    Rows of one ``tree`` are its leaves in the order of ``key``; the trees'
    roots, null first, are the leaves of one tree above them. At each level
    eight consecutive nodes, at the end fewer, have one parent, the hash of
    their hashes in a row; a node that is alone in its tree is the root.

    Columns: ``key, leaf, subroot`` (of the row's tree), ``root``,
    ``proof_sha256`` (hash of all hashes beside the way up), ``folded_root``
    (the root as it follows from ``changed``, or from ``leaf`` where that is
    null, and the proof) and ``verified`` (whether the two roots agree). Rows
    with equal keys are ordered by leaf, null keys come first, and repeated
    rows are leaves of their own. No rows give no rows.
    """
    numbered = add_row_index(leaves.select("tree", "key", "leaf", "changed"), ["tree"], ["key", "leaf"], "place")
    sizes = numbered.groupBy(F.col("tree").alias("of")).agg(F.count(F.lit(1)).alias("size"))
    nodes = numbered.join(sizes, F.col("tree").eqNullSafe(F.col("of"))).select(
        "tree", "place", "size", F.struct(F.col("leaf").alias("hash"), F.struct("key", "changed").alias("leaf")).alias("node")
    )
    lower = _roots(nodes)
    trees = add_row_index(lower[-1].select("tree", F.col("node.hash").alias("hash")), [], ["tree"], "place")
    trees = trees.select(F.lit(0).alias("tree"), "place", F.lit(trees.count()).alias("size"), F.struct("hash", F.struct("tree").alias("leaf")).alias("node"))
    upper = _roots(trees)
    no_way = F.array().cast("array<struct<before:string,after:string>>")
    top = upper[-1].select("tree", "place", F.struct(F.col("node.hash").alias("root")).alias("top"), no_way.alias("way"))
    roots = _descended(upper, top)
    roots = roots.select("leaf.tree", F.lit(0).cast("long").alias("place"), F.struct("top.root", F.col("hash").alias("subroot")).alias("top"), "way")
    found = _descended(lower, roots)
    folded = F.aggregate("way", F.coalesce("leaf.changed", "hash"), lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))
    found = found.withColumn("folded_root", folded)
    return found.select(
        "leaf.key", F.col("hash").alias("leaf"), "top.subroot", "top.root",
        digest(F.transform("way", lambda step: F.concat(step["before"], step["after"]))).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("top.root")).alias("verified"),
    )
