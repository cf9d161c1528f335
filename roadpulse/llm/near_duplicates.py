"""Texts that share most of their word n-grams: a Jaccard similarity join.

Texts whose MinHash values agree in some band are candidates. Candidates are
compared hash by hash: after each batch of hashes, pairs whose posterior
probability of reaching the threshold is below a tolerance are dropped. The
others are verified on their whole n-gram sets. Equal texts are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import broadcast_if_small, saved, text_key
from roadpulse.llm.components import components


@dataclass(frozen=True)
class Similarity:
    """What counts as similar, and how pairs are found.

    ``words`` in an n-gram; least Jaccard ``threshold``. A pair at the
    threshold agrees in none of ``bands`` bands of ``rows`` hashes with a
    probability of (1 - threshold^rows)^bands, under 1 in 100,000 by default.
    ``step`` hashes are compared at a time; a pair is dropped when it reaches
    the threshold with a probability under ``tolerance``. ``block`` texts are
    compared with each other in one piece of work.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 30
    rows: int = 5
    step: int = 30
    tolerance: float = 1e-6
    block: int = 512


def grams(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    A text of fewer words is one n-gram; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").split()
    if not found:
        return np.empty(0, np.uint64)
    h = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    n = max(1, len(h) - words + 1)
    out = np.zeros(n, np.uint64)
    for j in range(min(words, len(h))):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += h[j : j + n]
        out ^= out >> np.uint64(31)
    return np.unique(out)


@lru_cache(maxsize=4)
def _seeds(count: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.RandomState(11).randint(0, 1 << 32, size=(2, count, 1), dtype=np.uint64).astype(np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def min_hashes(grams: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of a set of at least one n-gram."""
    factor, shift = _seeds(count)
    out = np.full(count, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(grams), 2048):
        part = grams[at : at + 2048]
        x = part.astype(np.uint32) * factor
        x ^= (part >> np.uint64(32)).astype(np.uint32) + shift
        x *= np.uint32(0x85EBCA6B)
        np.minimum(out, x.min(axis=1), out=out)
    return out


@lru_cache(maxsize=8)
def least_matches(total: int, step: int, threshold: float, tolerance: float) -> dict[int, int]:
    """By hashes compared, the fewest equal ones with which a pair goes on.

    The similarity's prior is uniform, so after m of n equal hashes it follows
    a Beta(m + 1, n - m + 1) distribution, summed here on a fine grid.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = {}
    for n in range(step, total + 1, step):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        mass = np.exp(log - log.max(axis=1, keepdims=True))
        reach = mass[:, grid >= threshold].sum(axis=1) / mass.sum(axis=1)
        out[n] = int(np.argmax(reach >= tolerance))
    return out


def candidates(a: np.ndarray, b: np.ndarray, rule: Similarity) -> np.ndarray:
    """For signatures ``a`` and ``b`` (one a row), which pairs survive the pruning."""
    total, equal = a.shape[1], np.zeros((len(a), len(b)), np.uint8)
    for n, least in least_matches(total, rule.step, rule.threshold, rule.tolerance).items():
        equal += (a[:, None, n - rule.step : n] == b[None, :, n - rule.step : n]).sum(axis=2, dtype=np.uint8)
        alive = equal >= least
        if not alive.any():
            break
    return alive


def similar(a: list[np.ndarray], b: list[np.ndarray], alive: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the surviving pairs reach the threshold, by their exact n-gram sets."""
    out = np.zeros_like(alive)
    rows, cols = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    if not len(rows):
        return out
    if alive.sum() <= 4 * (len(rows) + len(cols)):
        for i, j in zip(*np.nonzero(alive)):
            common = len(np.intersect1d(a[i], b[j], assume_unique=True))
            out[i, j] = common >= threshold * (len(a[i]) + len(b[j]) - common)
        return out
    # Many pairs among few texts: count the common n-grams of all of them as products of 0/1 matrices.
    left, right = np.concatenate([a[i] for i in rows]), np.concatenate([b[j] for j in cols])
    shared = np.intersect1d(left, right)
    at = [np.repeat(np.arange(len(own)), [len(side[i]) for i in own]) for side, own in ((a, rows), (b, cols))]
    common = np.zeros((len(rows), len(cols)), np.float32)
    for begin in range(0, len(shared), 8192):
        part, sides = shared[begin : begin + 8192], []
        for flat, owner, own in ((left, at[0], rows), (right, at[1], cols)):
            k = np.minimum(np.searchsorted(part, flat), len(part) - 1)
            hit = part[k] == flat
            side = np.zeros((len(own), len(part)), np.float32)
            side[owner[hit], k[hit]] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    sizes = np.array([len(a[i]) for i in rows])[:, None] + np.array([len(b[j]) for j in cols])[None, :]
    out[np.ix_(rows, cols)] = alive[np.ix_(rows, cols)] & (common >= threshold * (sizes - common))
    return out


def _marks(rule: Similarity):
    """Adds the MinHash values of texts that have words, as bytes."""

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [min_hashes(grams(t, rule.words), rule.bands * rule.rows).tobytes() for t in batch["text"]]
            yield batch[["key", "text"]].assign(marks=own)

    return marks


def _sides(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The signatures of a piece of work, and the places of the two blocks that meet in it."""
    marks = np.frombuffer(b"".join(group["marks"]), np.uint32).reshape(len(group), -1)
    halves = [np.flatnonzero(group["half"].to_numpy() == h) for h in (0, 1)]
    return marks, halves[0], halves[0] if group["low"].iat[0] == group["high"].iat[0] else halves[1]


def _prune(rule: Similarity):
    """Keeps the texts that may be similar to another one of the same piece of work."""

    def prune(group: pd.DataFrame) -> pd.DataFrame:
        marks, first, second = _sides(group)
        alive = candidates(marks[first], marks[second], rule)
        if first is second:
            np.fill_diagonal(alive, False)
        kept = np.union1d(first[alive.any(axis=1)], second[alive.any(axis=0)])
        return group.iloc[kept][["key", "component", "low", "high", "half"]]

    return prune


def _compare(rule: Similarity):
    """Compares the texts of one group's block, or of two blocks, with each other."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [grams(t, rule.words) for t in group["text"]]
        marks, first, second = _sides(group)
        links, root, copies = np.zeros(len(group), np.int64), np.arange(len(group)), group["copies"].to_numpy()
        found = similar([sets[i] for i in first], [sets[j] for j in second], candidates(marks[first], marks[second], rule), rule.threshold)
        if first is second:
            np.fill_diagonal(found, False)
        links[first] += found @ copies[second]
        if first is not second:
            links[second] += found.T @ copies[first]
        while True:  # the least position that links lead to
            before = root.copy()
            for own, other, linked in ((first, second, found), (second, first, found.T)):
                near = np.where(linked, root[other][None, :], len(group)).min(axis=1, initial=len(group))
                root[own] = np.minimum(root[own], near)
            root = root[root]
            if (root == before).all():
                break
        keys = group["key"].to_numpy()
        return pd.DataFrame({"key": keys, "links": links, "root": keys[root]})

    return compare


def _bands(rule: Similarity):
    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, marks = [], []
            for key, text in zip(batch["key"], batch["text"]):
                if len(own := grams(text, rule.words)):
                    keys.append(key)
                    marks.append(min_hashes(own, rule.bands * rule.rows))
            if keys:
                parts = np.stack(marks).reshape(len(keys) * rule.bands, rule.rows)
                mixed = np.tile(np.arange(rule.bands, dtype=np.uint64), len(keys))
                for column in parts.T:
                    mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(32)
                yield pd.DataFrame({"band": mixed.view(np.int64), "key": np.repeat(np.array(keys, dtype=object), rule.bands)})

    return bands


def _classed(df: DataFrame, key: str, text: str, rule: Similarity) -> DataFrame:
    """Per row of ``df`` its ``id``, text ``key``, ``class``, ``n_links`` and ``copies``."""
    rows = saved(df.select(F.col(key).alias("id"), text_key(F.col(text)).alias("key")).withColumn("row", F.monotonically_increasing_id()), "text_keys")
    texts = df.select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    bands = saved(texts.mapInPandas(_bands(rule), "band long, key binary"), "bands")
    heads = bands.groupBy("band").agg(F.min("key").alias("a"), F.max("key").alias("z")).where("a != z").select("band", "a")
    edges = bands.join(broadcast_if_small(saved(heads, "shared_bands")), "band").select(F.col("key").alias("b"), "a").where("a != b")
    groups = saved(components(edges), "groups")

    # Number the texts of each group, and let each pair of blocks meet once.
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"))
    members = saved(groups.withColumnRenamed("node", "key").join(copies, "key"), "groups")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / rule.block).cast("int").alias("blocks"))
    members = members.join(sizes, "component")
    once = texts.join(broadcast_if_small(groups.select(F.col("node").alias("key"))), "key", "left_semi").dropDuplicates(["key"])
    marked = once.mapInPandas(_marks(rule), "key binary, text string, marks binary")
    marked = saved(members.join(marked, "key"), "marked_texts")

    # In groups of several blocks only the signatures meet; a text follows where it has a partner left.
    tiles = marked.where("blocks > 1").select("key", "component", "blocks", "marks")
    tiles = tiles.withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "component", "marks", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).cast("int").alias("half"),
    )
    place = "key binary, component binary, low int, high int, half int"
    met = saved(tiles.groupBy("component", "low", "high").applyInPandas(_prune(rule), place), "surviving_texts")
    work = marked.where("blocks = 1").select("component", F.lit(0).alias("low"), F.lit(0).alias("high"), F.lit(0).alias("half"), "key", "copies", "text", "marks")
    work = work.unionAll(met.join(marked.drop("component"), "key").select(work.columns))
    found = saved(
        work.groupBy("component", "low", "high").applyInPandas(_compare(rule), "key binary, links long, root binary"), "similar_texts"
    )
    links = found.groupBy("key").agg(F.sum("links").alias("n_links"))
    classes = components(found.where("key != root").select(F.col("key").alias("a"), F.col("root").alias("b")))

    rows = rows.join(copies, "key").join(links, "key", "left").join(classes.withColumnRenamed("node", "key"), "key", "left")
    return saved(rows.withColumn("class", F.coalesce("component", "key")), "classes")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", rule: Similarity = Similarity()) -> DataFrame:
    """Per row of ``df``: ``key``, ``class_id``, ``n_links``, ``n_copies`` and ``is_first``.

    Rows of one class are linked by chains of pairs that reach the threshold;
    ``class_id`` is the class's least key, null if all its keys are. ``n_links``
    counts the other rows whose text differs and is similar, ``n_copies`` the
    rows with the same text, this one included. ``is_first`` marks one row of
    each class: the least key, nulls last; among rows that repeat that key, one
    of them. Null and empty texts are one text, similar to no other.
    """
    rows = _classed(df, key, text, rule)
    first = rows.groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key", "row")).alias("first"))
    return rows.join(first, "class").select(
        F.col("id").alias(key), F.col("first.id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("copies").alias("n_copies"), (F.col("row") == F.col("first.row")).alias("is_first"),
    )


def deduplicated(df: DataFrame, key: str = "doc_id", text: str = "text", rule: Similarity = Similarity()) -> DataFrame:
    """One row of each class of ``near_duplicates``, with the columns of ``df``.

    It has the class's least key. Of rows that agree in key and text but differ
    elsewhere, any one stays.
    """
    rows = _classed(df, key, text, rule)
    same = rows.groupBy("class", "id", "key").agg(F.count("*").alias("rows"))
    first = same.groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key", "rows")).alias("first"))
    kept = broadcast_if_small(saved(first.select("first.id", "first.key", "first.rows"), "kept"))
    own = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("own"), F.col(key).alias("own_id"), text_key(F.col(text)).alias("own_key"))
    left = own.join(kept, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")))
    repeated = left.where("rows > 1").dropDuplicates(["id", "key"])
    return left.where("rows = 1").unionAll(repeated).select("own.*")
