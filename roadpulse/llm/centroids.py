"""Clustering of vectors around centroids, exactly and in whole numbers.

The nearest centroid is found by walking lists: each centroid has the others in
order of their distance from it. A vector walks the list of the nearest one met
so far, starts over on the list of a nearer one as soon as it meets it, and
stops at the first centroid more than twice as far from the list's owner as the
vector is, since none from there on can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import saved

#: Largest size of a whole-number component for which squared distances of vectors of 1,024 components fit 64 bits.
LARGEST = 1 << 25


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component ``x``, as integers."""
    return F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("int"))


def usable(vector: Column, size: int, scale: int) -> Column:
    """True for vectors of ``size`` components, none null, NaN, infinite or of a size beyond ``LARGEST`` once scaled."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == size) & fits, F.lit(False))


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per centroid all centroids, nearest first, and their squared distances from it."""
    apart = np.stack([((centroids - c) ** 2).sum(1) for c in centroids])
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, 1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones the smallest number."""
    lists, apart = neighbour_lists(centroids)
    n, k = len(vectors), len(centroids)
    owner, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
    least = ((vectors - centroids[0]) ** 2).sum(1)
    visited = np.zeros((n, k), bool)
    visited[:, 0] = True
    walking = np.arange(n)
    while len(walking):
        # Distances are squared here: more than twice as far is more than four times the square.
        walking = walking[apart[owner[walking], place[walking]] <= 4 * least[walking]]
        met = lists[owner[walking], place[walking]]
        new = ~visited[walking, met]
        rows, met = walking[new], met[new]
        visited[rows, met] = True
        distance = ((vectors[rows] - centroids[met]) ** 2).sum(1)
        nearer = (distance < least[rows]) | ((distance == least[rows]) & (met < owner[rows]))
        place[walking] += 1
        rows, met = rows[nearer], met[nearer]
        owner[rows], least[rows], place[rows] = met, distance[nearer], 0
        walking = walking[place[walking] < k]
    return owner, least


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The batch's vectors as rows of 64-bit integers."""
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """Per non-empty cluster its count and component sums, added up in the tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = centroids.shape
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch, size)
            owner, _ = nearest(rows, centroids)
            for c in np.unique(owner):
                mine = rows[owner == c]
                total[c] += [len(mine), *mine.sum(0)]
        c, at = np.nonzero(total)
        yield pa.record_batch([pa.array(c), pa.array(at), pa.array(total[c, at])], ["cluster", "at", "total"])

    parts = vectors.select("vector").mapInArrow(add, "cluster long, at long, total long")
    found: dict[int, list[int]] = {}
    for row in parts.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        found.setdefault(row.cluster, [0] * (centroids.shape[1] + 1))[row.at] = int(row.total)
    return found


def clustered(df: DataFrame, key: str, vector: str, size: int = 64, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """The cluster of every usable vector of ``df``, after ``rounds`` rounds.

    Components become whole numbers (``whole_numbers``), so that sums do not
    depend on their order and each run gives the same clusters. Centroids start
    as the ``k`` vectors whose hashes of ``seed`` and key are smallest; of
    fewer vectors each is one. A round takes every vector to the nearest
    centroid, then each centroid to the floor of its vectors' mean; one without
    vectors stays where it is.

    Columns: ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances added up over the cluster and over all), and
    ``centroid`` (its components). Vectors that ``usable`` refuses are left
    out; repeated rows count as often as they occur; a null key is hashed as
    an empty one. Without usable vectors there are no rows. The driver holds
    ``k`` centroids, never vectors.
    """
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector")).where(usable(F.col("vector"), size, scale))
    rows = saved(rows.select("key", whole_numbers(F.col("vector"), scale).alias("vector")), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(drawn, "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first] or np.zeros((1, size)), np.int64)
    for _ in range(rounds if first else 0):
        for c, (count, *sums) in _sums(rows, centroids).items():
            centroids[c] = [s // count for s in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, least = nearest(_matrix(batch, size), centroids)
            yield pa.record_batch([batch.column("key"), pa.array(owner.astype(np.int32)), pa.array(least)], ["key", "cluster", "distance"])

    placed = saved(rows.mapInArrow(assign, f"key {rows.schema['key'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()]
    about = df.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(about), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
