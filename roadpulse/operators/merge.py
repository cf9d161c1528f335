"""Cleaning and merging of camera readings into one snapshot per zone and poll.

The feed lists several cameras per road segment (zone). Readings that carry
the no-value marker are dropped, then all cameras of one zone name in one
poll are merged. The merge is an ordered fold, not a mean: starting from the
first camera's value, each next camera moves the value halfway to its own,
rounded half to even. ``[100, 80, 40]`` gives 65 and its reverse gives 80.

A group is the cameras of one zone in one poll, so its size is bounded by the
size of one poll response. When readings come from ``distinct_polls`` the
data is already hash-partitioned by ``poll_id`` and grouping by
``(poll_id, conzoneName)`` adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.measures import (
    batch_int,
    decimal_exact,
    decimal_number,
    is_sentinel,
    rounded_midpoint,
    whole_text,
)
from roadpulse.sources.schemas import ATTRIBUTES, MEASURES, SENTINEL_MEASURES

ZONE_KEYS = ["poll_id", "conzoneName"]


def drop_sentinels(readings: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop readings whose text in any of ``cols`` is exactly ``-1``.

    Defaults to volume, occupancy and speed; a travel time of -1 is kept.
    Null is not the marker, and neither is ``'-1.0'`` or ``' -1'``.
    """
    cond = F.lit(True)
    for c in cols or SENTINEL_MEASURES:
        cond = cond & ~is_sentinel(c)
    return readings.where(cond)


def fold_measure(cameras: Column, measure: str) -> Column:
    """The halving fold of one measure over a pos-sorted array of cameras.

    One camera passes its text through unchanged. With several, a value that
    is null or not a decimal number makes the result null; otherwise the
    result is printed as integer text.
    """
    values = F.transform(cameras, lambda c: decimal_number(c[measure]))
    n = F.size(cameras)
    folded = F.aggregate(
        F.slice(values, 2, n - 1), F.element_at(values, 1), lambda acc, x: rounded_midpoint(acc, x)
    )
    return F.when(n == 1, F.element_at(cameras, 1)[measure]).otherwise(whole_text(folded))


def merge_cameras(
    readings: DataFrame,
    keys: list[str] | None = None,
    measures: list[str] | None = None,
    attributes: list[str] | None = None,
) -> DataFrame:
    """One snapshot per ``keys`` group, measures merged by the halving fold.

    Readings need a ``pos`` column giving feed order within a poll. Output:
    the keys, ``first_pos``, ``n_cameras``, the attributes of the
    lowest-``pos`` reading and each measure as text.
    """
    keys = keys or ZONE_KEYS
    measures = measures if measures is not None else MEASURES
    attributes = attributes if attributes is not None else ATTRIBUTES
    payload = F.struct(F.col("pos"), *[F.col(m) for m in measures], *[F.col(a) for a in attributes])
    grouped = readings.groupBy(*keys).agg(F.array_sort(F.collect_list(payload)).alias("_cams"))
    first = F.element_at(F.col("_cams"), 1)
    return grouped.select(
        *keys,
        first["pos"].alias("first_pos"),
        F.size("_cams").cast("int").alias("n_cameras"),
        *[first[a].alias(a) for a in attributes],
        *[fold_measure(F.col("_cams"), m).alias(m) for m in measures],
    )


def _rounded_mean(measure: str) -> Column:
    """Mean of a measure's numbers, rounded half to even: exact, or in floating point if one is too large for that."""
    exact, number = decimal_exact(measure), decimal_number(measure)
    mean = F.bround(F.try_divide(F.try_sum(exact), F.count(exact)), 0).cast("double")
    return F.when((F.count(exact) == F.count(number)) & mean.isNotNull(), mean).otherwise(F.rint(F.avg(number)))


def mean_cameras(
    readings: DataFrame,
    keys: list[str] | None = None,
    measures: list[str] | None = None,
    attributes: list[str] | None = None,
) -> DataFrame:
    """One snapshot per ``keys`` group, measures merged by their plain mean.

    The mean of the readings' numeric values (exact decimal arithmetic),
    rounded half to even to a whole number, as a double; null or non-numeric
    values are left out, and a measure with no number is null.
    """
    keys = keys or ZONE_KEYS
    measures = measures if measures is not None else MEASURES
    attributes = attributes if attributes is not None else ATTRIBUTES
    aggs = [
        F.min("pos").cast("int").alias("first_pos"),
        F.count(F.lit(1)).cast("int").alias("n_cameras"),
    ]
    if attributes:
        aggs.append(F.min_by(F.struct(*[F.col(a) for a in attributes]), F.col("pos")).alias("_first"))
    for m in measures:
        aggs.append(_rounded_mean(m).alias(m))
    out = readings.groupBy(*keys).agg(*aggs)
    return out.select(
        *keys, "first_pos", "n_cameras", *[F.col("_first")[a].alias(a) for a in attributes], *measures
    )


def fold_and_mean(readings: DataFrame, measure: str, keys: list[str] | None = None) -> DataFrame:
    """Both merge rules for one measure, from a single aggregation per group.

    Output: keys, ``n_cameras``, ``fold`` (the halving fold as a double, one
    camera's value as a number) and ``mean`` (the rounded plain mean).
    """
    keys = keys or ZONE_KEYS
    grouped = readings.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col(measure)))).alias("_cams"),
        _rounded_mean(measure).alias("mean"),
    )
    values = F.transform(F.col("_cams"), lambda c: decimal_number(c[measure]))
    folded = F.aggregate(
        F.slice(values, 2, F.size("_cams") - 1), F.element_at(values, 1), lambda acc, x: rounded_midpoint(acc, x)
    )
    return grouped.select(*keys, F.size("_cams").cast("int").alias("n_cameras"), folded.alias("fold"), "mean")


def type_measures(snapshots: DataFrame, measures: list[str] | None = None, as_type: str = "int") -> DataFrame:
    """Measures typed as the batch stores them: truncated integers, else null."""
    out = snapshots
    for m in measures if measures is not None else MEASURES:
        out = out.withColumn(m, batch_int(m).cast(as_type))
    return out


def rounded_midpoints(readings: DataFrame, measure: str = "speed", keys: list[str] | None = None) -> DataFrame:
    """Each reading paired with the next camera of its zone and poll.

    Output: keys, ``pos``, ``next_pos`` and ``midpoint``, the rounded
    midpoint of the two values as integer text, for pairs whose two texts
    are decimal numbers.
    """
    keys = keys or ZONE_KEYS
    w = Window.partitionBy(*keys).orderBy("pos")
    paired = readings.select(
        *keys,
        "pos",
        F.lead("pos").over(w).alias("next_pos"),
        decimal_number(measure).alias("_a"),
        decimal_number(F.lead(measure).over(w)).alias("_b"),
    )
    return paired.where(F.col("next_pos").isNotNull() & F.col("_a").isNotNull() & F.col("_b").isNotNull()).select(
        *keys,
        F.col("pos").cast("int").alias("pos"),
        F.col("next_pos").cast("int").alias("next_pos"),
        whole_text(rounded_midpoint(F.col("_a"), F.col("_b"))).alias("midpoint"),
    )
