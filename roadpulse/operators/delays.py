"""The delay after which one series follows another best, for all pairs of series that meet somewhere.

A series travels as one row, to each place where it meets others, and its pairs
are compared there. So what is shuffled grows with the series, not with the
pairs, of which a busy place has very many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Series of one place that are compared at a time; places with more are dealt over several groups.
BLOCK = 64
#: Correlations that differ by less count as equal.
SAME = 1e-9


def best_delays(series: DataFrame, place: list[str], lags: list[int], min_times: int, min_variance: float) -> DataFrame:
    """``place, from, to, lag_minutes, correlation, n_times`` of each ordered pair at a place.

    ``series`` has one row per place and ``name``, with ``points``, an array of
    ``minute, value``. Of the ``lags``, the one with the greatest correlation
    counts, the shortest among equals. Lags with fewer than ``min_times``
    common times, or a side that varies less than ``min_variance``, are left
    out, and so are pairs without any other.
    """
    here = Window.partitionBy(*place)
    number = F.row_number().over(here.orderBy("name")) - 1
    dealt = series.withColumn("block", F.floor(number / BLOCK).cast("int")).withColumn("last", F.floor((F.count(F.lit(1)).over(here) - 1) / BLOCK).cast("int"))
    # Every two blocks of a place meet in one group.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    dealt = dealt.select(*place, "low", "high", "block", "name", F.col("points.minute").alias("minutes"), F.col("points.value").alias("values"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key[-2:]
        times = np.unique(np.concatenate(rows["minutes"].to_list()))
        names, table = rows["name"].to_numpy(), np.full((len(rows), len(times)), np.nan)
        for line, minutes, values in zip(table, rows["minutes"], rows["values"]):
            line[np.searchsorted(times, minutes)] = values
        first = (rows["block"] == low).to_numpy()
        sides = [(first, first)] if low == high else [(first, ~first), (~first, first)]
        found = [pair for a, b in sides for pair in followers(names[a], table[a], names[b], table[b], times, lags, min_times, min_variance)]
        result = pd.DataFrame(found, columns=["from", "to", "lag_minutes", "correlation", "n_times"])
        for column, value in zip(place, key):
            result[column] = value
        return result

    schema = ", ".join(f"{c} string" for c in place) + ", `from` string, `to` string, lag_minutes int, correlation double, n_times bigint"
    return dealt.groupBy(*place, "low", "high").applyInPandas(compare, schema)


def followers(
    names: np.ndarray, earlier: np.ndarray, others: np.ndarray, later: np.ndarray, times: np.ndarray, lags: list[int], min_times: int, min_variance: float
) -> Iterator[tuple]:
    """Each of ``names`` with those of ``others`` that follow it: how late, how well and at how many times.

    ``earlier`` and ``later`` have a line per series and a column per time, NaN
    where there is no value.
    """
    shifted = []
    for lag in lags:
        to = np.minimum(np.searchsorted(times, times + lag), len(times) - 1)
        both = times[to] == times + lag
        shifted.append((np.flatnonzero(both), to[both]))
    for name, line in zip(names, earlier):
        fits, counts = np.full((len(lags), len(others)), -np.inf), np.zeros((len(lags), len(others)), dtype=np.int64)
        for i, (at, to) in enumerate(shifted):
            known = ~np.isnan(line[at])
            x, y = line[at[known]], later[:, to[known]]
            common = ~np.isnan(y)
            n = common.sum(axis=1)
            some = np.maximum(n, 1)[:, None]
            x = np.where(common, x, 0.0)
            y = np.where(common, y, 0.0)
            x = np.where(common, x - x.sum(axis=1, keepdims=True) / some, 0.0)
            y = np.where(common, y - y.sum(axis=1, keepdims=True) / some, 0.0)
            xx, yy, xy = (np.einsum("ij,ij->i", p, q) for p, q in ((x, x), (y, y), (x, y)))
            usable = (n >= min_times) & (np.minimum(xx, yy) / some[:, 0] >= min_variance)
            fits[i, usable] = xy[usable] / np.sqrt(xx[usable] * yy[usable])
            counts[i] = n
        best = fits.max(axis=0)
        chosen = (fits >= best - SAME).argmax(axis=0)
        for j in np.flatnonzero((best > -np.inf) & (others != name)):
            i = chosen[j]
            yield name, others[j], lags[i], fits[i, j], counts[i, j]
