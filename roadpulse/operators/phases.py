"""Phases of steady values in a series, cut where a lasting change pays for itself."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Totals this close to each other, relative to their size, count as equal.
_EQUAL = 1e-9


def phase_starts(values: np.ndarray) -> list[int]:
    """First places of the phases that make squared errors plus a penalty for each phase smallest.

    The penalty is three times the noise, half the mean squared step between
    neighbours, times the logarithm of the length. Of equal totals the fewest
    phases win, then the earliest cuts. The best total from each place to the
    end is found from the back; a next cut that can't win any more, wherever the
    phase before it starts, is dropped on the way.
    """
    n = len(values)
    steady = values - values.mean()
    penalty = 1.5 * np.mean(np.diff(steady) ** 2) * np.log(n) if n > 1 else 0.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (steady, steady**2))
    total, phases, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cuts = np.array([n])
    for i in range(n - 1, -1, -1):
        error = np.maximum(squares[cuts] - squares[i] - (sums[cuts] - sums[i]) ** 2 / (cuts - i), 0)
        whole = error + total[cuts] + penalty
        close = whole <= whole.min() + _EQUAL * max(whole.min(), squares[n] * 1e-6)
        pick = min(np.flatnonzero(close), key=lambda k: (phases[cuts[k]], cuts[k]))
        total[i], phases[i], following[i] = whole[pick], phases[cuts[pick]] + 1, cuts[pick]
        cuts = np.append(cuts[whole - penalty <= total[i] * (1 + _EQUAL) + 1e-12], i)
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def phases(series: Column) -> Column:
    """The phases of each ``series``, an array of ``ts, value`` in time order."""

    @F.pandas_udf("array<struct<first:int,last:int>>")
    def cut(many: pd.Series) -> pd.Series:
        found = []
        for values in many:
            starts = phase_starts(np.asarray(values, float))
            found.append([{"first": a, "last": b - 1} for a, b in zip(starts, [*starts[1:], len(values)])])
        return pd.Series(found)

    def described(place: Column) -> Column:
        part = F.slice(series, place["first"] + 1, place["last"] - place["first"] + 1)
        mean = F.aggregate(part, F.lit(0.0), lambda s, x: s + x["value"]) / F.size(part)
        return F.struct(
            part[0]["ts"].alias("from_ts"), F.element_at(part, -1)["ts"].alias("to_ts"), F.size(part).cast("long").alias("n_values"), mean.alias("mean_speed")
        )

    return F.transform(cut(F.transform(series, lambda x: x["value"])), described)
