"""Series that meet at one place are compared there, without a row for each pair and time."""

from __future__ import annotations

import numpy as np
import pytest

from plan_rows import most_rows
from roadpulse.operators.delays import BLOCK, best_delays


def test_delays_at_a_place_with_more_series_than_one_group(spark):
    # Made-up series: each repeats the same course, 5 minutes later than the one before, in cycles of four.
    n, course = BLOCK + 6, np.random.default_rng(1).normal(size=40).tolist()
    rows = [("hub", f"{i:03d}", [(5 * (t + i % 4), course[t]) for t in range(40)]) for i in range(n)]
    series = spark.createDataFrame(rows, "place string, name string, points array<struct<minute: long, value: double>>")
    found = best_delays(series, ["place"], [0, 5, 10, 15], 12, 1e-9)
    assert most_rows(found) <= n * n
    got = {(int(r["from"]), int(r["to"])): (r["lag_minutes"], r["n_times"], r["correlation"]) for r in found.collect()}
    assert set(got) == {(i, j) for i in range(n) for j in range(n) if i != j}
    for (i, j), (lag, n_times, correlation) in got.items():
        if j % 4 >= i % 4:
            assert (lag, n_times, correlation) == (5 * (j % 4 - i % 4), 40, pytest.approx(1))
