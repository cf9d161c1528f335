"""Tables stored as folders of part files, and selections of hours."""

from __future__ import annotations

import os
import tempfile

from roadpulse.sources import store


def test_hours_are_selected_exactly(spark):
    keys = spark.createDataFrame([("20260302", "01"), ("20260302", "02"), ("20260303", "01")], "dt string, hh string")
    assert keys.where(store.hour_filter([])).count() == 0
    many = [("20260302", "02")] + [(f"{d:08d}", "01") for d in range(5000)]
    assert [tuple(r) for r in keys.where(store.hour_filter(many)).collect()] == [("20260302", "02")]
