"""Reports after each commit, the check of both layers, spelling suggestions and estimated travel times."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from datetime import datetime

import pytest
from compare import compare

from roadpulse.operators.spelling import closest_names
from roadpulse.plans.upkeep import ReportStore
from roadpulse.sources import tables


def ranked(values: dict, k: int = 5) -> dict:
    known = [v for v in values.values() if v is not None]
    places = {n: 1 + (len(known) if v is None else sum(o > v for o in known)) for n, v in values.items()}
    return {n: (values[n], p) for n, p in places.items() if p <= k}


def plain_reports(rows) -> dict:
    """The three reports from scratch, over rows with hour, names and measures."""
    found = {}
    for report, key, measure in (("volume", "hh", "trafficAmout"), ("travel_time", "conzoneName", "timeAvg"), ("speed", "routeName", "speed")):
        groups = defaultdict(list)
        for r in rows:
            groups[r[key]].append(r[measure])
        sums = {n: [v for v in vs if v is not None] for n, vs in groups.items()}
        if report == "volume":
            found |= {(report, n): (sum(v) if v else None, None) for n, v in sums.items()}
        else:
            found |= {(report, n): v for n, v in ranked({n: sum(v) / len(v) if v else None for n, v in sums.items()}).items()}
    return found


def test_a_commit_replaces_the_share_of_its_hour_only(spark, scratch_dir):
    store = ReportStore(f"{scratch_dir}/reports")
    columns = "dt string, hh string, conzoneName string, routeName string, trafficAmout long, timeAvg long, speed long"

    def newest(rows, hours, minute):
        store.replace_hours(spark.createDataFrame(rows, columns), hours)
        store.refresh(spark, datetime(2026, 3, 2, 12, minute))
        return {(r.report, r.name): (r.value, r.position) for r in store.newest(spark).collect()}

    first = newest([("20260302", "10", "A-B", "x", 5, 10, 80), ("20260302", "11", None, "y", 7, None, 60)], [("20260302", "10"), ("20260302", "11")], 0)
    assert first == {
        ("volume", "10"): (5, None), ("volume", "11"): (7, None), ("travel_time", "A-B"): (10, 1), ("travel_time", None): (None, 2),
        ("speed", "x"): (80, 1), ("speed", "y"): (60, 2),
    }
    again = newest([("20260302", "10", "A-B", "x", 6, 20, 40)], [("20260302", "10")], 1)
    assert (again["volume", "10"], again["travel_time", "A-B"], again["speed", "x"]) == ((6, None), (20, 1), (40, 2))
    emptied = newest([], [("20260302", "10")], 2)
    assert emptied == {k: (v[0], 1 if k[0] != "volume" else None) for k, v in first.items() if k[1] in ("11", None, "y")}


def tokens(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_suggestions(phrases: list[str], names: list[str]) -> set[tuple]:
    found = set()
    for phrase in phrases:
        spelling = "".join(tokens(unicodedata.normalize("NFC", phrase)))
        best = {}
        for name in names:
            parts = tokens(unicodedata.normalize("NFC", name))
            runs = {"".join(parts[i:j]) for i in range(len(parts)) for j in range(i + 1, len(parts) + 1)}
            if spelling and runs:
                best[name] = min(edits(spelling, r) for r in runs)
        limit = 2 if len(spelling) >= 6 else 1 if len(spelling) >= 3 else 0
        least = min(best.values(), default=99)
        found |= {(phrase, n, d) for n, d in best.items() if d == least <= limit}
    return found


def test_closest_names_by_edits_of_token_runs(spark):
    phrases = ["solbit", "SOLBIT ic", "abcdef", "bcdefg", "ab", "abx", "xyz", "---", "café", "Daegu-Bus", "aabbcc", "x" * 60]
    names = ["Solbid IC-Dalnuri IC", "SOLBIT", "abcdfe-xx", "abc", "ab-c", "café", "daegu busan", "aacc", "x" * 58 + "-y", "", "-", "solbit  "]
    got = closest_names(spark.createDataFrame([(p,) for p in phrases], "phrase string"), spark.createDataFrame([(n,) for n in names], "conzoneName string"))
    assert {tuple(r) for r in got.collect()} == plain_suggestions(phrases, names)
