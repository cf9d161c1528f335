"""Lookup pages and the forgetting status board against plain Python; feed responses here are made up."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from roadpulse.sources import tables
from roadpulse.sources.schemas import FEED_FIELDS, MESSAGES_SCHEMA
from roadpulse.streaming.board import board_step, read_board

MINUTE = timedelta(minutes=1)


def tokens(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def plain_board(rows) -> dict:
    """``rows``: zone, event time, arrival, offset and texts."""
    zones = defaultdict(list)
    for r in rows:
        if r["conzoneName"] is not None and r["arrived_at"] <= r["event_ts"] + 10 * MINUTE:
            zones[r["conzoneName"]].append(r)
    clock = max((r["event_ts"] for rs in zones.values() for r in rs), default=None)
    board = {}
    for zone, found in zones.items():
        found.sort(key=lambda r: (r["event_ts"], r["msg_offset"]))
        newest = found[-1]
        if newest["event_ts"] < clock - 10 * MINUTE:
            continue
        k = len(found) - 1
        while k and found[k]["event_ts"] - found[k - 1]["event_ts"] <= 10 * MINUTE:
            k -= 1
        board[zone] = (found[k]["event_ts"], len(found) - k, *[newest[c] for c in ("event_ts", "msg_offset", "routeNo", "speed", "timeAvg", "trafficAmout", "shareRatio")])
    return board


def test_board_is_the_same_after_many_micro_batches(spark, scratch_dir):
    root, start = f"{scratch_dir}/{uuid.uuid4().hex}", datetime(2026, 3, 2, 10)
    times = {"a": [0, 5, 15, 26, 30, 40], "b": [0, 10, 20, 29], "c": [31, 40, 35], "d": [0, 28, 25]}  # minutes, in order of arrival but for c and d
    rows, made_up = [], dict.fromkeys(FEED_FIELDS, "1")
    for zone, minutes in times.items():
        for m in minutes:
            when = start + m * MINUTE
            rows.append((when + 3 * MINUTE, json.dumps(made_up | {"conzoneName": zone, "stdDate": "20260302", "stdHour": f"{when:%H%M}", "speed": str(m)})))
    rows = [(i, 0, at, value) for i, (at, value) in enumerate(sorted(rows))]
    for batch, part in enumerate([rows[:3], rows[3:4], rows[4:9], rows[9:13], rows[13:]]):
        for _ in range(2):  # the second run repeats the micro-batch as after a crash
            board_step(spark.createDataFrame(part, MESSAGES_SCHEMA), batch, root)
    got = {r.conzoneName: (r.since.minute, r.n_snapshots, r.event_ts.minute) for r in read_board(spark, root).collect()}
    assert got == {"a": (26, 3, 40), "c": (31, 3, 40)}
    states = spark.read.parquet(f"{root}/turn=0")
    assert {r.conzoneName for r in states.collect()} == {"a", "b", "c", "d"}  # b and d could still go on until 10:43
