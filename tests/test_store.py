"""Stores: CSV and table round trips, per-hour overwrite, archive replay."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.indexing import add_row_index
from roadpulse.sources import store
from roadpulse.sources.schemas import BATCH_SCHEMA


def batch_frame(spark, rows):
    """Batch rows with awkward text: commas, quotes, blanks, Korean, nulls."""
    full = []
    for i, (name, route, dt, hh) in enumerate(rows):
        full.append((i, "CZ1", name, "1", "경부선", route, 5, 80, dt, "1405", -1, 12, "S", "VDS1", dt, hh))
    return spark.createDataFrame(full, BATCH_SCHEMA)


ROWS = [
    ("A, \"quoted\" IC", "0010", "20260302", "14"),
    ("trailing blank ", "0100", "20260302", "14"),
    ("two\nlines\r\n100%0A", "0100", "20260302", "14"),
    ("", "0010", "20260302", "15"),
    (None, None, "20260302", "15"),
    ("솔빛IC-달누리IC", "0500", "20260303", "09"),
]


def test_csv_round_trip_and_one_file_per_hour(spark, scratch_dir):
    root = f"{scratch_dir}/csv-{uuid.uuid4().hex}"
    df = batch_frame(spark, ROWS)
    store.write_hour_csv(df, root, one_file=True)
    back = store.read_hour_csv(spark, root)
    assert sorted(back.collect()) == sorted(df.collect())
    for dt, hh in [("20260302", "14"), ("20260302", "15"), ("20260303", "09")]:
        files = [f for f in os.listdir(f"{root}/dt={dt}/hh={hh}") if f.endswith(".csv")]
        assert len(files) == 1
    store.write_hour_csv(df.where((F.col("hh") == "14")).withColumn("speed", F.lit(1).cast("long")), root)
    again = store.read_hour_csv(spark, root)
    assert again.count() == len(ROWS)
    assert {r["speed"] for r in again.where(F.col("hh") == "15").collect()} == {80}
    assert {r["speed"] for r in again.where(F.col("hh") == "14").collect()} == {1}


def test_table_overwrites_one_hour_only(spark, scratch_dir):
    name = f"t_{uuid.uuid4().hex}"
    store.create_batch_table(spark, name, f"{scratch_dir}/{name}")
    df = batch_frame(spark, ROWS)
    store.write_hour_table(df, name)
    store.write_hour_table(df.where(F.col("hh") == "14"), name)
    got = spark.table(name).groupBy("dt", "hh").count().collect()
    assert sorted((r["dt"], r["hh"], r["count"]) for r in got) == [("20260302", "14", 3), ("20260302", "15", 2), ("20260303", "09", 1)]


def test_archive_rewrite_is_idempotent(spark, scratch_dir):
    root = f"{scratch_dir}/archive-{uuid.uuid4().hex}"
    rows = [(i, "20260302", "0905", "0010", f"Z{i}", "20260302", "09") for i in range(4)]
    df = spark.createDataFrame(rows, "msg_offset bigint, stdDate string, stdHour string, routeNo string, conzoneName string, dt string, hh string")
    from roadpulse.sources.schemas import FEED_FIELDS

    for f in FEED_FIELDS:
        if f not in df.columns:
            df = df.withColumn(f, F.lit(None).cast("string"))
    store.write_raw_archive(df, root)
    store.write_raw_archive(df, root)
    back = store.read_raw_archive(spark, root, [("20260302", "09")])
    assert back.count() == 4 and back.first()["stdHour"] == "0905"


def test_row_index_is_gapless_and_matches_row_number(spark, scratch_dir):
    # A very uneven spread of groups: one group holds most rows.
    rows = [("hot", i % 97, f"k{i:05d}") for i in range(3000)] + [(f"g{i % 7}", i, f"k{i:05d}") for i in range(200)]
    df = spark.createDataFrame(rows, "grp string, a int, b string").repartition(6)
    got = add_row_index(df, ["grp"], [F.col("a"), F.col("b")], work_dir=f"{scratch_dir}/idx-{uuid.uuid4().hex}")
    from pyspark.sql import Window

    want = df.withColumn("idx", (F.row_number().over(Window.partitionBy("grp").orderBy("a", "b")) - 1).cast("long"))
    assert sorted(got.select("grp", "a", "b", "idx").collect()) == sorted(want.collect())
