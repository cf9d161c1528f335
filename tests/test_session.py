"""The shared folder, on a cluster with a made-up session that has only settings, and the copies in it."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from roadpulse.session import saved, shared_dir, working_copies


def session(**settings: str) -> SimpleNamespace:
    conf = {name.replace("_", "."): value for name, value in settings.items()}
    context = SimpleNamespace(getCheckpointDir=lambda: None, setCheckpointDir=lambda folder: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: conf.get(name, default)), sparkContext=context)


def test_a_cluster_needs_a_folder_that_all_machines_share():
    local = {"spark_sql_warehouse_dir": "file:/work/warehouse"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session(spark_master="yarn", **local))
    assert shared_dir(session(spark_master="yarn", spark_checkpoint_dir="file:/mnt/shared/", **local)) == "file:/mnt/shared"
    assert shared_dir(session(spark_master="local[2]", **local)).startswith("file:/work/warehouse/")
    assert shared_dir(session(spark_master="yarn", spark_sql_warehouse_dir="hdfs://data/warehouse")).startswith("hdfs://data/")


def test_working_copies_go_when_their_step_ends(spark):
    kept = saved(spark.range(3), "kept")
    with working_copies(spark):
        outer = saved(spark.range(4), "step")
        with working_copies(spark):
            inner = saved(spark.range(5).selectExpr("id", "'09' AS hh"), "step", "hh")
            assert {r["hh"] for r in inner.collect()} == {"09"}
        assert not folders(inner) and outer.count() == 4
    assert not folders(outer) and kept.count() == 3


def folders(df) -> set[Path]:
    """The folders of ``df``'s files that still exist."""
    found = {Path(f.removeprefix("file://")).parent for f in df.inputFiles()}
    assert found
    return {f for f in found if f.exists()}
