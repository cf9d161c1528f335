"""The command-line runner: job lookup and a written result."""

from __future__ import annotations

import uuid

import pytest
from conftest import data_dir

from roadpulse.__main__ import main, resolve_job
from roadpulse.plans import reports


def test_resolves_jobs_by_module_and_function():
    assert resolve_job("reports.top_routes_by_speed") is reports.top_routes_by_speed
    for bad in ["top_routes_by_speed", "reports._helper", "reports.top_k_with_ties", "reports.TOP_K"]:
        with pytest.raises((ValueError, AttributeError)):
            resolve_job(bad)


def test_writes_the_job_result(spark, scratch_dir):
    out = f"{scratch_dir}/cli-{uuid.uuid4().hex}"
    tables = data_dir("sf0.001")
    main(["reports.top_routes_by_speed", "--tables", tables, "--out", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    direct = sorted(tuple(r) for r in reports.top_routes_by_speed(spark, tables).collect())
    assert written == direct and written
