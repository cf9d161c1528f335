"""Run one job over a folder of tables and store its result.

    python -m roadpulse reports.top_routes_by_speed --tables /data/traffic --out /data/out/top_routes

The job is named by its module under ``roadpulse.plans`` and its function;
every such function takes ``(spark, tables_dir)`` and returns a DataFrame.
With ``--out`` the result is written as Parquet (replacing that folder);
without it, the first rows are printed. Under ``spark-submit``, ship the
package with ``--py-files`` and pass this file as the application.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import build_session


def resolve_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function ``<module>.<function>`` of ``roadpulse.plans``."""
    module_name, _, func_name = name.rpartition(".")
    if not module_name or not func_name or func_name.startswith("_"):
        raise ValueError(f"expected <module>.<function>, got {name!r}")
    module = importlib.import_module(f"roadpulse.plans.{module_name}")
    func = getattr(module, func_name, None)
    if not inspect.isfunction(func) or list(inspect.signature(func).parameters)[:2] != ["spark", "tables_dir"]:
        raise ValueError(f"{name!r} is not a job taking (spark, tables_dir)")
    return func


def main(argv: list[str] | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="python -m roadpulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. reports.top_routes_by_speed")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    parser.add_argument("--master", help="Spark master; taken from spark-submit when left out")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    job = resolve_job(args.job)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main()
