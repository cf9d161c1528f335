"""Reference SQL of the jobs, one DuckDB-dialect file per job beside this module.

Each file states a job's result declaratively over the landed tables
(registered as views under their table names); tests compare the Spark job
with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
