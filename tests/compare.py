"""Order-insensitive comparison of a Spark result with a DuckDB reference."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["route_catalog", "hour_ledger", "feed_polls", "traffic_messages", "hourly_batch", "lookup_requests"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Compare column names and rows as multisets; returns (ok, message)."""
    rel = con.sql(sql)
    ref_cols = [c.lower() for c in rel.columns]
    got_cols = [c.lower() for c in spark_df.columns]
    if ref_cols != got_cols:
        return False, f"columns differ: spark={spark_df.columns} ref={rel.columns}"
    ref = normalized_rows(rel.fetchall())
    got = normalized_rows(spark_df.collect())
    if ref == got:
        return True, f"{sum(got.values())} rows"
    missing = ref - got
    extra = got - ref
    return False, (
        f"spark rows={sum(got.values())} ref rows={sum(ref.values())}; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
