"""Readers of the landed tables: polls, topic messages, batch, ledger, requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed poll responses: ``poll_id, polled_at, body``."""
    return read_table(spark, tables_dir, "feed_polls")


def poll_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regional endpoint that answered each poll: ``poll_id, endpoint_id``."""
    return read_table(spark, tables_dir, "poll_endpoints")


def traffic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot topic: ``msg_offset, topic_partition, arrived_at, value``."""
    return read_table(spark, tables_dir, "traffic_messages")


def hourly_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly batch rows, partition columns ``dt, hh`` included."""
    return read_table(spark, tables_dir, "hourly_batch")


def hour_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per committed batch hour: ``dt, hh, committed_at``."""
    return read_table(spark, tables_dir, "hour_ledger")


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup requests: ``request_id, req_ts, route_label, phrase``."""
    return read_table(spark, tables_dir, "lookup_requests")


def route_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routes the lookup pages offer: ``routeNo, routeName``."""
    return read_table(spark, tables_dir, "route_catalog")
