"""Time keys of the feed: event time, minute keys, hour keys and lookbacks.

The feed's clocks are zone-less local wall-clock times. Sessions run with the
UTC session time zone, so a wall-clock value passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Lookups may be answered from the request minute and the 10 minutes before it.
LOOKBACK_MINUTES = 10


def use_wall_clock(spark: SparkSession) -> None:
    """Make timestamps read and print as the feed's wall clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def event_time(std_date: Column, std_hour: Column) -> Column:
    """``stdDate || stdHour`` parsed strictly as ``yyyyMMddHHmm``, else null."""
    text = F.concat(std_date, std_hour)
    return F.when(text.rlike(r"^[0-9]{12}$"), F.try_to_timestamp(text, F.lit("yyyyMMddHHmm")))


def minute_key(ts: Column) -> Column:
    """The padded ``HHmm`` key of a timestamp, the form of ``stdHour``."""
    return F.date_format(ts, "HHmm")


def date_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd")


def hour_key(ts: Column) -> Column:
    return F.date_format(ts, "HH")


def hour_folder(dt: Column, hh: Column) -> Column:
    """Export folder of one batch hour: ``yyyyMMdd/HH``."""
    return F.concat(dt, F.lit("/"), hh)


def hour_table_name(dt: Column, hh: Column) -> Column:
    """Name of one hour's batch table: ``batch_yyyyMMddHH``."""
    return F.concat(F.lit("batch_"), dt, hh)


def lookback_minutes(ts: Column, n: int = LOOKBACK_MINUTES) -> Column:
    """The request minute and the ``n`` whole minutes before it, newest first."""
    start = F.date_trunc("minute", ts)
    return F.sequence(start, start - F.expr(f"INTERVAL {int(n)} MINUTES"), F.expr("INTERVAL -1 MINUTE"))


def audit_timestamp(ts: Column) -> Column:
    """A poll's clock time as the ingest log prints it."""
    return F.date_format(ts, "yyyy/MM/dd HH:mm:ss")
