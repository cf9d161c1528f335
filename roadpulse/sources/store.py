"""Stores of the lambda layout: raw archive, speed view, hourly batch, ledger.

All stores are partitioned by the event hour (``dt`` = ``yyyyMMdd``,
``hh`` = ``HH``, both text so leading zeros survive) and written with dynamic
partition overwrite, so rewriting an hour replaces exactly that hour and a
replayed write changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.sources.schemas import (
    ARCHIVE_SCHEMA,
    BATCH_COLUMNS,
    BATCH_SCHEMA,
    FEED_FIELDS,
    HOUR_COLUMNS,
    LEDGER_SCHEMA,
    SPEED_VIEW_SCHEMA,
)

# CSV options that keep text exactly: no trimming, nulls as empty fields,
# empty strings quoted, UTF-8.
CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Reading back: an unquoted empty field is null, a quoted one ("") an empty
# string. The reader's null marker is a character CSV text never holds, so
# that only the parser's unquoted-empty case maps to null.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def _hour_writer(df: DataFrame, extra_partitions: list[str] | None = None, one_file: bool = False):
    """A writer that overwrites only the hours present in ``df``.

    With ``one_file`` each hour goes to one task and so one file, for readers
    that expect just one. Otherwise the rows are rebalanced on
    the hour: adaptive execution keeps small hours together and splits a
    large hour across tasks, so no single task writes an outsized hour.
    """
    parts = [*HOUR_COLUMNS, *(extra_partitions or [])]
    spread = by_partition_value(df, parts) if one_file else df.hint("rebalance", *parts)
    return spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)


def by_partition_value(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of each value of ``cols`` in one task, values spread over tasks.

    The explicit partition count (the session's shuffle partitions) keeps
    adaptive execution from coalescing the shuffle into a few tasks, which
    would then write every output folder one after another.
    """
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    return df.repartition(n, *[F.col(c) for c in cols])


# --- raw archive: JSON lines of snapshots per event hour -------------------


def write_raw_archive(snapshots: DataFrame, root: str, one_file: bool = False) -> None:
    """Store snapshots as JSON lines under ``dt=…/hh=…`` folders.

    Keeps ``msg_offset`` and the 13 feed fields. Each hour written is
    replaced as a whole, so writing the same input twice leaves the archive
    unchanged. A large hour is spread over several files unless ``one_file``.
    """
    cols = ["msg_offset", *FEED_FIELDS, *HOUR_COLUMNS]
    _hour_writer(snapshots.select(*cols), one_file=one_file).json(root)


def read_raw_archive(spark: SparkSession, root: str, hours: list[tuple[str, str]] | None = None) -> DataFrame:
    """Read the archive with its explicit schema, pruned to ``hours`` if given."""
    df = spark.read.schema(ARCHIVE_SCHEMA).json(root)
    return df if hours is None else df.where(hour_filter(hours))


def hour_filter(hours: list[tuple[str, str]]):
    """A predicate on ``dt, hh`` that the scan turns into partition pruning; false for no hours.

    One test of the joined keys, so thousands of hours stay a flat predicate.
    """
    return F.concat("dt", "hh").isin([dt + hh for dt, hh in hours]) if hours else F.lit(False)


# --- speed view: stream-fed snapshots not yet batched ----------------------


def write_speed_view(snapshots: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch of snapshots into the speed view.

    Partitioned by ``dt, hh`` and the writing ``batch_id``; the batch's own
    partitions are overwritten, so a replayed micro-batch adds no rows.
    """
    cols = [f.name for f in SPEED_VIEW_SCHEMA.fields if f.name not in ("batch_id", "dt", "hh")]
    df = snapshots.select(*cols, F.lit(batch_id).cast("long").alias("batch_id"), *HOUR_COLUMNS)
    _hour_writer(df, ["batch_id"]).parquet(root)


def read_speed_view(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SPEED_VIEW_SCHEMA).parquet(root)


# --- hourly batch: a partitioned catalog table plus a CSV export ----------


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType, form: str = "parquet") -> DataFrame:
    """The rows under ``path``; none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).format(form).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def create_batch_table(spark: SparkSession, table: str, location: str, extra: str = "") -> None:
    """Create the partitioned batch table once, set up for per-hour overwrite.

    ``extra`` declares columns beyond the batch's own (``"poll_id bigint"``).
    Hours that an earlier session wrote to ``location`` are found again.

    The overwrite mode is a table option: ``insertInto`` ignores the writer
    option and would otherwise replace every hour of the table.
    """
    if spark.catalog.tableExists(table):
        return
    cols = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in BATCH_SCHEMA.fields] + ([extra] if extra else []))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (dt, hh) LOCATION '{location}'"
    )
    if not read_or_empty(spark, location, BATCH_SCHEMA).isEmpty():
        spark.sql(f"MSCK REPAIR TABLE {table}")


def write_hour_table(batch: DataFrame, table: str) -> None:
    """Overwrite the hours present in ``batch`` in the batch table."""
    rows = batch.select(*batch.sparkSession.table(table).columns).hint("rebalance", *HOUR_COLUMNS)
    rows.write.insertInto(table, overwrite=True)


# Line breaks inside a text are written as these codes, and the percent sign
# that starts a code as its own, so that every line of the export is one row.
_LINE_CODES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]


def _recoded(df: DataFrame, codes: list[tuple[str, str]]) -> DataFrame:
    texts = {f.name: F.col(f.name) for f in BATCH_SCHEMA.fields if f.dataType.simpleString() == "string" and f.name not in HOUR_COLUMNS}
    for old, new in codes:
        texts = {name: F.replace(text, F.lit(old), F.lit(new)) for name, text in texts.items()}
    return df.withColumns(texts)


def write_hour_csv(batch: DataFrame, root: str, one_file: bool = False) -> None:
    """Export each batch hour as headerless UTF-8 CSV under its folders.

    A large hour is spread over several files unless ``one_file``.
    """
    rows = _recoded(batch.select(*BATCH_COLUMNS, *HOUR_COLUMNS), _LINE_CODES)
    _hour_writer(rows, one_file=one_file).options(**CSV_OPTIONS).csv(root)


def empty_hour(spark: SparkSession, table: str, csv_root: str, dt: str, hh: str) -> None:
    """Replace one hour of the batch table and of its CSV export by no rows."""
    none = spark.createDataFrame([], BATCH_SCHEMA).drop(*HOUR_COLUMNS)
    spark.sql(f"INSERT OVERWRITE {table} PARTITION (dt='{dt}', hh='{hh}') SELECT * FROM {{none}}", none=none)
    none.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{csv_root}/dt={dt}/hh={hh}")


def read_hour_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV export back with the batch schema (codes stay text)."""
    rows = spark.read.schema(BATCH_SCHEMA).options(**CSV_READ_OPTIONS).csv(root)
    return _recoded(rows, [(code, text) for text, code in reversed(_LINE_CODES)])


# --- ledger of committed hours -------------------------------------------


def append_ledger(spark: SparkSession, hours: DataFrame, root: str) -> None:
    """Append one ``(dt, hh, committed_at)`` row per hour, stamped now."""
    rows = hours.select(*HOUR_COLUMNS).distinct().withColumn("committed_at", F.current_timestamp())
    rows.coalesce(1).write.mode("append").parquet(root)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, root, LEDGER_SCHEMA)
