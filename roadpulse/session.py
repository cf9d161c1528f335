"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.times import use_wall_clock

#: Folders that ``saved`` has written within the innermost ``working_copies``.
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def build_session(master: str | None = None, app_name: str = "roadpulse", **conf: str) -> SparkSession:
    """A session tuned for the jobs: adaptive execution, UTC wall clock, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_wall_clock(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``. Where the session names none, the
    catalog's warehouse folder is used and registered as the checkpoint folder,
    unless it is a folder of one machine of a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {warehouse} is local to each machine")
        folder = warehouse.rstrip("/") + "/_roadpulse_shared"
        try:
            spark.sparkContext.setCheckpointDir(folder)
        except Exception:
            spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/roadpulse/{job}/{uuid.uuid4().hex}"


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def saved(df: DataFrame, job: str, *partition_by: str) -> DataFrame:
    """``df`` written once to the shared folder, in folders by ``partition_by``, and read back.

    Cuts the lineage: a lost executor rereads files instead of recomputing,
    and values that depend on row order or on timing stay as they were. The
    copy goes when the application ends, or with the ``working_copies`` around it.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.partitionBy(*partition_by).parquet(path)
    files, place = _files(spark, path)
    files.deleteOnExit(place)
    if (copies := _copies.get()) is not None:
        copies.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[None]:
    """Removes at its end what ``saved`` has written inside it.

    For the steps of jobs that run on. Results that read such copies have to be
    stored before the end.
    """
    outer = _copies.set([])
    try:
        yield
    finally:
        for path in _copies.get():
            files, place = _files(spark, path)
            files.delete(place, True)
            files.cancelDeleteOnExit(place)
        _copies.reset(outer)
