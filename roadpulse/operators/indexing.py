"""A gapless, reproducible row index per group (the batch's ``idx``).

``row_number()`` over a window partitioned by hour would sort each hour in a
single task, which breaks down when one hour holds a large share of the data.
Instead the rows are range-partitioned and sorted across the cluster, written
once to shared storage together with their partition id and position, and the
index is the row's position plus the count of rows of its group in earlier
partitions. The per-partition counts have one row per (partition, group)
pair; because the sort puts each group in a contiguous run of partitions,
that table holds at most ``partitions + groups`` rows. It is joined back
without a broadcast hint: adaptive execution broadcasts it when it is small
(few groups, such as hours) and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import saved

_PID = "_rp_pid"
_POS = "_rp_pos"


def add_row_index(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    index_col: str = "idx",
    work_dir: str | None = None,
) -> DataFrame:
    """Adds ``index_col``: 0..n-1 within each group in ``order_cols`` order.

    Rows equal in every ordering column are interchangeable. ``work_dir`` is
    the shared folder the sorted rows are materialized in; by default a
    working copy under the session's shared folder.
    """
    spark = df.sparkSession
    ordering = [F.col(c).asc_nulls_first() for c in group_cols] + [
        (F.col(c) if isinstance(c, str) else c) for c in order_cols
    ]
    sorted_rows = (
        df.orderBy(*ordering)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    if work_dir:
        sorted_rows.write.mode("overwrite").parquet(work_dir)
        stored = spark.read.parquet(work_dir)
    else:
        stored = saved(sorted_rows, "row_index")

    per_part = stored.groupBy(*group_cols, _PID).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col(_PID).alias("_g_pid"), "_offset", "_first"
    )
    cond = F.col(_PID) == F.col("_g_pid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    joined = stored.join(offsets, on=cond, how="inner")
    return joined.withColumn(
        index_col, (F.col("_offset") + F.col(_POS) - F.col("_first")).cast("long")
    ).drop(_PID, _POS, "_offset", "_first", "_g_pid", *[f"_g_{c}" for c in group_cols])
