"""Top-k reports with ties: rank, filter on rank, then number the kept rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, metric: str, name: str, k: int = 5) -> DataFrame:
    """Rows whose descending rank by ``metric`` is at most ``k``, ties included.

    ``ranking1`` is 1 plus the number of rows with a strictly greater metric
    (nulls rank last); ``ranking2`` numbers the kept rows by the metric, then
    ``name`` ascending. The rank filter comes before the tie-broken numbering
    so the planner can cut each partition to its top rows before the single
    global ordering step; the input is one row per group, so what reaches that
    step is small.
    """
    by_metric = Window.orderBy(F.col(metric).desc_nulls_last())
    kept = df.withColumn("ranking1", F.rank().over(by_metric)).where(F.col("ranking1") <= k)
    numbered = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(name).asc_nulls_first())
    return kept.withColumn("ranking2", F.row_number().over(numbered)).select(
        *df.columns, F.col("ranking1").cast("int"), F.col("ranking2").cast("int")
    )


def top_k_per_group(df: DataFrame, group: str, metric: str, name: str, k: int, ascending: bool = False) -> DataFrame:
    """Per ``group``, rows whose rank by ``metric`` is at most ``k``, ties included.

    Rows with a null metric are left out. ``ranking1`` is the rank within the
    group (ties share it), ``ranking2`` numbers the kept rows of the group by
    the metric, then ``name``. The rank filter lets the planner keep only each
    group's top rows in every partition before the shuffle on ``group``.
    """
    order = F.col(metric).asc() if ascending else F.col(metric).desc()
    by_metric = Window.partitionBy(group).orderBy(order)
    kept = (
        df.where(F.col(metric).isNotNull())
        .withColumn("ranking1", F.rank().over(by_metric))
        .where(F.col("ranking1") <= k)
    )
    numbered = Window.partitionBy(group).orderBy(order, F.col(name).asc_nulls_first())
    return kept.withColumn("ranking2", F.row_number().over(numbered)).select(
        *df.columns, F.col("ranking1").cast("int"), F.col("ranking2").cast("int")
    )
