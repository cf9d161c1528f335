"""How many rows the steps of a query make and how much they shuffle, read from its plan after a run."""

from __future__ import annotations

from pyspark.sql import DataFrame


def steps(df: DataFrame) -> list:
    """The steps of the plan that ``df`` was last collected by."""
    found, left = [], [df._jdf.queryExecution().executedPlan()]
    while left:
        node = left.pop()
        found.append(node)
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            left.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            left.append(node.plan())
        else:
            children = node.children()
            left += [children.apply(i) for i in range(children.size())]
    return found


def most_rows(df: DataFrame) -> int:
    """The most rows that any one step of ``df`` made while it was collected."""
    df.collect()
    rows = [node.metrics().get("numOutputRows") for node in steps(df)]
    return max((r.get().value() for r in rows if r.isDefined()), default=0)


def shuffled_bytes(df: DataFrame) -> int:
    """The bytes of all rows that ``df`` shuffled while it was collected, before compression."""
    df.collect()
    return sum(node.metrics().apply("dataSize").value() for node in steps(df) if node.getClass().getSimpleName() == "ShuffleExchangeExec")
