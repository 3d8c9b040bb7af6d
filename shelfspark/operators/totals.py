"""Sum arrays across tasks and add grand totals to summary tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.kernels.arrays import to_matrix
from shelfspark.sizing import MemoryLimits


def sum_task_results(results: DataFrame, n_tasks: int, width: int) -> np.ndarray:
    """Sum `values` arrays of length `width` element-wise, given at most one array per task.

    If their combined size is small, the arrays are collected and summed on the driver, which saves
    a shuffle on each step of an iterative job. Otherwise Spark sums them before collecting.
    """
    total = np.zeros(width)
    if MemoryLimits.of(results.sparkSession).can_broadcast(n_tasks, width):
        for values in to_matrix(results.toArrow()["values"]):
            total += values
        return total
    exploded = results.selectExpr("posexplode(values) AS (position, value)")
    sums = exploded.groupBy("position").agg(F.expr("sum(value) AS value")).toArrow()
    total[np.asarray(sums["position"])] = np.asarray(sums["value"])
    return total


def add_totals(summary: DataFrame, **totals: str) -> DataFrame:
    """Add global SQL aggregates to each row of a small summary (one row per centre or setting)."""
    aggregates = [
        F.expr(f"{expression} AS {name}") for name, expression in totals.items()
    ]
    aggregated = summary.agg(
        F.collect_list(F.struct(*summary.columns)).alias("_rows"), *aggregates
    )
    return aggregated.selectExpr("inline(_rows)", *totals)
