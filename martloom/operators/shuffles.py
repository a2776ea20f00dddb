"""Helpers for sizing shuffle partitions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def estimate_task_count(df: DataFrame, row_cost: Column, cost_per_task: int) -> int:
    """Estimate the task count as total ``row_cost`` divided by ``cost_per_task``, with at least one task per core.

    Spark sizes tasks by input bytes, which underestimates the work when each row explodes into many.
    """
    total_cost = df.agg(F.sum(row_cost)).first()[0] or 0
    return max(
        math.ceil(total_cost / cost_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
