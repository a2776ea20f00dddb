"""Operators on tables that are already aggregated to one row per ``month`` and key.

Window partitions stay small because a key has at most one row per month, regardless of its purchase count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def month_window(*partition_by: str) -> WindowSpec:
    """Return a window partitioned by the given columns and ordered by ascending month."""
    return Window.partitionBy(*partition_by).orderBy("month")


def adjacent_month_value(column: str, offset: int, *partition_by: str) -> Column:
    """Return the key's ``column`` for the previous (-1) or next (1) calendar month, or null if that row is missing."""
    window = month_window(*partition_by)
    return F.when(
        F.lead("month", offset).over(window) == F.col("month") + offset,
        F.lead(column, offset).over(window),
    )


def bought_previous_month(window: WindowSpec) -> Column:
    """Return whether the customer also bought in the previous month. Always false for a null ``customer_id``."""
    return F.isnotnull("customer_id") & (
        F.lag("month").over(window) == F.expr("month - 1")
    )


def with_streak(customer_months: DataFrame, *extra_keys: str) -> DataFrame:
    """Add ``streak``, the customer's number of consecutive active months up to and including the row's month."""
    window = month_window("customer_id", *extra_keys)
    month = F.col("month")
    streak_starts = customer_months.withColumn(
        "_start", F.when(bought_previous_month(window), None).otherwise(month)
    )
    return streak_starts.withColumn(
        "streak", month - F.max("_start").over(window) + 1
    ).drop("_start")


def fill_missing_months(
    monthly: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps from each key's first month to the table's last month. Added rows have null measures."""
    end_month = F.coalesce(
        F.lead("month").over(month_window(*partition_by)) - 1,
        F.max("month").over(Window.partitionBy()),
    )
    exploded = monthly.withColumn("_until", end_month).selectExpr(
        "*", "explode(sequence(month, _until)) AS _month"
    )
    measures = [
        name for name in monthly.columns if name not in (*partition_by, "month")
    ]
    measure_exprs = [f"IF(_month = month, {name}, NULL) AS {name}" for name in measures]
    return exploded.selectExpr(*partition_by, "_month AS month", *measure_exprs)
