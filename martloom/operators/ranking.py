"""Top-k rows, row numbers, medians and unoccupied positions within groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.functions.columns import ColumnOrName
from martloom.operators.ordered import with_running_totals
from martloom.sources.workspace import materialize


def top_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit within each
    task before the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_row_number(
    df: DataFrame, partition_by: Sequence[str], sort_key: Column, tie_breaker: str
) -> DataFrame:
    """Add a 1-based ascending row number (``position``) and row count (``position_total``) to groups of any size."""
    keyed = materialize(df.withColumn("_order", sort_key))
    return with_running_totals(
        keyed, partition_by, ["_order", tie_breaker], {"position": F.lit(1)}
    ).drop("_order")


def summarise_histogram(
    histogram: DataFrame, partition_by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the total weight, ``lowest``, ``median`` and ``highest`` for each group of distinct, weighted values.

    The median is exact and takes the lower of two middle values. Materialize ``histogram`` if it is expensive.
    """
    cumulative = with_running_totals(
        histogram, partition_by, [value_col], {"seen": F.col(weight_col)}
    )
    return cumulative.groupBy(*partition_by).agg(
        F.sum(weight_col).alias(weight_col),
        F.min(value_col).alias("lowest"),
        F.min(F.when(F.expr("2 * seen >= seen_total"), F.col(value_col))).alias(
            "median"
        ),
        F.max(value_col).alias("highest"),
    )


def first_free_positions(groups: DataFrame, occupied: DataFrame, k: int) -> DataFrame:
    """Return each group's ``k`` lowest 1-based ``position`` values that are not in ``occupied``, ranked in ``place``.

    ``groups`` holds the key columns; ``occupied`` holds them and ``position``. Positions are packed into 64-bit
    bitmap pages. The results can only be on the first pages, or on those at or just after an occupied position,
    so the cost scales with the number of occupied rows rather than groups times positions.
    """
    keys = groups.columns
    bitmasks = occupied.selectExpr(
        *keys,
        "(position - 1) div 64 AS page",
        "shiftleft(1L, int((position - 1) % 64)) AS bits",
    )
    pages = (
        bitmasks.unionByName(groups.selectExpr(*keys, "0L AS page", "0L AS bits"))
        .selectExpr("*", f"explode(sequence(0, {math.ceil(k / 64)})) AS ahead")
        .groupBy(*keys, F.expr("page + ahead AS page"))
        .agg(F.expr("~bit_or(IF(ahead = 0, bits, 0)) AS free"))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        top_per_group(pages.filter("free != 0"), keys, ["page"], k)
        .withColumn(
            "found",
            F.coalesce(F.sum(F.bit_count("free")).over(preceding_window), F.lit(0)),
        )
        .filter(f"found < {k}")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(free, bit) = 1")
        .withColumn(
            "place", F.expr("int(found) + bit_count(shiftleft(free, 63 - bit))")
        )
        .filter(f"place <= {k}")
        .selectExpr(*keys, "page * 64 + bit + 1 AS position", "place")
    )
