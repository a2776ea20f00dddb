"""Running totals and lead values over groups of any size.

A window sends its whole group to one task. These operators instead split the sort order into ranges (*slices*),
run the window within each slice and carry minimal state across the boundaries. As in range partitioning, the
boundaries are quantiles of a sample, so slices stay balanced regardless of key skew. Boundaries only affect load
balancing: every row is processed, and the result does not depend on them.

Unlike a partition id, a row's slice is a deterministic function of its values, so assigning it needs no shuffle
and is stable across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Target slice size; a table of up to this many rows is a single slice. The slice count is capped at a number
# that keeps every core and shuffle partition busy.
ROWS_PER_SLICE = 25_000

_SLICE_COLUMN = "_slice"
_SLICES_PER_CORE = 8
_MAX_SLICES = 2**13
_SAMPLES_PER_SLICE = 20


def with_running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add each weight's inclusive running total as ``<name>``, and its group total as ``<name>_total``.

    A weight of 1 gives row numbers. The order is ascending and must have no ties; group keys must not be
    null. ``df`` is read several times, so materialize it if it is expensive to compute.
    """
    num_slices, row_count = _count_slices(df)
    if num_slices <= 1:
        return df.withColumns(
            _running_total_columns(
                weights, Window.partitionBy(*partition_by).orderBy(*order_by)
            )
        )

    sort_cols = [*partition_by, *order_by]
    slice_keys = [*partition_by, _SLICE_COLUMN]
    sliced = _with_slice(
        df,
        sort_cols,
        _sample_slice_boundaries(df, sort_cols, num_slices, row_count),
        num_slices,
    )
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    prefix_sums = _running_total_columns(
        {name: F.col(name) for name in weights},
        Window.partitionBy(*partition_by).orderBy(_SLICE_COLUMN),
    )
    offsets = slice_totals.withColumns(
        prefix_sums | {name: prefix_sums[name] - F.col(name) for name in weights}
    )

    local_sums = _running_total_columns(
        weights, Window.partitionBy(*slice_keys).orderBy(*order_by)
    )
    return (
        sliced.join(offsets, slice_keys)
        .withColumns({name: F.col(name) + local_sums[name] for name in weights})
        .drop(_SLICE_COLUMN)
    )


def with_next_value(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the ``value_col`` of the next row for the same ``key``, or null on a key's last row.

    The order is ascending and must have no ties; keys and values must not be null. Only one shuffle is needed: each
    boundary is the first row of a slice, so the row after a slice is known in advance. ``df`` is read several times.
    """
    num_slices, row_count = _count_slices(df)
    if num_slices <= 1:
        return df.withColumn(
            output_col,
            F.lead(value_col).over(Window.partitionBy(key).orderBy(*order_by)),
        )

    sort_cols = [key, *order_by, value_col]
    boundaries = _sample_slice_boundaries(df, sort_cols, num_slices, row_count)
    local_lead = F.lead(value_col).over(
        Window.partitionBy(key, _SLICE_COLUMN).orderBy(*order_by)
    )
    next_boundary = F.get(boundaries, F.col(_SLICE_COLUMN))
    boundary_lead = F.when(next_boundary[key] == F.col(key), next_boundary[value_col])
    return (
        _with_slice(df, sort_cols, boundaries, num_slices)
        .withColumn(output_col, F.coalesce(local_lead, boundary_lead))
        .drop(_SLICE_COLUMN)
    )


def _running_total_columns(
    weights: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    frame_ends = {"": Window.currentRow, "_total": Window.unboundedFollowing}
    return {
        name
        + suffix: F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, end))
        for name, weight in weights.items()
        for suffix, end in frame_ends.items()
    }


def _count_slices(df: DataFrame) -> tuple[int, int]:
    """Return the number of slices to split ``df`` into, and its row count."""
    spark, row_count = df.sparkSession, df.count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_parallelism = max(
        num_partitions, _SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        min(math.ceil(row_count / ROWS_PER_SLICE), target_parallelism, _MAX_SLICES),
        row_count,
    )


def _sample_slice_boundaries(
    df: DataFrame, sort_cols: Sequence[str], num_slices: int, row_count: int
) -> Column:
    """Return the first row of every slice except the first, as a sorted constant array.

    The sample has a few rows per slice regardless of table size. The boundaries are embedded in the plan as JSON
    because a literal cannot hold structs.
    """
    sample = df.select(*sort_cols).sample(
        min(_SAMPLES_PER_SLICE * num_slices / row_count, 1.0), seed=0
    )
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("sample")
    )
    quantiles = f"transform(sequence(1L, {num_slices - 1}), n -> sample[n * size(sample) div {num_slices}])"
    boundaries = sorted_sample.selectExpr(f"{quantiles} AS cuts")
    return F.from_json(
        F.lit(boundaries.select(F.to_json("cuts")).first()[0]),
        boundaries.schema["cuts"].dataType,
    )


def _with_slice(
    df: DataFrame, sort_cols: Sequence[str], boundaries: Column, num_slices: int
) -> DataFrame:
    """Add each row's slice id, the number of boundaries at or before it. The binary search is unrolled for codegen."""
    sort_key = F.col("_key")
    slice_id = F.col(_SLICE_COLUMN)
    df = df.withColumns({"_key": F.struct(*sort_cols), _SLICE_COLUMN: F.lit(0)})
    for power in reversed(range((num_slices - 1).bit_length())):
        candidate_id = slice_id + 2**power
        df = df.withColumn(
            _SLICE_COLUMN,
            F.when(
                F.try_element_at(boundaries, candidate_id) <= sort_key, candidate_id
            ).otherwise(slice_id),
        )
    return df.drop("_key")
