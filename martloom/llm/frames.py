"""Shared DataFrame helpers for the corpus operators. All of them support arbitrary input column names."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.sources.workspace import materialize_lookup


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitized_text_col(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def uniform(salt: str, *key: Column) -> Column:
    """Hash ``salt`` and ``key`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *key), 11) / float(2**53)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF, marked nondeterministic so Spark does not copy the expensive call into filters."""
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()


def with_derived_columns(
    rows: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate ``expr`` once per row and add the columns derived from it, overwriting any with the same names."""
    temp_column = temp_column_name()
    return (
        rows.withColumn(temp_column, expr)
        .withColumns(dict(derive_columns(F.col(temp_column))))
        .drop(temp_column)
    )


def join_results(
    rows: DataFrame, results_df: DataFrame, result_column: str, **key: Column
) -> DataFrame:
    """Left join ``results_df`` on ``key`` (null-safe), adding the match as the struct ``result_column``, or null.

    ``results_df`` must have at most one row per key. It is materialized first so that Spark knows its size and only
    shuffles ``rows`` if the results are too large to broadcast.
    """
    lookup_df = materialize_lookup(results_df).select(
        F.struct("*").alias(result_column)
    )
    return rows.join(
        lookup_df,
        [expr.eqNullSafe(F.col(result_column)[field]) for field, expr in key.items()],
        "left",
    )


def sum_over_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-``shape`` arrays that ``batch_fn`` returns for each batch. Only the final sum is collected."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total[nonzero_indices]}
        )

    partial_sums_df = rows.mapInArrow(sum_partition, "cell bigint, amount double")
    sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return total
