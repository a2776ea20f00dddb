"""Split an ordered corpus into contiguous shards of nearly equal byte size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.frames import quoted_col, temp_column_name
from martloom.sources.workspace import materialize_lookup

_SHARD_COLUMNS = ("size", "shard", "slot")


def text_size(text_column: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus 1 for a separator. A null or empty text has size 1."""
    return (
        F.coalesce(F.octet_length(quoted_col(text_column)), F.lit(0)).cast("bigint") + 1
    )


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    order_by: Sequence[str | Column] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size`` (default ``text_size``), zero-based ``shard`` and zero-based ``slot`` within the shard.

    Rows are sorted by ``order_by``, nulls first, and split at the row boundaries closest to equal-sized parts. No
    shard deviates from the mean by more than the largest row; a text larger than a shard can leave one empty. A size
    that is null or below 1 counts as 1. Tied and duplicate rows take adjacent slots, smallest first. Input columns with
    the same names as the added ones are replaced.

    Each range partition computes its own running totals. Only the partition totals are collected, to derive the
    partition offsets, so neither a shard nor a run of equal keys has to fit in a task.
    """
    if num_shards < 1:
        raise ValueError(f"cannot cut a corpus into {num_shards} shards")
    size = F.greatest(text_size() if size is None else size, F.lit(1)).cast("bigint")
    # The input partition id lets even a run of identical rows be split, and is stable across task retries.
    sort_key = F.struct(
        *[quoted_col(key) if isinstance(key, str) else key for key in order_by],
        size,
        F.spark_partition_id(),
    )
    keyed = documents.withColumns(
        {temp_column_name(): size, temp_column_name(): sort_key}
    ).drop(*_SHARD_COLUMNS)
    passthrough_cols = keyed.columns[:-2]
    fields = [f"field_{i}" for i in range(len(passthrough_cols))] + ["size"]
    ranges = (
        keyed.toDF(*fields, "rank")
        .repartitionByRange("rank")
        .sortWithinPartitions("rank")
    )
    ranges = ranges.selectExpr(
        *fields,
        "spark_partition_id() AS part",
        "0L AS bytes_before",
        "0L AS rows_before",
    )
    # Range boundaries are sampled, so materialize the result to keep them consistent across later reads.
    running_totals = materialize_lookup(
        ranges.mapInArrow(_with_running_totals, ranges.schema)
    )

    offsets, total_bytes = _range_offsets(running_totals)
    doubled_midpoint = "(2 * (first_byte + bytes_before) + size)"
    sharded = running_totals.join(F.broadcast(offsets), "part").selectExpr(
        *fields,
        f"CAST(CAST({doubled_midpoint} AS DECIMAL(20)) * {num_shards} DIV {2 * max(total_bytes, 1)} AS INT) AS shard",
        "first_row + rows_before AS position",
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("opening"))
    with_slots = sharded.join(F.broadcast(shard_starts), "shard").selectExpr(
        *fields, "shard", "position - opening"
    )
    return with_slots.toDF(*passthrough_cols, *_SHARD_COLUMNS)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder as Parquet partitioned by shard, without another shuffle.

    Each file holds runs of slots in ascending order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_running_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    byte_offset, row_offset = 0, 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        offsets = [
            pa.array(byte_offset + np.cumsum(sizes) - sizes),
            pa.array(row_offset + np.arange(len(sizes))),
        ]
        yield pa.record_batch([*batch.columns[:-2], *offsets], names=batch.schema.names)
        byte_offset = byte_offset + int(sizes.sum())
        row_offset = row_offset + len(sizes)


def _range_offsets(running_totals: DataFrame) -> tuple[DataFrame, int]:
    """Return the starting byte and row offsets of each range partition, and the total size in bytes."""
    partition_stats = running_totals.groupBy("part").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    totals = partition_stats.toArrow().sort_by("part")
    sizes = totals["size"].to_numpy()
    counts = totals["rows"].to_numpy()
    offsets = {
        "part": totals["part"],
        "first_byte": np.cumsum(sizes) - sizes,
        "first_row": np.cumsum(counts) - counts,
    }
    return running_totals.sparkSession.createDataFrame(pa.table(offsets)), int(
        sizes.sum()
    )
