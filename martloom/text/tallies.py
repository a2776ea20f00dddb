"""Exact counts of high-cardinality strings, such as the longer n-grams of a corpus.

A standard aggregation would spill nearly all values before the shuffle, send each as a separate row, and spill them
again afterwards. Instead, each task pre-aggregates one block at a time and emits it immediately. Values with the same
count and target partition share one compressed payload, and a frequent value is still shuffled only once per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 24 * 2**20


def count_values(df: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """Return the ``count`` of each value of ``column``. Values must not be null or contain a line feed.

    Values are hash-partitioned into ``num_partitions`` partitions, each of which must fit in memory.
    """

    def aggregate_and_compress(block: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(block).group_by(
            ["task", "value"], use_threads=False
        )
        counts = grouped.aggregate([([], "count_all")])
        count_groups = counts.group_by(
            ["task", "count_all"], use_threads=False
        ).aggregate([("value", "list")])
        lines = pc.binary_join(
            count_groups["value_list"], pa.scalar("\n", counts["value"].type)
        )
        codec = pa.Codec("zstd")
        payloads = pa.array(
            [codec.compress(text.as_buffer(), asbytes=True) for text in lines],
            pa.binary(),
        )
        columns = [
            count_groups["task"],
            count_groups["count_all"],
            pc.binary_length(lines).cast(pa.int64()),
            payloads,
        ]
        return pa.table(columns, ["task", "count", "size", "parcel"]).to_batches()

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, buffered_bytes = [], 0
        for batch in batches:
            block.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= BLOCK_BYTES:
                yield from aggregate_and_compress(block)
                block, buffered_bytes = [], 0
        if block:
            yield from aggregate_and_compress(block)

    def merge_partial_counts(partition: pa.Table) -> pa.Table:
        codec = pa.Codec("zstd")
        payloads = zip(partition["parcel"].to_pylist(), partition["size"].to_pylist())
        lines = pa.array(
            (
                codec.decompress(payload, size, asbytes=True)
                for payload, size in payloads
            ),
            pa.string(),
        )
        values = pc.split_pattern(lines, "\n")
        counts = pa.table(
            {
                "value": pc.list_flatten(values),
                "n": partition["count"].take(pc.list_parent_indices(values)),
            }
        )
        totals = counts.group_by("value", use_threads=False).aggregate([("n", "sum")])
        return pa.table({column: totals["value"], "count": totals["n_sum"]})

    partition_id = F.pmod(F.xxhash64(column), F.lit(num_partitions)).cast("int")
    return (
        df.select(partition_id.alias("task"), F.col(column).alias("value"))
        .mapInArrow(
            compute_partial_counts, "task int, count bigint, size bigint, parcel binary"
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task")
        .applyInArrow(merge_partial_counts, f"{column} string, count bigint")
    )
