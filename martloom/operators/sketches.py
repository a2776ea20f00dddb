"""Fixed-size, mergeable sketches that are computed independently per partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.sources.workspace import materialize

# Distinct-count sketches have 2^14 registers: 8 KB each, and a standard error of 0.8%.
SKETCH_BITS = 14


def find_frequent_values(arrays_df: DataFrame, one_in: int, counters: int) -> DataFrame:
    """Find the strings that make up at least ``1 / one_in`` of all elements in a single array column.

    Uses the Misra-Gries (1982) heavy hitters algorithm: each task keeps and shuffles at most ``counters`` values.
    The result has ``value``, ``estimated_count`` and the exact ``total``. Estimates never overcount, and
    undercount by at most ``total / counters``. There are no false negatives, but values within that margin of
    the threshold may be included.
    """
    if counters <= one_in:
        raise ValueError(
            f"finding one value in {one_in} takes more than {counters} counters"
        )

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = pa.table(
            {"value": pa.array([], pa.string()), "count": pa.array([], pa.int64())}
        )
        element_count = 0
        for batch in batches:
            values = batch.column(0).flatten().drop_null().cast(pa.string())
            element_count += len(values)
            batch_counts = pa.Table.from_arrays(
                values.value_counts().flatten(), schema=sketch.schema
            )
            merged = (
                pa.concat_tables([sketch, batch_counts])
                .group_by("value", use_threads=False)
                .aggregate([("count", "sum")])
            )
            counts = merged["count_sum"]
            if len(counts) > counters:
                counts = pc.subtract(
                    counts, pc.min(counts.take(pc.top_k_unstable(counts, counters + 1)))
                )
            sketch = pa.table([merged["value"], counts], schema=sketch.schema).filter(
                pc.greater(counts, 0)
            )
        yield from sketch.to_batches()
        yield pa.RecordBatch.from_pylist(
            [{"value": None, "count": element_count}], sketch.schema
        )

    sketches = arrays_df.mapInArrow(sketch_partition, "value string, count bigint")
    merged = materialize(
        sketches.groupBy("value").agg(F.sum("count").alias("estimated_count"))
    )
    total = merged.filter("value IS NULL").agg(F.sum("estimated_count")).scalar()
    is_candidate = F.col("estimated_count") >= F.col("total") * (
        1 / one_in - 1 / counters
    )
    return (
        merged.filter("value IS NOT NULL")
        .withColumn("total", total)
        .filter(is_candidate)
    )
