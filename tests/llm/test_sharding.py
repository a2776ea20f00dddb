"""Tests for shard assignment against a pure-Python cumulative sum reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from martloom.llm.sharding import assign_shards, write_shards
from tests.compare import sorted_rows
from tests.llm.corpora import table, add_conflicting_columns


def brute_force_sharding(sizes: list[int], num_shards: int) -> list[tuple]:
    """Return (size, shard, slot) for each row, assuming the rows are already in order."""
    assignments = []
    offset = 0
    total = sum(sizes)
    row_counts = Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total)
        assignments.append((size, shard, row_counts[shard]))
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1
    return assignments


@pytest.fixture
def many_ranges(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )


@pytest.mark.parametrize("shards", [1, 16, 900])
def test_shards_are_contiguous_and_balanced(spark, many_ranges, shards):
    rng = random.Random(1)
    rows = [
        (doc_id, "é" * int(rng.expovariate(0.01)))
        for doc_id in rng.sample(range(10**6), 500)
    ]
    sizes = [len(text.encode()) + 1 for _, text in sorted(rows)]
    assignments = [
        row[2:] for row in sorted_rows(assign_shards(table(spark, rows), shards))
    ]
    assert assignments == brute_force_sharding(sizes, shards)
    for shard in range(shards):
        assert abs(
            sum(size for size, row_shard, _ in assignments if row_shard == shard)
            - sum(sizes) / shards
        ) <= max(sizes)


def test_handles_edge_case_rows(spark, many_ranges):
    rows = [
        (None, "first"),
        (1, None),
        (2, ""),
        *[(3, "same")] * 50,
        (3, "the same id"),
        (4, "x" * 2_000_000),
        (5, "z"),
    ]
    sharded = assign_shards(
        add_conflicting_columns(table(spark, rows), "size", "SHARD", "slot"), 4
    )
    expected = brute_force_sharding([len(text or "") + 1 for _, text in rows], 4)
    assert sorted_rows(
        sharded.select("doc_id", "size", "shard", "slot", "part", "`odd.name`")
    ) == [
        (row[0], *assignment, "mine", "mine") for row, assignment in zip(rows, expected)
    ]


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    sharded = assign_shards(table(spark, [(doc_id, "text") for doc_id in range(9)]), 3)
    write_shards(sharded, str(tmp_path / "shards"))
    assert sorted_rows(spark.read.parquet(str(tmp_path / "shards" / "shard=1"))) == [
        (doc_id, "text", 5, doc_id - 3) for doc_id in (3, 4, 5)
    ]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(table(spark, []), 4).count() == 0
    with pytest.raises(ValueError):
        assign_shards(table(spark, []), 0)
