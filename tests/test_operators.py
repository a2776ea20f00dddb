"""Tests comparing the generic operators with brute-force results on synthetic skewed data."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martloom.operators import graphs, joins, ordered
from martloom.operators.groups import with_group_stats
from martloom.operators.months import fill_missing_months, with_streak
from martloom.operators.neighbours import find_nearest_neighbours
from martloom.operators.pairs import find_frequent_pairs
from martloom.operators.ranking import first_free_positions, summarise_histogram
from martloom.operators.sketches import find_frequent_values
from martloom.sources.workspace import cached
from tests.compare import get_physical_plan, sorted_rows


def create_df(spark, columns, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = [
        "hot" if rng.random() < 0.5 else f"k{rng.randrange(200)}" for _ in range(3000)
    ]
    return create_df(
        spark,
        "key at value",
        zip(keys, rng.sample(range(10**9), len(keys)), itertools.cycle(range(-3, 8))),
    )


def get_largest_partition_fraction(df):
    sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def unaided(configure, monkeypatch):
    """Disable broadcast joins and AQE, so Spark does not mitigate join skew itself."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 20,
        }
    )


def test_group_stats_and_lookup_join_distribute_hot_key(spark, skewed, unaided):
    stats_df = with_group_stats(skewed, ["key"], "at", F.count("*").alias("size"))
    assert sorted_rows(stats_df) == sorted_rows(
        skewed.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    )
    lookup_df = create_df(
        spark, "key name", [("hot", "a"), ("k1", "b"), ("unused", "c")]
    )
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], "at")
    assert sorted_rows(joined_df) == sorted_rows(skewed.join(lookup_df, "key", "left"))
    assert (
        get_largest_partition_fraction(stats_df) < 0.12
        and get_largest_partition_fraction(joined_df) < 0.12
    )


def test_hub_edges_are_salted_and_sorted_only_once(skewed, unaided):
    edges_df, replicate_by_salt = graphs._salt_links(
        skewed.selectExpr("key AS sender", "at AS node")
    )
    with cached(edges_df):
        joined_df = edges_df.join(
            replicate_by_salt(skewed.selectExpr("key AS sender").distinct()),
            ["sender", "hand"],
        )
        assert (
            joined_df.count() == 3000
            and get_largest_partition_fraction(joined_df) < 0.12
        )
        assert re.search(
            r"SortMergeJoin.*\n[ :+*-]*(Filter.*\n[ :+*-]*)?InMemoryTableScan",
            get_physical_plan(joined_df),
        )


def test_running_totals_match_window_sum(skewed, thin_slices):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.sum("value").over(window.orderBy("at")), F.sum("value").over(window)
    )
    actual_df = ordered.with_running_totals(
        skewed, ["key"], ["at"], {"seen": F.col("value")}
    )
    assert sorted_rows(
        actual_df.select(*skewed.columns, "seen", "seen_total")
    ) == sorted_rows(expected_df)


def test_next_value_matches_window_lead(skewed, thin_slices):
    expected_df = skewed.withColumn(
        "next", F.lead("value").over(Window.partitionBy("key").orderBy("at"))
    )
    assert sorted_rows(
        ordered.with_next_value(skewed, "key", ["at"], "value", "next")
    ) == sorted_rows(expected_df)


def test_next_value_distributes_hot_key_across_partitions(
    skewed, thin_slices, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    result_df = ordered.with_next_value(
        skewed, "key", ["at"], "value", "next"
    ).withColumn("task", F.spark_partition_id())
    assert (
        max(Counter(row.task for row in result_df.collect()).values())
        < skewed.count() / 8
    )


def test_histogram_summary_uses_lower_median(spark):
    counts = [
        ("even", 1, 2),
        ("even", 5, 2),
        ("odd", 1, 1),
        ("odd", 2, 1),
        ("odd", 9, 3),
    ]
    histogram_df = create_df(spark, "key value n", counts)
    assert sorted_rows(summarise_histogram(histogram_df, ["key"], "value", "n")) == [
        ("even", 4, 1, 1, 5),
        ("odd", 5, 1, 9, 9),
    ]


@pytest.mark.parametrize("places", [1, 10, 70])
def test_first_free_positions(spark, places):
    rng = random.Random(4)
    occupied = {
        "none": set(),
        "page": set(range(1, 65)),
        "far": {1000},
        "most": set(rng.sample(range(1, 400), 390)),
    }
    owners_df = create_df(spark, "owner", zip(occupied))
    positions_df = create_df(
        spark,
        "owner position",
        [(owner, position) for owner in occupied for position in occupied[owner]],
    )
    expected = [
        (owner, position, rank)
        for owner in sorted(occupied)
        for rank, position in enumerate(
            sorted(set(range(1, 600)) - occupied[owner])[:places], start=1
        )
    ]
    assert (
        sorted_rows(first_free_positions(owners_df, positions_df, places)) == expected
    )


def test_streaks_reset_after_gap_and_stay_at_one_for_null_customer(spark):
    months_df = create_df(
        spark,
        "customer_id month",
        [("a", 11), ("a", 12), ("a", 14), (None, 11), (None, 12)],
    )
    assert [row[2] for row in sorted_rows(with_streak(months_df))] == [1, 1, 1, 2, 1]


def test_missing_months_are_filled_through_latest_month_in_table(spark):
    filled_df = fill_missing_months(
        create_df(spark, "key month n", [("a", 1, 5), ("a", 3, 6), ("b", 4, 7)]),
        ["key"],
    )
    assert sorted_rows(filled_df) == [
        ("a", 1, 5),
        ("a", 2, None),
        ("a", 3, 6),
        ("a", 4, None),
        ("b", 4, 7),
    ]


@pytest.mark.parametrize("large_baskets", [0, 2, 12])
def test_frequent_pairs_count_large_baskets_exactly(spark, large_baskets):
    rng = random.Random(5)
    baskets = [rng.sample(range(40), rng.randint(1, 4)) for _ in range(400)]
    baskets += [
        rng.sample(range(70), rng.randint(10, 70)) for _ in range(large_baskets)
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 5
    )

    items_df = create_df(
        spark,
        "basket item",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    actual_df = find_frequent_pairs(items_df, 5, small_basket=4).select(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b"
    )
    assert expected and sorted_rows(actual_df) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_page_rank_with_dangling_nodes(spark, monkeypatch, configure, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    weights = np.array(
        [[0, 3, 1, 0, 0], [0, 0, 2, 5, 0], [0, 1, 0, 0, 4], [0] * 5, [0] * 5]
    )
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(5, 0.2) for row in weights]
    )
    expected = np.full(5, 0.2)
    for _ in range(7):
        expected = 0.85 * expected @ transition_matrix + 0.15 / 5

    edges_df = create_df(
        spark,
        "source target weight",
        [(str(a), str(b), weights[a, b]) for a, b in np.argwhere(weights)],
    )
    assert [
        score for _, score in sorted_rows(graphs.page_rank(edges_df, 7, 0.85))
    ] == pytest.approx(expected, rel=1e-12)


def test_partner_components_resolve_long_chains(spark):
    chain = [(node, node + 1) for node in range(100)] + [(100, 99)]
    star = [(node, 300) for node in range(200, 210)] + [(300, 205)]
    expected = [(*edge, 0, 101) for edge in chain] + [(*edge, 200, 11) for edge in star]
    assert (
        sorted_rows(
            graphs.find_partner_components(
                create_df(spark, "node partner", chain + star)
            )
        )
        == expected
    )


def test_partner_components_reject_three_node_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        graphs.find_partner_components(
            create_df(spark, "node partner", [(1, 2), (2, 3), (3, 1)])
        )


def test_frequent_value_estimates_stay_within_error_bound(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(6)
    value_lists = [
        [str(int(rng.paretovariate(0.3))) for _ in range(100)] for _ in range(300)
    ]
    exact_counts = Counter(itertools.chain(*value_lists))
    total = 30_000

    actual = sorted_rows(
        find_frequent_values(
            create_df(spark, "values", zip([*value_lists, None, []])),
            one_in=50,
            counters=100,
        )
    )
    assert {value for value, count in exact_counts.items() if count >= total / 50} <= {
        row[0] for row in actual
    }
    assert all(
        0 < exact_counts[value] - estimate <= total / 100 and reported_total == total
        for value, estimate, reported_total in actual
    )


@pytest.mark.parametrize(
    ("size", "leaf_size", "recall"),
    [(600, 1000, 1.0), (600, 100, 0.9), (5000, 1024, 0.95)],
)
def test_nearest_neighbour_recall_against_brute_force(spark, size, leaf_size, recall):
    rng = np.random.default_rng(7)
    matrix = rng.standard_normal((size // 10, 16)).repeat(
        10, axis=0
    ) + 0.4 * rng.standard_normal((size, 16))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (str(a), str(b))
        for a, order in enumerate(np.argsort(-matrix @ matrix.T))
        for b in order[1:4]
    }

    vectors_df = create_df(
        spark,
        "id vector",
        [(str(vector_id), list(row)) for vector_id, row in enumerate(matrix)],
    )
    neighbours_df, measured_recall = find_nearest_neighbours(
        vectors_df, 3, recall=0.97, leaf_size=leaf_size
    )
    actual = {(row[0], row[2]) for row in sorted_rows(neighbours_df)}
    assert len(actual) == len(expected)
    assert len(actual & expected) >= recall * len(expected)
    assert measured_recall == pytest.approx(
        len(actual & expected) / len(expected), abs=0.02
    )
