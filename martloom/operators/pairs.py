"""Exact counts of frequent item pairs, without enumerating every pair in every basket.

Two properties prune most pairs before they are generated:

1. Both items of a frequent pair are frequent themselves.
2. If one of them is in fewer than ``min_support`` large baskets, the pair must also occur in a small basket.

Large baskets therefore generate candidate pairs only among items that occur in at least ``min_support`` large
baskets. For the other pairs that can still reach the threshold, the large baskets are looked up afterwards.
As a result, a single basket containing the whole catalogue generates no candidates on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.groups import with_group_stats
from martloom.sources.workspace import materialize, materialize_lookup

MAX_SMALL_BASKET_SIZE = 32


def find_frequent_pairs(
    items_df: DataFrame, min_support: int, small_basket: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that occur in at least ``min_support`` baskets.

    The result includes the basket count of the pair (``baskets``) and of each item (``baskets_a``, ``baskets_b``).

    ``items_df`` has one row per ``basket`` and ``item``. It is read several times, so materialize it.
    """
    support_df = materialize_lookup(
        _count_by_key(items_df, "item", "support").filter(
            F.col("support") >= min_support
        )
    )
    packed_df = materialize(
        _pack_baskets(items_df.join(support_df, "item", "left_semi"), small_basket)
    )
    small_df = packed_df.filter("item IS NULL").selectExpr(
        "items AS lower", "items AS upper"
    )
    large_df = packed_df.filter("item IS NOT NULL")
    large_support_df = _count_by_key(large_df, "item", "in_large")

    large_frequent_df = large_df.join(
        large_support_df.filter(F.col("in_large") >= min_support), "item", "left_semi"
    )
    partial_counts_df = _count_pairs(
        small_df.unionByName(_tile_baskets(large_frequent_df, small_basket))
    )

    upper_bound = F.expr("least(coalesce(in_large_a, 0), coalesce(in_large_b, 0))")
    bounds_df = _with_item_stats(partial_counts_df, large_support_df).withColumn(
        "unseen", F.when(upper_bound < min_support, upper_bound).otherwise(0)
    )
    candidates_df = materialize(
        bounds_df.filter(F.col("baskets") + F.col("unseen") >= min_support)
    )

    counts_df = candidates_df.select("item_a", "item_b", "baskets").unionByName(
        _match_large_baskets(candidates_df, large_df)
    )
    pairs_df = (
        counts_df.groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    return _with_item_stats(
        pairs_df, support_df.withColumnRenamed("support", "baskets")
    )


def _count_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(count_col))


def _with_item_stats(pairs_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Join per-item statistics to both items of each pair, with the suffixes ``_a`` and ``_b``."""
    for side in "ab":
        pairs_df = pairs_df.join(
            stats_df.toDF(*[f"{name}_{side}" for name in stats_df.columns]),
            f"item_{side}",
            "left",
        )
    return pairs_df


def _pack_baskets(frequent_items_df: DataFrame, small_basket: int) -> DataFrame:
    """Return one row of ``items`` per small basket and one row per ``item`` of a large one, with basket ``size``."""
    sized_df = with_group_stats(
        frequent_items_df,
        ["basket"],
        "item",
        F.count("*").alias("size"),
        having="size > 1",
    )
    item_if_large = F.when(F.col("size") > small_basket, F.col("item"))
    return sized_df.groupBy("basket", "size", item_if_large.alias("item")).agg(
        F.collect_list("item").alias("items")
    )


def _tile_baskets(large_df: DataFrame, bucket_size: int) -> DataFrame:
    """Hash each basket's items into buckets of about ``bucket_size`` items.

    Each ordered pair of buckets forms a tile that can be processed independently.
    """
    num_buckets = F.ceil(F.col("size") / bucket_size)
    bucketed_df = large_df.select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), num_buckets).alias("own"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)),
    )
    tile_items_df = bucketed_df.selectExpr(
        "basket",
        "item",
        "stack(2, own, col, true, col, own, false) AS (x, y, is_lower)",
    )
    return (
        tile_items_df.groupBy("basket", "x", "y")
        .agg(
            F.expr("collect_list(item) FILTER (WHERE is_lower)").alias("lower"),
            F.expr("collect_list(item) FILTER (WHERE NOT is_lower)").alias("upper"),
        )
        .select("lower", "upper")
    )


def _count_pairs(tiles_df: DataFrame) -> DataFrame:
    pairs_df = tiles_df.selectExpr("explode(lower) AS item_a", "upper").selectExpr(
        "item_a", "explode(upper) AS item_b"
    )
    return (
        pairs_df.filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )


def _match_large_baskets(candidates_df: DataFrame, large_df: DataFrame) -> DataFrame:
    """For each partially counted pair, return one row per large basket that contains both items.

    Joins on the item found in fewer large baskets first to keep the intermediate result small.
    """
    rarer_first_sql = (
        "IF(in_large_a <= in_large_b, array(item_a, item_b), array(item_b, item_a))"
    )
    partially_counted_df = candidates_df.filter("unseen > 0").selectExpr(
        "item_a",
        "item_b",
        f"{rarer_first_sql}[0] AS rarer",
        f"{rarer_first_sql}[1] AS item",
    )
    candidate_baskets_df = partially_counted_df.join(
        large_df.selectExpr("basket", "item AS rarer"), "rarer"
    )
    return candidate_baskets_df.join(
        large_df, ["basket", "item"], "left_semi"
    ).selectExpr("item_a", "item_b", "1L AS baskets")
