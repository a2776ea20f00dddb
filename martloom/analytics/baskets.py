"""Market basket analysis: same-day article pairs and monthly product group itemsets."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds.purchases import drop_null_customers, read_purchases
from martloom.operators.pairs import find_frequent_pairs
from martloom.sources.inputs import Inputs
from martloom.sources.workspace import materialize


def find_frequent_article_pairs(
    purchases: DataFrame, least: int, one_in: int
) -> DataFrame:
    """Return article pairs found in at least ``least`` baskets and ``1 / one_in`` of all baskets, with their lift.

    A basket is the set of articles one customer bought on one day. Basket size is not capped.
    """
    valid_purchases = drop_null_customers(purchases).filter("article_id IS NOT NULL")
    basket_items = materialize(
        valid_purchases.selectExpr(
            "concat(t_dat, customer_id) AS basket", "article_id AS item"
        ).distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    pairs = find_frequent_pairs(
        basket_items, max(least, math.ceil(basket_count / one_in))
    )
    lift = f"double(baskets) * {basket_count} / (double(baskets_a) * baskets_b) AS lift"
    return pairs.selectExpr(
        "item_a AS article_a", "item_b AS article_b", "baskets", lift
    )


def articles_bought_together(
    spark: SparkSession, inputs: Inputs, *, least: int = 3, one_in: int = 5000
) -> DataFrame:
    """Find article pairs frequently bought by the same customer on the same day."""
    return find_frequent_article_pairs(read_purchases(spark, inputs), least, one_in)


def find_frequent_group_sets(
    purchases: DataFrame, least: int, one_in: int
) -> DataFrame:
    """Return product group itemsets found in at least ``least`` customer-months and ``1 / one_in`` of the total."""
    baskets = materialize(
        drop_null_customers(purchases)
        .filter("product_group_name IS NOT NULL")
        .groupBy("customer_id", "month")
        .agg(F.collect_set("product_group_name").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(least, math.ceil(basket_count / one_in))
    # FP-growth takes support as a fraction. Subtract 0.5 so floating-point error cannot shift the count threshold.
    min_support = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    itemsets = (
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.filter(F.col("freq") >= min_count)
    )
    return itemsets.selectExpr(
        "sort_array(items) AS product_groups",
        "size(items) AS set_size",
        "freq AS baskets",
        f"freq / {basket_count} AS support",
    )


def frequent_group_sets(
    spark: SparkSession, inputs: Inputs, *, least: int = 2, one_in: int = 50
) -> DataFrame:
    """Find product group itemsets of any size that customers frequently buy within one month."""
    return find_frequent_group_sets(
        read_purchases(spark, inputs, with_groups=True), least, one_in
    )
