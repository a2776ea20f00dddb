"""Purchase sequence analysis.

A *transition* (or *step*) is a pair of different articles bought consecutively by the same customer, ordered by
date and then by row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds.purchases import drop_null_customers, read_purchases
from martloom.operators.graphs import page_rank, find_partner_components
from martloom.operators.groups import with_group_stats
from martloom.operators.ordered import with_next_value
from martloom.sources.inputs import Inputs
from martloom.sources.workspace import materialize, materialize_lookup


def steps(purchases: DataFrame) -> DataFrame:
    """Return transitions as ``customer_id, article_id, next_article_id``. Long histories are split across tasks."""
    valid_purchases = drop_null_customers(purchases).filter("article_id IS NOT NULL")
    valid_purchases = materialize_lookup(
        valid_purchases.select("customer_id", "t_dat", "row_num", "article_id")
    )
    transitions = with_next_value(
        valid_purchases,
        "customer_id",
        ["t_dat", "row_num"],
        "article_id",
        "next_article_id",
    )
    return transitions.filter("article_id != next_article_id").select(
        "customer_id", "article_id", "next_article_id"
    )


def count_article_transitions(purchases: DataFrame) -> DataFrame:
    """Compute each transition's count, distinct buyers and share of its source article's outgoing transitions."""
    counts = materialize(
        steps(purchases)
        .groupBy("article_id", "next_article_id")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    counts_with_totals = with_group_stats(
        counts, ["article_id"], "next_article_id", F.sum("step_count").alias("leaving")
    )
    return counts_with_totals.selectExpr(
        *counts.columns, "step_count / leaving AS share"
    )


def next_article_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count transitions between consecutively purchased articles."""
    return count_article_transitions(read_purchases(spark, inputs))


def cluster_articles(purchases: DataFrame) -> DataFrame:
    """Link each article to the partner it shares the most transitions with, and find the connected components."""
    pair_cols = [
        F.least("article_id", "next_article_id").alias("a"),
        F.greatest("article_id", "next_article_id").alias("b"),
    ]
    edge_weights = (
        steps(purchases)
        .groupBy(*pair_cols)
        .count()
        .selectExpr("stack(2, a, b, b, a) AS (node, other)", "count")
    )
    partners = edge_weights.groupBy("node").agg(
        F.expr("min(struct(-count, other)).other AS partner")
    )
    return find_partner_components(partners).toDF(
        "article_id", "partner_id", "family_id", "family_size"
    )


def article_families(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster articles into families by linking each to the article most often bought directly before or after it."""
    return cluster_articles(read_purchases(spark, inputs))


def compute_article_pagerank(
    purchases: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank over articles, using transition counts as edge weights."""
    edges = (
        steps(purchases)
        .groupBy("article_id", "next_article_id")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "article_id")


def article_rank(
    spark: SparkSession, inputs: Inputs, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank articles by their PageRank in the purchase transition graph."""
    return compute_article_pagerank(read_purchases(spark, inputs), iterations, damping)
