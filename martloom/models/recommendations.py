"""Personalised article recommendations.

An article's score is its buyer count, boosted in a customer's favourite product group by their affinity for that
group relative to other customers. Both inside and outside that group articles rank by popularity, so a customer's
top articles are always among the top unpurchased ones in two rankings: their favourite group's and the whole
catalogue's. Only those candidates are scored, which gives the same result as scoring every article.

Customer ids are hashed to compact keys for processing and restored when the recommendations are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds.purchases import drop_null_customers, read_purchases
from martloom.functions.keys import hash_key
from martloom.operators.joins import join_lookup
from martloom.operators.ranking import (
    first_free_positions,
    top_per_group,
    with_row_number,
)
from martloom.periods import parse_day
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.sinks import report, write_table
from martloom.sources.workspace import (
    materialize,
    materialize_lookup,
    resolve_output_folder,
)

# Smoothing prior: the overall purchase distribution is weighted as this many of a customer's own articles.
PRIOR_ARTICLES = 20

# The "shelf" column identifies a ranking. Each article is ranked in its product group and in this catalogue-wide one.
_WHOLE_CATALOGUE = "all"


def compute_preferences(history: DataFrame) -> DataFrame:
    """Compute each customer's score ``factor`` and ``owned`` count for their favourite group and the catalogue."""
    group_shares = history.groupBy("shelf").agg(
        F.expr("count(*) / sum(count(*)) OVER () AS share")
    )
    customer_counts = history.groupBy("customer_id", "shelf").count()
    favourites = (
        customer_counts.groupBy("customer_id")
        .agg(
            F.expr("min(struct(-count AS rank, shelf, count)) AS best"),
            F.sum("count").alias("total"),
        )
        .select("customer_id", "best.shelf", "best.count", "total")
        .join(group_shares, "shelf")
    )
    group_sql = f"shelf, count / share + {PRIOR_ARTICLES}, count"
    catalogue_sql = f"'{_WHOLE_CATALOGUE}', {PRIOR_ARTICLES}D, total"
    return favourites.selectExpr(
        "customer_id",
        f"stack(2, {group_sql}, {catalogue_sql}) AS (shelf, factor, owned)",
    )


def generate_candidates(history: DataFrame, places: int) -> DataFrame:
    """Return the most popular unpurchased articles per customer and ranking, with ``place`` and ``score``."""
    popularity = history.groupBy("article_id", "shelf").agg(
        F.count("*").alias("buyers")
    )
    exploded = popularity.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_WHOLE_CATALOGUE)))
    )
    rankings = materialize_lookup(
        with_row_number(exploded, ["shelf"], -F.col("buyers"), "article_id")
    )
    preferences = materialize(compute_preferences(history))
    purchased = (
        history.drop("shelf")
        .join(rankings, "article_id")
        .join(preferences, ["customer_id", "shelf"])
    )
    # Each purchase shifts the candidates down by at most one position, so positions past owned + places can be pruned.
    excluded = purchased.filter(F.col("position") <= F.col("owned") + places)
    positions = first_free_positions(preferences.drop("owned"), excluded, places)
    candidates = join_lookup(
        positions, rankings, ["shelf", "position"], "customer_id"
    ).filter("article_id IS NOT NULL")
    return candidates.selectExpr(
        "customer_id", "shelf", "place", "article_id", "buyers * factor AS score"
    )


def rank_recommendations(candidates: DataFrame, places: int) -> DataFrame:
    """Return each customer's top-scoring articles from the output of ``generate_candidates``."""
    scored = (
        candidates.repartition("customer_id")
        .groupBy("customer_id", "article_id")
        .agg(F.max("score").alias("score"))
    )
    top_articles = top_per_group(
        scored, ["customer_id"], [F.desc("score"), "article_id"], places
    )
    return top_articles.select("customer_id", "place", "article_id")


def count_hits(
    recommendations: DataFrame, best_sellers: DataFrame, holdout_purchases: DataFrame
) -> DataFrame:
    """Count the personalised and best-seller recommendations that customers bought in the holdout period."""
    join_keys = ["customer_id", "article_id"]
    combined = recommendations.selectExpr(*join_keys, "true AS personal").unionByName(
        best_sellers.selectExpr(*join_keys, "false AS personal")
    )
    hits = combined.join(holdout_purchases, join_keys, "left_semi")
    return hits.selectExpr(
        "count_if(personal) AS hits", "count_if(NOT personal) AS best_seller_hits"
    )


def recommend_articles(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    part_date: str,
    places: int = 10,
) -> DataFrame:
    """Write recommendations of unpurchased articles for each customer, based on purchases up to ``part_date``.

    Later purchases are only used to report hit counts against a best-seller baseline.
    """
    cutoff_date = parse_day(part_date)
    output = resolve_output_folder(spark, output, "article_recommendations")
    group_key_sql = "concat_ws(':', 'group', product_group_name) AS shelf"
    purchases = drop_null_customers(read_purchases(spark, inputs))
    customer_key = hash_key("customer_id")
    first_purchases = materialize(
        purchases.withColumn("customer_id", customer_key)
        .groupBy("customer_id", "article_id")
        .agg((F.min("t_dat") <= cutoff_date).alias("is_history"))
        .join(
            read_table(spark, inputs, "articles").selectExpr(
                "article_id", group_key_sql
            ),
            "article_id",
        )
    )
    candidates = materialize(
        generate_candidates(first_purchases.filter("is_history"), places)
    )
    id_lookup = (
        purchases.select("customer_id").distinct().withColumn("key", customer_key)
    )
    ranked = (
        rank_recommendations(candidates, places)
        .withColumnRenamed("customer_id", "key")
        .join(id_lookup, "key")
    )
    recommendations = write_table(
        ranked.select("customer_id", "place", "article_id"), f"{output}/lists"
    )
    best_sellers = candidates.filter(F.col("shelf") == _WHOLE_CATALOGUE)
    hits = count_hits(
        recommendations.withColumn("customer_id", customer_key),
        best_sellers,
        first_purchases.filter("NOT is_history"),
    )
    report(
        hits, f"recommended articles bought after {cutoff_date}", f"{output}/quality"
    )
    return recommendations
