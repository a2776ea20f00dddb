"""Data quality checks for records that would corrupt a mart or be silently dropped from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds.purchases import with_padded_article_ids
from martloom.functions.attributes import pad_article_id
from martloom.functions.dates import try_parse_date
from martloom.functions.numerals import try_parse_double
from martloom.functions.rates import is_valid_rate_map, normalize_rates
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.sinks import report, write_table
from martloom.sources.workspace import resolve_output_folder


def build_rejection_rules() -> dict[str, Column]:
    """Return the failure conditions for raw currency feed rows, keyed by rejection reason."""
    return {
        "bad_date": try_parse_date("t_dat").isNull(),
        "no_customer": F.isnull("customer_id"),
        "no_article": F.isnull("article_id"),
        "bad_price": try_parse_double("price").isNull(),
        "bad_rates": ~is_valid_rate_map(normalize_rates()),
    }


def find_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the invalid rows of the raw currency feed, once per rejection ``reason``."""
    reasons = F.array(
        *[
            F.when(condition, reason)
            for reason, condition in build_rejection_rules().items()
        ]
    )
    return feed.withColumn("reason", F.explode(reasons)).filter("reason IS NOT NULL")


def transaction_rejects(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Quarantine invalid currency feed rows and report counts by rejection reason."""
    output = resolve_output_folder(spark, output, "transaction_rejects")
    feed = read_table(spark, inputs, "transactions_currency")
    quarantine = write_table(find_rejected_rows(feed), f"{output}/quarantine")
    report(
        quarantine.groupBy("reason").count(),
        "rejected transactions",
        f"{output}/reasons",
    )
    return quarantine.select("row_num", "reason")


def find_orphan_keys(
    plain_feed: DataFrame,
    currency_feed: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Find the customer and article ids in either raw feed that are missing from the master data.

    Uses the same join keys as the marts. Each feed is scanned once and aggregated by id before the anti join.
    """
    unpivot_expr = (
        "stack(2, 'customer', customer_id, 'article', article_id) AS (kind, orphan_id)"
    )

    def unpivot_keys(feed: DataFrame, feed_name: str) -> DataFrame:
        return feed.withColumn("day", try_parse_date("t_dat")).selectExpr(
            f"'{feed_name}' AS feed", "day", unpivot_expr
        )

    feed_keys = (
        unpivot_keys(plain_feed, "plain")
        .unionByName(unpivot_keys(with_padded_article_ids(currency_feed), "currency"))
        .filter("orphan_id IS NOT NULL")
        .groupBy("feed", "kind", "orphan_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    master_keys = customers.selectExpr(
        "'customer' AS kind", "customer_id AS orphan_id"
    ).unionByName(articles.selectExpr("'article' AS kind", "article_id AS orphan_id"))
    return feed_keys.join(master_keys, ["kind", "orphan_id"], "left_anti").select(
        *feed_keys.columns
    )


def orphan_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the feed ids missing from the master data, with their row counts and first and last dates."""
    tables = ("transactions_plain", "transactions_currency", "articles", "customers")
    return find_orphan_keys(*[read_table(spark, inputs, name) for name in tables])


def audit_master_keys(articles: DataFrame, customers: DataFrame) -> DataFrame:
    """Count rows, distinct keys, null-key rows and duplicate keys for each master table."""
    keys = articles.selectExpr(
        "'articles' AS master_table", "article_id AS key"
    ).unionByName(
        customers.selectExpr("'customers' AS master_table", "customer_id AS key")
    )
    return (
        keys.groupBy("master_table", "key")
        .count()
        .groupBy("master_table")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(key) AS distinct_keys"),
            F.expr("sum(IF(key IS NULL, count, 0)) AS keyless_rows"),
            F.expr("count_if(key IS NOT NULL AND count > 1) AS repeated_keys"),
        )
    )


def master_key_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Audit the article and customer primary keys. Duplicate keys inflate row counts and spend in every mart."""
    return audit_master_keys(
        read_table(spark, inputs, "articles"), read_table(spark, inputs, "customers")
    )


def audit_article_id_repairs(
    plain_feed: DataFrame, currency_feed: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count the ids and rows in each feed that match the catalogue as is, only after zero-padding, or not at all."""
    article_counts = (
        plain_feed.selectExpr("'plain' AS feed", "article_id")
        .unionByName(currency_feed.selectExpr("'currency' AS feed", "article_id"))
        .groupBy("feed", "article_id")
        .count()
        .withColumn("padded_id", pad_article_id())
    )
    outcome = (
        F.when(F.isnull("article_id"), "no_id")
        .when(F.isnull("is_known"), "unknown")
        .when(F.expr("padded_id = article_id"), "intact")
        .otherwise("needs_padding")
    )
    return (
        article_counts.join(
            articles.selectExpr("article_id AS padded_id", "true AS is_known"),
            "padded_id",
            "left",
        )
        .groupBy("feed", outcome.alias("outcome"))
        .agg(
            F.count("article_id").alias("article_ids"),
            F.sum("count").alias("row_count"),
        )
    )


def article_id_repair_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how many rows in each feed match a product group only after their article id is zero-padded."""
    tables = ("transactions_plain", "transactions_currency", "articles")
    return audit_article_id_repairs(
        *[read_table(spark, inputs, name) for name in tables]
    )
