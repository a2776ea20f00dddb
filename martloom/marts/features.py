"""Monthly customer purchase features, shared by every mart.

All features, for any number of months and currencies, come from one scan and one aggregation, which supports
both streaming and batch input. The aggregation buffer for a customer-month is fixed-size apart from one entry
per product group, and is partially aggregated before the shuffle. So even a skewed key, such as a point-of-sale
account with a third of the feed, shuffles only one row per task and month.

This requires a catalogue small enough to broadcast. A shuffle join on article would spread each customer-month
across tasks and leave nearly one buffer per purchase. With a larger catalogue, spend is therefore aggregated directly
from the scan, and a second scan shuffles only article ids and hashed customer keys to look up product groups.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.feeds.purchases import (
    filter_valid_dates,
    drop_null_customers,
    parse_plain_purchases,
    with_converted_prices,
    with_padded_article_ids,
    with_product_group,
)
from martloom.functions.keys import hash_key
from martloom.functions.numerals import negate_money
from martloom.operators.joins import can_broadcast
from martloom.sources.workspace import cached

log = logging.getLogger(__name__)

# Matches mart rows whose sum of prices overflows the decimal type of transaction_amount.
OVERFLOW_CONDITION = "transaction_amount IS NULL AND number_of_articles > 0"


def most_frequent_product_group() -> Column:
    """Return an aggregate expression for the most frequently purchased ``product_group_name``.

    Null counts as a group. Ties are broken by name ascending, nulls last. ``mode`` ignores nulls, so
    they are replaced with a sentinel that sorts after every name.
    """
    encoded_group = "coalesce(concat('0', product_group_name), '1')"
    return F.expr(f"substring(nullif(mode({encoded_group}, true), '1'), 2)")


def dearest_article(price: str = "price") -> Column:
    """Return an aggregate for the ``article_id`` with the highest converted price, breaking ties by ``row_num``."""
    return F.min(F.struct(F.isnull(price), F.negate(price), "row_num", "article_id"))[
        "article_id"
    ]


def count_product_groups() -> Column:
    """Return an aggregate expression that counts distinct non-null product groups."""
    return F.expr("bigint(size(collect_set(product_group_name)))")


def build_plain_features(
    feed: DataFrame, articles: DataFrame, months: Collection[int] | None = None
) -> DataFrame:
    """Build features per customer and month from the plain feed."""
    purchases = parse_plain_purchases(feed, months)
    return _build_features(
        purchases, articles, {"price": None}, _most_expensive_plain_article
    ).drop("dm_currency")


def build_currency_features(
    feed: DataFrame,
    articles: DataFrame,
    currencies: Collection[str],
    months: Collection[int] | None = None,
) -> DataFrame:
    """Build features per customer, month and ``dm_currency`` from the currency feed."""
    price_columns = {f"price_{currency}": currency for currency in currencies}
    purchases = with_converted_prices(
        with_padded_article_ids(filter_valid_dates(feed, months)), price_columns
    )
    return _build_features(purchases, articles, price_columns, dearest_article)


@contextmanager
def audited(features: DataFrame) -> Iterator[DataFrame]:
    """Cache ``features`` while the block writes them, then log unpriced row and amount overflow counts."""
    with cached(features):
        yield features
        unpriced_count, overflow_count, first_overflow_customer = features.selectExpr(
            "coalesce(sum(pieces - number_of_articles), 0)",
            f"count_if({OVERFLOW_CONDITION})",
            f"min(customer_id) FILTER (WHERE {OVERFLOW_CONDITION})",
        ).first()
    log.info("rows left unpriced: %d", unpriced_count)
    if overflow_count:
        log.warning(
            "amounts too large to hold are left null: %d, first of customer %r",
            overflow_count,
            first_overflow_customer,
        )


def _most_expensive_plain_article(price: str) -> Column:
    """Select the most expensive article, breaking ties by date and then id, as the plain feed has no arrival order."""
    return F.min(
        F.struct(
            F.isnull(price),
            negate_money(price),
            "t_dat",
            F.isnull("article_id"),
            "article_id",
        )
    )["article_id"]


def _build_features(
    purchases: DataFrame,
    articles: DataFrame,
    price_columns: Mapping[str, str | None],
    most_expensive_agg: Callable[[str], Column],
) -> DataFrame:
    """Aggregate all ``price_columns`` (column name to currency) together, then explode to one row per currency."""
    spend_structs = [
        F.struct(
            F.lit(currency).alias("dm_currency"),
            F.try_sum(price).alias("transaction_amount"),
            F.count(price).alias("number_of_articles"),
            _null_if_anonymous(most_expensive_agg(price)).alias("most_exp_article_id"),
        )
        for price, currency in price_columns.items()
    ]
    product_group_aggs = [
        _null_if_anonymous(count_product_groups()).alias("number_of_product_groups"),
        _null_if_anonymous(most_frequent_product_group()).alias(
            "most_freq_product_group_name"
        ),
    ]
    spend_aggs = [F.count("*").alias("pieces"), F.array(*spend_structs).alias("spend")]
    use_broadcast = not purchases.isStreaming and can_broadcast(articles)
    if use_broadcast or purchases.isStreaming or _has_duplicate_article_ids(articles):
        enriched = with_product_group(
            purchases, F.broadcast(articles) if use_broadcast else articles
        )
        customer_months = enriched.groupBy("customer_id", "month").agg(
            *product_group_aggs, *spend_aggs
        )
    else:
        customer_months = _aggregate_separately(
            purchases, articles, product_group_aggs, spend_aggs
        )
    return customer_months.selectExpr("* EXCEPT (spend)", "inline_outer(spend)")


def _has_duplicate_article_ids(articles: DataFrame) -> bool:
    """Check for duplicate article ids. They fan out purchases, so spend must then be aggregated after the join."""
    return (
        not articles.groupBy("article_id")
        .count()
        .filter("article_id IS NOT NULL AND count > 1")
        .isEmpty()
    )


def _aggregate_separately(
    purchases: DataFrame,
    articles: DataFrame,
    product_group_aggs: Sequence[Column],
    spend_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate by customer and month, keeping prices and full customer ids out of the join with ``articles``."""
    group_keys = ["customer_id", "month"]
    hashed_purchases = purchases.withColumns(
        {"whole_id": F.col("customer_id"), "customer_id": hash_key("customer_id")}
    )
    customer_articles = drop_null_customers(purchases).select(
        hash_key("customer_id").alias("customer_id"), "month", "article_id"
    )
    group_features = (
        with_product_group(customer_articles, articles)
        .groupBy(*group_keys)
        .agg(*product_group_aggs)
    )
    spend_features = hashed_purchases.groupBy(*group_keys).agg(
        F.first("whole_id").alias("whole_id"), *spend_aggs
    )
    columns = [
        *group_features.columns,
        *spend_features.drop(*group_keys, "whole_id").columns,
    ]
    return (
        spend_features.join(group_features, group_keys, "left")
        .withColumn("customer_id", F.col("whole_id"))
        .select(*columns)
    )


def _null_if_anonymous(feature: Column) -> Column:
    """Return null when ``customer_id`` is null. Anonymous purchases are aggregated only to keep totals complete."""
    return F.when(F.expr("customer_id IS NOT NULL"), feature)
