"""Parse raw feeds into *purchases*: rows with a valid ``t_dat`` date and its ``month`` index.

There are two feeds. The plain feed has single-currency prices and no primary key. The currency feed has a row
index, an exchange rate string on every row, and article ids that are mostly missing their leading zeros.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.attributes import pad_article_id
from martloom.functions.dates import month_index, try_parse_date
from martloom.functions.numerals import (
    double_to_money,
    try_parse_decimal,
    try_parse_double,
)
from martloom.functions.rates import (
    is_valid_rate_map,
    resolve_mart_currency,
    quoted_rate,
    normalize_rates,
)
from martloom.operators.joins import join_stream_lookup
from martloom.periods import month_name
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.schemas import MONTH_PARTITION

# Maximum number of months to push down as an IN list of dates. Larger selections would skip little data anyway.
_MAX_IN_LIST_MONTHS = 120


def filter_valid_dates(
    feed: DataFrame, months: Collection[int] | None = None
) -> DataFrame:
    """Return the rows with a valid date, restricted to ``months`` unless it is None.

    Months are filtered with an IN list of dates on the raw column. A range predicate would skip no data because
    malformed dates widen every row group's min/max statistics, whereas an IN list can use dictionary filtering.
    Feeds partitioned by month also benefit from partition pruning.
    """
    if months:
        month_literals = ", ".join(f"'{month_name(month)}'" for month in sorted(months))
        if MONTH_PARTITION in feed.columns:
            feed = feed.filter(f"{MONTH_PARTITION} IN ({month_literals})")
        if len(months) > _MAX_IN_LIST_MONTHS:
            feed = feed.filter(f"left(t_dat, 7) IN ({month_literals})")
        else:
            dates = ", ".join(
                f"'{month_name(month)}-{day:02d}'"
                for month in sorted(months)
                for day in range(1, 32)
            )
            feed = feed.filter(f"t_dat IN ({dates})")
    elif months is not None:
        feed = feed.filter("false")
    purchase_date = F.expr("try_cast(t_dat AS date)")
    valid_rows = feed.drop(MONTH_PARTITION).filter(try_parse_date("t_dat").isNotNull())
    return valid_rows.withColumns(
        {"t_dat": purchase_date, "month": month_index(purchase_date)}
    )


def with_converted_prices(
    feed: DataFrame, targets: Mapping[str, str], *, strict: bool = False
) -> DataFrame:
    """Add or replace a converted price column for each entry of ``targets``, which maps column names to currencies.

    Each price is multiplied by its row's exchange rate. If a valid rate map lacks the currency, the rate defaults
    to 1 because maps omit the payment currency. An invalid price or rate map yields null, never an
    unconverted amount; with ``strict`` it fails the job instead.
    """
    price = F.when(is_valid_rate_map("_rates"), try_parse_double("price"))
    if strict:
        price = F.coalesce(
            price,
            F.expr("raise_error(concat('unreadable price or rates in row ', row_num))"),
        )
    converted = {
        name: F.col("_price") * quoted_rate("_rates", currency, 1.0)
        for name, currency in targets.items()
    }
    return (
        feed.withColumn("_rates", normalize_rates())
        .withColumn("_price", price)
        .withColumns(converted)
        .withColumns({name: double_to_money(name) for name in targets})
        .drop("_rates", "_price")
    )


def with_padded_article_ids(feed: DataFrame) -> DataFrame:
    """Zero-pad the article ids of the currency feed."""
    return feed.withColumn("article_id", pad_article_id())


def with_product_group(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Add ``product_group_name``, which is null for articles missing from the catalogue.

    There is no broadcast hint because the catalogue grows over time. Spark broadcasts it while it is small
    enough, and otherwise uses a shuffle join and splits the partitions skewed by best-selling articles.
    """
    if purchases.isStreaming:
        return join_stream_lookup(purchases, articles, "article_id")
    return purchases.join(articles, "article_id", "left")


def parse_plain_purchases(
    feed: DataFrame, months: Collection[int] | None = None
) -> DataFrame:
    """Parse the plain feed into purchases with a decimal ``price``."""
    return filter_valid_dates(feed, months).withColumn(
        "price", try_parse_decimal("price")
    )


def parse_currency_purchases(
    feed: DataFrame, currency: str | None = None, months: Collection[int] | None = None
) -> DataFrame:
    """Parse the currency feed, padding article ids and converting ``price`` to ``currency`` (dropped if None)."""
    purchases = with_padded_article_ids(filter_valid_dates(feed, months))
    if currency is None:
        return purchases.drop("price")
    return with_converted_prices(purchases, {"price": resolve_mart_currency(currency)})


def read_purchases(
    spark: SparkSession,
    inputs: Inputs,
    currency: str | None = None,
    *,
    with_groups: bool = False,
) -> DataFrame:
    """Read the full currency feed as purchases, with converted prices if ``currency`` is given."""
    feed = read_table(
        spark, inputs, "transactions_currency", spread=currency is not None
    )
    purchases = parse_currency_purchases(feed, currency)
    return (
        with_product_group(purchases, read_table(spark, inputs, "articles"))
        if with_groups
        else purchases
    )


def drop_null_customers(purchases: DataFrame) -> DataFrame:
    """Drop purchases with a null ``customer_id``."""
    return purchases.filter("customer_id IS NOT NULL")


def find_earliest_month(feed: DataFrame) -> int | None:
    """Return the month index of a raw feed's earliest valid date, or None if it has none. Reads only ``t_dat``."""
    return filter_valid_dates(feed).agg(month_index(F.min("t_dat"))).first()[0]
