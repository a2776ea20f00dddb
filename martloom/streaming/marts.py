"""Streaming updates for the currency mart and weekly sales.

Spark keeps the running aggregates in state and emits those updated by each batch. Each is a complete row,
so a plain upsert is enough. Amounts that overflow their type are set to null and logged instead of failing the query.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.feeds.purchases import parse_plain_purchases, with_product_group
from martloom.functions.dates import week_start
from martloom.functions.rates import DEFAULT_CURRENCY, resolve_mart_currency
from martloom.marts.currency import to_currency_mart
from martloom.marts.features import OVERFLOW_CONDITION, build_currency_features
from martloom.marts.schemas import CURRENCY_MART_SCHEMA
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.sinks import MAX_REPORT_LINES
from martloom.sources.upsert_table import UpsertTable
from martloom.sources.workspace import resolve_output_folder
from martloom.streaming.runs import process_available_data, start_foreach_batch

log = logging.getLogger(__name__)

_WEEKLY_SCHEMA = "week_start date, product_group_name string, pieces bigint, amount decimal(38,20), top_price decimal(38,20)"


def currency_mart_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the currency mart table maintained by the stream, covering all months."""
    return UpsertTable(
        spark,
        f"{output}/mart",
        CURRENCY_MART_SCHEMA.toDDL(),
        key=["part_date", "customer_id"],
    )


def start_currency_mart(
    feed: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    output: str,
    *,
    dm_currency: str = DEFAULT_CURRENCY,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts a mart row for each customer-month updated by the currency feed."""
    table = currency_mart_table(feed.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = table.upsert(to_currency_mart(batch_df, customers), batch_id)
        _log_overflows(upserted_df.filter(OVERFLOW_CONDITION).select(*table.key))

    # Drop the features this mart does not use to keep them out of the state store.
    features = build_currency_features(
        feed, articles, [resolve_mart_currency(dm_currency)]
    )
    return start_foreach_batch(
        features.drop("most_freq_product_group_name", "pieces"),
        output,
        process_batch,
        interval,
    )


def stream_currency_mart(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    inbox: str | None = None,
    dm_currency: str = "EUR",
) -> DataFrame:
    """Stream the currency feed into the mart and return the stored rows for all months."""
    output = resolve_output_folder(spark, output, "stream_currency_mart")
    articles = read_table(spark, inputs, "articles")
    customers = read_table(spark, inputs, "customers")
    start_query = partial(
        start_currency_mart,
        articles=articles,
        customers=customers,
        output=output,
        dm_currency=dm_currency,
    )
    process_available_data(
        spark, inputs, "transactions_currency", output, start_query, inbox
    )
    return currency_mart_table(spark, output).read()


def aggregate_weekly_sales(feed: DataFrame, articles: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming plain feed into units sold, spend and maximum price per week and product group."""
    return (
        with_product_group(parse_plain_purchases(feed), articles)
        .groupBy(week_start("t_dat").alias("week_start"), "product_group_name")
        .agg(
            F.count("*").alias("pieces"),
            F.try_sum("price").alias("amount"),
            F.max("price").alias("top_price"),
        )
    )


def weekly_sales_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the weekly sales table maintained by the stream."""
    return UpsertTable(
        spark,
        f"{output}/sales",
        _WEEKLY_SCHEMA,
        key=["week_start", "product_group_name"],
    )


def start_weekly_sales(
    feed: DataFrame, articles: DataFrame, output: str, *, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the totals for each week and product group updated by the plain feed."""
    table = weekly_sales_table(feed.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = table.upsert(batch_df, batch_id)
        _log_overflows(
            upserted_df.filter("amount IS NULL AND top_price IS NOT NULL").select(
                *table.key
            )
        )

    return start_foreach_batch(
        aggregate_weekly_sales(feed, articles), output, process_batch, interval
    )


def stream_weekly_group_sales(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the plain feed into the weekly sales table and return the stored totals."""
    output = resolve_output_folder(spark, output, "stream_weekly_group_sales")
    start_query = partial(
        start_weekly_sales,
        articles=read_table(spark, inputs, "articles"),
        output=output,
    )
    process_available_data(
        spark, inputs, "transactions_plain", output, start_query, inbox
    )
    return weekly_sales_table(spark, output).read()


def _log_overflows(keys: DataFrame) -> None:
    for key in keys.take(MAX_REPORT_LINES):
        log.warning(
            "the amount of %s is too large to hold, and is left null", key.asDict()
        )
