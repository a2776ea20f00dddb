"""Streaming transaction ingestion: validation, currency conversion and enrichment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.feeds.loads import ENRICHED_COLUMNS
from martloom.feeds.purchases import (
    with_converted_prices,
    with_padded_article_ids,
    with_product_group,
)
from martloom.feeds.quality import build_rejection_rules
from martloom.functions.dates import month_partition
from martloom.functions.rates import DEFAULT_CURRENCY, resolve_mart_currency
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.schemas import to_ddl_schema
from martloom.sources.sinks import read_or_empty
from martloom.sources.workspace import cached, resolve_output_folder
from martloom.streaming.runs import process_available_data, start_foreach_batch


def with_reject_reason(feed: DataFrame, currency: str) -> DataFrame:
    """Add the ``converted`` price and the first matching rejection ``reason``, which is null for valid rows.

    A valid row has a date, an article and a converted price. The customer is optional.
    """
    rules = build_rejection_rules()
    reason = (
        F.when(rules["bad_date"], "bad_date")
        .when(rules["no_article"], "no_article")
        .when(F.isnotnull("converted"), None)
        .when(rules["bad_price"], "bad_price")
        .when(rules["bad_rates"], "bad_rates")
        .otherwise("price_too_large")
    )
    return with_converted_prices(feed, {"converted": currency}).withColumn(
        "reason", reason
    )


def start_intake(
    feed: DataFrame,
    articles: DataFrame,
    output: str,
    *,
    dm_currency: str = DEFAULT_CURRENCY,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream valid rows to ``transactions``, partitioned by month, and raw rejected rows to ``quarantine``.

    Both tables are also partitioned by batch id, so a retried batch overwrites its own rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejected_df = batch_df.filter("reason IS NOT NULL").drop("converted")
            _write_batch(
                _clean_rows(batch_df, articles),
                f"{output}/transactions",
                batch_id,
                "part_month",
            )
            _write_batch(rejected_df, f"{output}/quarantine", batch_id)

    return start_foreach_batch(
        with_reject_reason(feed, resolve_mart_currency(dm_currency)),
        output,
        process_batch,
        interval,
    )


def read_clean_transactions(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid transactions ingested so far."""
    return read_or_empty(
        spark, f"{output}/transactions", to_ddl_schema(ENRICHED_COLUMNS)
    ).select(*ENRICHED_COLUMNS)


def stream_transaction_intake(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    inbox: str | None = None,
    dm_currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Ingest all available rows of the currency feed and return the clean transactions."""
    output = resolve_output_folder(spark, output, "stream_transaction_intake")
    articles = read_table(spark, inputs, "articles")
    start_query = partial(
        start_intake, articles=articles, output=output, dm_currency=dm_currency
    )
    process_available_data(
        spark, inputs, "transactions_currency", output, start_query, inbox
    )
    return read_clean_transactions(spark, output)


def _clean_rows(batch_df: DataFrame, articles: DataFrame) -> DataFrame:
    valid_df = batch_df.filter("reason IS NULL").withColumns(
        {"t_dat": F.to_date("t_dat"), "price": F.col("converted")}
    )
    enriched_df = with_product_group(with_padded_article_ids(valid_df), articles)
    return enriched_df.select(
        *ENRICHED_COLUMNS, month_partition("t_dat").alias("part_month")
    )


def _write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    writer = df.withColumn("batch", F.lit(batch_id)).write.partitionBy(
        *partition_by, "batch"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
