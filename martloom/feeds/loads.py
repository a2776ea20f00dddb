"""Jobs that load the raw feeds into typed tables for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds.purchases import (
    parse_currency_purchases,
    with_converted_prices,
    with_product_group,
)
from martloom.functions.dates import month_partition, try_parse_date
from martloom.functions.numerals import MONEY, try_parse_decimal
from martloom.functions.rates import (
    DEFAULT_CURRENCY,
    MART_CURRENCIES,
    resolve_mart_currency,
)
from martloom.periods import month_number
from martloom.sources.inputs import Inputs, read_feed, read_table
from martloom.sources.sinks import replace_months, write_table
from martloom.sources.workspace import resolve_output_folder

ENRICHED_COLUMNS = {
    "row_num": "bigint",
    "t_dat": "date",
    "customer_id": "string",
    "article_id": "string",
    "price": MONEY,
    "product_group_name": "string",
}


def price_conversion(
    spark: SparkSession, inputs: Inputs, *, strict: bool = False
) -> DataFrame:
    """Convert transaction prices to each mart currency, including rows without a valid date."""
    currency_by_column = {
        f"price_{currency.lower()}": currency for currency in MART_CURRENCIES
    }
    feed = read_table(spark, inputs, "transactions_currency", spread=True)
    return with_converted_prices(feed, currency_by_column, strict=strict).select(
        "row_num", *currency_by_column
    )


def load_enriched_months(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    months: Sequence[str],
    dm_currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Overwrite only the given month partitions (``yyyy-MM``) with typed, converted and enriched transactions."""
    month_numbers = [month_number(f"{month}-01") for month in months]
    feed = read_feed(spark, inputs, "transactions_currency", spread=True)
    purchases = parse_currency_purchases(
        feed, resolve_mart_currency(dm_currency), month_numbers
    )
    enriched = with_product_group(purchases, read_table(spark, inputs, "articles"))
    result = enriched.select(
        *ENRICHED_COLUMNS, month_partition("t_dat").alias("part_month")
    )
    return replace_months(
        result, resolve_output_folder(spark, output, "enriched_transactions"), months
    ).drop("part_month")


def aggregate_quantities(plain_feed: DataFrame) -> DataFrame:
    """Return one typed row per distinct purchase, with its row count as ``quantity``."""
    parsed = plain_feed.withColumns(
        {"t_dat": try_parse_date("t_dat"), "price": try_parse_decimal("price")}
    )
    return parsed.groupBy("t_dat", "customer_id", "article_id", "price").agg(
        F.count("*").alias("quantity")
    )


def purchase_quantities(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the unfiltered plain feed partitioned by month, aggregating duplicate rows into a quantity."""
    output = resolve_output_folder(spark, output, "purchase_quantities")
    quantities = aggregate_quantities(
        read_table(spark, inputs, "transactions_plain", spread=True)
    )
    rebalanced = quantities.withColumn("part_month", month_partition("t_dat")).hint(
        "rebalance", "part_month"
    )
    return write_table(rebalanced, f"{output}/quantities", ["part_month"]).drop(
        "part_month"
    )
