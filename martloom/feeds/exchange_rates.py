"""Extract, audit and repair the exchange rates recorded on transactions.

Most rows for a given day share the same rate string, so the jobs group by string first and parse once per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.feeds.purchases import filter_valid_dates
from martloom.functions.dates import month_label
from martloom.functions.numerals import (
    zero_if_null,
    try_parse_decimal,
    try_parse_double,
)
from martloom.functions.rates import (
    DEFAULT_CURRENCY,
    MART_CURRENCIES,
    parse_quotes,
    is_valid_rate_map,
    resolve_mart_currency,
    quoted_rate,
    normalize_rates,
)
from martloom.operators.ranking import summarise_histogram
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.sinks import write_table
from martloom.sources.workspace import (
    materialize,
    materialize_lookup,
    resolve_output_folder,
)


def aggregate_daily_rates(feed: DataFrame) -> DataFrame:
    """Compute the quote count and the minimum, median and maximum rate per day and currency pair."""
    group_keys = ["rate_day", "from_currency", "to_currency"]
    rate_counts = _count_rate_texts(
        _prepare_payments(feed).filter("from_currency IS NOT NULL")
    ).withColumn("rates", normalize_rates())
    valid_quotes = parse_quotes(F.when(is_valid_rate_map("rates"), F.col("rates")))
    quotes = rate_counts.select(
        F.col("t_dat").alias("rate_day"),
        "from_currency",
        "quotes",
        F.inline(valid_quotes),
    )
    histogram = materialize(
        quotes.groupBy(*group_keys, "rate").agg(F.sum("quotes").alias("quotes"))
    )
    column_mapping = {
        "lowest": "min_rate",
        "median": "median_rate",
        "highest": "max_rate",
    }
    return summarise_histogram(
        histogram, group_keys, "rate", "quotes"
    ).withColumnsRenamed(column_mapping)


def daily_exchange_rates(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Derive daily exchange rates from the transactions and write them to a table."""
    output = resolve_output_folder(spark, output, "daily_exchange_rates")
    return write_table(
        aggregate_daily_rates(read_table(spark, inputs, "transactions_currency")),
        f"{output}/rates",
    )


def count_unconverted_prices(feed: DataFrame) -> DataFrame:
    """Count rows with a missing rate or invalid rate map per month, payment currency and foreign mart currency."""
    rate_totals = (
        _prepare_payments(feed)
        .groupBy("month", "from_currency", "current_exchange_rate")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(try_parse_decimal("price")).alias("amount"),
        )
        .withColumn("rates", normalize_rates())
        .withColumn("readable", is_valid_rate_map("rates"))
    )
    rate_checks = [
        F.struct(
            F.lit(currency).alias("dm_currency"),
            quoted_rate("rates", currency).isNull().alias("lacking"),
        )
        for currency in MART_CURRENCIES
    ]
    conversions = rate_totals.select("*", F.inline(F.array(*rate_checks))).filter(
        "NOT from_currency <=> dm_currency"
    )
    return conversions.groupBy(
        month_label().alias("part_month"), "from_currency", "dm_currency"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.expr("sum(IF(readable, 0, row_count))").alias("unreadable_rows"),
        F.expr("sum(IF(readable AND lacking, row_count, 0))").alias("fallback_rows"),
        zero_if_null(F.expr("sum(amount) FILTER (WHERE readable AND lacking)")).alias(
            "fallback_amount"
        ),
    )


def rate_fallback_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the foreign-currency amounts that each mart converts at the fallback rate of 1."""
    return count_unconverted_prices(
        read_table(spark, inputs, "transactions_currency", spread=True)
    )


def repair_rates(feed: DataFrame, currency: str, tolerance: float) -> DataFrame:
    """Return foreign payments with a missing or outlier quote for ``currency``, repriced at the reference rate.

    The reference rate is the latest daily median quote for the payment currency on or before the payment date.
    A quote is an outlier if it differs from that rate by more than a factor of ``tolerance``. Medians are
    forward-filled over each currency's dates, so the payments need only an equi-join.
    """
    join_keys = ["from_currency", "t_dat"]
    foreign_payments = _prepare_payments(feed).filter(
        F.col("from_currency") != currency
    )
    rate_counts = _with_quote(_count_rate_texts(foreign_payments), currency)
    histogram = materialize(
        rate_counts.groupBy(*join_keys, "quote").agg(F.sum("quotes").alias("quotes"))
    )
    medians = summarise_histogram(
        histogram.filter("quote IS NOT NULL"), join_keys, "quote", "quotes"
    )

    forward_fill_window = Window.partitionBy("from_currency").orderBy("t_dat")
    daily_rates = (
        histogram.select(*join_keys).distinct().join(medians, join_keys, "left")
    )
    reference_rates = daily_rates.select(
        *join_keys,
        F.expr("max(IF(median IS NULL, NULL, t_dat))")
        .over(forward_fill_window)
        .alias("rate_day"),
        F.last("median", ignorenulls=True)
        .over(forward_fill_window)
        .alias("usual_rate"),
    )

    quote = F.col("quote")
    reference_rate = F.col("usual_rate")
    is_outlier = (quote > reference_rate * tolerance) | (
        quote < reference_rate / tolerance
    )
    joined = _with_quote(foreign_payments, currency).join(
        materialize_lookup(reference_rates), join_keys, "left"
    )
    return joined.filter(quote.isNull() | is_outlier).select(
        "row_num",
        F.when(quote.isNull(), "missing").otherwise("wild").alias("fault"),
        "rate_day",
        "usual_rate",
        (try_parse_double("price") * reference_rate).alias("repaired_price"),
    )


def rate_repair(
    spark: SparkSession,
    inputs: Inputs,
    *,
    dm_currency: str = DEFAULT_CURRENCY,
    tolerance: float = 2.0,
) -> DataFrame:
    """Find transactions with a missing or outlier rate and reprice them at their currency's reference rate."""
    return repair_rates(
        read_table(spark, inputs, "transactions_currency"),
        resolve_mart_currency(dm_currency),
        tolerance,
    )


def _prepare_payments(feed: DataFrame) -> DataFrame:
    return filter_valid_dates(feed).withColumn("from_currency", F.upper("currency"))


def _count_rate_texts(payments: DataFrame) -> DataFrame:
    return payments.groupBy("from_currency", "t_dat", "current_exchange_rate").agg(
        F.count("*").alias("quotes")
    )


def _with_quote(df: DataFrame, currency: str) -> DataFrame:
    """Add ``quote``, the row's rate for ``currency``, or null if it is missing, invalid or not positive."""
    return (
        df.withColumn("rates", normalize_rates())
        .withColumn(
            "quote", F.when(is_valid_rate_map("rates"), quoted_rate("rates", currency))
        )
        .withColumn("quote", F.expr("IF(quote > 0, quote, NULL)"))
    )
