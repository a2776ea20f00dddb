"""Mart maintenance: incremental refresh after a delivery, and reconciliation against the source feed."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds.purchases import filter_valid_dates, with_converted_prices
from martloom.functions.dates import month_index, month_partition, try_parse_date
from martloom.functions.numerals import zero_if_null
from martloom.functions.rates import DEFAULT_CURRENCY, resolve_mart_currency
from martloom.marts.currency import build_currency_marts, write_currency_marts
from martloom.marts.schemas import CURRENCY_MART_SCHEMA
from martloom.marts.tables import MartTables
from martloom.periods import last_day, month_name
from martloom.plans.launch import MartKey
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.mart_store import MartStore
from martloom.sources.sinks import replace_partitions
from martloom.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def refresh_marts(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    *,
    from_row_num: int,
    dm_currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Rebuild only the month partitions affected by the delivery that starts at ``from_row_num``.

    Each affected month is rebuilt from all its rows, so the refresh is idempotent. Returns all months
    for the currency, with ``refreshed`` marking those that a delivery has replaced or added.
    """
    delivery = read_table(spark, inputs, "transactions_currency").filter(
        F.col("row_num") >= from_row_num
    )
    affected_months = sorted(
        row["month"]
        for row in filter_valid_dates(delivery).select("month").distinct().collect()
    )
    log.info("refreshing: %s", ", ".join(map(month_name, affected_months)) or "nothing")
    return _write_months(
        MartTables.read(spark, inputs),
        output,
        dm_currency,
        affected_months,
        refreshed=True,
    )


def late_rows_mart_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    dm_currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Write marts from the rows that arrived before the latest month's first row, then refresh them with the rest."""
    output = resolve_output_folder(spark, output, "late_rows_mart_refresh")
    purchases = filter_valid_dates(read_table(spark, inputs, "transactions_currency"))
    first_row_nums = purchases.groupBy("month").agg(F.min("row_num").alias("opened_at"))
    from_row_num = first_row_nums.agg(
        F.coalesce(F.max_by("opened_at", "month"), F.lit(0))
    ).first()[0]

    tables = MartTables.read(spark, inputs)
    initial_load = tables.with_feed(tables.feed.filter(F.col("row_num") < from_row_num))
    _write_months(initial_load, output, dm_currency, None, refreshed=False)
    return refresh_marts(
        spark, inputs, output, from_row_num=from_row_num, dm_currency=dm_currency
    )


def compute_source_totals(feed: DataFrame, currency: str) -> DataFrame:
    """Compute feed row counts and amounts per ``part_month``. Rows with no valid date are grouped as ``undated``."""
    purchases = with_converted_prices(feed, {"price": currency}).withColumn(
        "t_dat", try_parse_date("t_dat")
    )
    return purchases.groupBy(month_index("t_dat").alias("month")).agg(
        month_partition(F.min("t_dat")).alias("part_month"),
        F.count("*").alias("source_rows"),
        F.expr("count(*) - count(price)").alias("unpriced_rows"),
        zero_if_null(F.sum("price")).alias("source_amount"),
    )


def reconcile(source_totals: DataFrame, marts: DataFrame) -> DataFrame:
    """Compare source and mart totals per month. A month missing from either side does not balance."""
    mart_totals = marts.groupBy(F.col("part_date").alias("part_month")).agg(
        F.count("*").alias("mart_rows"),
        F.sum("number_of_articles").alias("mart_articles"),
        F.sum("transaction_amount").alias("mart_amount"),
    )
    joined = (
        source_totals.drop("month").join(mart_totals, "part_month", "full").fillna(0)
    )
    is_balanced = F.expr(
        "mart_amount = source_amount AND mart_articles + unpriced_rows = source_rows"
    )
    return joined.withColumn("balanced", is_balanced)


def mart_reconciliation(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    dm_currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Write each month's currency mart as CSV, read it back, and reconcile counts and exact amounts with the feed."""
    currency = resolve_mart_currency(dm_currency)
    store = MartStore(
        spark,
        resolve_output_folder(spark, output, "currency_marts"),
        CURRENCY_MART_SCHEMA,
    )
    tables = MartTables.read(spark, inputs)
    source_totals = materialize(compute_source_totals(tables.feed, currency))
    # The totals have one row per calendar month, so they also determine which marts to write.
    keys = [
        MartKey(last_day(row["month"]), currency)
        for row in source_totals.filter("month IS NOT NULL").collect()
    ]
    return reconcile(source_totals, write_currency_marts(tables, store, keys))


def _write_months(
    tables: MartTables,
    path: str,
    dm_currency: str,
    months: Collection[int] | None,
    *,
    refreshed: bool,
) -> DataFrame:
    currency = resolve_mart_currency(dm_currency)
    marts = build_currency_marts(tables, [currency], months).withColumn(
        "refreshed", F.lit(refreshed)
    )
    return replace_partitions(marts, path, ["dm_currency", "part_date"]).filter(
        F.col("dm_currency") == currency
    )
