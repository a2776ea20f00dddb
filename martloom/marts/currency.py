"""The currency mart: the plain mart with repaired article ids and all prices converted to a target currency."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds.purchases import find_earliest_month
from martloom.feeds.register import with_customer_attributes
from martloom.functions.dates import month_label
from martloom.functions.rates import (
    DEFAULT_CURRENCY,
    MART_CURRENCIES,
    resolve_mart_currency,
)
from martloom.marts.features import audited, build_currency_features
from martloom.marts.schemas import CURRENCY_MART_SCHEMA
from martloom.marts.strict import until_broken
from martloom.marts.tables import MartTables
from martloom.periods import parse_day
from martloom.plans.launch import BACKFILL_MONTHS, MartKey, previous_month_ends
from martloom.plans.requests import find_non_empty_marts
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.mart_store import MartStore
from martloom.sources.sinks import replace_partitions
from martloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def to_currency_mart(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the age band and month label to monthly customer features, and select the mart columns in schema order."""
    return (
        with_customer_attributes(features, customers)
        .withColumn("part_date", month_label())
        .selectExpr(*CURRENCY_MART_SCHEMA.names)
    )


def build_currency_marts(
    tables: MartTables,
    currencies: Collection[str],
    months: Collection[int] | None = None,
) -> DataFrame:
    """Build the currency marts in each of ``currencies`` for the given ``months`` (all months by default)."""
    return to_currency_mart(
        build_currency_features(tables.feed, tables.articles, currencies, months),
        tables.customers,
    )


def write_currency_marts(
    tables: MartTables,
    store: MartStore,
    keys: Sequence[MartKey],
    *,
    strict: bool = False,
) -> DataFrame:
    """Build marts for distinct months in one pass, write each to its folder, and return the stored rows.

    A ``strict`` run writes only the months before the first invalid row, and then fails.
    """
    with until_broken(tables.feed, keys, strict=strict) as keys_to_build:
        if keys_to_build:
            currencies = {key.currency for key in keys_to_build}
            months = {key.month for key in keys_to_build}
            with audited(
                build_currency_features(
                    tables.feed, tables.articles, currencies, months
                )
            ) as features:
                marts = to_currency_mart(features, tables.customers).withColumn(
                    "folder", _folder_for_row(keys_to_build)
                )
                store.write_all(marts, [key.folder for key in keys_to_build])
    return store.read([key.folder for key in keys]).drop("folder")


def build_currency_mart(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    part_date: str,
    dm_currency: str = DEFAULT_CURRENCY,
    row_num_as_text: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build the currency mart for the month of ``part_date``, overwriting only that mart in the store."""
    key = MartKey(parse_day(part_date), resolve_mart_currency(dm_currency))
    store = MartStore(
        spark,
        resolve_output_folder(spark, output, "currency_marts"),
        CURRENCY_MART_SCHEMA,
    )
    tables = MartTables.read(spark, inputs, row_num_as_text=row_num_as_text)
    return write_currency_marts(tables, store, [key], strict=strict)


def launch_currency_mart(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    part_date: str,
    dm_currency: str = DEFAULT_CURRENCY,
    check_prev_dates: bool = False,
    use_listing: bool = False,
    row_num_as_text: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build a month's currency mart and, with ``check_prev_dates``, backfill the previous two months where missing.

    Months before the first transaction are never backfilled. Missing marts are detected by checking the store, or the
    ``mart_files`` input table if ``use_listing`` is set. Returns the rows of all marts built.
    """
    requested_key = MartKey(parse_day(part_date), resolve_mart_currency(dm_currency))
    store = MartStore(
        spark,
        resolve_output_folder(spark, output, "currency_marts"),
        CURRENCY_MART_SCHEMA,
    )
    missing_keys = []
    if check_prev_dates:
        first_month = find_earliest_month(
            read_table(spark, inputs, "transactions_currency")
        )
        month_ends = previous_month_ends(
            requested_key.day, BACKFILL_MONTHS, first_month
        )
        previous_keys = [MartKey(day, requested_key.currency) for day in month_ends]
        if use_listing:
            missing_keys = _find_unlisted_keys(
                previous_keys, read_table(spark, inputs, "mart_files")
            )
        else:
            missing_keys = [
                key for key in previous_keys if store.is_missing(key.folder)
            ]
        log.info(
            "missing marts: %s", ", ".join(key.folder for key in missing_keys) or "none"
        )
    tables = MartTables.read(spark, inputs, row_num_as_text=row_num_as_text)
    return write_currency_marts(
        tables, store, [*missing_keys, requested_key], strict=strict
    )


def all_currency_marts(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build every month's mart in every mart currency in one pass, partitioned by month and currency."""
    marts = build_currency_marts(MartTables.read(spark, inputs), MART_CURRENCIES)
    path = resolve_output_folder(spark, output, "all_currency_marts")
    return replace_partitions(
        marts, path, ["part_date", "dm_currency"], together=["part_date"]
    )


def _find_unlisted_keys(keys: Sequence[MartKey], listing: DataFrame) -> list[MartKey]:
    matching_files = listing.filter(F.col("folder").isin([key.folder for key in keys]))
    listed_folders = {
        row["folder"] for row in find_non_empty_marts(matching_files).collect()
    }
    return [key for key in keys if key.folder not in listed_folders]


def _folder_for_row(keys: Sequence[MartKey]) -> Column:
    """Look up each mart row's output folder in ``keys`` by month and currency."""
    lookup_keys = F.lit([f"{key.day.isoformat()[:7]}{key.currency}" for key in keys])
    folder_map = F.map_from_arrays(lookup_keys, F.lit([key.folder for key in keys]))
    return folder_map[F.concat("part_date", "dm_currency")]
