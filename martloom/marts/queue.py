"""Process a queue of loyalty mart requests with one pass over the feed per batch.

A customer's streak does not depend on the requested level, and all currencies are aggregated together.
The features are therefore computed once, and each distinct mart is cheap to derive from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds.purchases import find_earliest_month
from martloom.marts.features import build_currency_features
from martloom.marts.loyalty import with_loyalty, with_offer
from martloom.marts.schemas import LOYALTY_MART_SCHEMA
from martloom.marts.tables import MartTables
from martloom.operators.months import with_streak
from martloom.plans.launch import MartKey
from martloom.plans.requests import (
    accept_requests,
    mart_folder,
    available_lookback_months,
)
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.mart_store import REPORTS_FOLDER, MartStore
from martloom.sources.workspace import resolve_output_folder

MARTS_PER_PASS = 500


def resolve_requested_marts(requests: DataFrame, first_month: int | None) -> DataFrame:
    """Resolve each accepted request to its effective loyalty level and mart folder."""
    effective_level = available_lookback_months(F.col("level") - 1, first_month) + 1
    marts = requests.select(
        "request_id",
        "day",
        "month",
        F.col("currency").alias("dm_currency"),
        effective_level.alias("effective_level"),
    )
    return marts.withColumn(
        "folder", mart_folder("day", "dm_currency", "effective_level")
    )


def compute_mart_totals(marts: DataFrame) -> DataFrame:
    """Compute row, loyal customer and offer counts and total spend per mart ``folder``."""
    return marts.groupBy("folder").agg(
        F.count("*").alias("mart_rows"),
        F.sum("customer_loyalty").alias("loyal_customers"),
        F.sum("offer").alias("offers"),
        F.try_sum("transaction_amount").alias("total_amount"),
    )


def write_requested_marts(
    tables: MartTables, store: MartStore, requested_marts: DataFrame
) -> DataFrame:
    """Overwrite the marts listed by ``resolve_requested_marts`` and return the stored rows with their ``folder``.

    Each pass over the feed builds up to ``MARTS_PER_PASS`` marts, and only their keys are collected to the driver.
    Marts are batched chronologically so that the passes for a long queue read different months.
    """
    requested_marts = requested_marts.select(
        "folder", "day", "month", "dm_currency", "effective_level"
    ).distinct()
    stored, last_folder = store.read([]), ""
    while (
        batch := requested_marts.filter(F.col("folder") > last_folder)
        .orderBy("folder")
        .limit(MARTS_PER_PASS)
        .toArrow()
    ).num_rows:
        keys = [
            MartKey(mart["day"], mart["dm_currency"], mart["effective_level"])
            for mart in batch.to_pylist()
        ]
        folders = batch["folder"].to_pylist()
        store.write_all(
            _build_marts(tables, store.spark.createDataFrame(batch), keys), folders
        )
        stored = stored.union(store.read(folders))
        last_folder = folders[-1]
    return stored


def queued_loyalty_marts(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write each distinct requested mart once and return the mart totals for every accepted request."""
    output = resolve_output_folder(spark, output, "loyalty_marts")
    store = MartStore(spark, output, LOYALTY_MART_SCHEMA)
    accepted = accept_requests(
        read_table(spark, inputs, "mart_requests"),
        f"{output}/{REPORTS_FOLDER}",
        needs_level=True,
    )
    requests = resolve_requested_marts(
        accepted,
        find_earliest_month(read_table(spark, inputs, "transactions_currency")),
    )

    totals = compute_mart_totals(
        write_requested_marts(MartTables.read(spark, inputs), store, requests)
    )
    request_totals = requests.join(totals, "folder", "left").fillna(
        0, ["mart_rows", "loyal_customers", "offers"]
    )
    return request_totals.select(
        "request_id", "dm_currency", "effective_level", *totals.columns[1:]
    )


def _build_marts(
    tables: MartTables, requested_marts: DataFrame, keys: Sequence[MartKey]
) -> DataFrame:
    months = {
        month
        for key in keys
        for month in range(key.month - key.level + 1, key.month + 1)
    }
    features = build_currency_features(
        tables.feed, tables.articles, sorted({key.currency for key in keys}), months
    )
    # Repartition by customer once, so the streaks for all currencies and the customer join share one shuffle.
    streaks = with_streak(features.repartition("customer_id"), "dm_currency")
    mart_rows = streaks.join(F.broadcast(requested_marts), ["month", "dm_currency"])
    marts = with_offer(
        with_loyalty(mart_rows, F.col("effective_level")), tables.customers
    )
    return marts.withColumn("part_date", F.col("day").cast("string"))
