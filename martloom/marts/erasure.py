"""Erase customers from stored currency marts without rereading transactions or changing any monthly totals."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.rates import MART_CURRENCIES
from martloom.marts.schemas import CURRENCY_MART_SCHEMA
from martloom.sources import files
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.mart_store import REPORTS_FOLDER, MartStore
from martloom.sources.sinks import report
from martloom.sources.workspace import materialize_lookup, resolve_output_folder

CLOSED_STATUS = "CLOSED"

_CURRENCY_FOLDER_PATTERN = re.compile(
    rf"\d{{4}}-\d\d-\d\d_({'|'.join(MART_CURRENCIES)})"
)


def anonymise_customers(marts: DataFrame, ids_to_erase: DataFrame) -> DataFrame:
    """Aggregate the rows for ``ids_to_erase`` into the anonymous row (null ``customer_id``) of each mart ``folder``."""
    flagged = marts.join(
        ids_to_erase.withColumn("is_erased", F.lit(True)), "customer_id", "left"
    )
    is_anonymous = F.expr("customer_id IS NULL OR is_erased IS NOT NULL")
    by_mart = flagged.filter(is_anonymous).groupBy("folder", "part_date", "dm_currency")
    anonymous_totals = by_mart.agg(
        F.try_sum("transaction_amount").alias("transaction_amount"),
        F.sum("number_of_articles").alias("number_of_articles"),
        F.lit("A").alias("customer_group_by_age"),
    )
    return (
        flagged.filter(~is_anonymous)
        .drop("is_erased")
        .unionByName(anonymous_totals, allowMissingColumns=True)
    )


def erase_closed_accounts(
    spark: SparkSession, inputs: Inputs, output: str
) -> DataFrame:
    """Erase customers with closed accounts from all currency marts in a store, and return those marts.

    Only marts containing such customers are rewritten, so the operation is idempotent. The number of erased rows per
    mart is written to the store's reports folder.
    """
    store = MartStore(
        spark,
        resolve_output_folder(spark, output, "currency_marts"),
        CURRENCY_MART_SCHEMA,
    )
    folders = sorted(
        filter(
            _CURRENCY_FOLDER_PATTERN.fullmatch,
            files.list_completed_subfolders(spark, store.root),
        )
    )
    customers = read_table(spark, inputs, "customers")
    closed_ids = (
        customers.filter(F.col("club_member_status") == CLOSED_STATUS)
        .select("customer_id")
        .distinct()
    )
    matches_by_mart = (
        store.read(folders)
        .join(closed_ids, "customer_id", "left_semi")
        .groupBy("folder", "part_date")
    )
    matches_by_mart = materialize_lookup(
        matches_by_mart.agg(F.count("*").alias("erased_rows"))
    )

    if affected_folders := [row["folder"] for row in matches_by_mart.collect()]:
        store.rewrite(
            anonymise_customers(store.read(affected_folders), closed_ids),
            affected_folders,
        )
    report(matches_by_mart, "erased rows", f"{store.root}/{REPORTS_FOLDER}/erased_rows")
    return store.read(folders).drop("folder")
