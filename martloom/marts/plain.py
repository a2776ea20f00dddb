"""The plain mart: spend, item count, most expensive article, product group count and age band per customer-month."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from martloom.feeds.register import with_customer_attributes
from martloom.functions.dates import month_label
from martloom.marts.features import build_plain_features
from martloom.marts.schemas import PLAIN_MART_SCHEMA
from martloom.marts.tables import MartTables
from martloom.periods import month_number
from martloom.sources.inputs import Inputs
from martloom.sources.sinks import replace_partitions, write_csv
from martloom.sources.workspace import resolve_output_folder


def build_plain_marts(
    tables: MartTables, months: Collection[int] | None = None
) -> DataFrame:
    """Build the plain marts for the given months, or for all months by default."""
    features = build_plain_features(tables.feed, tables.articles, months)
    return (
        with_customer_attributes(features, tables.customers)
        .withColumn("part_date", month_label())
        .select(*PLAIN_MART_SCHEMA.names)
    )


def build_plain_mart(
    spark: SparkSession, inputs: Inputs, output: str | None = None, *, part_date: str
) -> DataFrame:
    """Build the plain mart for the month of ``part_date`` and write it as CSV, overwriting the output folder."""
    month = month_number(part_date)
    mart = build_plain_marts(
        MartTables.read(spark, inputs, "transactions_plain"), [month]
    )
    return write_csv(mart, resolve_output_folder(spark, output, "plain_mart"))


def monthly_mart_history(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build the plain marts for all months in one pass and write them to a table partitioned by month."""
    marts = build_plain_marts(MartTables.read(spark, inputs, "transactions_plain"))
    return replace_partitions(
        marts,
        resolve_output_folder(spark, output, "monthly_mart_history"),
        ["part_date"],
    )
