"""Build plans for a table of queued requests, based on a file listing of the mart store.

Requests contain raw, unvalidated arguments. Each is checked independently against the same listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds.purchases import find_earliest_month
from martloom.functions.dates import month_end, month_index, try_parse_date
from martloom.functions.rates import resolve_mart_currency_column
from martloom.plans.launch import BACKFILL_MONTHS, LEVEL_INFIX
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.sinks import report
from martloom.sources.workspace import resolve_output_folder

# A listing has only names and sizes, so a folder smaller than 0.001 MiB is treated as a failed run.
MIN_MART_BYTES = 1049


def find_non_empty_marts(listing: DataFrame) -> DataFrame:
    """Return the ``folder`` of each listed mart whose non-hidden files total at least ``MIN_MART_BYTES``."""
    sizes = (
        listing.filter("NOT startswith(file_name, '.')")
        .groupBy("folder")
        .agg(F.sum("size_bytes").alias("size"))
    )
    return sizes.filter(F.col("size") >= MIN_MART_BYTES).select("folder")


def parse_requests(requests: DataFrame, *, needs_level: bool) -> DataFrame:
    """Add the parsed ``day``, ``month``, ``currency`` and ``level``, and any rejection reason as ``refusal``."""
    day = try_parse_date("part_date")
    level = F.expr("coalesce(loyalty_level, 1)")
    rejection_reason = F.when(day.isNull(), "unreadable part_date")
    if needs_level:
        rejection_reason = rejection_reason.when(level < 1, "loyalty_level below 1")
    currency = resolve_mart_currency_column("dm_currency")
    return requests.withColumns(
        {
            "day": day,
            "month": month_index(day),
            "currency": currency,
            "level": level,
            "refusal": rejection_reason,
        }
    )


def accept_requests(
    requests: DataFrame, output: str, *, needs_level: bool
) -> DataFrame:
    """Return the valid requests and write the rejected ones to the ``refused_requests`` report."""
    parsed = parse_requests(requests, needs_level=needs_level)
    rejected = parsed.filter("refusal IS NOT NULL").select(*requests.columns, "refusal")
    report(rejected, "refused requests", f"{output}/refused_requests")
    return parsed.filter("refusal IS NULL")


def available_lookback_months(max_lookback: Column, first_month: int | None) -> Column:
    """Return the number of months of history before a request's ``month``, capped at ``max_lookback``."""
    if first_month is None:
        return F.lit(0)
    return F.greatest(F.least(max_lookback, F.col("month") - first_month), F.lit(0))


def mart_folder(day_col: str, currency_col: str, level: str | None = None) -> Column:
    """Build a mart's folder name from its key columns. All arguments are column names."""
    suffix = [] if level is None else [F.lit(LEVEL_INFIX), level]
    return F.concat_ws("", day_col, F.lit("_"), currency_col, *suffix)


def plan_backfill_marts(
    requests: DataFrame, stored_marts: DataFrame, first_month: int | None
) -> DataFrame:
    """List the requested and backfill currency marts for each valid request, flagging those to build."""
    max_lookback = F.when(F.col("check_prev_dates"), BACKFILL_MONTHS).otherwise(0)
    marts = _expand_lookback(
        requests, available_lookback_months(max_lookback, first_month)
    )
    plan = _with_must_build(
        marts.withColumn("folder", mart_folder("mart_date", "dm_currency")),
        stored_marts,
    )
    return plan.select(
        "request_id", "months_back", "mart_date", "dm_currency", "folder", "must_build"
    )


def plan_chain_marts(
    requests: DataFrame, stored_marts: DataFrame, first_month: int | None
) -> DataFrame:
    """List the marts in each valid request's loyalty chain, flagging those to build."""
    marts = _expand_lookback(
        requests, available_lookback_months(F.col("level") - 1, first_month)
    )
    marts = marts.withColumn("chain_level", F.expr("reach - months_back + 1"))
    marts = marts.withColumn(
        "folder", mart_folder("mart_date", "dm_currency", "chain_level")
    )
    plan = _with_must_build(marts, stored_marts)
    return plan.select(
        "request_id", "chain_level", "mart_date", "dm_currency", "folder", "must_build"
    )


def backfill_plan(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Determine for each queued request which currency marts must be built and which are already stored."""
    output = resolve_output_folder(spark, output, "backfill_plan")
    requests = accept_requests(
        read_table(spark, inputs, "mart_requests"), output, needs_level=False
    )
    return plan_backfill_marts(requests, *_read_store_state(spark, inputs))


def loyalty_chain_plan(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Resolve each queued request's chain of loyalty marts and determine which of them must be built."""
    output = resolve_output_folder(spark, output, "loyalty_chain_plan")
    requests = accept_requests(
        read_table(spark, inputs, "mart_requests"), output, needs_level=True
    )
    return plan_chain_marts(requests, *_read_store_state(spark, inputs))


def _read_store_state(
    spark: SparkSession, inputs: Inputs
) -> tuple[DataFrame, int | None]:
    stored_marts = find_non_empty_marts(read_table(spark, inputs, "mart_files"))
    return stored_marts, find_earliest_month(
        read_table(spark, inputs, "transactions_currency")
    )


def _expand_lookback(requests: DataFrame, lookback: Column) -> DataFrame:
    """Expand each request to one row for the requested day and one for each of the ``lookback`` prior month ends."""
    expanded = requests.withColumn("reach", lookback).selectExpr(
        "*", "explode(sequence(0, reach)) AS months_back"
    )
    mart_date = F.when(F.expr("months_back = 0"), F.col("day")).otherwise(
        month_end(F.expr("month - months_back"))
    )
    return expanded.withColumns(
        {"mart_date": mart_date, "dm_currency": F.col("currency")}
    )


def _with_must_build(marts: DataFrame, stored_marts: DataFrame) -> DataFrame:
    """Add ``must_build``: always true for the requested mart, and true for an earlier mart only if it is missing."""
    joined = marts.join(
        stored_marts.withColumn("is_stored", F.lit(True)), "folder", "left"
    )
    return joined.withColumn(
        "must_build", F.expr("months_back = 0 OR is_stored IS NULL")
    )
