"""Detect stale marts that need to be rebuilt.

Launchers reuse existing marts without checking freshness, so a mart that misses late-arriving rows stays stale,
as do the downstream marts in its loyalty chain. The build log records the last row each mart has processed.
Without a log, a mart is assumed to have been built when its month closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.feeds.arrival import compute_month_close_offsets
from martloom.feeds.purchases import read_purchases
from martloom.functions.dates import month_index, try_parse_date
from martloom.functions.rates import MART_CURRENCIES
from martloom.operators.months import month_window
from martloom.plans.launch import LEVEL_INFIX
from martloom.plans.requests import find_non_empty_marts
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.workspace import materialize_lookup


def expand_month_dependencies(
    stored_marts: DataFrame, close_offsets: DataFrame
) -> DataFrame:
    """Expand each stored mart of a closed month to one row per ``month`` it depends on, with its ``closed_at``."""
    level = F.expr(
        f"coalesce(try_cast(substring_index(folder, '{LEVEL_INFIX}', -1) AS int), 1)"
    )
    marts = stored_marts.withColumns(
        {
            "month": month_index(try_parse_date(F.substring("folder", 1, 10))),
            "level": level,
        }
    )
    closed_months = close_offsets.withColumn(
        "first_month", F.min("month").over(Window.partitionBy())
    ).filter("closed_at IS NOT NULL")
    return marts.join(closed_months, "month").selectExpr(
        "folder",
        "closed_at",
        "month AS mart_month",
        "explode(sequence(greatest(month - greatest(level, 1) + 1, first_month), month)) AS month",
    )


def find_marts_with_late_rows(
    purchases: DataFrame, stored_marts: DataFrame
) -> DataFrame:
    """Find marts whose own month, or an earlier month in their chain, received rows after the mart's month closed.

    Late rows are counted once per month and close offset, regardless of how many currencies and levels are stored.
    """
    dependencies = materialize_lookup(
        expand_month_dependencies(stored_marts, compute_month_close_offsets(purchases))
    )
    # Small enough to broadcast: at most one row per pair of months in the history.
    cutoffs = F.broadcast(dependencies.select("month", "closed_at").distinct())
    late_counts = (
        purchases.join(cutoffs, "month")
        .filter("row_num > closed_at")
        .groupBy("month", "closed_at")
        .count()
    )
    return (
        dependencies.join(late_counts, ["month", "closed_at"])
        .groupBy("folder")
        .agg(
            F.expr("sum(IF(month = mart_month, count, 0)) AS unseen_rows"),
            F.expr("sum(IF(month < mart_month, count, 0)) AS unseen_chain_rows"),
        )
    )


def list_stored_loyalty_marts(listing: DataFrame, build_log: DataFrame) -> DataFrame:
    """Return the loyalty marts in a store listing, each with its last processed row number (``seen``), if known."""
    folder_pattern = (
        rf"\A(.{{10}})_({'|'.join(MART_CURRENCIES)}){LEVEL_INFIX}([1-9][0-9]*)\z"
    )
    day, currency, level = (
        F.regexp_extract("folder", folder_pattern, group) for group in (1, 2, 3)
    )
    key_columns = {
        "day": try_parse_date(day),
        "dm_currency": currency,
        "level": level.try_cast("int"),
    }
    marts = (
        find_non_empty_marts(listing)
        .withColumns(key_columns)
        .dropna()
        .withColumn("month", month_index("day"))
    )
    return marts.join(
        build_log.groupBy("folder").agg(F.max("last_row_num").alias("seen")),
        "folder",
        "left",
    )


def find_stale_marts(marts: DataFrame, month_offsets: DataFrame) -> DataFrame:
    """Return the stale marts from ``list_stored_loyalty_marts``, given the feed's ``last_row_num`` per ``month``.

    The ``reason`` is ``late_rows`` if a month in the chain has an unprocessed row, and ``carried`` if the staleness
    is only inherited from the upstream mart. Staleness propagates through a window over each chain's months, so
    chains of any length are resolved without iteration.
    """
    latest_offsets = month_offsets.agg(
        F.collect_list(F.struct("month", "last_row_num"))
    ).scalar()
    late_predicate = (
        "it.month BETWEEN start AND month AND (seen IS NULL OR it.last_row_num > seen)"
    )
    marts = marts.withColumns(
        {"latest": latest_offsets, "start": F.expr("month - level + 1")}
    )
    marts = marts.withColumn(
        "late", F.expr(f"exists(latest, it -> {late_predicate})")
    ).drop("latest")

    chain_keys = ["dm_currency", "start"]
    month_ends = marts.filter("day = last_day(day)")
    islands = month_ends.withColumn(
        "run", F.col("month") - F.row_number().over(month_window(*chain_keys))
    )
    propagates_staleness = (
        F.bool_or("late").over(month_window(*chain_keys, "run")).alias("carried")
    )
    downstream_flags = islands.select(
        *chain_keys, propagates_staleness, F.expr("level + 1L AS level")
    )
    stale_marts = marts.join(downstream_flags, [*chain_keys, "level"], "left").filter(
        "late OR carried"
    )
    return stale_marts.selectExpr(
        "folder",
        "IF(late, 'late_rows', 'carried') AS reason",
        "day",
        "month",
        "dm_currency",
        "level",
    )


def stale_stored_marts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the stored marts made stale by late-arriving rows, with the number of rows each is missing."""
    return find_marts_with_late_rows(
        read_purchases(spark, inputs),
        find_non_empty_marts(read_table(spark, inputs, "mart_files")),
    )
