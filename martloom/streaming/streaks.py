"""Streaming loyalty and offer updates, including late data that fills a gap in a customer's purchase history.

The state for each customer-month is a bitmask: bit k is set if the customer made a purchase k months earlier.
A purchase sets a bit in its own month and in each later month within the loyalty window, so Spark emits exactly
the months it can affect, regardless of arrival order.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martloom.analytics.buying import DEFAULT_LOYALTY_LEVEL
from martloom.feeds.purchases import filter_valid_dates, drop_null_customers
from martloom.functions.attributes import offer_flag
from martloom.functions.dates import month_label
from martloom.marts.loyalty import effective_level, with_loyalty
from martloom.plans.launch import validate_level
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.upsert_table import UpsertTable
from martloom.sources.workspace import cached, resolve_output_folder
from martloom.streaming.runs import process_available_data, start_foreach_batch

# Bits used per bigint mask, leaving room to add 1 without overflow.
_BITS = 62
_KEY_COLUMNS = ["customer_id", "month"]
_COLUMNS = [*_KEY_COLUMNS, "loyal_months_nr", "customer_loyalty", "offer"]
_SCHEMA = "customer_id string, month int, loyal_months_nr int, customer_loyalty int, offer int"


def compute_capped_streaks(feed: DataFrame, level: int) -> DataFrame:
    """Compute each active customer-month's ``streak``, capped at ``level``, in one streaming-compatible aggregation."""
    bitmasks = [
        F.expr(
            f"bit_or(IF(later DIV {_BITS} = {mask_index}, shiftleft(1L, later % {_BITS}), 0L))"
        )
        for mask_index in range(math.ceil(validate_level(level) / _BITS))
    ]
    # Count trailing ones: adding 1 clears exactly those bits. If a mask is full, the streak continues in the next one.
    trailing_ones_sql = "transform(bought, bits -> bit_count(bits & ~(bits + 1)))"
    streak_sql = f"aggregate(reverse({trailing_ones_sql}), 0, (older, run) -> IF(run = {_BITS}, run + older, run))"
    month_offsets = filter_valid_dates(feed).selectExpr(
        "customer_id", "month", f"explode(sequence(0, {level - 1})) AS later"
    )
    return (
        month_offsets.groupBy("customer_id", F.expr("month + later AS month"))
        .agg(F.array(*bitmasks).alias("bought"))
        .filter("bought[0] & 1 = 1")
        .selectExpr(*_KEY_COLUMNS, f"{streak_sql} AS streak")
    )


def start_loyalty_offers(
    feed: DataFrame,
    customers: DataFrame,
    output: str,
    *,
    loyalty_level: int = DEFAULT_LOYALTY_LEVEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts loyalty and offer flags for each customer-month affected by the currency feed.

    The required streak is shorter in the first months of the history. If a late row moves the start of the
    history back, the former first months are recomputed for every customer.
    """
    table = _offers_table(feed.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            old_start, new_start = _advance_history_start(batch_df, output, batch_id)
            streaks = drop_null_customers(batch_df)
            if old_start not in (None, new_start):
                first_months = table.read(before=batch_id).filter(
                    F.col("month") < old_start + loyalty_level - 1
                )
                unchanged_df = first_months.join(streaks, _KEY_COLUMNS, "left_anti")
                streaks = streaks.unionByName(
                    unchanged_df.selectExpr(*_KEY_COLUMNS, "loyal_months_nr AS streak")
                )
            loyalty_df = with_loyalty(
                streaks, effective_level(loyalty_level, new_start)
            ).join(customers, "customer_id", "left")
            table.upsert(
                loyalty_df.withColumn("offer", offer_flag()).selectExpr(*_COLUMNS),
                batch_id,
            )

    return start_foreach_batch(
        compute_capped_streaks(feed, loyalty_level), output, process_batch, interval
    )


def read_loyalty_offers(spark: SparkSession, output: str) -> DataFrame:
    """Read the current loyalty and offer flags for each customer-month with a purchase."""
    return (
        _offers_table(spark, output)
        .read()
        .select("customer_id", month_label().alias("part_month"), *_COLUMNS[2:])
    )


def stream_loyalty_offers(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    inbox: str | None = None,
    loyalty_level: int = DEFAULT_LOYALTY_LEVEL,
) -> DataFrame:
    """Stream the currency feed into the loyalty table and return the stored customer-months."""
    output = resolve_output_folder(spark, output, "stream_loyalty_offers")
    customers = read_table(spark, inputs, "customers")
    start_query = partial(
        start_loyalty_offers,
        customers=customers,
        output=output,
        loyalty_level=loyalty_level,
    )
    process_available_data(
        spark, inputs, "transactions_currency", output, start_query, inbox
    )
    return read_loyalty_offers(spark, output)


def _advance_history_start(
    batch_df: DataFrame, output: str, batch_id: int
) -> tuple[int | None, int | None]:
    """Return the earliest month of the history before and after a batch, storing the new value if it changed."""
    spark = batch_df.sparkSession
    starts_table = UpsertTable(
        spark, f"{output}/history_starts", "month int", key=["month"]
    )
    previous_starts = starts_table.read(before=batch_id).selectExpr(
        "month", "month AS known_month"
    )
    months = previous_starts.unionByName(
        batch_df.select("month"), allowMissingColumns=True
    )
    old_start, new_start = months.agg(F.min("known_month"), F.min("month")).first()
    if new_start != old_start:
        starts_table.upsert(
            spark.range(1, numPartitions=1).select(F.lit(new_start).alias("month")),
            batch_id,
        )
    return old_start, new_start


def _offers_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/offers", _SCHEMA, key=_KEY_COLUMNS)
