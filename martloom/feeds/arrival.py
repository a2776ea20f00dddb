"""Detection and reporting of late-arriving data.

``row_num`` increases in arrival order. A month *closes* when the first row of any later month arrives. Rows
that arrive after their month has closed are *late* and are missing from a mart built at month close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.feeds.purchases import read_purchases
from martloom.functions.dates import month_label
from martloom.functions.rates import DEFAULT_CURRENCY
from martloom.operators.months import fill_missing_months, month_window
from martloom.sources.inputs import Inputs


def compute_month_close_offsets(purchases: DataFrame) -> DataFrame:
    """Return the row number at which each ``month`` closed, or null for the latest month.

    The result has one row per calendar month, so it is safe to broadcast.
    """
    following_window = month_window().rowsBetween(1, Window.unboundedFollowing)
    open_offsets = fill_missing_months(
        purchases.groupBy("month").agg(F.min("row_num").alias("opened_at"))
    )
    return open_offsets.select(
        "month", F.min("opened_at").over(following_window).alias("closed_at")
    )


def with_late_flag(purchases: DataFrame) -> DataFrame:
    """Add ``is_late``. Broadcasting the close offsets (one row per month) avoids sorting or shuffling the feed."""
    close_offsets = F.broadcast(compute_month_close_offsets(purchases))
    is_late = F.expr("closed_at IS NOT NULL AND row_num > closed_at")
    return (
        purchases.join(close_offsets, "month", "left")
        .withColumn("is_late", is_late)
        .drop("closed_at")
    )


def compute_monthly_coverage(purchases: DataFrame) -> DataFrame:
    """Count rows, buyers, sale days and late rows for each month in the feed's range, including empty months."""
    # Track days in a bitmask to avoid a second distinct count over all rows.
    per_customer = (
        with_late_flag(purchases)
        .groupBy("month", "customer_id")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("bit_or(shiftleft(1L, day(t_dat)))").alias("day_bits"),
            F.min("t_dat").alias("first_day"),
            F.max("t_dat").alias("last_day"),
            F.count_if("is_late").alias("late_rows"),
        )
    )
    per_month = per_customer.groupBy("month").agg(
        F.sum("row_count").alias("row_count"),
        F.count("customer_id").alias("buyers"),
        F.bit_count(F.bit_or("day_bits")).cast("bigint").alias("sale_days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("late_rows").alias("late_rows"),
    )
    return (
        fill_missing_months(per_month)
        .fillna(0)
        .select(month_label().alias("part_month"), *per_month.columns[1:])
    )


def month_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report monthly coverage and late-arriving row counts for the currency feed."""
    return compute_monthly_coverage(read_purchases(spark, inputs))


def find_stale_mart_rows(purchases: DataFrame) -> DataFrame:
    """Return the customer-months that have late rows, with their month-close and current amounts."""
    totals = (
        with_late_flag(purchases)
        .groupBy("month", "customer_id")
        .agg(
            F.expr("IF(bool_and(is_late), 'added', 'changed')").alias("change_kind"),
            F.count_if("is_late").alias("late_rows"),
            F.expr("sum(price) FILTER (WHERE NOT is_late)").alias("closed_amount"),
            F.sum("price").alias("final_amount"),
        )
    )
    return totals.filter("late_rows > 0").select(
        month_label().alias("part_month"), *totals.columns[1:]
    )


def stale_mart_diff(
    spark: SparkSession, inputs: Inputs, *, dm_currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """List the mart rows added or changed by late-arriving data after month close."""
    return find_stale_mart_rows(read_purchases(spark, inputs, dm_currency))
