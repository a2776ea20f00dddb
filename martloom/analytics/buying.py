"""Customer-month aggregates shared by the loyalty and retention reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.feeds.purchases import drop_null_customers
from martloom.marts.loyalty import effective_level, with_loyalty, with_offer
from martloom.operators.months import with_streak
from martloom.plans.launch import validate_level
from martloom.sources.workspace import materialize

# Default number of consecutive purchase months required for the reports to count a customer as loyal.
DEFAULT_LOYALTY_LEVEL = 3


def aggregate_customer_months(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per non-null customer and month, with ``pieces`` and any extra aggregates."""
    return (
        drop_null_customers(purchases)
        .groupBy("customer_id", "month")
        .agg(F.count("*").alias("pieces"), *extra_aggs)
    )


def materialize_customer_months(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Materialize the customer-month aggregates, including rows with a null ``customer_id``.

    The history start and each month's close can be derived from the result without rescanning the feed.
    """
    return materialize(
        purchases.groupBy("customer_id", "month").agg(
            F.count("*").alias("pieces"), *extra_aggs
        )
    )


def history_start_month(customer_months: DataFrame) -> Column:
    """Return the earliest month in the output of ``materialize_customer_months`` as a scalar subquery."""
    return customer_months.agg(F.min("month")).scalar()


def compute_monthly_loyalty(
    customer_months: DataFrame, customers: DataFrame, level: int
) -> DataFrame:
    """Add the monthly mart's loyalty and offer flags to ``customer_months``, dropping null customers."""
    required_streak = effective_level(
        validate_level(level), history_start_month(customer_months)
    )
    streaks = with_streak(drop_null_customers(customer_months)).withColumn(
        "level", required_streak
    )
    return with_offer(with_loyalty(streaks, F.col("level")), customers)
