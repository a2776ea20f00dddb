"""Customer retention reports: purchase streaks, cohorts and month-over-month buyer flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.analytics.buying import aggregate_customer_months
from martloom.feeds.purchases import filter_valid_dates, read_purchases
from martloom.functions.dates import month_label
from martloom.operators.months import fill_missing_months, month_window
from martloom.sources.inputs import Inputs, read_table


def find_purchase_streaks(purchases: DataFrame) -> DataFrame:
    """Return each customer's streaks of consecutive purchase months. Ties for ``is_longest`` go to the latest."""
    streak_id = F.col("month") - F.row_number().over(month_window("customer_id"))
    streaks = (
        aggregate_customer_months(purchases)
        .withColumn("run", streak_id)
        .groupBy("customer_id", "run")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.sum("pieces").alias("pieces"),
        )
        .withColumn("month_count", F.expr("last - first + 1"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("month_count"), F.desc("first")
    )
    return streaks.select(
        "customer_id",
        month_label("first").alias("first_month"),
        month_label("last").alias("last_month"),
        "month_count",
        "pieces",
        (F.row_number().over(rank_window) == 1).alias("is_longest"),
    )


def loyalty_streaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each customer's streaks of consecutive purchase months, without capping them at a loyalty level."""
    return find_purchase_streaks(read_purchases(spark, inputs))


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Count active and continuously active buyers per first-purchase cohort and month."""
    customer_window = month_window("customer_id")
    counts = (
        aggregate_customer_months(purchases)
        .select(
            "month",
            F.first("month").over(customer_window).alias("cohort"),
            F.row_number().over(customer_window).alias("nth"),
        )
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("buyers"),
            F.expr("count_if(nth = month - cohort + 1) AS unbroken"),
        )
    )
    filled_counts = fill_missing_months(counts, ["cohort"]).fillna(0)
    return filled_counts.withColumn(
        "cohort_size", F.first("buyers").over(month_window("cohort"))
    ).select(
        month_label("cohort").alias("cohort_month"),
        F.expr("month - cohort AS months_since"),
        "cohort_size",
        "buyers",
        "unbroken",
        F.expr("buyers / cohort_size AS retention"),
    )


def cohort_retention(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report monthly retention for each first-purchase cohort in the plain feed."""
    return compute_cohort_retention(
        filter_valid_dates(read_table(spark, inputs, "transactions_plain"))
    )


def compute_buyer_flows(purchases: DataFrame) -> DataFrame:
    """Count new, retained and reactivated buyers per month, and the previous month's buyers who lapsed."""
    counts = (
        aggregate_customer_months(purchases)
        .select(
            "month",
            (F.col("month") - F.lag("month").over(month_window("customer_id"))).alias(
                "pause"
            ),
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("buyers"),
            F.expr("count_if(pause IS NULL) AS new_buyers"),
            F.expr("count_if(pause = 1) AS retained"),
            F.expr("count_if(pause > 1) AS won_back"),
        )
    )
    lapsed = F.lag("buyers", default=0).over(month_window()) - F.col("retained")
    filled_counts = fill_missing_months(counts).fillna(0)
    return filled_counts.select(
        month_label().alias("part_month"), *counts.columns[2:], lapsed.alias("lapsed")
    )


def monthly_buyer_flows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report monthly counts of new, retained, reactivated and lapsed buyers in the plain feed."""
    return compute_buyer_flows(
        filter_valid_dates(read_table(spark, inputs, "transactions_plain"))
    )
