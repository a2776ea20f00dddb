"""Customer-level reports: spend, purchase frequency and product preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.analytics.buying import aggregate_customer_months
from martloom.feeds.purchases import (
    filter_valid_dates,
    drop_null_customers,
    read_purchases,
)
from martloom.functions.dates import month_label
from martloom.functions.numerals import MONEY, zero_if_null
from martloom.functions.rates import DEFAULT_CURRENCY
from martloom.marts.features import most_frequent_product_group
from martloom.operators.months import month_window, adjacent_month_value
from martloom.operators.ordered import with_running_totals
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.workspace import materialize

# Maps each score column to its metric expression, signed so that higher is better.
_RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "purchase_days",
    "amount_score": "amount",
}
_MAX_RFM_SCORE = 5


def compute_spend_trend(purchases: DataFrame) -> DataFrame:
    """Compute current, previous-month, trailing three-month and cumulative spend for each active customer-month."""
    customer_window = month_window("customer_id")
    return aggregate_customer_months(
        purchases, zero_if_null(F.sum("price")).alias("amount")
    ).select(
        "customer_id",
        month_label().alias("part_month"),
        "amount",
        zero_if_null(adjacent_month_value("amount", -1, "customer_id")).alias(
            "previous_amount"
        ),
        F.sum("amount")
        .over(customer_window.rangeBetween(-2, Window.currentRow))
        .alias("trailing_amount"),
        F.sum("amount").over(customer_window).alias("lifetime_amount"),
    )


def customer_spend_trend(
    spark: SparkSession, inputs: Inputs, *, dm_currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Report each customer's monthly spend with previous-month, trailing three-month and lifetime totals."""
    return compute_spend_trend(read_purchases(spark, inputs, dm_currency))


def build_customer_profiles(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute days since last purchase, distinct purchase days, spend and any extra aggregates per customer.

    The set of purchase days is bounded by the date range, so it is collected in the same shuffle as the sums.
    """
    totals = materialize(
        drop_null_customers(purchases)
        .groupBy("customer_id")
        .agg(
            F.max("t_dat").alias("last_day"),
            F.size(F.collect_set("t_dat")).cast("bigint").alias("purchase_days"),
            zero_if_null(F.sum("price")).alias("amount"),
            *extra_aggs,
        )
    )
    as_of_date = totals.agg(F.max("last_day")).first()[0]
    return totals.select(
        "customer_id",
        F.datediff(F.lit(as_of_date), "last_day").alias("recency_days"),
        *totals.columns[2:],
    )


def with_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Add RFM quintile scores from 1 to 5, based on the fraction of customers with a strictly worse value.

    A customer outranks k quintiles when their value exceeds the k-th quintile's upper bound. Only those four
    exact thresholds are computed per metric, which avoids joining ranks back to the customers.
    """
    stack_args = ", ".join(
        f"'{score}', CAST({metric} AS {MONEY})"
        for score, metric in _RFM_METRICS.items()
    )
    metric_values = profiles.selectExpr(
        f"stack({len(_RFM_METRICS)}, {stack_args}) AS (score, value)"
    )
    histogram = materialize(metric_values.groupBy("score", "value").count())
    cumulative_counts = with_running_totals(
        histogram, ["score"], ["value"], {"seen": F.col("count")}
    )
    quintile_exprs = [
        f"min(IF({_MAX_RFM_SCORE} * seen >= {k} * seen_total, value, NULL))"
        for k in range(1, _MAX_RFM_SCORE)
    ]
    # Collects only one row of thresholds per score.
    thresholds = dict(
        cumulative_counts.groupBy("score")
        .agg(F.array(*map(F.expr, quintile_exprs)))
        .collect()
    )

    def build_score_column(score: str) -> Column:
        return sum(
            (
                (F.expr(_RFM_METRICS[score]) > threshold).cast("int")
                for threshold in thresholds.get(score, [])
            ),
            F.lit(1),
        )

    return profiles.withColumns(
        {score: build_score_column(score) for score in _RFM_METRICS}
    )


def customer_rfm_scores(
    spark: SparkSession, inputs: Inputs, *, dm_currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend relative to all other buyers."""
    return with_rfm_scores(
        build_customer_profiles(read_purchases(spark, inputs, dm_currency))
    )


def compute_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Summarize days between purchases per repeat customer. Each collected array is bounded by the date range."""
    purchase_days = (
        drop_null_customers(purchases)
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("t_dat")).alias("days"))
    )
    gaps_expr = "transform(slice(days, 2, size(days)), (day, before) -> datediff(day, days[before]))"
    gaps = purchase_days.filter("size(days) > 1").selectExpr(
        "customer_id", "days", f"sort_array({gaps_expr}) AS gaps"
    )
    return gaps.selectExpr(
        "customer_id",
        "bigint(size(gaps)) AS gaps",
        "datediff(element_at(days, -1), days[0]) / size(gaps) AS mean_gap",
        "gaps[(size(gaps) - 1) div 2] AS median_gap",
        "element_at(gaps, -1) AS longest_gap",
        "element_at(days, -1) AS last_day",
    )


def purchase_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the gaps between purchase days for each repeat customer in the plain feed."""
    return compute_purchase_gaps(
        filter_valid_dates(read_table(spark, inputs, "transactions_plain"))
    )


def get_favourite_groups(purchases: DataFrame) -> DataFrame:
    """Return the most frequently purchased ``product_group_name`` per customer and month."""
    return aggregate_customer_months(
        purchases, most_frequent_product_group().alias("product_group_name")
    )


def rank_product_groups(purchases: DataFrame) -> DataFrame:
    """Rank product groups per customer-month, in the order the marts use to select the most frequent group."""
    customer_month_window = Window.partitionBy("customer_id", "month")
    rank_window = customer_month_window.orderBy(
        F.desc("pieces"), F.asc_nulls_last("product_group_name")
    )
    grouped = drop_null_customers(purchases).groupBy(
        "customer_id", "month", "product_group_name"
    )
    return grouped.agg(F.count("*").alias("pieces")).select(
        month_label().alias("part_month"),
        "customer_id",
        "product_group_name",
        F.col("pieces").alias("product_count"),
        F.row_number().over(rank_window).alias("group_rank"),
        (F.col("pieces") / F.sum("pieces").over(customer_month_window)).alias("share"),
    )


def customer_group_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank each customer's product groups by the monthly unit counts that determine their most frequent group."""
    return rank_product_groups(read_purchases(spark, inputs, with_groups=True))


def count_group_transitions(purchases: DataFrame) -> DataFrame:
    """Count transitions between customers' most frequent product groups in consecutive months."""
    favourites = get_favourite_groups(purchases).withColumn(
        "favourite", F.struct("product_group_name")
    )
    transitions = (
        favourites.withColumn(
            "next", adjacent_month_value("favourite", 1, "customer_id")
        )
        .filter("next IS NOT NULL")
        .groupBy(
            F.col("product_group_name").alias("from_group"),
            F.col("next.product_group_name").alias("to_group"),
        )
        .agg(F.count("*").alias("moves"))
    )
    return transitions.withColumn(
        "share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_group"))
    )


def favourite_group_moves(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report month-over-month transitions in customers' most frequent product group."""
    return count_group_transitions(read_purchases(spark, inputs, with_groups=True))
