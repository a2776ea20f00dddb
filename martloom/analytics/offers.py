"""Offer reports: eligibility by loyalty level, retention and article recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.analytics.buying import (
    DEFAULT_LOYALTY_LEVEL,
    history_start_month,
    compute_monthly_loyalty,
    materialize_customer_months,
)
from martloom.analytics.customers import get_favourite_groups
from martloom.feeds.arrival import compute_month_close_offsets
from martloom.feeds.purchases import (
    parse_currency_purchases,
    find_earliest_month,
    drop_null_customers,
    read_purchases,
    with_product_group,
)
from martloom.functions.attributes import is_active_member, is_offer_eligible
from martloom.functions.dates import month_label
from martloom.functions.numerals import zero_if_null
from martloom.functions.rates import DEFAULT_CURRENCY
from martloom.marts.loyalty import effective_level
from martloom.marts.tables import MartTables
from martloom.operators.joins import join_lookup
from martloom.operators.months import month_window, adjacent_month_value, with_streak
from martloom.operators.ranking import first_free_positions, with_row_number
from martloom.periods import last_day, month_number, parse_day
from martloom.plans.launch import validate_level, previous_month_ends
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.sinks import write_csv
from martloom.sources.workspace import materialize_lookup, resolve_output_folder


def summarize_loyalty_by_level(
    purchases: DataFrame, customers: DataFrame, highest_level: int
) -> DataFrame:
    """Count buyers, loyal customers and offers per month and level. Explodes a streak histogram, not customer rows."""
    customer_months = materialize_customer_months(purchases)
    histogram = (
        with_streak(drop_null_customers(customer_months))
        .join(customers, "customer_id", "left")
        .groupBy("month", "streak")
        .agg(
            F.count("*").alias("buyers"), F.count_if(is_offer_eligible()).alias("ready")
        )
    )
    required_streak = effective_level(
        F.col("loyalty_level"), history_start_month(customer_months)
    )
    return (
        histogram.withColumn(
            "loyalty_level",
            F.explode(F.sequence(F.lit(1), F.lit(validate_level(highest_level)))),
        )
        .withColumn("effective_level", required_streak)
        .groupBy(month_label().alias("part_month"), "loyalty_level", "effective_level")
        .agg(
            F.expr("sum(buyers) AS buyers"),
            F.expr("sum(IF(streak >= effective_level, buyers, 0)) AS loyal_customers"),
            F.expr("sum(IF(streak >= effective_level, ready, 0)) AS offers"),
        )
    )


def loyalty_level_sweep(
    spark: SparkSession, inputs: Inputs, *, highest_level: int = 12
) -> DataFrame:
    """Report how many customers per month would be loyal, and how many would get an offer, at each loyalty level."""
    return summarize_loyalty_by_level(
        read_purchases(spark, inputs),
        read_table(spark, inputs, "customers"),
        highest_level,
    )


def compute_offer_funnel(
    purchases: DataFrame, customers: DataFrame, level: int
) -> DataFrame:
    """Count the buyers remaining at each stage of the offer eligibility funnel, per month and age band."""
    return (
        compute_monthly_loyalty(
            materialize_customer_months(purchases), customers, level
        )
        .groupBy(month_label().alias("part_month"), "customer_group_by_age")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("customer_loyalty").alias("loyal"),
            F.count_if(F.expr("customer_loyalty = 1") & is_active_member()).alias(
                "loyal_active"
            ),
            F.sum("offer").alias("offers"),
        )
    )


def offer_funnel(
    spark: SparkSession, inputs: Inputs, *, loyalty_level: int = DEFAULT_LOYALTY_LEVEL
) -> DataFrame:
    """Report the offer eligibility funnel (loyalty, club status, news frequency) per month and age band."""
    return compute_offer_funnel(
        read_purchases(spark, inputs),
        read_table(spark, inputs, "customers"),
        loyalty_level,
    )


def compute_offer_retention(
    purchases: DataFrame, customers: DataFrame, level: int
) -> DataFrame:
    """Compute next-month retention and spend per month and offer flag."""
    monthly_loyalty = compute_monthly_loyalty(
        materialize_customer_months(
            purchases, zero_if_null(F.sum("price")).alias("amount")
        ),
        customers,
        level,
    )
    totals = (
        monthly_loyalty.withColumn(
            "next_amount", adjacent_month_value("amount", 1, "customer_id")
        )
        .groupBy("month", "offer")
        .agg(
            F.count("*").alias("buyers"),
            F.count("next_amount").alias("returned"),
            F.expr("count(next_amount) / count(*) AS return_rate"),
            zero_if_null(F.sum("next_amount")).alias("next_amount"),
        )
    )
    # Exclude the latest month, which has no next-month data. The unpartitioned window sees only two rows per month.
    prior_months = totals.withColumn(
        "latest", F.max("month").over(Window.partitionBy())
    ).filter("month < latest")
    return prior_months.select(month_label().alias("part_month"), *totals.columns[1:])


def offer_next_month_return(
    spark: SparkSession,
    inputs: Inputs,
    *,
    loyalty_level: int = DEFAULT_LOYALTY_LEVEL,
    dm_currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Compare next-month retention and spend for customers with and without an offer."""
    purchases = read_purchases(spark, inputs, dm_currency)
    return compute_offer_retention(
        purchases, read_table(spark, inputs, "customers"), loyalty_level
    )


def find_missed_offers(
    purchases: DataFrame, customers: DataFrame, level: int
) -> DataFrame:
    """Return customer-months that qualify for an offer now but did not in the mart built at month close.

    ``unseen_months`` counts the months in the required streak for which the customer's first row arrived after
    the close. ``earned_at`` is the row number that completed the streak.
    """
    streak_window = month_window("customer_id").rangeBetween(
        1 - level, Window.currentRow
    )
    customer_months = materialize_customer_months(
        purchases, F.min("row_num").alias("row_num")
    )
    return (
        compute_monthly_loyalty(customer_months, customers, level)
        .withColumn("arrivals", F.collect_list("row_num").over(streak_window))
        .join(F.broadcast(compute_month_close_offsets(customer_months)), "month")
        .filter("offer = 1 AND array_max(arrivals) > closed_at")
        .select(
            month_label().alias("part_month"),
            "customer_id",
            F.expr(
                "size(filter(arrivals, row_num -> row_num > closed_at)) AS unseen_months"
            ),
            F.array_max("arrivals").alias("earned_at"),
        )
    )


def missed_offers(
    spark: SparkSession, inputs: Inputs, *, loyalty_level: int = DEFAULT_LOYALTY_LEVEL
) -> DataFrame:
    """List customers who missed a monthly offer solely because of late-arriving purchase records."""
    customers = read_table(spark, inputs, "customers")
    return find_missed_offers(read_purchases(spark, inputs), customers, loyalty_level)


def get_offer_recipients(tables: MartTables, part_date: date, level: int) -> DataFrame:
    """Return offer recipients for the month of ``part_date``, with their most frequent product group that month."""
    prior_month_ends = previous_month_ends(
        part_date, validate_level(level) - 1, find_earliest_month(tables.feed)
    )
    required_months = [month_number(day) for day in (*prior_month_ends, part_date)]
    recent_purchases = with_product_group(
        parse_currency_purchases(tables.feed, months=required_months), tables.articles
    )
    loyal_customers = with_streak(get_favourite_groups(recent_purchases)).filter(
        F.col("streak") == len(required_months)
    )
    eligible_customers = tables.customers.filter(is_offer_eligible())
    return loyal_customers.join(eligible_customers, "customer_id", "left_semi").select(
        "customer_id", "product_group_name"
    )


def with_recommendations(
    audience: DataFrame, tables: MartTables, month: int
) -> DataFrame:
    """Recommend the month's best seller in each customer's ``product_group_name`` that they have not yet bought.

    To avoid joining each customer to every article in their group, articles are ranked once and the
    recommendation is the first rank missing from the customer's purchase history.
    """
    audience = materialize_lookup(audience)
    sales = (
        parse_currency_purchases(tables.feed, months=[month])
        .groupBy("article_id")
        .count()
    )
    sales = sales.join(
        tables.articles.filter("product_group_name IS NOT NULL"), "article_id"
    )
    ranked_articles = materialize_lookup(
        with_row_number(sales, ["product_group_name"], -F.col("count"), "article_id")
    )

    history = parse_currency_purchases(
        tables.feed.filter(F.col("t_dat") <= str(last_day(month)))
    )
    purchased_articles = history.select("customer_id", "article_id").distinct()
    purchased_ranks = purchased_articles.join(audience, "customer_id").join(
        ranked_articles, ["product_group_name", "article_id"]
    )
    candidate_ranks = first_free_positions(audience, purchased_ranks, 1)
    # Customers with a null product group have no candidate articles.
    recommendations = join_lookup(
        candidate_ranks.dropna(),
        ranked_articles,
        ["product_group_name", "position"],
        "customer_id",
    )
    return recommendations.unionByName(
        audience.filter("product_group_name IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "customer_id",
        "product_group_name AS most_freq_product_group_name",
        "article_id AS suggested_article_id",
        "count AS article_pieces",
    )


def export_offer_audience(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    part_date: str,
    loyalty_level: int = DEFAULT_LOYALTY_LEVEL,
) -> DataFrame:
    """Export the offer recipients for the month of ``part_date`` and their recommended articles to CSV."""
    day = parse_day(part_date)
    tables = MartTables.read(spark, inputs, spread=False)
    audience = with_recommendations(
        get_offer_recipients(tables, day, loyalty_level), tables, month_number(day)
    )
    return write_csv(audience, resolve_output_folder(spark, output, "offer_audience"))
