"""Sales by month, age band and product group: exact aggregates, top-N rankings and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.analytics.buying import aggregate_customer_months
from martloom.feeds.purchases import (
    drop_null_customers,
    parse_plain_purchases,
    read_purchases,
)
from martloom.feeds.register import with_customer_attributes
from martloom.functions.dates import month_label
from martloom.functions.numerals import negate_money
from martloom.functions.rates import DEFAULT_CURRENCY
from martloom.marts.features import dearest_article
from martloom.operators.months import month_window
from martloom.operators.ranking import top_per_group, with_row_number
from martloom.operators.sketches import SKETCH_BITS
from martloom.sources.inputs import Inputs, read_table

# Monthly spend quantiles to estimate. The relative rank error is at most 1 / _QUANTILE_ACCURACY.
SPEND_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000


def build_sales_cube(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate units, buyers and spend for every grouping set of month, age band and product group.

    ``total_level`` is a bitmask of the rolled-up dimensions: month (4), age band (2) and product group (1). Only
    month and group need distinct counts per grouping set: a customer has one band, so buyers are additive across bands.
    """
    sum_aggs = [F.sum("pieces").alias("pieces"), F.sum("amount").alias("amount")]
    customer_sales = purchases.groupBy(
        "customer_id", "month", "product_group_name"
    ).agg(F.count("*").alias("pieces"), F.sum("price").alias("amount"))
    enriched_sales = with_customer_attributes(
        customer_sales.repartition("customer_id"), customers
    )
    # Unlike cube(), stack() preserves the partitioning by customer, so the grouping sets need no extra shuffle.
    grouping_sets_expr = """stack(4,
        0, month, product_group_name,
        1, month, NULL,
        4, NULL, product_group_name,
        5, NULL, NULL) AS (total_level, month, product_group_name)"""
    group_cols = ["total_level", "month", "product_group_name"]
    band_totals = (
        enriched_sales.selectExpr(
            "customer_id",
            "customer_group_by_age AS band",
            "pieces",
            "amount",
            grouping_sets_expr,
        )
        .groupBy("customer_id", "band", *group_cols)
        .agg(*sum_aggs)
        .groupBy("band", *group_cols)
        .agg(*sum_aggs, F.count("customer_id").alias("buyers"))
    )
    cube = band_totals.groupingSets(
        [[*group_cols, "band"], group_cols], *group_cols, "band"
    ).agg(
        *sum_aggs,
        F.sum("buyers").alias("buyers"),
        F.grouping("band").alias("all_bands"),
    )
    return cube.select(
        F.expr("total_level + 2 * all_bands AS total_level"),
        month_label().alias("part_month"),
        F.col("band").alias("customer_group_by_age"),
        "product_group_name",
        "pieces",
        "buyers",
        "amount",
    )


def band_group_sales_summary(
    spark: SparkSession, inputs: Inputs, *, dm_currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Report units, buyers and spend by month, age band and product group, with all subtotals."""
    purchases = read_purchases(spark, inputs, dm_currency, with_groups=True)
    return build_sales_cube(purchases, read_table(spark, inputs, "customers"))


def get_top_spenders(
    purchases: DataFrame, customers: DataFrame, places: int
) -> DataFrame:
    """Return the top ``places`` customers by spend per month and age band, with their most expensive article."""
    most_expensive_article = dearest_article().alias("most_exp_article_id")
    monthly_spend = aggregate_customer_months(
        purchases, F.sum("price").alias("amount"), most_expensive_article
    ).filter("amount IS NOT NULL")
    enriched_spend = with_customer_attributes(monthly_spend, customers).withColumn(
        "part_month", month_label()
    )
    group_cols = ["part_month", "customer_group_by_age"]
    top_spenders = top_per_group(
        enriched_spend, group_cols, [F.desc("amount"), "customer_id"], places
    )
    return top_spenders.select(
        *group_cols, "place", "customer_id", "amount", "most_exp_article_id"
    )


def top_spenders_by_band(
    spark: SparkSession,
    inputs: Inputs,
    *,
    places: int = 10,
    dm_currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """List the top spenders per month and age band, with their most expensive article."""
    return get_top_spenders(
        read_purchases(spark, inputs, dm_currency),
        read_table(spark, inputs, "customers"),
        places,
    )


def get_best_sellers(
    purchases: DataFrame, articles: DataFrame, places: int
) -> DataFrame:
    """Return the top articles by units sold per month and product group. Aggregates before joining ``articles``."""
    sales = purchases.groupBy("month", "article_id").agg(
        F.count("*").alias("pieces"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("price").alias("amount"),
    )
    enriched_sales = sales.join(
        articles.filter("product_group_name IS NOT NULL"), "article_id"
    )
    top_articles = top_per_group(
        enriched_sales,
        ["month", "product_group_name"],
        [F.desc("pieces"), "article_id"],
        places,
    )
    return top_articles.select(
        month_label().alias("part_month"),
        "product_group_name",
        "place",
        *sales.columns[1:],
    )


def top_articles_by_group(
    spark: SparkSession, inputs: Inputs, *, places: int = 5, dm_currency: str = "EUR"
) -> DataFrame:
    """List the best-selling articles per month and product group, with buyer counts and revenue."""
    return get_best_sellers(
        read_purchases(spark, inputs, dm_currency),
        read_table(spark, inputs, "articles"),
        places,
    )


def compute_spend_by_decile(purchases: DataFrame) -> DataFrame:
    """Bucket each month's customers with positive spend into deciles, highest first, and sum the spend per decile."""
    monthly_spend = (
        aggregate_customer_months(purchases, F.sum("price").alias("amount"))
        .filter("amount > 0")
        .drop("pieces")
    )
    deciles = (
        with_row_number(monthly_spend, ["month"], negate_money("amount"), "customer_id")
        .groupBy(
            "month", F.expr("int(1 + 10 * (position - 1) div position_total) AS decile")
        )
        .agg(F.count("*").alias("buyers"), F.sum("amount").alias("amount"))
    )
    window = Window.partitionBy("month")
    running_total = F.sum("amount").over(window.orderBy("decile"))
    month_total = F.sum("amount").over(window)
    share = running_total.cast("double") / month_total.cast("double")
    return deciles.select(
        month_label().alias("part_month"),
        "decile",
        "buyers",
        "amount",
        share.alias("running_share"),
    )


def spend_concentration(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each customer decile's contribution to monthly spend in the plain feed."""
    return compute_spend_by_decile(
        parse_plain_purchases(
            read_table(spark, inputs, "transactions_plain", spread=True)
        )
    )


def estimate_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and product group, merging HLL sketches for the trailing three months."""
    monthly_sketches = (
        drop_null_customers(purchases)
        .groupBy("month", "product_group_name")
        .agg(
            F.count("*").alias("pieces"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    trailing_window = month_window("product_group_name").rangeBetween(
        -2, Window.currentRow
    )
    return monthly_sketches.select(
        month_label().alias("part_month"),
        "product_group_name",
        "pieces",
        F.hll_sketch_estimate("sketch").alias("buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "trailing_buyers"
        ),
    )


def approx_distinct_buyers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate monthly and trailing three-month distinct buyers for each product group."""
    return estimate_distinct_buyers(read_purchases(spark, inputs, with_groups=True))


def estimate_spend_quantiles(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers with non-null spend and estimate their spend quantiles, per month and age band."""
    monthly_spend = aggregate_customer_months(
        purchases, F.sum("price").cast("double").alias("spend")
    ).filter("spend IS NOT NULL")
    quantiles = F.percentile_approx(
        "spend", list(SPEND_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_customer_attributes(monthly_spend, customers)
        .groupBy(month_label().alias("part_month"), "customer_group_by_age")
        .agg(
            F.count("*").alias("buyers"),
            *[quantiles[i].alias(name) for i, name in enumerate(SPEND_QUANTILES)],
        )
    )


def approx_spend_quantiles(
    spark: SparkSession, inputs: Inputs, *, dm_currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Estimate the median and the upper quantiles of monthly customer spend per age band."""
    return estimate_spend_quantiles(
        read_purchases(spark, inputs, dm_currency),
        read_table(spark, inputs, "customers"),
    )
