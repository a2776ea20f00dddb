"""Predict the age band of customers with a missing or unparseable age, who default to band A in the marts.

The model is multinomial naive Bayes over the product groups that a customer buys. It is stored as a table,
fitted with one aggregation and applied with one join. Priors are uniform so that the majority class, band A,
does not dominate the other two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.feeds.purchases import (
    drop_null_customers,
    with_padded_article_ids,
    with_product_group,
)
from martloom.feeds.register import parse_customers
from martloom.functions.attributes import AGE_BANDS, age_band
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.sinks import report, write_table
from martloom.sources.workspace import materialize, resolve_output_folder

# Customers whose id ends in one of these are held out from training for evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2")


def compute_group_weights(
    feed: DataFrame, articles: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute a ``weight`` per registered customer and product group, with ``known_band`` and ``is_training``.

    Purchase counts are log-scaled so that one high-volume account cannot dominate its band.
    """
    weights = (
        with_product_group(with_padded_article_ids(drop_null_customers(feed)), articles)
        .groupBy("customer_id", "product_group_name")
        .agg(F.log1p(F.count("*")).alias("weight"))
    )
    has_age = F.isnotnull("age")
    labels = parse_customers(customers).select(
        "customer_id",
        F.when(has_age, age_band()).alias("known_band"),
        (has_age & ~F.substring("customer_id", -1, 1).isin(*HOLDOUT_SUFFIXES)).alias(
            "is_training"
        ),
    )
    return weights.join(labels, "customer_id")


def fit_age_band_model(training: DataFrame) -> DataFrame:
    """Compute the Laplace-smoothed log-likelihood of each product group, with one column per age band."""
    weights = training.groupBy("product_group_name").agg(
        *[
            F.expr(f"1 + sum(IF(known_band = '{band}', weight, 0)) AS {band}")
            for band in AGE_BANDS
        ]
    )
    log_likelihoods = [
        f"ln({band} / sum({band}) OVER ()) AS {band}" for band in AGE_BANDS
    ]
    return weights.selectExpr("product_group_name", *log_likelihoods)


def predict_age_bands(group_weights: DataFrame, model: DataFrame) -> DataFrame:
    """Return each customer's ``predicted_band``. Defaults to A, as in the marts, if no product group is in the model."""
    costs = [
        f"struct(-coalesce(sum(weight * {band}), 0) AS cost, '{band}' AS band)"
        for band in AGE_BANDS
    ]
    return (
        group_weights.join(model, "product_group_name", "left")
        .groupBy("customer_id", "known_band")
        .agg(F.least(*map(F.expr, costs))["band"].alias("predicted_band"))
    )


def age_band_model(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Predict age bands for buyers without a valid age and for the holdout set, and report holdout accuracy."""
    output = resolve_output_folder(spark, output, "age_band_model")
    tables = [
        read_table(spark, inputs, name)
        for name in ("transactions_currency", "articles", "customers")
    ]
    group_weights = materialize(compute_group_weights(*tables))
    model = write_table(
        fit_age_band_model(
            group_weights.filter("is_training AND product_group_name IS NOT NULL")
        ),
        f"{output}/model",
    )
    predictions = materialize(
        predict_age_bands(group_weights.filter("NOT is_training"), model)
    )
    metrics = (
        predictions.filter("known_band IS NOT NULL")
        .groupBy("known_band")
        .agg(
            F.count("*").alias("customers"),
            F.expr("avg(int(predicted_band = known_band)) AS share_correct"),
        )
    )
    report(metrics, "held-out age bands", f"{output}/quality")
    return predictions
