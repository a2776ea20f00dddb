"""Customer segmentation using k-means on recency, frequency, spend and number of product groups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martloom.analytics.customers import build_customer_profiles
from martloom.feeds.purchases import read_purchases
from martloom.functions.rates import DEFAULT_CURRENCY
from martloom.marts.features import count_product_groups
from martloom.session import run_in_parallel
from martloom.sources.inputs import Inputs
from martloom.sources.sinks import report
from martloom.sources.workspace import resolve_output_folder

MEASURES = ("recency_days", "purchase_days", "amount", "product_groups")

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def compute_scaling_stats(profiles: DataFrame) -> DataFrame:
    """Compute the ``mean`` and standard ``deviation`` of each log-transformed ``measure``."""
    stat_cols = [
        F.struct(
            F.lit(name), F.avg(_log_transform(name)), F.stddev_pop(_log_transform(name))
        )
        for name in MEASURES
    ]
    scaling_stats = profiles.agg(F.array(*stat_cols).alias("figures")).select(
        F.inline_outer("figures")
    )
    return scaling_stats.toDF("measure", "mean", "deviation")


def standardised_vector(scaling_stats: list[Row]) -> Column:
    """Build a vector of log-transformed features with zero mean and unit variance. Constant features become 0."""
    features = [
        (_log_transform(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, mean, stddev in scaling_stats
    ]
    return array_to_vector(F.array(*features))


def customer_segments(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    segments: int = 5,
    dm_currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Cluster customers by purchase behaviour, and save the scaling statistics and the k-means model."""
    output = resolve_output_folder(spark, output, "customer_segments")
    group_count = count_product_groups().alias("product_groups")
    profiles = build_customer_profiles(
        read_purchases(spark, inputs, dm_currency, with_groups=True), group_count
    )
    scaling_stats = report(
        compute_scaling_stats(profiles), "segment scaling", f"{output}/scaling"
    )
    if scaling_stats[0]["mean"] is None:
        return profiles.withColumn("segment", F.lit(0))

    features_df = profiles.withColumn("features", standardised_vector(scaling_stats))
    model = _fit_best_kmeans(features_df.select("features"), segments)
    model.write().overwrite().save(f"{output}/centres")
    return model.transform(features_df).drop("features")


def _log_transform(measure: str) -> Column:
    return F.expr(f"log1p(greatest(double({measure}), 0))")


def _fit_best_kmeans(features_df: DataFrame, segments: int) -> KMeansModel:
    # The default block solver fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(k=segments, seed=seed, tol=0.02, solver="row", predictionCol="segment")
        for seed in _SEEDS
    ]
    models = run_in_parallel(
        features_df.sparkSession,
        lambda estimator: estimator.fit(features_df),
        estimators,
    )
    return min(models, key=lambda model: model.summary.trainingCost)
